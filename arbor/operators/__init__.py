"""DataFrame operators: preparation, statistics, split search, sampling,
metrics, exact trees, feature encoding and model fitting."""
