"""Column expressions shared by the operators: hashing for stable splits,
completeness tests, safe ratios and the fixed stand-in predictor."""
