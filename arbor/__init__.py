"""arbor: a tabular classification toolkit on Spark DataFrames.

Load and clean labelled tables, encode features, split them reproducibly into
train/test sides and contiguous folds, grow exact Gini trees from DataFrame
aggregations, fit MLlib models, score tables in batch or as streams, and report
confusion counts, per-class and cross-validated measures, intervals,
correlations and feature importance, all as DataFrames.
"""

__version__ = "0.1.0"
