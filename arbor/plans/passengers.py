"""Jobs over the passenger register: selection, cleaning, splits, summary
statistics and feature encoding.

Every function takes ``(spark, data_dir)``, reads ``passengers`` from that
folder and returns a DataFrame. A clean row is one with no null in the label
(``survived``) and the seven model features and no NaN fare; repeated rows
count every time. Text values are used exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.functions.hashing import side_of, unit_hash
from arbor.operators import features as feat
from arbor.operators import prepare, stats
from arbor.sources.tables import (
    PASSENGER_CATEGORICAL,
    PASSENGER_FEATURES,
    PASSENGER_KEY,
    PASSENGER_LABEL,
    PASSENGER_NUMERIC,
    passengers,
)

SPLIT_SEED = 12345
TRAIN_SHARE = 0.7
CORRELATED = ["survived", "pclass", "age", "sib_sp", "parch", "fare"]
CONTINUOUS = ["age", "fare"]


def clean_rows(df: DataFrame) -> DataFrame:
    """Key, ``label`` and the seven features of rows complete in all of them."""
    selected = prepare.select_labelled(df, PASSENGER_LABEL, PASSENGER_FEATURES, keep=PASSENGER_KEY)
    return prepare.drop_incomplete(selected, ["label"] + PASSENGER_FEATURES)


def with_side(df: DataFrame) -> DataFrame:
    """Add ``train``: the passenger's key hashes below 0.7."""
    return df.withColumn("train", unit_hash("passenger_id", SPLIT_SEED) < F.lit(TRAIN_SHARE))


def clean_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with their ``train`` flag."""
    return with_side(clean_rows(passengers(spark, data_dir)))


def select_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, label (from ``survived``) and the seven features of every row,
    nulls and NaN kept."""
    return prepare.select_labelled(passengers(spark, data_dir), PASSENGER_LABEL, PASSENGER_FEATURES, keep=PASSENGER_KEY)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rows."""
    return clean_rows(passengers(spark, data_dir))


def numeric_means(df: DataFrame) -> dict[str, float]:
    """Means of the numeric features over ``df`` (one small aggregate)."""
    row = stats.column_means(df, PASSENGER_NUMERIC).collect()[0]
    return {c: row[c] for c in PASSENGER_NUMERIC}


def replace_with_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each numeric feature, the clean rows with that feature overwritten
    by its mean over all clean rows."""
    clean = clean_rows(passengers(spark, data_dir))
    means = numeric_means(clean)
    return prepare.replace_with_mean(clean, PASSENGER_NUMERIC, means, keep=PASSENGER_KEY + ["label"])


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean of each numeric feature over the clean rows."""
    return stats.column_means(clean_rows(passengers(spark, data_dir)), PASSENGER_NUMERIC)


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns of the table with their positions and types."""
    return prepare.numeric_columns(spark, passengers(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema and first record (smallest key) as name/value pairs."""
    return prepare.first_record_pairs(passengers(spark, data_dir), PASSENGER_KEY)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric columns."""
    return stats.correlation_matrix(passengers(spark, data_dir), CORRELATED)


def quantile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1/32 .. 31/32 quantiles of age and fare: binned-tree
    split candidates."""
    return stats.quantile_cut_points(passengers(spark, data_dir), CONTINUOUS, parts=32)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values and exact nulls of every column."""
    return stats.approx_distinct(passengers(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every distinct passenger from a seeded hash of its key."""
    ids = passengers(spark, data_dir).select("passenger_id").distinct()
    u = unit_hash("passenger_id", SPLIT_SEED)
    return ids.select("passenger_id", u.alias("u")).withColumn(
        "side", side_of(F.col("u"), (TRAIN_SHARE, 1 - TRAIN_SHARE), ("train", "test"))
    )


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked codes of sex and embarked over clean training rows."""
    train = clean_split(spark, data_dir).where("train")
    return feat.category_codes(train, PASSENGER_CATEGORICAL)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slots of every coded sex and embarked value."""
    train = clean_split(spark, data_dir).where("train")
    return feat.one_hot_slots(feat.category_codes(train, PASSENGER_CATEGORICAL))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model vector of every clean row, slot by slot; encoders are fitted
    on training rows and test rows with unseen categories are skipped."""
    split = clean_split(spark, data_dir)
    enc = feat.encoding_pipeline(PASSENGER_CATEGORICAL, PASSENGER_FEATURES).fit(split.where("train"))
    return feat.slots(enc.transform(split), PASSENGER_KEY)
