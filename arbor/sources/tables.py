"""Parquet tables and the column roles the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Passenger register: label, the seven model features and the record key.
PASSENGER_LABEL = "survived"
PASSENGER_FEATURES = ["pclass", "sex", "age", "sib_sp", "parch", "fare", "embarked"]
PASSENGER_NUMERIC = ["pclass", "age", "sib_sp", "parch", "fare"]
PASSENGER_CATEGORICAL = ["sex", "embarked"]
PASSENGER_KEY = ["passenger_id", "loaded_at"]

# Balance-scale trials: four integer features and a three-way label.
TRIAL_FEATURES = ["left_weight", "left_distance", "right_weight", "right_distance"]
TRIAL_LABEL = "label"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def scale_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scale_trials")


def scale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scale_lines")


def sparse_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sparse_examples")
