"""Metric operators on hand-worked examples and against MLlib."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from arbor.operators import metrics

# (label, prediction): (L,L) three times, (R,L) twice, (L,R), (R,R), (B,R).
EIGHT = [("L", "L")] * 3 + [("R", "L")] * 2 + [("L", "R"), ("R", "R"), ("B", "R")]


@pytest.fixture()
def eight(spark):
    return metrics.confusion_counts(spark.createDataFrame(EIGHT, "label string, prediction string"))


def cells(df):
    return {r["class"]: (r["support"], r["tp"], r["fp"], r["fn"], r["tn"]) for r in df.collect()}


def test_standard_cells(eight):
    assert cells(metrics.class_cells(eight)) == {
        "B": (1, 0, 0, 1, 7), "L": (4, 3, 2, 1, 2), "R": (3, 1, 2, 2, 3),
    }


def test_legacy_cells(eight):
    got = cells(metrics.class_cells(eight, convention="legacy", pseudocount=1))
    assert got == {"B": (1, 1, 5, 2, 4), "L": (4, 4, 2, 2, 4), "R": (3, 2, 4, 3, 3)}
    assert all(sum(v[1:]) == 8 + 4 for v in got.values())


@pytest.mark.parametrize("convention,pseudo,expected", [
    ("standard", 0, (0.609375, 0.425000, 0.600000, 0.500000, 0.458333)),
    ("legacy", 1, (0.541667, 0.479167, 0.549603, 0.525000, 0.497475)),
])
def test_weighted_measures(eight, convention, pseudo, expected):
    m = metrics.class_measures(metrics.class_cells(eight, convention=convention, pseudocount=pseudo))
    row = metrics.weighted_measures(m).collect()[0]
    assert row["n"] == 8
    for name, value in zip(metrics.MEASURES, expected):
        assert row[name] == pytest.approx(value, abs=1e-6)


def test_accuracy_recall_and_zero_fill(eight):
    acc = metrics.accuracy(eight).collect()[0]
    assert (acc["n"], acc["correct"], acc["accuracy"]) == (8, 4, 0.5)
    rec = metrics.class_recall(eight, "L").collect()[0]
    assert (rec["support"], rec["hits"]) == (4, 3)
    full = {(r["label"], r["prediction"]): r["n"] for r in metrics.zero_filled(eight).collect()}
    assert len(full) == 9 and full[("B", "B")] == 0 and sum(full.values()) == 8
    both = metrics.accuracy_and_recall(eight, "L").collect()[0]
    assert both["accuracy"] == 0.5 and both["class_recall"] == 0.75


def test_empty_and_single_class(spark):
    empty = metrics.confusion_counts(spark.createDataFrame([], "label string, prediction string"))
    assert metrics.accuracy(empty).collect() == [] or metrics.accuracy(empty).collect()[0]["accuracy"] is None
    one = metrics.confusion_counts(spark.createDataFrame([("a", "a")] * 3, "label string, prediction string"))
    m = metrics.class_measures(metrics.class_cells(one)).collect()[0]
    assert (m["accuracy"], m["precision"], m["specificity"], m["recall"], m["f1"]) == (1.0, 1.0, 0.0, 1.0, 1.0)


def test_interval():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    acc = spark.createDataFrame([(50, 0.8)], "n long, accuracy double")
    row = metrics.accuracy_interval(acc).collect()[0]
    assert row["half_width"] == pytest.approx(0.110874, abs=1e-6)
    assert row["low"] == pytest.approx(0.8 - 0.110874, abs=1e-6)


def test_weighted_matches_mllib(spark):
    rows = [(float(i % 3), float((i * 7) % 3 if i % 5 else i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = metrics.weighted_measures(metrics.class_measures(metrics.class_cells(metrics.confusion_counts(df)))).collect()[0]
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert ours["precision"] == pytest.approx(ev.setMetricName("weightedPrecision").evaluate(df), abs=1e-9)
    assert ours["recall"] == pytest.approx(ev.setMetricName("weightedRecall").evaluate(df), abs=1e-9)
    acc = metrics.accuracy(metrics.confusion_counts(df)).collect()[0]["accuracy"]
    assert acc == pytest.approx(ev.setMetricName("accuracy").evaluate(df), abs=1e-9)
    assert df.where(F.col("label") == F.col("prediction")).count() / 200 == pytest.approx(acc)
