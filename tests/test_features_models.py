"""Encoders and MLlib models on small made-up tables and the passenger data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from arbor.operators import features as feat
from arbor.operators import models
from arbor.plans import passenger_models, passengers


def test_category_codes_match_string_indexer(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",), ("B",), (" a",), (None,)], "v string")
    codes = {r["value"]: (r["n"], r["code"]) for r in feat.category_codes(df, ["v"]).collect()}
    assert codes == {"z": (2, 0.0), " a": (1, 1.0), "B": (1, 2.0), "a": (1, 3.0), "b": (1, 4.0)}
    labels = StringIndexer(inputCol="v", outputCol="i", handleInvalid="skip").fit(df.na.drop()).labelsArray[0]
    assert list(labels) == sorted(codes, key=lambda k: codes[k][1])


def test_one_hot_slots(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("k",), ("k",), ("k",)], "v string")
    slots = feat.one_hot_slots(feat.category_codes(df, ["v"])).collect()
    by_value = {}
    for r in slots:
        by_value.setdefault(r["value"], []).append((r["slot"], r["bit"]))
    assert all(len(v) == 3 for v in by_value.values())
    assert sorted(by_value["k"]) == [(0, 1), (1, 0), (2, 0)]
    assert sorted(by_value["c"]) == [(0, 0), (1, 0), (2, 0)]


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        h = xb.T @ (xb * (p * (1 - p))[:, None])
        w -= np.linalg.solve(h, xb.T @ (p - y))
    return w


def test_logistic_matches_maximum_likelihood(spark):
    rnd = np.random.default_rng(3)
    x = rnd.normal(size=(3000, 3)) * [1.0, 5.0, 0.2] + [0, 30, 1]
    logit = 0.3 + x @ [1.2, -0.05, 2.0]
    y = (rnd.random(3000) < 1 / (1 + np.exp(-logit))).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, label double")
    from pyspark.ml.feature import VectorAssembler
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = models.logistic().fit(data)
    want = newton_logistic(x, y)
    got = np.concatenate([[model.intercept], model.coefficients.toArray()])
    assert np.allclose(got, want, rtol=0.01, atol=1e-3)
    table = {r["term"]: r["coefficient"] for r in models.coefficient_table(spark, model, ["a", "b", "c"]).collect()}
    assert table["intercept"] == pytest.approx(model.intercept)


def test_passenger_models_beat_majority(spark, sf001):
    summary = {r["model"]: r for r in passenger_models.holdout_evaluation(spark, sf001).collect()}
    split = passengers.clean_split(spark, sf001).where(~F.col("train"))
    shares = [r["count"] for r in split.groupBy("label").count().collect()]
    majority = max(shares) / sum(shares)
    assert summary["logistic"]["n_test"] == summary["tree"]["n_test"]
    assert summary["logistic"]["n_train"] == summary["tree"]["n_train"]
    for r in summary.values():
        assert r["accuracy"] > majority


def test_binned_tree_node_laws(spark, sf001):
    nodes = {r["node_id"]: r for r in passenger_models.tree_binned_fit(spark, sf001).collect()}
    n_train = passengers.clean_split(spark, sf001).where("train").count()
    assert nodes[0]["n"] == n_train
    for i, r in nodes.items():
        assert r["depth"] <= 5
        if r["slot"] is not None:
            assert nodes[2 * i + 1]["n"] + nodes[2 * i + 2]["n"] == r["n"]
    assert sum(r["n"] for r in nodes.values() if r["slot"] is None) == n_train


def test_logreg_terms(spark, tiny):
    terms = [r["term"] for r in passenger_models.logreg_fit(spark, tiny).collect()]
    assert terms[:2] == ["intercept", "pclass"]
    assert {"age", "sib_sp", "parch", "fare"} <= set(terms)
    assert any(t.startswith("sex=") for t in terms) and any(t.startswith("embarked=") for t in terms)
    codes = passengers.string_index(spark, tiny).collect()
    k = {c: sum(1 for r in codes if r["column_name"] == c) for c in ["sex", "embarked"]}
    assert len(terms) == 1 + 1 + (k["sex"] - 1) + 4 + (k["embarked"] - 1)


def test_passenger_logistic_is_maximum_likelihood(spark, sf001):
    from pyspark.ml.functions import vector_to_array

    split = passenger_models._prepared_split(spark, sf001)
    train = split.where("train")
    model = passenger_models._fit_logistic(train)
    enc = model.transform(train).select(vector_to_array("features").alias("x"), "label").collect()
    x = np.array([r["x"] for r in enc])
    y = np.array([r["label"] for r in enc])
    want = newton_logistic(x, y, iters=60)
    lr = model.stages[-1]
    got = np.concatenate([[lr.intercept], lr.coefficients.toArray()])
    close = (np.abs(got - want) <= 0.01 * np.abs(want)) | (np.abs(got - want) <= 1e-3)
    assert close.all(), list(zip(got, want))


def test_exact_passenger_tree_jobs(spark, sf001):
    split = passengers.clean_split(spark, sf001)
    test = split.where(~F.col("train"))
    counts = {r["label"]: r["count"] for r in test.groupBy("label").count().collect()}
    majority = max(counts.values()) / sum(counts.values())
    hold = passenger_models.holdout_exact_tree_passengers(spark, sf001).collect()
    assert sorted((r["label"], r["prediction"]) for r in hold) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert sum(r["n"] for r in hold) == hold[0]["n_test"] == test.count()
    assert hold[0]["accuracy"] > majority
    rules = passenger_models.tree_exact_passengers_rules(spark, sf001).collect()
    nodes = passenger_models.tree_exact_passengers(spark, sf001).where("feature IS NULL").collect()
    assert sorted(r["leaf"] for r in rules) == sorted(r["node"] for r in nodes)
    assert all(r["rule"].count(" AND ") == len(r["leaf"]) - 1 for r in rules if r["leaf"])
    folds = passenger_models.kfold_exact_tree_passengers(spark, sf001).collect()
    assert sorted(r["fold"] for r in folds) == list(range(10))
    assert sum(r["n_test"] for r in folds) == split.count()
    assert all(r["n_train"] + r["n_test"] == split.count() for r in folds)


def test_exact_passenger_ablation(spark, sf001):
    rows = {r["feature"]: r for r in passenger_models.ablation_importance_exact_passengers(spark, sf001).collect()}
    assert set(rows) == {"pclass", "age", "sib_sp", "parch", "fare"}
    assert len({r["base"] for r in rows.values()}) == 1
    base = rows["age"]["base"]
    hold = {(r["label"], r["prediction"]): r["n"] for r in passenger_models.holdout_exact_tree_passengers(spark, sf001).collect()}
    assert base == hold[(0, 0)] / (hold[(0, 0)] + hold[(0, 1)])
    for r in rows.values():
        assert r["abs_diff"] == abs(r["base"] - r["ablated"])


def test_score_unlabelled_rows(spark, odd):
    table = spark.read.parquet(f"{odd}/passengers.parquet")
    features = ["pclass", "sex", "age", "sib_sp", "parch", "fare", "embarked"]
    usable = table.where(F.col("survived").isNull())
    for c in features:
        usable = usable.where(F.col(c).isNotNull())
    usable = usable.where(~F.isnan("fare") & ~F.isnan("age"))
    scored = passenger_models.score_unlabelled_passengers(spark, odd)
    assert "FileScan parquet" in scored._jdf.queryExecution().executedPlan().toString()
    rows = scored.collect()
    known = passengers.string_index(spark, odd).collect()
    seen = {(r["column_name"], r["value"]) for r in known}
    full = passengers.clean_rows(table)
    all_seen = {("sex", r["sex"]) for r in full.select("sex").distinct().collect()} | {
        ("embarked", r["embarked"]) for r in full.select("embarked").distinct().collect()}
    expected = usable.where(F.struct("sex", "embarked").isNotNull()).collect()
    expected = [r for r in expected if ("sex", r["sex"]) in all_seen and ("embarked", r["embarked"]) in all_seen]
    assert len(rows) == len(expected) and seen
    assert all(0.0 <= r["probability"] <= 1.0 and r["prediction"] == int(r["probability"] > 0.5) for r in rows)
