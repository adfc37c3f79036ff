"""Model reports and tuning against direct computations on the same rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from arbor.operators.metrics import area_under_curve
from arbor.plans import passenger_models, passenger_register, passenger_reports, sparse
from arbor.sources.tables import PASSENGER_FEATURES
from tests.sqlcheck import assert_same_rows, duckdb_rows


def all_pairs(ones, zeros):
    return sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros)


def test_area_under_curve_equals_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(2), rng.randrange(40) / 40) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, p double")
    expected = all_pairs([p for y, p in rows if y], [p for y, p in rows if not y])
    for rows_per_range in (5, None):
        assert area_under_curve(df, "label", "p", rows_per_range) == pytest.approx(expected)
    assert area_under_curve(df.where("label = 1"), "label", "p") is None


@pytest.fixture(scope="module")
def holdout(spark, sf001):
    return passenger_models.batch_score_holdout(spark, sf001).collect()


def test_thresholds(spark, sf001, holdout):
    rows = sorted(passenger_reports.decision_thresholds(spark, sf001).collect())
    assert [r["threshold_pct"] for r in rows] == list(range(101))
    auc = all_pairs(*([r["probability"] for r in holdout if r["label"] == y] for y in (1, 0)))
    for r in rows:
        said = [(x["label"], x["probability"] > r["threshold_pct"] / 100) for x in holdout]
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == tuple(said.count(c) for c in ((1, True), (0, True), (1, False), (0, False)))
        assert r["auc"] == pytest.approx(auc, abs=1e-9)


def test_effects_add_up_to_the_prediction(spark, sf001, holdout):
    rows = passenger_reports.explain_predictions(spark, sf001).collect()
    assert sorted(r["probability"] for r in rows) == pytest.approx(sorted(r["probability"] for r in holdout))
    assert len({r["base"] for r in rows}) == 1
    for r in rows:
        effects = {f: r[f"{f}_effect"] for f in PASSENGER_FEATURES}
        assert r["base"] + sum(effects.values()) == pytest.approx(math.log(r["probability"] / (1 - r["probability"])))
        assert abs(effects[r["main_reason"]]) == max(map(abs, effects.values()))


def test_error_slices(spark, sf001, holdout):
    rows = passenger_reports.error_slices(spark, sf001).collect()
    wrong = sum(r["label"] != r["prediction"] for r in holdout)
    subsets = {}
    for r in rows:
        key = tuple(r[c] is not None for c in passenger_reports.SLICES)
        n, errors = subsets.get(key, (0, 0))
        subsets[key] = n + r["n"], errors + r["false_1"] + r["false_0"]
        e = wrong / len(holdout)
        assert r["z"] == pytest.approx((r["error"] - e) / math.sqrt(e * (1 - e) / r["n"]))
    assert len(subsets) == 15 and set(subsets.values()) == {(len(holdout), wrong)}


def test_backtest_learns_only_from_what_was_known(spark, sf001):
    rows = sorted(passenger_reports.backtest_monthly(spark, sf001).collect())
    assert len(rows) > 20 and all(a["n_train"] <= b["n_train"] for a, b in zip(rows, rows[1:]))
    table = spark.read.parquet(f"{sf001}/passengers.parquet").dropna(subset=["survived", *PASSENGER_FEATURES])
    table = table.where("not isnan(fare) and not isnan(age)").withColumn("label", F.col("survived").cast("double"))
    month = rows[5]["month"]
    start, end = dt.datetime(month.year, month.month, 1), dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    train = table.where((F.col("booked_at") < F.lit(start)) & (F.col("loaded_at") < F.lit(start)))
    test = table.where((F.col("booked_at") >= F.lit(start)) & (F.col("booked_at") < F.lit(end)))
    scored = passenger_models._fit_logistic(train).transform(test)
    assert (rows[5]["n_train"], rows[5]["n_test"]) == (train.count(), scored.count())
    assert rows[5]["accuracy"] == pytest.approx(scored.where("label = prediction").count() / scored.count())


def test_tuned_model_is_saved(spark, sf001, holdout):
    path = tempfile.mkdtemp(prefix="arbor-model-") + "/model"
    rows = passenger_reports.tune_passenger_model(spark, sf001, path).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == 7 and len(chosen) == 1
    assert chosen[0]["cv_accuracy"] == max(r["cv_accuracy"] for r in rows)
    ones = sum(r["label"] for r in holdout) / len(holdout)
    assert chosen[0]["test_accuracy"] > max(ones, 1 - ones)
    test = passenger_models._prepared_split(spark, sf001).where("not train")
    scored = PipelineModel.load(path).transform(test)
    right = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).collect()[0][0]
    assert right == pytest.approx(chosen[0]["test_accuracy"])


def test_voyages_have_as_many_survivors_as_expected(spark, sf001):
    rows = passenger_reports.voyage_outcomes(spark, sf001).collect()
    observed, expected = (sum(r[c] for r in rows) for c in ("observed", "expected"))
    assert abs(observed - expected) < 0.01 * observed
    assert len({r["voyage_id"] for r in rows}) == len(rows)


def test_register_as_it_stood(spark, odd):
    moment = F.lit(dt.datetime(2025, 9, 1)).cast("timestamp_ntz")
    history = passenger_register.passenger_history(spark, odd)
    then = passenger_register.register_as_of(history, moment).select("passenger_id", "valid_from").collect()
    known = spark.read.parquet(f"{odd}/passengers.parquet").where(F.col("loaded_at") <= moment)
    latest = known.groupBy("passenger_id").agg(F.max("loaded_at")).collect()
    assert sorted(map(tuple, then)) == sorted(map(tuple, latest)) != []


def test_checked_register_is_parted(spark, odd):
    path = tempfile.mkdtemp(prefix="arbor-register-")
    counts = {r["rule"]: r["n_broken"] for r in passenger_register.check_register(spark, odd, path).collect()}
    sound, bad = (spark.read.parquet(f"{path}/{name}") for name in ("sound", "quarantine"))
    table = spark.read.parquet(f"{odd}/passengers.parquet")
    assert sound.unionByName(bad.drop("broken")).exceptAll(table).count() == 0
    assert sound.count() + bad.count() == table.count()
    assert sound.count() == sound.select("passenger_id").distinct().count()
    named = bad.select(F.explode("broken").alias("rule")).groupBy("rule").count().collect()
    assert {r["rule"]: r["count"] for r in named} == {rule: n for rule, n in counts.items() if n}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_screen(spark, data_root, folder):
    rows = sparse.sparse_feature_screen(spark, f"{data_root}/{folder}").collect()
    assert_same_rows([tuple(r)[:4] for r in rows], duckdb_rows(f"{data_root}/{folder}", "sparse_feature_scores.sql"))
    ranked = sorted(rows, key=lambda r: -r["score"])
    kept = sum(r["keep"] for r in rows)
    assert all(r["keep"] for r in ranked[:kept]) and 0 < kept < len(rows)
    chance = [math.erfc(math.sqrt(r["score"] / 2)) for r in ranked]
    assert chance[kept - 1] <= 0.05 * kept / len(rows)
    assert all(p > 0.05 * i / len(rows) for i, p in enumerate(chance[kept:], kept + 1))


def test_holdout_counts(spark, sf001, holdout):
    rows = passenger_models.holdout_logreg(spark, sf001).collect()
    pairs = [(r["label"], r["prediction"]) for r in holdout]
    assert {(r["label"], r["prediction"]): r["n"] for r in rows} == {(a, b): pairs.count((a, b)) for a in (0, 1) for b in (0, 1)}
    assert rows[0]["accuracy"] == pytest.approx(sum(a == b for a, b in pairs) / len(pairs))


def test_penalty_shrinks_coefficients(spark, sf001):
    free, penalised = (
        {r["term"]: r["coefficient"] for r in job(spark, sf001).collect() if r["term"] != "intercept"}
        for job in (passenger_models.logreg_fit, passenger_models.logreg_elastic_net)
    )
    assert free.keys() == penalised.keys() and 0.0 in penalised.values()
    assert sum(map(abs, penalised.values())) < sum(map(abs, free.values()))
