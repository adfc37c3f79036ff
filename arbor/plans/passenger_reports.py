"""Reports on how the logistic passenger model works: what its thresholds cost,
why it predicts what it does, where it errs, and how it holds up over time.

Encoders and models never see the rows they are measured on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.functions.hashing import unit_hash
from arbor.functions.ratios import ratio, ratio_or_zero
from arbor.operators import features as feat
from arbor.operators import metrics, models, prepare
from arbor.operators.running import running_sums
from arbor.plans.passenger_models import _fit_logistic, _in_parallel, _prepared_split, _scored, _training_frame
from arbor.plans.passenger_register import newest_records
from arbor.plans.passengers import SPLIT_SEED, TRAIN_SHARE, clean_rows
from arbor.sources.tables import (
    PASSENGER_CATEGORICAL,
    PASSENGER_FEATURES,
    PASSENGER_KEY,
    PASSENGER_LABEL,
    PASSENGER_NUMERIC,
    passengers,
)
from arbor.workspace import cut_lineage, fresh_path

SLICES = ["sex", "pclass", "embarked", "age_group"]
TUNING_FOLDS = 5
# The candidates of the tuning job: regularisation (L1 share 0.8) and tree depth.
REGULARISATION = [0.0, 0.01, 0.1, 0.3]
DEPTHS = [3.0, 5.0, 8.0]
DRIFT_START = "2026-01-01"
DRIFT_PARTS = 10


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout confusion counts at every threshold from 0 to 100 percent, with
    the area under the ROC curve."""
    split = _prepared_split(spark, data_dir)
    model = _fit_logistic(split.where("train"))
    p = models.positive_probability()
    scored = cut_lineage(model.transform(split.where("not train")).select("label", p.alias("p")), "scored")
    auc = metrics.area_under_curve(scored, "label", "p")

    # How many of the thresholds 0, 0.01, ... 1 lie below the probability.
    k = F.floor(F.col("p") * 100)
    below = k + (k / 100.0 < F.col("p")).cast("int") + ((k + 1) / 100.0 < F.col("p")).cast("int")
    counts = scored.groupBy(below.alias("below")).agg(
        F.count_if(F.expr("label = 1")).alias("ones"), F.count_if(F.expr("label = 0")).alias("zeros")
    )
    steps = spark.range(102).select(F.col("id").alias("below")).join(counts, "below", "left").fillna(0)
    higher = Window.orderBy(F.desc("below")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tp, fp = (F.coalesce(F.sum(c).over(higher), F.lit(0)) for c in ("ones", "zeros"))
    cells = steps.select(
        F.col("below").cast("int").alias("threshold_pct"), tp.alias("tp"), fp.alias("fp"),
        (F.sum("ones").over(everything) - tp).alias("fn"), (F.sum("zeros").over(everything) - fp).alias("tn"),
    ).where("threshold_pct <= 100")
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return cells.select(
        "*", ratio_or_zero(tp, tp + fp).alias("precision"), ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(tn, tn + fp).alias("specificity"), F.lit(auc).cast("double").alias("auc"),
    )


def backtest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every month, the accuracy on its bookings of a model trained on what
    was booked and loaded before it began."""
    selected = prepare.select_labelled(
        passengers(spark, data_dir), PASSENGER_LABEL, PASSENGER_FEATURES, keep=[*PASSENGER_KEY, "booked_at"]
    )
    clean = _training_frame(prepare.drop_incomplete(selected, ["label", *PASSENGER_FEATURES]))
    month = F.to_date(F.trunc("booked_at", "month"))
    usable_from = F.add_months(F.trunc(F.greatest("booked_at", "loaded_at"), "month"), 1)
    clean = cut_lineage(clean.select("*", month.alias("month"), usable_from.alias("usable_from")), "passenger-months")

    months = sorted(r["month"] for r in clean.select("month").distinct().collect())
    known = {r["usable_from"]: r for r in clean.groupBy("usable_from").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("labels"), F.min("label").alias("low"), F.max("label").alias("high")
    ).collect()}

    def one(m):
        def run():
            before = [r for start, r in known.items() if start <= m]
            if len({r[side] for r in before for side in ("low", "high")}) < 2:
                return None
            model = _fit_logistic(clean.where(F.col("usable_from") <= F.lit(m)))
            counts = metrics.confusion_counts(_scored(model, clean.where(F.col("month") == F.lit(m))))
            row = metrics.accuracy_and_recall(counts, 0).collect()
            if not row or not row[0]["n"]:
                return None
            return m, sum(r["n"] for r in before), row[0]["n"], row[0]["accuracy"], row[0]["class_recall"]
        return run

    rows = [r for r in _in_parallel([one(m) for m in months]) if r]
    return spark.createDataFrame(rows, "month date, n_train long, n_test long, accuracy double, class0_recall double")


def tune_passenger_model(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Cross-validated accuracy of every candidate model and setting.

    Five folds of the training passengers decide; the chosen model is fitted on
    all of them, saved under ``location`` (``PipelineModel.load`` reads it) and
    measured once on the test passengers.
    """
    u = unit_hash("passenger_id", SPLIT_SEED)
    fold = F.when(u < TRAIN_SHARE, F.least(F.floor(u / (TRAIN_SHARE / TUNING_FOLDS)), F.lit(TUNING_FOLDS - 1)))
    clean = _training_frame(clean_rows(passengers(spark, data_dir)))
    clean = cut_lineage(clean.withColumn("fold", fold.cast("int")), "passenger-folds")
    candidates = [("logistic", s) for s in REGULARISATION] + [("tree", s) for s in DEPTHS]

    def classifier(name: str, setting: float):
        if name == "logistic":
            return models.logistic(reg=setting, l1_share=0.8)
        return models.binned_tree(max_depth=int(setting))

    def accuracy(scored: DataFrame) -> float | None:
        return scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).collect()[0][0]

    def encoded(train: DataFrame, test: DataFrame):
        encoder = feat.encoding_pipeline(PASSENGER_CATEGORICAL, PASSENGER_FEATURES).fit(train)
        return encoder, encoder.transform(train), encoder.transform(test)

    training = clean.where("fold is not null")
    folds = [encoded(training.where(F.col("fold") != f), training.where(F.col("fold") == f)) for f in range(TUNING_FOLDS)]
    found = _in_parallel([
        lambda c=c, train=train, test=test: accuracy(classifier(*c).fit(train).transform(test))
        for c in candidates for _, train, test in folds
    ])
    means = []
    for i in range(len(candidates)):
        measured = [a for a in found[i * TUNING_FOLDS : (i + 1) * TUNING_FOLDS] if a is not None]
        means.append(sum(measured) / len(measured) if measured else None)
    best = max(range(len(candidates)), key=lambda i: -1.0 if means[i] is None else means[i])

    encoder, train, test = encoded(training, clean.where("fold is null"))
    model = classifier(*candidates[best]).fit(train)
    PipelineModel([*encoder.stages, model]).write().save(location or fresh_path(spark, "passenger-model"))
    tested = accuracy(model.transform(test))
    rows = [(*c, means[i], i == best, tested if i == best else None) for i, c in enumerate(candidates)]
    return spark.createDataFrame(rows, "model string, setting double, cv_accuracy double, chosen boolean, test_accuracy double")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered the log-odds of every test row,
    compared with the average training row."""
    split = _prepared_split(spark, data_dir)
    model = _fit_logistic(split.where("train"))
    weights = dict(zip(
        feat.feature_terms(model, PASSENGER_CATEGORICAL, PASSENGER_FEATURES), model.stages[-1].coefficients.toArray().tolist()
    ))

    def part(feature: str) -> Column:
        if feature in PASSENGER_NUMERIC:
            return F.col(feature) * F.lit(weights[feature])
        slots = {t.split("=", 1)[1]: w for t, w in weights.items() if t.startswith(f"{feature}=")}
        # The last category has no slot and adds nothing.
        chosen = [F.when(F.col(feature) == value, F.lit(w)) for value, w in slots.items()]
        return F.coalesce(*chosen, F.lit(0.0))

    means = split.where("train").agg(*[F.avg(part(f)).alias(f) for f in PASSENGER_FEATURES]).collect()[0]
    base = model.stages[-1].intercept + sum(means[f] for f in PASSENGER_FEATURES)
    scored = model.transform(split.where("not train")).select(
        *PASSENGER_KEY, models.positive_probability().alias("probability"), F.lit(base).alias("base"),
        *[(part(f) - F.lit(means[f])).alias(f"{f}_effect") for f in PASSENGER_FEATURES],
    )
    largest = F.greatest(*[F.abs(f"{f}_effect") for f in PASSENGER_FEATURES])
    reason = F.coalesce(*[F.when(F.abs(f"{f}_effect") == largest, F.lit(f)) for f in PASSENGER_FEATURES])
    return scored.withColumn("main_reason", reason)


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the model in every group of test rows by sex, class, port and
    age decade, and how far they lie from the overall error."""
    split = _prepared_split(spark, data_dir)
    model = _fit_logistic(split.where("train"))
    scored = _scored(model, split.where("not train")).withColumn("age_group", F.floor(F.col("age") / 10).cast("int"))
    false_1, false_0 = F.count_if(F.expr("label = 0 and prediction = 1")), F.count_if(F.expr("label = 1 and prediction = 0"))
    outside = reduce(lambda a, b: a + b, [F.grouping(c).cast("int") for c in SLICES])
    groups = cut_lineage(scored.cube(*SLICES).agg(
        F.count(F.lit(1)).alias("n"), false_1.alias("false_1"), false_0.alias("false_0"), outside.alias("outside")
    ).withColumn("error", ratio(F.col("false_1") + F.col("false_0"), F.col("n"))), "error-slices")
    total = groups.where(F.col("outside") == len(SLICES)).collect()
    e = total[0]["error"] if total else None
    z = ratio(F.col("error") - F.lit(e), F.sqrt(F.lit(e) * (1 - F.lit(e)) / F.col("n"))) if e else F.lit(None).cast("double")
    return groups.where(F.col("outside") < len(SLICES)).select(*SLICES, "n", "false_1", "false_0", "error", z.alias("z"))


def voyage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of each voyage against the number expected from its passengers.

    A passenger's probability comes from a model fitted on the other folds.
    """
    table = newest_records(passengers(spark, data_dir))
    selected = prepare.select_labelled(table, PASSENGER_LABEL, PASSENGER_FEATURES, keep=["passenger_id", "voyage_id"])
    clean = _training_frame(prepare.drop_incomplete(selected, ["label", *PASSENGER_FEATURES]))
    fold = F.floor(unit_hash("passenger_id", SPLIT_SEED) * TUNING_FOLDS).cast("int")
    clean = cut_lineage(clean.withColumn("fold", fold), "passenger-folds")
    fitted = _in_parallel([lambda f=f: _fit_logistic(clean.where(F.col("fold") != f)) for f in range(TUNING_FOLDS)])
    scored = reduce(lambda a, b: a.unionByName(b), [
        model.transform(clean.where(F.col("fold") == f)).select("voyage_id", "label", models.positive_probability().alias("p"))
        for f, model in enumerate(fitted)
    ])
    sums = scored.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.expr("label = 1")).alias("observed"), F.sum("p").alias("expected"),
        F.sqrt(F.sum(F.col("p") * (1 - F.col("p")))).alias("spread"),
    )
    return sums.select("voyage_id", "n", "observed", "expected", ratio(F.col("observed") - F.col("expected"), F.col("spread")).alias("z"))


def _tenths(values: DataFrame, feature: str) -> list[float]:
    """The smallest values with at least 1/10, 2/10, ... 9/10 of ``values`` at or below them."""
    counts = values.where(F.col(feature).isNotNull() & ~F.isnan(feature)).groupBy(F.col(feature).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    summed = running_sums(counts, "value", ["n"]).withColumn("upto", F.col("n_before") + F.col("n"))
    total = counts.agg(F.sum("n")).collect()[0][0]
    if not total:
        return []
    reached = [F.min(F.when(F.col("upto") * DRIFT_PARTS >= k * total, F.col("value"))) for k in range(1, DRIFT_PARTS)]
    return list(summed.agg(*[c.alias(f"cut{k}") for k, c in enumerate(reached)]).collect()[0])


def feature_drift_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of every feature and the label for each month
    from 2026 on, against all records booked before."""
    columns = [PASSENGER_LABEL, *PASSENGER_FEATURES]
    table = passengers(spark, data_dir).select(*columns, F.to_date(F.trunc("booked_at", "month")).alias("month"))
    start = F.lit(DRIFT_START).cast("date")
    baseline = table.where(F.col("month") < start)
    cuts = {c: _tenths(baseline, c) for c in ("age", "fare")}

    def bin_of(c: str) -> Column:
        if c not in cuts:
            return F.col(c).cast("string")
        lower = reduce(lambda a, b: a + b, [(F.lit(cut) < F.col(c)).cast("int") for cut in cuts[c]], F.lit(0))
        return F.when(~F.isnan(c), lower.cast("string"))

    cells = F.array(*[F.struct(F.lit(c).alias("feature"), bin_of(c).alias("bin")) for c in columns])
    month = F.when(F.col("month") >= start, F.col("month"))
    counts = cut_lineage(
        table.select(month.alias("month"), F.inline(cells)).groupBy("month", "feature", "bin").agg(F.count(F.lit(1)).alias("n")),
        "feature-bins",
    )
    old = counts.where("month is null").select("feature", "bin", F.col("n").alias("old"))
    new = counts.where("month is not null")
    months = new.select("month", "feature").distinct()
    # Every month against every bin of the baseline, and its own bins besides.
    bins = months.join(old, "feature").unionByName(new.select("month", "feature", "bin", F.lit(0).cast("long").alias("old")))
    bins = bins.groupBy("month", "feature", "bin").agg(F.sum("old").alias("old"))
    new = new.select(F.col("month").alias("_m"), F.col("feature").alias("_f"), F.col("bin").alias("_b"), "n")
    same = (F.col("month") == F.col("_m")) & (F.col("feature") == F.col("_f")) & F.col("bin").eqNullSafe(F.col("_b"))
    both = bins.join(new, same, "left").select("month", "feature", "old", F.coalesce("n", F.lit(0)).alias("n"))
    group = Window.partitionBy("month", "feature")
    half = F.count(F.lit(1)).over(group) / 2
    shares = both.select(
        "month", "feature", "old", "n", ((F.col("old") + 0.5) / (F.sum("old").over(group) + half)).alias("p"),
        ((F.col("n") + 0.5) / (F.sum("n").over(group) + half)).alias("q"),
    )
    return shares.groupBy("month", "feature").agg(
        F.sum("n").alias("n"), F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"), F.sum("old").alias("old")
    ).where("old > 0").select("month", "feature", "n", "psi")
