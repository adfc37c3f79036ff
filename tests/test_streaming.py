"""Streaming jobs: restarts, batching and late records."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from arbor.functions.predictors import sum_rule_prediction
from arbor.plans.trials import complete_trials
from arbor.streaming import jobs
from arbor.streaming.counts import daily_counts, latest_counts, start_daily_counts, start_running_counts
from arbor.streaming.register import read_register, start_register
from arbor.streaming.sources import folder_stream


def _write_parts(df, folder, bounds, key):
    for i, (lo, hi) in enumerate(bounds):
        df.where((F.col(key) >= lo) & (F.col(key) < hi)).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_running_counts_survive_restart(spark, odd):
    trials = spark.read.parquet(f"{odd}/scale_trials.parquet")
    lo, hi = trials.agg(F.min("trial_id"), F.max("trial_id")).collect()[0]
    cuts = [lo, lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi + 1]
    root = tempfile.mkdtemp(prefix="arbor-stream-")
    source = os.path.join(root, "in")
    parts = list(zip(cuts[:-1], cuts[1:]))
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    keys = [F.col("label"), sum_rule_prediction().alias("prediction")]

    def run():
        stream = complete_trials(folder_stream(spark, source + "/*", trials.schema, max_files_per_trigger=1))
        start_running_counts(stream, keys, out, ckpt).awaitTermination()

    _write_parts(trials, source, parts[:2], "trial_id")
    run()
    trials.where(F.col("trial_id") >= parts[2][0]).coalesce(1).write.parquet(os.path.join(source, "part2"))
    run()
    run()
    got = {(r["label"], r["prediction"]): r["n"] for r in
           latest_counts(spark, out, ["label", "prediction"]).collect()}
    batch = complete_trials(trials).groupBy("label", sum_rule_prediction().alias("prediction")).count()
    assert got == {(r["label"], r["prediction"]): r["count"] for r in batch.collect()}


def test_daily_counts_drop_late_records(spark):
    day = dt.datetime(2025, 3, 1, 10, 0)
    # Made-up bookings: (id, booked_at, loaded_at, label); the bound is the day's end plus 7 days.
    rows = [
        (1, day, day + dt.timedelta(hours=2), 1),
        (2, day, day + dt.timedelta(days=7, hours=13), 0),
        (3, day, day + dt.timedelta(days=7, hours=14, seconds=1), 0),
        (4, day + dt.timedelta(days=1), day + dt.timedelta(days=1, hours=1), None),
        (5, day + dt.timedelta(days=40), day + dt.timedelta(days=40, hours=1), 1),
        (6, day + dt.timedelta(days=40), day + dt.timedelta(days=40, hours=1), 1),
    ]
    df = spark.createDataFrame(rows, "id long, booked_at timestamp_ntz, loaded_at timestamp_ntz, survived int")
    root = tempfile.mkdtemp(prefix="arbor-stream-")
    source = os.path.join(root, "in")
    _write_parts(df, source, [(1, 3), (3, 5), (5, 7)], "id")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    stream = folder_stream(spark, source + "/*", df.schema, max_files_per_trigger=1)
    start_daily_counts(stream, "booked_at", "loaded_at", F.col("survived"), out, ckpt).awaitTermination()
    got = {(r["day"], r["label"]): r["n"] for r in daily_counts(spark, out).collect()}
    assert got == {
        (dt.date(2025, 3, 1), 1): 1, (dt.date(2025, 3, 1), 0): 1,
        (dt.date(2025, 3, 2), None): 1, (dt.date(2025, 4, 10), 1): 2,
    }
    closed = {r["day"]: r["closed"] for r in daily_counts(spark, out).collect()}
    assert closed == {dt.date(2025, 3, 1): True, dt.date(2025, 3, 2): True, dt.date(2025, 4, 10): False}


def test_daily_counts_ignore_arrival_order(spark):
    # Made-up bookings over 60 days, sent latest first and then earliest first.
    day = dt.datetime(2025, 3, 1, 10, 0)
    rows = [(i, day + dt.timedelta(days=i), day + dt.timedelta(days=i + i % 12), i % 2) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, booked_at timestamp_ntz, loaded_at timestamp_ntz, survived int")
    found = []
    for bounds in ([(40, 60), (20, 40), (0, 20)], [(0, 20), (20, 40), (40, 60)]):
        root = tempfile.mkdtemp(prefix="arbor-stream-")
        out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
        for i, part in enumerate(bounds):
            _write_parts(df, os.path.join(root, f"in{i}"), [part], "id")
            stream = folder_stream(spark, root + "/in*/*", df.schema)
            start_daily_counts(stream, "booked_at", "loaded_at", F.col("survived"), out, ckpt).awaitTermination()
        found.append(sorted(map(tuple, daily_counts(spark, out).collect())))
    assert found[0] == found[1] and len(found[0]) == sum(i % 12 <= 7 for i in range(60))


def test_jobs_on_tables_of_several_files_resume(spark, tiny):
    root = tempfile.mkdtemp(prefix="arbor-stream-")
    tables = {name: spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("passengers", "scale_trials")}
    keys = {"passengers": "passenger_id", "scale_trials": "trial_id"}
    found = {}
    for turn in (0, 1):
        for name, table in tables.items():
            part = table.where(F.pmod(F.xxhash64(keys[name]), F.lit(2)) == turn)
            part.repartition(3).write.mode("append").parquet(f"{root}/{name}.parquet")
        for job in (jobs.stream_class_counts, jobs.stream_daily_class_counts, jobs.stream_trial_confusion):
            found[job] = sorted(map(tuple, job(spark, root, f"{root}/{job.__name__}").collect()), key=str)
        scored = jobs.stream_score_passengers(spark, root, f"{root}/scores").count()

    people = tables["passengers"]
    counts = people.groupBy("voyage_id", "survived").count()
    assert found[jobs.stream_class_counts] == sorted(map(tuple, counts.collect()), key=str)
    on_time = people.where("loaded_at <= date_add(to_date(booked_at), 8)")
    counts = on_time.groupBy(F.to_date("booked_at"), "survived").count()
    assert found[jobs.stream_daily_class_counts] == sorted(map(tuple, counts.collect()), key=str)
    trials = complete_trials(tables["scale_trials"])
    counts = trials.groupBy("label", sum_rule_prediction()).count()
    assert found[jobs.stream_trial_confusion] == sorted(map(tuple, counts.collect()), key=str)
    usable = people.dropna(subset=["pclass", "sex", "age", "sib_sp", "parch", "fare", "embarked"]).where("not isnan(fare)")
    assert 0.95 * usable.count() <= scored <= usable.count()


def test_scoring_stream_is_exactly_once(spark, tiny):
    from arbor.operators import models
    from arbor.plans.passenger_models import _fit_logistic, _training_frame
    from arbor.plans.passengers import clean_rows
    from arbor.streaming.scoring import start_scoring

    table = spark.read.parquet(f"{tiny}/passengers.parquet")
    model = _fit_logistic(_training_frame(clean_rows(table)))
    usable = clean_rows(table).drop("label")
    root = tempfile.mkdtemp(prefix="arbor-stream-")
    source, out, ckpt = (os.path.join(root, x) for x in ("in", "out", "ckpt"))
    ids = sorted(r["passenger_id"] for r in usable.select("passenger_id").distinct().collect())
    cut = ids[len(ids) // 2]
    p = models.positive_probability()
    cols = [F.col("passenger_id"), F.col("loaded_at"), p.alias("probability")]

    def run():
        stream = folder_stream(spark, source + "/*", usable.schema, max_files_per_trigger=1)
        start_scoring(stream, model, cols, out, ckpt).awaitTermination()

    usable.where(F.col("passenger_id") < cut).coalesce(1).write.parquet(os.path.join(source, "a"))
    run()
    run()
    usable.where(F.col("passenger_id") >= cut).coalesce(1).write.parquet(os.path.join(source, "b"))
    run()
    got = spark.read.parquet(out)
    want = model.transform(usable).select(*cols)
    assert got.count() == usable.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_scoring_job_keeps_its_first_model(spark, tiny):
    table = spark.read.parquet(f"{tiny}/passengers.parquet")
    root = tempfile.mkdtemp(prefix="arbor-stream-")
    table.where("passenger_id % 3 > 0").write.parquet(f"{root}/passengers.parquet")
    first = jobs.stream_score_passengers(spark, root, f"{root}/scores").collect()
    # Later records with made-up labels would change a model trained again.
    table.where("passenger_id % 3 = 0").withColumn("survived", F.lit(1)).write.mode("append").parquet(f"{root}/passengers.parquet")
    table.where("passenger_id % 3 > 0").write.mode("append").parquet(f"{root}/passengers.parquet")
    again = jobs.stream_score_passengers(spark, root, f"{root}/scores").collect()
    before = {(r["passenger_id"], r["loaded_at"]): r["probability"] for r in first}
    after = [r for r in again if (r["passenger_id"], r["loaded_at"]) in before]
    assert len(after) == 2 * len(first)
    assert all(r["probability"] == before[r["passenger_id"], r["loaded_at"]] for r in after)


def test_register_ignores_order_and_survives_restart(spark, odd):
    people = spark.read.parquet(f"{odd}/passengers.parquet")
    days = people.select(F.to_date("loaded_at").alias("day")).distinct().orderBy("day").collect()
    cuts = [days[len(days) * i // 6]["day"] for i in range(1, 6)]
    part = sum((F.to_date("loaded_at") >= F.lit(c)).cast("int") for c in cuts)
    found = []
    for order in (range(6), reversed(range(6))):
        root = tempfile.mkdtemp(prefix="arbor-stream-")
        for turn, number in enumerate(order):
            people.where(part == number).coalesce(1).write.parquet(f"{root}/in/part{turn}")
            if turn % 2:
                stream = folder_stream(spark, root + "/in/*", people.schema, max_files_per_trigger=1)
                query = start_register(stream, "passenger_id", "loaded_at", f"{root}/out", f"{root}/ckpt", whole_every=2)
                query.awaitTermination()
                so_far = read_register(spark, f"{root}/out", "passenger_id").agg(F.sum("n_records")).collect()[0][0]
                assert so_far == spark.read.parquet(f"{root}/in/*").count()
        assert os.path.exists(f"{root}/out/holds=all")
        found.append(sorted(map(str, read_register(spark, f"{root}/out", "passenger_id").collect())))
    assert found[0] == found[1] and len(found[0]) == people.select("passenger_id").distinct().count()
