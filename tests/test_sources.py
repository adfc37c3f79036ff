"""Line parsers and the CSV source/sink."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from arbor.sources.csv import read_csv_inferred, write_csv
from arbor.sources.libsvm import as_vectors, example_pairs, malformed_lines, parse_sparse_lines
from arbor.sources.scale_lines import parse_scale_lines, rejected_rows, valid_rows

SCALE_LINES = [
    (1, "R,1,4,3,5", True),
    (2, "L, 2 ,4, 5,1", True),
    (3, "B,4,5,4,5\r", True),
    (4, "", False),
    (5, "   ", False),
    (6, "L,5.0,4,1,2", False),
    (7, "L,4,x,3,2", False),
    (8, "L,5,2,0,1", False),
    (9, "R,2,5,12,3", False),
    (10, "l,3,4,1,2", False),
    (11, '"L",1,1,1,1', False),
    (12, "?,3,3,1,5", False),
    (13, "class,lw,ld,rw,rd", False),
    (14, "L,1,1,1", False),
    (15, "L,1,1,1,1,1", False),
    (16, "R,1,4,3,5", True),
]


def test_scale_lines(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in SCALE_LINES], "line_id long, line string")
    parsed = parse_scale_lines(df)
    valid = {r["line_id"]: r for r in valid_rows(parsed).collect()}
    assert set(valid) == {i for i, _, ok in SCALE_LINES if ok}
    assert tuple(valid[2])[1:] == ("L", 2, 4, 5, 1)
    assert tuple(valid[3])[1:] == ("B", 4, 5, 4, 5)
    rejected = rejected_rows(parsed).collect()
    assert len(valid) + len(rejected) == len(SCALE_LINES)
    assert all(r["reason"] for r in rejected)


SPARSE_LINES = [
    (1, "1 1:0.5 3:1 10:2.25", "valid"),
    (2, "0.0 2:1 4096:1   ", "valid"),
    (3, "1.0", "valid"),
    (4, "", "skipped"),
    (5, "# a comment line", "skipped"),
    (6, "0 3:1 2:1", "malformed"),
    (7, "1 2:1 2:1", "malformed"),
    (8, "1 0:1 2:1", "malformed"),
    (9, "2 1:1", "malformed"),
    (10, "1 4097:1", "malformed"),
    (11, "1 1:x", "malformed"),
    (12, "0 5:0 7:-1e-3", "valid"),
]


def test_sparse_lines(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in SPARSE_LINES], "example_id long, line string")
    parsed = parse_sparse_lines(df)
    status = {r["example_id"]: r["status"] for r in parsed.collect()}
    assert status == {i: s for i, _, s in SPARSE_LINES}
    pairs = sorted(tuple(r) for r in example_pairs(parsed).collect())
    assert pairs == [
        (1, 1.0, 1, 0.5), (1, 1.0, 3, 1.0), (1, 1.0, 10, 2.25),
        (2, 0.0, 2, 1.0), (2, 0.0, 4096, 1.0),
        (12, 0.0, 5, 0.0), (12, 0.0, 7, -0.001),
    ]
    assert {r["example_id"] for r in malformed_lines(parsed).collect()} == {6, 7, 8, 9, 10, 11}


def test_sparse_vectors_round_trip(spark):
    df = spark.createDataFrame([(i, t) for i, t, _ in SPARSE_LINES], "example_id long, line string")
    path = os.path.join(tempfile.mkdtemp(prefix="arbor-test-"), "libsvm")
    vectors = as_vectors(spark, parse_sparse_lines(df), path, 4096).collect()
    assert len(vectors) == 4
    dense = sorted((r["label"], tuple((i + 1, v) for i, v in zip(r["features"].indices, r["features"].values))) for r in vectors)
    assert (1.0, ((1, 0.5), (3, 1.0), (10, 2.25))) in dense
    assert (1.0, ()) in dense
    assert all(r["features"].size == 4096 for r in vectors)


def test_csv_round_trip(spark):
    # Made-up rows for the test: names with commas, quotes, edge spaces and non-ASCII letters.
    rows = [
        (1, 'Dóra, Mrs. "Kíra"  Öl ', 3.5, float("nan"), dt.datetime(2025, 1, 2, 3, 4, 5, 6)),
        (2, " lead space", None, 1.0, dt.datetime(2026, 12, 31, 23, 59, 59)),
        (3000000000, None, -0.0, 2.5e-7, None),
    ]
    df = spark.createDataFrame(rows, "id long, name string, x double, y double, at timestamp")
    path = os.path.join(tempfile.mkdtemp(prefix="arbor-test-"), "csv")
    write_csv(df, path)
    back = read_csv_inferred(spark, path)
    assert dict(back.dtypes) == {"id": "bigint", "name": "string", "x": "double", "y": "double", "at": "timestamp"}
    got = sorted(back.collect(), key=lambda r: r["id"])
    assert got[0]["name"] == 'Dóra, Mrs. "Kíra"  Öl '
    assert got[1]["name"] == " lead space"
    assert math.isnan(got[0]["y"])
    assert got[0]["at"] == dt.datetime(2025, 1, 2, 3, 4, 5, 6)
    assert got[2]["name"] is None and got[2]["at"] is None
    assert got[2]["y"] == pytest.approx(2.5e-7)
