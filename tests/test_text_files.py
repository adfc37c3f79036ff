"""Folders of text files: line numbers, line ends, and where bad lines go."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from arbor.sources.libsvm import read_sparse_files
from arbor.sources.scale_lines import read_scale_files
from arbor.sources.text_lines import numbered_lines


@pytest.fixture()
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_numbers_run_across_files_and_blocks(spark, small_blocks):
    folder = Path(tempfile.mkdtemp(prefix="arbor-lines-"))
    # Made-up files: mixed line ends, blank lines, an empty file, and names that sort by their characters.
    files = {"a b.txt": ["one", "", "two ", "three", "a longer line than a block"], "a!b.txt": ["x"] * 20, "a+b.txt": [],
             "b%20.txt": ["é", "", ""], "b.txt": ["last"]}
    for i, (name, lines) in enumerate(files.items()):
        ends = ["\n", "\r\n", "\r"]
        (folder / name).write_text("".join(line + ends[(i + k) % 3] for k, line in enumerate(lines)), newline="")
    (folder / "c.txt").write_text("without an end")
    files["c.txt"] = ["without an end"]
    expected = [line for name in sorted(files) for line in files[name]]
    found = {r["line_no"]: r["line"] for r in numbered_lines(spark, str(folder)).collect()}
    assert found == dict(enumerate(expected, 1))


def test_bad_lines_go_where_the_user_says(spark, small_blocks):
    folder = tempfile.mkdtemp(prefix="arbor-lines-")
    # Made-up trials lines, some of them deliberately broken.
    lines = ["R,1,4,3,5", " L , 1,1 ,5,5 ", "l,1,1,1,1", "", "B,01,1,1,1", "B,1,1,1,6", "B,1,1,1,1,1", "B,2,2,2,2"]
    Path(folder, "in").mkdir()
    Path(folder, "in", "t.txt").write_text("\n".join(lines) + "\r\n", newline="")
    rows = read_scale_files(spark, f"{folder}/in", f"{folder}/bad").collect()
    assert sorted(map(tuple, rows)) == [(1, "R", 1, 4, 3, 5), (2, "L", 1, 1, 5, 5), (8, "B", 2, 2, 2, 2)]
    bad = spark.read.parquet(f"{folder}/bad").collect()
    assert {r["line_no"]: r["line"] for r in bad} == {i: lines[i - 1] for i in (3, 4, 5, 6, 7)}


def test_sparse_files(spark):
    folder = tempfile.mkdtemp(prefix="arbor-lines-")
    # Made-up sparse lines, some of them deliberately broken.
    lines = ["  1 3:0.5 7:0 ", "# note", "0.0", "0 5:1 4:1", " # note", "2 1:1", "1 4097:1", "", "0 1:-1e-3"]
    Path(folder, "in").mkdir()
    Path(folder, "in", "t.txt").write_text("\r".join(lines), newline="")
    rows = read_sparse_files(spark, f"{folder}/in", f"{folder}/bad").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, 1.0, 3, 0.5), (1, 1.0, 7, 0.0), (3, 0.0, None, None), (9, 0.0, 1, -0.001)
    ]
    assert sorted(r["line_no"] for r in spark.read.parquet(f"{folder}/bad").collect()) == [4, 6, 7]
