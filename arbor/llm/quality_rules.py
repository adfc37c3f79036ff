"""Rule-based text quality: a cascade that runs the most useful rule first.

Every document gets its basic counts. The verdict then evaluates further
rules one after another and stops at the first that rejects. Each rule's cost
and share of rejected documents are measured on a sample, and the rules run
in order of rejections per second. The order changes only the speed.
Everything is made of DataFrame expressions.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: White space between words: the ASCII characters 0x20 and 0x09 to 0x0D.
SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
#: Documents on which the rules are timed.
SAMPLE_ROWS = 2000
#: Words in the windows whose repetition is counted.
WINDOW = 3


def _share_at_most(part: Column, whole: Column, percent: int) -> Column:
    return 100 * part <= percent * whole


def _count(pattern: str) -> Column:
    """Characters of the text that belong to a character class."""
    return F.length("text") - F.length(F.regexp_replace("text", f"[{pattern}]+", ""))


def rules() -> dict[str, Column]:
    """What a good text fulfils, besides the base rules; expressions over :func:`with_counts`."""
    words = F.col("n_words")
    return {
        "few symbols": _share_at_most(F.col("n_symbols"), words, 10),
        "few repeated lines": _share_at_most(F.col("n_dup_lines"), F.size(F.split("text", "\n")), 50),
        "usual word length": F.col("word_chars").between(2 * words, 15 * words),
        "mostly lower case": _share_at_most(_count(r"\p{Lu}"), F.col("word_chars"), 40),
        "mostly letters": _share_at_most(_count(r"^\p{L}\p{M}" + r"\x20\x09-\x0D"), F.col("word_chars"), 40),
        "few exclamations": _share_at_most(_count("!?"), words, 50),
        "few cut-off lines": _share_at_most(
            F.size(F.split("text", r"(?:\.\.\.|…)\s*(?:\n|$)")) - 1, F.size(F.split("text", "\n")), 30
        ),
    }


def with_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` to ``doc_id, text``."""
    plain = F.btrim("text", F.lit(SPACE))
    words = F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, SPACES))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("words", words).withColumn("lines", lines)

    # Equal windows lie side by side once sorted; their places are then put back in text order.
    word = F.transform("words", lambda w: F.xxhash64(w))
    docs = docs.withColumn("hashes", word)
    window = F.col("hashes")
    for k in range(1, WINDOW):
        window = F.zip_with(window, F.slice("hashes", k + 1, F.size("hashes")), lambda a, b: F.xxhash64(a, b))
    window = F.slice(window, 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    docs = docs.withColumn("window", window).withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("window")) < F.size("window"),
            F.sort_array(F.transform("window", lambda w, i: F.struct(w.alias("w"), i.alias("i")))),
        ),
    )

    def repeated(x: Column, k: Column) -> Column:
        return F.coalesce(x["w"] == F.get("windows", k - 1)["w"], F.lit(False)) | F.coalesce(
            x["w"] == F.get("windows", k + 1)["w"], F.lit(False)
        )

    docs = docs.withColumn("again", F.sort_array(F.transform(F.filter("windows", repeated), lambda x: x["i"])))
    covered = F.transform(
        "again", lambda i, k: F.coalesce(F.least(F.lit(WINDOW), F.get("again", k + 1) - i), F.lit(WINDOW))
    )
    return docs.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count("#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _ordered(docs: DataFrame, checks: dict[str, Column]) -> list[str]:
    """Rule names by rejected documents per second on a sample, highest first."""
    sample = cut_lineage(with_counts(docs.where(F.rand(11) < 0.05).limit(SAMPLE_ROWS)), "sample")

    def run(check: Column) -> tuple[float, float]:
        began = time.monotonic()
        rejected = sample.agg(F.avg(F.when(check, 0.0).otherwise(1.0))).first()[0] or 0.0
        return rejected, time.monotonic() - began

    run(F.length("text") >= 0)
    idle = run(F.length("text") >= 0)[1]
    gain = {}
    for name, check in checks.items():
        rejected, seconds = run(check)
        gain[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(checks, key=gain.get, reverse=True)


def judge(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text)``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of the words lie in three-word windows that the text
    holds twice or more. ``kept``: passed that and every rule of :func:`rules`.
    A null text counts as empty and fails. Repeated rows are judged each;
    other columns are ignored; an empty table gives an empty result.
    """
    checks = rules()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    verdict = reduce(lambda passed, name: passed & checks[name], _ordered(docs, checks), ~F.col("base_failed"))
    return with_counts(docs).withColumn("base_failed", failed).withColumn("kept", verdict).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    return judge(read_table(spark, data_dir, "documents"))
