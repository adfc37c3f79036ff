"""Which licence each file is under: by its own notice, or by the nearest directory's.

Whole comments and whole licence files are compared with the full texts of
short licences, and lines and sentences with known notices, headers and
titles, all by the cosine of their TF-IDF vectors. Sentences and titles may be
wrapped over several lines, also of a comment. An SPDX line is taken as it is. A file without a notice of its own inherits
from the licence file in its directory, or else in the closest one above it.
Everything is made of DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbor.llm.license_texts import CLAUSES, NOTICES, RESERVED, TEXTS
from arbor.workspace import cut_lineage

#: Known wording, the least telling first: if several are found, the last of these decides, then the cosine.
WORDINGS = [RESERVED, NOTICES, CLAUSES, TEXTS]
#: A declared identifier tells more than any wording.
DECLARED = len(WORDINGS)
#: Sentences without one of these words are no notices.
SPEAKS_OF_LICENCES = (
    r"(?i)licen[sc]e|rights\W+reserved|hereby\W+granted|permission\W+is\W+hereby|redistribution\W+and\W+use"
    r"|endorse\W+or\W+promote|public\W+domain|creative\W+commons"
)
#: Names of files that hold the licence of their directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying)([._-].*)?$"
SENTENCE_END = r"\n|(?<=[.!?;])\s+"
#: Ends of sentences and titles that may be wrapped: a line without words, or a new sentence after comment marks.
WRAPPED_END = r"\n[^\p{L}\p{N}\n]*\n|(?<=[.!?])\s[^\p{L}\p{N}]*(?=\p{L})"
#: Before each line that is no comment, so that the lines of a comment stay together.
COMMENT_END = r"\n(?![ \t]*(?:#|//|/?\*|;|--|%|$))"
#: The copyright line differs from file to file.
COPYRIGHT_LINE = r"(?i)\bcopyright[ \t]+(?:\(c\)|©|\d{4})[^\n]*"
SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_NAME = r"[A-Za-z0-9][A-Za-z0-9.+-]*"
SPDX_LINE = rf"{SPDX_TAG}[ \t]*\(?({_SPDX_NAME}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{_SPDX_NAME})*)"
#: Whether later versions are allowed is not part of the names used here.
SPDX_VERSIONS = r"(?:-only|-or-later|\+)(?=\s|$)"
LEAST_COSINE = 0.7


def _terms(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def _declared(files: DataFrame) -> DataFrame:
    """``path, best`` of the files with an SPDX line; of several, the last by name."""
    name = F.regexp_replace(F.regexp_extract("text", SPDX_LINE, 1), SPDX_VERSIONS, "")
    found = files.where(F.col("path").isNotNull() & F.col("text").contains(SPDX_TAG)).select("path", name.alias("license"))
    best = F.struct(F.lit(DECLARED).alias("telling"), F.lit(1.0).alias("cosine"), "license").alias("best")
    return found.where("license <> ''").select("path", best)


def _own_notices(files: DataFrame) -> DataFrame:
    """``path, license, telling, cosine`` of the files that hold a known notice; the best one each."""
    speaking = files.where(F.col("path").isNotNull() & F.col("text").rlike(SPEAKS_OF_LICENCES))
    bare = F.regexp_replace("text", COPYRIGHT_LINE, "")
    whole = F.when(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE), F.array(bare)).otherwise(F.split(bare, COMMENT_END))
    parts = F.concat(F.split("text", SENTENCE_END), F.split("text", WRAPPED_END), whole)
    sentences = speaking.select("path", F.explode(parts).alias("sentence"))
    sentences = sentences.where(F.col("sentence").rlike(SPEAKS_OF_LICENCES))
    # Equal sentences are compared once, however many files hold them.
    # They go by a digest, as each of their words takes the name along.
    words = sentences.select("path", F.array_join(_terms("sentence"), " ").alias("words")).distinct()
    held = cut_lineage(words.withColumn("said", F.md5("words")), "notices")
    said = held.groupBy("said", "words").agg(F.count("*").alias("files"))

    rows = [
        (telling, name, k, text)
        for telling, wording in enumerate(WORDINGS)
        for name, texts in wording.items()
        for k, text in enumerate(texts)
    ]
    known = files.sparkSession.createDataFrame(rows, "telling int, license string, k int, text string")
    which = ["telling", "license", "k"]
    known = known.select(*which, F.explode(_terms("text")).alias("term")).groupBy(*which, "term").count()

    terms = said.select("said", "files", F.explode(F.split("words", " ")).alias("term"))
    terms = terms.groupBy("said", "files", "term").count()
    total = held.count()
    seen = terms.join(F.broadcast(known.select("term").distinct()), "term").groupBy("term").agg(F.sum("files").alias("df"))
    # Words outside the known notices are as telling as one that a single file holds.
    rarity = F.log((total + 2.0) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    weighed = terms.join(F.broadcast(seen), "term", "left").withColumn("w", F.col("count") * rarity)
    own = known.join(F.broadcast(seen), "term", "left").withColumn("v", F.col("count") * rarity)
    length = own.groupBy(which).agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm_v"))
    own = own.join(length, which).select(*which, "term", "v", "norm_v")

    norm = weighed.groupBy("said").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm_w"))
    cosine = F.sum(F.col("w") * F.col("v")) / F.first("norm_v")
    scored = weighed.join(F.broadcast(own), "term").groupBy("said", *which).agg(cosine.alias("along")).join(norm, "said")
    scored = scored.withColumn("cosine", F.col("along") / F.col("norm_w")).where(F.col("cosine") >= LEAST_COSINE)
    best = F.max(F.struct("telling", "cosine", "license")).alias("best")
    return (
        held.join(scored.groupBy("said").agg(best), "said")
        .select("path", "best")
        .unionByName(_declared(files))
        .groupBy("path")
        .agg(F.max("best").alias("best"))
        .select("path", "best.*")
    )


def _parent(path: str) -> Column:
    """The directory of a path, without its last part; empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame) -> DataFrame:
    """``path, license, found`` for every row of ``files(path, text)``.

    ``found`` is ``notice`` for a file's own notice, ``directory`` for one
    inherited from the licence file of the nearest directory, and null, like
    ``license``, where there is neither. Of several licence files in one
    directory the clearest counts. A null path inherits nothing and is not
    scanned; a null or empty text has no notice; repeated rows are all returned.
    """
    own = cut_lineage(_own_notices(files.select("path", "text")), "licences")
    of_directory = (
        own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
        .groupBy(_parent("path").alias("above"))
        .agg(F.max_by("license", F.struct("telling", "cosine", "license")).alias("license"))
    )
    directory = files.where("path is not null").select(_parent("path").alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        directory.select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(of_directory, "above")
        .groupBy("directory")
        .agg(F.max_by("license", F.length("above")).alias("inherited"))
    )
    return (
        files.select("path", _parent("path").alias("directory"))
        .join(own, "path", "left")
        .join(inherited, "directory", "left")
        .select(
            "path",
            F.coalesce("license", "inherited").alias("license"),
            F.when(F.col("license").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory").alias("found"),
        )
    )
