"""Toxicity by two class-conditional Kneser-Ney language models.

One model is learned from toxic and one from ordinary texts. Each predicts a
word from the one before it and backs off to the pair's chance in both classes
together and to how often the word occurs in its class, then to how many
different words it follows in both.
A word that neither class knows well is therefore equally likely in both and
says nothing. Texts are scored by the difference of the two log-likelihoods
per word, over the whole text and over its few most toxic words, so a short
insult in a long text still counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm.words import WordHashes, lists, ngrams, signed, texts
from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: Labelled documents per class that are learned from, at most.
SAMPLE_PER_CLASS = 8000
#: One in so many of them only fits the final weights.
CALIBRATION_SHARE = 4
#: Kneser-Ney discount taken from every count.
DISCOUNT = 0.75
#: Words and word pairs in fewer sample texts count for the back-off, but have no entry of their own.
LEAST_TEXTS = 3
LEAST_PAIR_TEXTS = 10
#: So many of a text's most toxic words are also averaged by themselves.
WORST = 3
#: Marks that do not belong to a word at its edges.
EDGES = b".,;:!?\"'()[]{}*#$%&|<>-_/"
#: Scores from here on call a document toxic.
TOXIC = 0.7


class _Words(WordHashes):
    """Hashes of words without punctuation at their edges."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = super().__missing__(word.strip(EDGES) or word)
        return value


def _counted(sample: DataFrame) -> DataFrame:
    """Occurrences of words (``before`` is the word itself) and word ``pair``s per class, and the texts that hold them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Words()
        for batch in batches:
            parts = []
            for text, toxic in zip(texts(batch), batch.column("toxic").to_pylist(), strict=True):
                words = hashes.of(text)
                unique, times = np.unique(words, return_counts=True)
                parts.append((toxic, False, unique, unique, unique, times))
                pairs, at, times = np.unique(ngrams(words, 2), return_index=True, return_counts=True)
                parts.append((toxic, True, pairs, words[:-1][at], words[1:][at], times))
            for toxic, pair, gram, before, after, times in parts:
                yield pa.record_batch(
                    {
                        "toxic": pa.array(np.full(len(gram), toxic, np.int32)),
                        "pair": pa.array(np.full(len(gram), pair)),
                        "gram": pa.array(signed(gram)),
                        "before": pa.array(signed(before)),
                        "after": pa.array(signed(after)),
                        "times": pa.array(times, pa.int64()),
                    }
                )

    by_class = [
        F.coalesce(F.sum(F.when(F.col("toxic") == c, F.col("times"))), F.lit(0)).alias(f"times_{c}") for c in (0, 1)
    ]
    return (
        sample.select("text", "toxic")
        .mapInArrow(count, "toxic int, pair boolean, gram long, before long, after long, times long")
        .groupBy("pair", "gram", "before", "after")
        .agg(F.count("*").alias("texts"), *by_class)
    )


def _look_up(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, missing: float | np.ndarray) -> np.ndarray:
    """Values of a table of ascending keys, ``missing`` where a key is absent."""
    keys, values = table
    if not len(keys):
        return np.zeros(len(wanted)) + missing
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


@dataclass
class Model:
    """Log ratios of the two models' probabilities, of words and of known word pairs."""

    word: tuple[np.ndarray, np.ndarray]
    pair: tuple[np.ndarray, np.ndarray]
    weights: np.ndarray

    def features(self, words: np.ndarray) -> np.ndarray:
        """Toxic minus ordinary log-likelihood: per word of the text, of its most
        toxic word, and per word of its few most toxic ones."""
        if not len(words):
            return np.zeros(3)
        ratio = _look_up(self.word, words, 0.0)
        ratio[1:] = _look_up(self.pair, ngrams(words, 2), ratio[1:])
        worst = -np.partition(-ratio, WORST - 1)[:WORST] if len(ratio) > WORST else ratio
        return np.array([ratio.mean(), ratio.max(), worst.sum() / WORST])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of features."""
        z = features @ self.weights[:-1] + self.weights[-1]
        return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def _table(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The columns ``gram`` and ``ratio`` as ascending keys and their values."""
    table = found.select("gram", "ratio").toPandas()
    keys = table["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["ratio"].to_numpy(np.float64)[order]


def _beyond_discount(times: Column) -> Column:
    return F.greatest(times - DISCOUNT, F.lit(0.0))


def log_ratios(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Toxic over ordinary Kneser-Ney probability of every counted word and word pair, as logs.

    Takes all rows of ``_counted``. A class backs off from what it saw of a pair
    to the pair's probability in both classes together, scaled by how much the
    class favours the second word; so a rare pair says little by itself.
    Returns words and pairs, each as ``gram, texts, ratio``.
    """
    models = (0, 1, 2)  # ordinary, toxic, both together
    counts = counts.withColumn("times_2", F.col("times_0") + F.col("times_1"))
    known = [_beyond_discount(F.col(f"times_{m}")) for m in models]
    pairs = counts.where("pair")
    follows = pairs.groupBy(F.col("after").alias("gram")).agg(F.count("*").alias("follows"))
    held = pairs.groupBy(F.col("before").alias("gram")).agg(*[F.sum(known[m]).alias(f"held_{m}") for m in models])
    words = cut_lineage(
        counts.where("not pair")
        .join(follows, "gram", "left")
        .join(held, "gram", "left")
        .select(
            "gram",
            "texts",
            *[f"times_{m}" for m in models],
            (F.coalesce("follows", F.lit(0)) + 1).alias("follows"),
            *[(1 - F.coalesce(f"held_{m}", F.lit(0.0)) / F.greatest(f"times_{m}", F.lit(1))).alias(f"left_{m}") for m in models],
        ),
        "words",
    )
    sums = words.agg(
        F.sum("follows").alias("follows"),
        *[F.sum(f"times_{m}").alias(f"times_{m}") for m in models],
        *[F.sum(known[m]).alias(f"known_{m}") for m in models],
    ).first()
    for m in models:
        total = max(sums[f"times_{m}"] or 0, 1)
        backed_off = (1 - (sums[f"known_{m}"] or 0) / total) / (sums["follows"] or 1)
        words = words.withColumn(f"chance_{m}", known[m] / total + backed_off * F.col("follows"))

    before = words.select(
        F.col("gram").alias("before"), *[F.greatest(f"times_{m}", F.lit(1)).alias(f"context_{m}") for m in models], *[f"left_{m}" for m in models]
    )
    after = words.select(F.col("gram").alias("after"), *[f"chance_{m}" for m in models])
    shared = known[2] / F.col("context_2") + F.col("left_2") * F.col("chance_2")
    of_pair = [
        known[c] / F.col(f"context_{c}") + F.col(f"left_{c}") * F.col("shared") * F.col(f"chance_{c}") / F.col("chance_2")
        for c in (0, 1)
    ]
    return (
        words.select("gram", "texts", F.log(F.col("chance_1") / F.col("chance_0")).alias("ratio")),
        pairs.join(before, "before")
        .join(after, "after")
        .withColumn("shared", shared)
        .select("gram", "texts", F.log(of_pair[1] / of_pair[0]).alias("ratio")),
    )


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and constant of a slightly penalised logistic regression, by Newton's method."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - 0.01 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), gradient)
    return w


def _featured(docs: DataFrame, model: Model, kept: str) -> DataFrame:
    """The column ``kept``, the features and the score of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known = _Words(), shared.value
        for batch in batches:
            features = np.array([known.features(hashes.of(text)) for text in texts(batch)]).reshape(-1, 3)
            columns = {kept: batch.column(kept), "features": lists(list(features), pa.float64())}
            yield pa.record_batch(columns | {"score": known.score(features)})

    kind = docs.schema[kept].dataType.simpleString()
    return docs.select(kept, "text").mapInArrow(run, f"{kept} {kind}, features array<double>, score double")


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from at most ``SAMPLE_PER_CLASS`` documents of each label, chosen by a hash of their id.

    ``docs(doc_id, text)``, ``labels(doc_id, toxic)`` with 1 for toxic and 0 for
    ordinary; other labels and null ids are passed over. With no texts of one
    class, all scores are one half.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)
    ]
    sample = cut_lineage(docs.select("doc_id", "text").join(chosen[0].unionByName(chosen[1]), "doc_id"), "labelled")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(CALIBRATION_SHARE))
    counts = cut_lineage(_counted(sample.where(part != 0)), "counts")
    words, pairs = log_ratios(counts)
    model = Model(
        _table(words.where(F.col("texts") >= LEAST_TEXTS)), _table(pairs.where(F.col("texts") >= LEAST_PAIR_TEXTS)), np.zeros(4)
    )
    seen = _featured(sample.where(part == 0), model, "toxic").toPandas()
    if seen["toxic"].nunique() == 2:
        model.weights = _logistic(np.stack(seen["features"]), seen["toxic"].to_numpy(np.float64))
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) for every row of ``docs``.

    Null and empty texts get the score of a text without any sign; repeated
    rows and null ids are scored as they are; an empty table gives none.
    """
    return _featured(docs, model, "doc_id").select("doc_id", "score")


def without_toxic(docs: DataFrame, model: Model, threshold: float = TOXIC) -> DataFrame:
    """The rows of ``docs``, with all columns, whose texts score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known = _Words(), shared.value
        for batch in batches:
            features = np.array([known.features(hashes.of(text)) for text in texts(batch)]).reshape(-1, 3)
            yield batch.filter(pa.array(known.score(features) < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids, by their checksum, is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, fit(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )
