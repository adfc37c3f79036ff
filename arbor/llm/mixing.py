"""Mixing a corpus towards target weights of its domains.

Domains are known only for a table of labelled documents. A classifier learned
from it gives every document soft memberships. Each document then gets a
non-negative rate such that the expected tokens per domain match the targets:
a least-squares problem whose gradient steps are sums over all documents. The
projection keeps rates at zero or more. A rate of 2.3 means two copies, and a
third for three documents in ten.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm.ngram_models import buckets, count_by_group, log_chances
from arbor.llm.words import WordHashes, lists, texts
from arbor.sources.tables import read_table
from arbor.workspace import cut_lineage

#: Labelled documents of each domain that the classifier learns from, at most.
SAMPLE_PER_DOMAIN = 5000
#: Gradient steps end once all domains are this close to their targets, relative to all tokens.
TOLERANCE = 1e-6
MOST_STEPS = 40
#: Token shares per domain of :func:`label_domains` in the mixed corpus.
TARGETS = {"prose": 0.97, "poor": 0.03}


@dataclass
class Classifier:
    """Mean log-likelihoods under one n-gram model per domain, weighted into probabilities."""

    chances: np.ndarray
    spread: float
    weights: np.ndarray

    def evidence(self, words: np.ndarray) -> np.ndarray:
        """How much better than average each domain's model fits a text, per n-gram."""
        if not len(words):
            return np.zeros(len(self.chances))
        fit = self.chances[:, buckets(words)].mean(1)
        return (fit - fit.mean()) / self.spread

    def probabilities(self, evidence: np.ndarray) -> np.ndarray:
        z = evidence @ self.weights[:-1] + self.weights[-1]
        p = np.exp(z - z.max(-1, keepdims=True))
        return p / p.sum(-1, keepdims=True)

    def learn(self, evidence: np.ndarray, domain: np.ndarray) -> None:
        """Multinomial logistic regression by gradient descent; the last row holds the constants."""
        self.spread = max(float(evidence.std()), 1e-9)
        x = evidence / self.spread
        wanted, inputs = np.eye(len(self.chances))[domain], np.column_stack([x, np.ones(len(x))])
        step = 4.0 / np.linalg.norm(inputs.T @ inputs / len(x), 2)
        for _ in range(3000):
            miss = wanted - self.probabilities(x)
            self.weights += step * (inputs.T @ miss / len(x) - 1e-5 * self.weights)


def _classified(docs: DataFrame, classifier: Classifier, kept: str) -> DataFrame:
    """The column ``kept``, ``tokens`` (words), ``evidence`` and probabilities ``p`` of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known = WordHashes(), shared.value
        for batch in batches:
            tokens, evidence = [], []
            for text in texts(batch):
                words = hashes.of(text)
                tokens.append(len(words))
                evidence.append(known.evidence(words))
            p = [known.probabilities(e) for e in evidence]
            yield pa.record_batch(
                {
                    kept: batch.column(kept),
                    "tokens": pa.array(tokens, pa.int64()),
                    "evidence": lists(evidence, pa.float64()),
                    "p": lists(p, pa.float64()),
                }
            )

    schema = f"{kept} {docs.schema[kept].dataType.simpleString()}, tokens long, evidence array<double>, p array<double>"
    return docs.select(kept, "text").mapInArrow(run, schema)


def memberships(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id, tokens, p`` for every row: probabilities of the ``domains``, in their order.

    ``labelled(doc_id, domain)`` is used for at most ``SAMPLE_PER_DOMAIN``
    documents of each domain. Without any, all domains are equally likely.
    """
    part = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int") - 1
    known = labelled.where("doc_id is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    known = known.where(F.col("domain").isin(domains)).select("doc_id", part.alias("part"))
    chosen = known.where("false")
    for k in range(len(domains)):
        chosen = chosen.unionByName(
            known.where(F.col("part") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_DOMAIN)
        )
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    # One half teaches the n-gram models, the other how far to trust them.
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    chances = log_chances(count_by_group(sample.where(half == 0), len(domains)))
    classifier = Classifier(chances, 1.0, np.zeros((len(domains) + 1, len(domains))))
    seen = _classified(sample.where(half == 1), classifier, "part").toPandas()
    if len(seen):
        classifier.learn(np.stack(seen["evidence"]), seen["part"].to_numpy())
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _classified(source, classifier, "doc_id").select("doc_id", "tokens", "p")


def _rate(steps: list[np.ndarray]) -> Column:
    """A document's rate after gradient steps, each followed by the projection to zero or more."""
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.col("p")[k] * float(g) for k, g in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - move)
    return rate


def fit_rates(members: DataFrame, targets: list[float]) -> DataFrame:
    """Add ``rate`` to ``members(tokens, p)`` so that domain totals match.

    ``targets`` are shares of all tokens, one per domain. The squared distance
    between expected domain tokens and targets is reduced by gradient steps,
    scaled by the small matrix of domain overlaps among documents whose rate is
    above zero. Only sums over all documents reach the driver. Targets that no
    rates can reach are approached as closely as possible.
    """
    count = len(targets)
    total = members.agg(F.sum("tokens")).first()[0] or 0
    steps: list[np.ndarray] = []
    best, chosen = np.inf, steps
    while total and len(steps) < MOST_STEPS:
        share = F.col("tokens") / float(total)
        p = [F.col("p")[k] for k in range(count)]
        rated = members.withColumn("rate", _rate(steps))
        active = F.when(F.col("rate") > 0, share).otherwise(0.0)
        sums = rated.agg(
            *(F.sum(share * F.col("rate") * p[k]) for k in range(count)),
            *(F.sum(active * p[j] * p[k]) for j in range(count) for k in range(count)),
        ).first()
        miss = np.array(sums[:count]) - np.array(targets)
        if np.abs(miss).max() < best:
            best, chosen = np.abs(miss).max(), list(steps)
        if best < TOLERANCE or np.abs(miss).max() > 10 * best:
            break
        overlap = np.array(sums[count:]).reshape(count, count)
        steps.append(np.linalg.solve(overlap + 1e-9 * np.eye(count), miss))
    return members.withColumn("rate", _rate(chosen))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], seed: int = 23) -> DataFrame:
    """Rates and copies of every document for a corpus with the target token shares.

    ``docs(doc_id, text)``, ``labelled(doc_id, domain)``, ``targets`` by domain.
    Returns ``doc_id, tokens, p, rate, copies``. ``copies`` is the rate rounded
    up or down by a hash of the id, so that it is right on average. Null and
    empty texts have no tokens and the rate of their probabilities. Repeated
    rows are rated each; an empty table gives an empty result.
    """
    domains = list(targets)
    members = cut_lineage(memberships(docs, labelled, domains), "memberships")
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    rated = fit_rates(members, [targets[d] for d in domains])
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def with_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs``, with all columns, each row as often as :func:`mix` says for its id; rows without an id once."""
    changed = mixed.where("copies <> 1 and doc_id is not null").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    joined = docs.join(changed, "doc_id", "left").withColumn("_copies", F.coalesce("_copies", F.lit(1)))
    times = F.explode(F.array_repeat(F.lit(0), F.col("_copies")))
    return joined.where("_copies > 0").select(*docs.columns, times.alias("_copy")).drop("_copy")


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from quality labels: prose or poor text."""
    domain = F.when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "prose")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of all documents for a corpus of almost only good prose."""
    labels = label_domains(read_table(spark, data_dir, "labels"))
    return mix(read_table(spark, data_dir, "documents"), labels, TARGETS)
