"""Severity of abusive language, by cumulative-link ordinal regression on sparse word features.

One weight per feature is shared by all thresholds: a text's score is the sum of its features' weights, and the
probability of grade ``k`` or more is the logistic function of the score minus the ``k``-th threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.llm.textarrays import U, byte_prefix_hashes, lower_ascii, span_hashes, text_chunks, words

TABLE_BITS = 22
STEMS = (4, 5, 6)
SAMPLE_ROWS = 12_000
FEATURES = 3_000
LEAST_TEXTS = 3
REJECT_FROM = 0.2
NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def text_features(column: pa.Array, keep: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, text of each feature, distinct features per text): words in lower case and their first letters.

    ``keep`` marks the features of interest; others are left out early.
    """
    for first, data, offsets in text_chunks(column):
        data = lower_ascii(data)
        start, end, at = words(data, offsets, NO_LETTER)
        prefix, text = byte_prefix_hashes(data), np.repeat(np.arange(len(offsets) - 1), np.diff(at))
        parts = []
        for stem in (0, *STEMS):
            own = np.flatnonzero(end - start >= stem)
            stop = start[own] + stem if stem else end
            feature = ((span_hashes(prefix, start[own], stop) + U(stem * 0x9E3779B97F4A7C15 % (1 << 64))) >> U(64 - TABLE_BITS)).astype(np.int64)
            if keep is not None:
                wanted = keep[feature]
                own, feature = own[wanted], feature[wanted]
            parts.append((text[own] << TABLE_BITS) + feature)
        both = np.unique(np.concatenate(parts))
        yield first, both >> TABLE_BITS, both & ((1 << TABLE_BITS) - 1)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, text, feature in text_features(batch.column(1)):
            n = int(min(len(batch) - first, text[-1] + 1)) if len(text) else 0
            at = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), pa.ListArray.from_arrays(pa.array(at), pa.array(feature.astype(np.int32)))],
                ["toxic", "features"])


@dataclass
class SeverityModel:
    """The features that count, in order, their weights, and one rising threshold per grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probability of each grade above 0 or a higher one, a row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def severity_grades(toxic: np.ndarray, strong: np.ndarray) -> np.ndarray:
    """Grade 0 for clean texts; toxic ones get 1, or 2 if they hold more strongly tied features (``strong``) than half of them do."""
    grades = toxic.astype(np.int64)
    if toxic.any():
        grades[toxic & (strong > np.median(strong[toxic]))] = 2
    return grades


def fit_ordinal(grades: np.ndarray, row: np.ndarray, column: np.ndarray, columns: int, penalty: float = 0.05,
                steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood of ``grades``; (row, column) are the set features."""
    levels, n = int(grades.max()), len(grades)
    above = grades[:, None] >= np.arange(1, levels + 1)
    value = np.concatenate([np.zeros(columns), -np.log((above.mean(0) + 1e-3) / (1 - above.mean(0) + 1e-3))])
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        weights, cuts = value[:columns], value[columns:]
        score = np.bincount(row, weights[column], n)
        p = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30)))
        p = np.concatenate([np.ones((n, 1)), p, np.zeros((n, 1))], 1)
        own = np.arange(n)
        upper, lower = p[own, grades], p[own, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.bincount(column, (low - up)[row], columns) + penalty * weights
        cut = np.array([(up * (grades == k)).sum() - (low * (grades == k - 1)).sum() for k in range(1, levels + 1)])
        slope = np.concatenate([slope, cut])
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        value -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        value[columns:] = np.maximum.accumulate(value[columns:] + 1e-6 * np.arange(levels))
    return value[:columns], value[columns:]


def train_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit the model on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with NULL are left out). Without any toxic or any clean label
    the model gives every text severity 0.
    """
    sample = (labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows))
    found = (docs.select("doc_id", "text").join(sample, "doc_id").select((F.col("toxic") > 0).alias("toxic"), F.col("text"))
             .mapInArrow(_sample_features, "toxic boolean, features array<int>").toArrow())
    toxic = found.column("toxic").to_numpy().astype(bool)
    if not toxic.any() or toxic.all():
        return SeverityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), np.array([30.0, 30.0]))
    lists = found.column("features").combine_chunks()
    del found
    feature = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(toxic), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    # Small whole numbers and only the features of several texts: this runs beside whatever else the driver holds.
    bad = np.bincount(feature[toxic[row]], minlength=1 << TABLE_BITS).astype(np.int32)
    both = np.bincount(feature, minlength=1 << TABLE_BITS).astype(np.int32)
    common = np.flatnonzero(both >= LEAST_TEXTS).astype(np.int32)
    bad, both = bad[common], both[common]
    share = toxic.sum() / (~toxic).sum()
    strong = np.zeros(1 << TABLE_BITS, bool)
    strong[common] = np.log((bad + 0.5 * share) / ((both - bad + 0.5) * share)) > 2
    grades = severity_grades(toxic, np.bincount(row[strong[feature]], minlength=len(toxic)))
    # Keep the features whose texts differ most from the average mix of toxic and clean ones.
    gain = (bad - both * toxic.mean()) ** 2 / both
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    chosen = np.sort(common[best[gain[best] > 0]])
    strong[:] = False
    strong[chosen] = True
    used = strong[feature]
    weights, cuts = fit_ordinal(grades, row[used], np.searchsorted(chosen, feature[used]), len(chosen))
    return SeverityModel(chosen, weights.astype(np.float32), cuts)


def _score(model: SeverityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << TABLE_BITS, np.float32)
        weights[model.features] = model.weights
        keep = weights != 0
        for batch in batches:
            firsts, scores = [], []
            for first, text, feature in text_features(batch.column(0), keep):
                firsts.append(first)
                scores.append((text, weights[feature]))
            score = np.zeros(len(batch))
            for first, (text, weight) in zip(firsts, scores):
                np.add.at(score, first + text, weight)
            chance = model.at_least(score)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(chance.sum(1)), pa.array(chance[:, 0])],
                [*batch.schema.names[1:], "severity", "toxic_chance"])
    return run


def score_severity(spark: SparkSession, docs: DataFrame, model: SeverityModel) -> DataFrame:
    """One row per document: ``doc_id``, expected ``severity`` (0 to the highest grade), ``toxic_chance`` and ``rejected``.

    A document is rejected if its chance of being toxic is over ``REJECT_FROM``. NULL and empty texts have no features and get the
    severity that features leave open, near 0. Repeated rows give repeated results; other columns are ignored.
    """
    return (docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long"))
            .mapInArrow(_score(model), "doc_id long, severity double, toxic_chance double")
            .withColumn("rejected", F.col("toxic_chance") > REJECT_FROM))


def drop_toxic(spark: SparkSession, docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` without the rows that :func:`score_severity` rejects; columns and other rows stay as they are."""
    score = _score(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch.column(at)], ["text"])
            chance = next(score(iter([texts]))).column(1).to_numpy()
            yield batch.filter(pa.array(chance <= REJECT_FROM))

    at = docs.columns.index("text")
    return docs.mapInArrow(clean, docs.schema)
