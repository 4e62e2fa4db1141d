"""Ordinal quality classifier on graded documents.

A cumulative-link model: one weight per hashed token, shared by all grades,
and ordered thresholds between them. It gives each document its expected grade
and the probability of reaching the highest grade, by which it is selected.

It is fitted on up to ``LABELLED_ROWS`` graded documents, those of the lowest
id hash, and scores all. A text without tokens gets the model's prior.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import LOWER, WORDS_AND_MARKS, owners, slices, tokens

BUCKETS = 1 << 18
LABELLED_ROWS = 15_000
STEPS = 150
PENALTY = 0.15      # of a weight's square, against the sum over all labelled rows
SCALE = 0.2          # of every feature, whatever the text's length: one insult counts in a long text too
OFTEN = (4, 16, 64)  # a token repeated so many times in a text counts as a further one


def presence(data, offsets):
    """Distinct token buckets of every text, with the number of their text."""
    hashes, _, _, first = tokens(LOWER[data], offsets, WORDS_AND_MARKS)
    keyed = owners(first).astype(np.uint64) * np.uint64(BUCKETS) + hashes % np.uint64(BUCKETS)
    found, times = np.unique(keyed, return_counts=True)
    found = found.astype(np.int64)
    often = [found[times >= n] for n in OFTEN]
    found = np.concatenate([found, *(x // BUCKETS * BUCKETS + (x + n * 7919) % BUCKETS for n, x in zip(OFTEN, often))])
    found.sort()
    return found % BUCKETS, found // BUCKETS


def sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit(bucket, own, grade, levels):
    """Weights and thresholds of the highest penalized likelihood, by Adam."""
    n = len(grade)
    share = np.clip(np.cumsum(np.bincount(grade, minlength=levels))[:-1] / n, 1e-3, 1 - 1e-3)
    cuts = np.log(share / (1 - share))
    steps = np.concatenate([cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    value = np.concatenate([np.zeros(BUCKETS), steps])
    m, v = np.zeros_like(value), np.zeros_like(value)
    for t in range(1, STEPS + 1):
        gaps = np.exp(value[BUCKETS + 1:])
        cuts = np.concatenate([[-np.inf], value[BUCKETS] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        z = np.bincount(own, value[bucket], n) * SCALE
        high, low = sigmoid(cuts[grade + 1] - z), sigmoid(cuts[grade] - z)
        likely = np.maximum(high - low, 1e-9)
        by_z = 1 - high - low
        by_cut = np.bincount(grade + 1, -high * (1 - high) / likely, levels + 1) \
            + np.bincount(grade, low * (1 - low) / likely, levels + 1)
        by_cut = by_cut[1:-1]
        slope = np.concatenate([np.bincount(bucket, (by_z * SCALE)[own], BUCKETS), [by_cut.sum()],
                                np.cumsum(by_cut[::-1])[::-1][1:] * gaps]) / n
        slope[:BUCKETS] += PENALTY / n * value[:BUCKETS]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        value -= 0.3 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-3)
    cuts = value[BUCKETS] + np.concatenate([[0], np.cumsum(np.exp(value[BUCKETS + 1:]))])
    return value[:BUCKETS], cuts


def fit_grades(docs: DataFrame, graded: DataFrame, levels: int = 3):
    """Fit on ``graded`` (doc_id, grade from 0); returns weights and thresholds."""
    sample = (graded.filter("grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))

    def features(batches):
        for batch in batches:
            out = []
            for a, b, data, offsets in slices(batch.column(1)):
                bucket, own = presence(data, offsets)
                bounds = np.searchsorted(own, np.arange(b - a + 1))
                out += [bucket[i:j].astype("<u4").tobytes() for i, j in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["grade", "buckets"])

    def train(batches):
        grades, rows = [], []
        for batch in batches:
            grades += batch.column(0).to_pylist()
            rows += batch.column(1).to_pylist()
        weights, cuts = np.zeros(BUCKETS), np.arange(levels - 1, dtype=float)
        if rows:
            own = np.repeat(np.arange(len(rows)), [len(x) // 4 for x in rows])
            weights, cuts = fit(np.frombuffer(b"".join(rows), "<u4").astype(np.int64), own,
                                np.array(grades), levels)
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()]),
                                          pa.array([cuts.tolist()])], ["weights", "cuts"])

    model = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("grade", "text")
             .mapInArrow(features, "grade int, buckets binary").repartition(1)
             .mapInArrow(train, "weights binary, cuts array<double>").first())
    if model is None:
        return np.zeros(BUCKETS), np.arange(levels - 1, dtype=float)
    return np.frombuffer(model.weights, "<f4").astype(float), np.array(model.cuts)


def grade_documents(docs: DataFrame, graded: DataFrame, levels: int = 3, least: float = 0.5) -> DataFrame:
    """Per document its expected grade, P(highest grade) and whether that is at least ``least``."""
    model = docs.sparkSession.sparkContext.broadcast(fit_grades(docs, graded, levels))

    def run(batches):
        weights, cuts = model.value
        for batch in batches:
            scores = [np.empty(0)]
            for a, b, data, offsets in slices(batch.column(1)):
                bucket, own = presence(data, offsets)
                scores.append(np.bincount(own, weights[bucket], b - a) * SCALE)
            tail = sigmoid(np.concatenate(scores)[:, None] - cuts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tail.sum(axis=1)), pa.array(tail[:, -1]), pa.array(tail[:, -1] >= least)],
                ["doc_id", "expected_grade", "p_highest", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, expected_grade double, p_highest double, kept boolean")
