"""Quality rules and a likelihood ratio against trusted text.

Token unigrams and bigrams, punctuation runs included, are hashed into
``BUCKETS`` buckets. Two multinomials are counted: one over all documents and
one over up to ``TRUSTED_ROWS`` trusted ones. A document's score is its mean
log ratio per n-gram; it is kept at ``THRESHOLD`` or more.

Null and empty texts have no words, so the base rules reject them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import LINES, SPACED, WORDS_AND_MARKS, few_rows, mix, owners, shingles, slices, tokens

BUCKETS = 1 << 16
TRUSTED_ROWS = 20_000
THRESHOLD = -0.25


def ngram_buckets(data, offsets):
    """Bucket and text number of every unigram and bigram."""
    hashes, _, _, first = tokens(data, offsets, WORDS_AND_MARKS)
    own = owners(first)
    pairs = shingles(hashes, 2)
    inside = own[1:] == own[:-1]
    bucket = np.concatenate([hashes, pairs[inside]]) % np.uint64(BUCKETS)
    return bucket.astype(np.int64), np.concatenate([own, own[:-1][inside]])


def _counts(batches):
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in few_rows(batches):
        trusted = np.array(batch.column(1).to_pylist(), bool)
        for a, b, data, offsets in slices(batch.column(0)):
            bucket, own = ngram_buckets(data, offsets)
            total[0] += np.bincount(bucket, minlength=BUCKETS)
            total[1] += np.bincount(bucket[trusted[a:b][own]], minlength=BUCKETS)
    used = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])],
                                     ["bucket", "raw", "trusted"])


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of the trusted to the raw share of every bucket.

    ``trusted`` holds doc_ids; the ``TRUSTED_ROWS`` of lowest hash are used.
    """
    sample = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
              .withColumn("trusted", F.lit(True)))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
            .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
            .mapInArrow(_counts, "bucket long, raw long, trusted long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).collect())
    counts = np.ones((2, BUCKETS))
    for r in rows:
        counts[:, r.bucket] += r.raw, r.trusted
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0]) if rows and counts[1].sum() > BUCKETS else np.zeros(BUCKETS)


def base_features(data, offsets) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of every text."""
    n = len(offsets) - 1
    hashes, starts, ends, first = tokens(data, offsets, SPACED)

    def total(marks):
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    symbols = np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))
    letters = (SPACED[data] > 0) & ((data & 0xC0) != 0x80)
    line, a, b, line_first = tokens(data, offsets, LINES)
    worded = np.searchsorted(starts, b) > np.searchsorted(starts, a)
    own = owners(line_first)[worded]
    keyed = mix(line[worded] + mix(own.astype(np.uint64)))
    distinct = np.unique(keyed, return_index=True)[1]
    repeats = np.bincount(own, minlength=n) - np.bincount(own[distinct], minlength=n)
    own = owners(first)
    windows = shingles(hashes, 3)
    covered = np.zeros(len(hashes), bool)
    if len(windows):
        windows = mix(windows + mix(own[:-2].astype(np.uint64)))
        windows[own[2:] != own[:-2]] = mix(np.flatnonzero(own[2:] != own[:-2]).astype(np.uint64))
        ordered = np.sort(windows)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            hit = twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows
            for k in range(3):
                covered[k:k + len(hit)] |= hit
    return [np.diff(first), total(letters), total(symbols), repeats,
            np.bincount(own[covered], minlength=n)]


def judged(texts: pa.Array, weights: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """The base features of every text, whether it is kept, and its log ratio."""
    parts, scores = [[np.empty(0, np.int64)] * 5], [np.empty(0)]
    for a, b, data, offsets in slices(texts):
        parts.append(base_features(data, offsets))
        bucket, own = ngram_buckets(data, offsets)
        grams = np.bincount(own, minlength=b - a)
        scores.append(np.bincount(own, weights[bucket], b - a) / np.maximum(grams, 1))
    words, chars, symbols, lines, repeated = (np.concatenate(x) for x in zip(*parts))
    score = np.concatenate(scores)
    failed = (words < 50) | (100 * repeated > 50 * words)
    return {"n_words": words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines, "n_repeat_words": repeated,
            "base_failed": failed, "kept": ~failed & (score >= threshold), "log_ratio": score}


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per document its base features, log ratio and whether it is kept."""
    weights = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted))

    def run(batches):
        for batch in few_rows(batches):
            found = judged(batch.column(1), weights.value, threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, base_failed boolean, kept boolean, log_ratio double")


def keep_good_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the rules keep, with all their columns; no text is shuffled."""
    weights = docs.sparkSession.sparkContext.broadcast(log_ratios(docs, trusted))
    text = docs.columns.index("text")

    def run(batches):
        for batch in few_rows(batches):
            yield batch.filter(pa.array(judged(batch.column(text), weights.value, threshold)["kept"]))

    return docs.mapInArrow(run, docs.schema)
