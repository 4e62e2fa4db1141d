"""Audit of how corpus filters overlap, over every order of applying them.

Each document gets a mask with one bit per filter that it fails. Documents are
counted by part of the corpus and mask, so a part has at most 32 cells. A Gray
code then walks through all subsets of filters and toggles one filter per step:
every cell counts its active failures, and the running survivors change only
by cells whose counter leaves or reaches 0. The survivors of any order of
filters are differences between two of the 32 stored states.

A null or empty text has no words and fails only the length filter, and the
copy filter if an earlier document is empty too. A null source counts as an
empty one. Documents without a label are neither good nor toxic. A repeated row
of a document counts as a copy, and a null id as the smallest. An empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import SPACED, slices, stored, tokens

FILTERS = "ABCDE"
MASKS = 1 << len(FILTERS)
COPY = MASKS >> 1
MARKS = np.isin(np.arange(256), np.frombuffer(b"#$%&*|", np.uint8))
COUNTS = ("n", "good", "toxic")


def text_failures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text the mask of the filters that it fails by itself.

    A: under 50 words. B: fewer than 65 distinct words in 100. C: over 5
    capitals A-Z in 100 characters. D: any of the marks ``#$%&*|``.
    """
    def total(found):
        sums = np.concatenate([[0], np.cumsum(found)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    hashes, _, _, first = tokens(data, offsets, SPACED)
    words = np.diff(first)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])], np.int64)
    fails = [words < 50,
             100 * distinct < 65 * words,
             100 * total((data >= 65) & (data <= 90)) > 5 * total((data & 0xC0) != 0x80),
             total(MARKS[data]) > 0]
    return sum(fail.astype(np.int32) << k for k, fail in enumerate(fails))


def _failures(batches):
    for batch in batches:
        masks, digests = [np.empty(0, np.int32)], []
        for _, _, data, offsets in slices(batch.column(2)):
            masks.append(text_failures(data, offsets))
            digests += [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(masks)),
                                          pa.array(digests, pa.binary())], ["doc_id", "part", "mask", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by part and the mask of their text's failures.

    Each part and mask has a row for all documents and one for those that are
    the first with their text. Only digests of texts are shuffled.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    cell = ["part", "mask", "good", "toxic"]
    failed = stored(
        docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")), "text")
        .mapInArrow(_failures, "doc_id long, part string, mask int, digest binary")
        .join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]), "filter-failures")
    firsts = failed.groupBy("digest").agg(F.min(F.struct("doc_id", *cell)).alias("first")).select("first.*")
    return (failed.select(*cell, F.lit(False).alias("first"))
            .unionByName(firsts.select(*cell, F.lit(True).alias("first")))
            .groupBy("part", "mask", "first")
            .agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")))


def surviving(cells: np.ndarray) -> np.ndarray:
    """Survivors of every subset of filters; the last axis of ``cells`` is the failure mask."""
    masks = np.arange(cells.shape[-1])
    active = np.zeros(len(masks), np.int64)
    alive, subset = cells.sum(-1), 0
    states = np.empty_like(cells)
    states[..., 0] = alive
    for step in range(1, len(masks)):
        toggled = step & -step
        hit = masks[masks & toggled > 0]
        if subset & toggled:
            active[hit] -= 1
            alive = alive + cells[..., hit[active[hit] == 0]].sum(-1)
        else:
            alive = alive - cells[..., hit[active[hit] == 0]].sum(-1)
            active[hit] += 1
        subset ^= toggled
        states[..., subset] = alive
    return states


def _orders():
    """For every order and step its letters, step number, filter, and the subsets before and after."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            rows.append(("".join(FILTERS[j] for j in order), step, k, before, before | 1 << k))
            before |= 1 << k
    names, *numbers = zip(*rows)
    return names, *map(np.array, numbers)


def _walk(batches):
    names, steps, filters, before, after = _orders()
    masks = np.arange(MASKS)
    for batch in batches:
        for part, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            cells = np.zeros((len(COUNTS), MASKS), np.int64)
            for row in found:
                counts = [row[c] for c in COUNTS]
                if row["first"]:
                    cells[:, row["mask"]] += counts
                    cells[:, row["mask"] | COPY] -= counts
                else:
                    cells[:, row["mask"] | COPY] += counts
            states = surviving(cells)
            removed = states[:, before] - states[:, after]
            failing = np.array([cells[0, masks >> k & 1 > 0].sum() for k in range(len(FILTERS))])
            shapley = np.bincount(filters, removed[0], len(FILTERS)).astype(np.int64)
            columns = [states[0, after], removed[0], failing[filters] - removed[0], cells[0, 1 << filters],
                       removed[1], removed[2], shapley[filters]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(names)), pa.array(names), pa.array(steps, pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns)],
                ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                 "good_lost", "toxic_lost", "shapley"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in each part of the corpus, for every order of filters.

    ``docs`` has ``doc_id, text, source``, ``labels`` has ``doc_id, quality,
    toxic``. One row per part, order and step: documents kept after the step,
    removed by it, failing its filter but removed earlier (``redundant``),
    failing no other filter, good and toxic ones removed, and the filter's
    removals summed over all orders (``shapley``).
    """
    parts = (failure_counts(docs, labels).groupBy("part")
             .agg(F.collect_list(F.struct("mask", "first", *COUNTS)).alias("counts")))
    return parts.mapInArrow(_walk, "part string, filter_order string, step int, kept long, removed long, "
                                   "redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")
