"""Removal of passages that an earlier document already has.

Single lines can be common, so a line with under ``MIN_WORDS`` words is taken
together with its neighbours until the run has that many: such runs are rare.
Documents overlap if they share one, and each run is looked up in its earliest
holder only, so a passage in a thousand documents makes a thousand pairs, not a
million. A pair is aligned as patience diff does: its shared runs in the order of
both documents, the longest chain first. The aligned blocks are masked in the later
document and the rest is aligned again until nothing is left, so that passages go
in whatever order they stand.

Texts without a shared passage, null and empty ones included, stay as they are.
Repeated rows of a document count as one document. Those with a null id neither hold
nor lose passages.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.id_filter import mark_listed
from ratecraft.llm.text import LINES, SPACED, few_rows, mix, owners, slices, stored, tokens

MIN_WORDS = 20
ODD = np.uint64(0xD6E8FEB86659FD93)
ODD_INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
RUN = "doc_id long, run long, proof long, first int, last int"


def rare_runs(lines: np.ndarray, words: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The shortest runs with enough words from every line on and up to every line, in one text each.

    ``lines`` has the hash of each line, ``words`` its number of words and ``own``
    its text. Returns each run's first line, the line after its last, and two hashes of its lines.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    n = len(lines)
    a = np.concatenate([np.arange(n), np.searchsorted(total, total[1:] - MIN_WORDS, "right") - 1])
    b = np.concatenate([np.searchsorted(total, total[:-1] + MIN_WORDS), np.arange(1, n + 1)])
    whole = (a >= 0) & (b <= n)
    a, b = a[whole], b[whole]
    whole = own[a] == own[b - 1]
    ends = np.unique(a[whole] * (n + 1) + b[whole])
    a, b = np.divmod(ends, n + 1)
    power, back = (np.cumprod(np.append(np.uint64(1), np.full(n, x, np.uint64))) for x in (ODD, ODD_INVERSE))
    hashes = []
    for seed in (0, 1):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(lines + np.uint64(seed)) * power[:-1])])
        hashes.append(mix((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64)))
    return a, b, hashes


def text_lines(data: np.ndarray, offsets: np.ndarray):
    """Hash, words, text and place in the text of every line with a word."""
    hashes, starts, ends, first = tokens(data, offsets, LINES)
    word = tokens(data, offsets, SPACED)[1]
    words = np.searchsorted(word, ends) - np.searchsorted(word, starts)
    breaks = np.flatnonzero(data == 10)
    own = owners(first)
    place = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets)[own]
    full = words > 0
    return hashes[full], words[full], own[full], place[full]


def _runs(batches):
    for batch in few_rows(batches):
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, _, data, offsets in slices(batch.column(1)):
            lines, words, own, place = text_lines(data, offsets)
            a, b, (run, proof) = rare_runs(lines, words, own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row + own[a]], pa.int64()), pa.array(run.view(np.int64)), pa.array(proof.view(np.int64)),
                 pa.array(place[a], pa.int32()), pa.array(place[b - 1], pa.int32())],
                ["doc_id", "run", "proof", "first", "last"])


def chain(places: list[int]) -> list[int]:
    """Indices of a longest strictly increasing subsequence, by patience sorting."""
    tops, at, before = [], [], []
    for k, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(at[pile - 1] if pile else -1)
        tops[pile:pile + 1], at[pile:pile + 1] = [place], [k]
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(k)
        k = before[k]
    return out[::-1]


def aligned_blocks(runs: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """First and last lines of the blocks that a document shares with an earlier one.

    ``runs`` has (first line, last line, first line in the earlier document).
    """
    blocks, left = [], sorted(runs)
    while left:
        matched = [left[k] for k in chain([old for _, _, old in left])]
        found = []
        for first, last, _ in matched:
            if found and first <= found[-1][1] + 1:
                found[-1] = found[-1][0], max(last, found[-1][1])
            else:
                found.append((first, last))
        blocks += found
        starts = [first for first, _ in found]
        # Runs inside a block are masked; those that reach beyond it are aligned again.
        left = [r for r in left if (k := bisect_left(starts, r[0] + 1) - 1) < 0 or found[k][1] < r[1]]
    return blocks


def _aligned(batches):
    for batch in batches:
        gone = [[list(block) for block in aligned_blocks([tuple(r.values()) for r in runs])]
                for runs in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(gone, pa.list_(pa.list_(pa.int32())))], ["doc_id", "gone"])


def shared_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, gone)``: blocks of lines, first and last, that earlier documents have."""
    runs = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_runs, RUN), "line-runs")
    place = F.struct("doc_id", "first", "proof")
    holders = stored(runs.filter("doc_id is not null").groupBy("run")
                     .agg(F.min(place).alias("old"), F.max("doc_id").alias("latest")).filter("old.doc_id < latest")
                     .select("run", F.col("old.doc_id").alias("holder"), F.col("old.first").alias("place"),
                             F.col("old.proof").alias("proof")), "run-holders")
    pairs = (runs.join(holders, ["run", "proof"]).filter("doc_id != holder").groupBy("doc_id", "holder")
             .agg(F.collect_set(F.struct("first", "last", "place")).alias("runs")))
    return stored(pairs.select("doc_id", "runs").mapInArrow(_aligned, "doc_id long, gone array<array<int>>")
                  .groupBy("doc_id").agg(F.flatten(F.collect_list("gone")).alias("gone")), "shared-passages")


def _edited(text: int):
    def run(batches):
        for batch in few_rows(batches):
            texts, counts = batch.column(text).to_pylist(), []
            for k, blocks in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                gone = {line for first, last in blocks or () for line in range(first, last + 1)}
                lines = texts[k].split("\n") if gone else []
                gone = {i for i in gone if i < len(lines) and lines[i].strip(" \t\n\v\f\r")}
                counts.append(len(gone))
                if gone:
                    texts[k] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
            columns = [*batch.columns[:-1], pa.array(counts, pa.int64())]
            columns[text] = pa.array(texts, batch.schema.field(text).type)
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without passages of earlier ones, and ``n_removed``: how many lines went.

    All columns stay. Only texts that lose lines, and a few others, are shuffled.
    """
    gone = shared_passages(docs)
    rows = docs.drop("n_removed")
    marked = mark_listed(rows.withColumn("_id", F.col("doc_id").cast("long")), "_id", gone.select(F.col("doc_id").alias("_id")))
    edited = (marked.filter("maybe_listed").join(gone.select(F.col("doc_id").alias("_id"), F.col("gone").alias("_gone")), "_id", "left")
              .select(*rows.columns, "_gone")
              .mapInArrow(_edited(rows.columns.index("text")), rows.withColumn("n_removed", F.lit(0).cast("long")).schema))
    return (marked.filter("not maybe_listed").select(*rows.columns, F.lit(0).cast("long").alias("n_removed"))
            .unionByName(edited))
