"""Find passages of benchmark items inside documents.

A passage matches an item if their 5-word shingles, weighted by how few items
share them, overlap by ``SIMILARITY``. Candidates come from SimHash fingerprints
of windows: an item's windows of ``WINDOW`` shingles, and every such window of a
document. Windows are shorter than the item, as one edited word moves the
fingerprint of an item-sized window beyond any useful radius, while a passage as
similar as that leaves some short window whole. A multi-index finds all
fingerprints within ``RADIUS`` bits: of the four 16-bit blocks at least one is then
equal. Around these hits, each run of the item's length is compared with the whole
item.

Items of one to four words have no shingle; they match where all their words stand
in a row. Texts and items without words match nothing; null counts as empty.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import LOWER, SPACED, few_rows, shingles, slices, tokens

SIZE = 5
SIMILARITY = 0.8
ITEMS_PER_PASS = 10_000
SLICE = 1 << 18
UNIT = math.lcm(*range(1, 25))   # weight of one item's own shingle; shares of it are whole numbers
WINDOW, STEP = 5, 2   # shingles in an item's window, and from one to the next
RADIUS, BLOCKS = 3, 4


def item_words(texts: pa.Array) -> list[np.ndarray]:
    """Hash of every word of every text."""
    out = []
    for _, _, data, offsets in slices(texts):
        hashes, _, _, first = tokens(LOWER[data], offsets, SPACED)
        out += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    return out


def fingerprints(found: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` shingles: each bit as in most of them."""
    n = len(found) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    bits = np.unpackbits(found.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    ones = bits[:n].copy()
    for k in range(1, size):
        ones += bits[k:n + k]
    return np.packbits(ones > size // 2, axis=1, bitorder="little").view("<u8").ravel()


class HammingIndex:
    """Finds all stored fingerprints within ``RADIUS`` bits, by blocks of which one must be equal."""

    def __init__(self, prints: np.ndarray, owners: np.ndarray):
        self.prints, self.owners, self.blocks = prints, owners, []
        for k in range(BLOCKS):
            block = self.block(prints, k)
            order = np.argsort(block, kind="stable")
            self.blocks.append((np.searchsorted(block[order], np.arange((1 << 16) + 1)), order))

    @staticmethod
    def block(prints: np.ndarray, k: int) -> np.ndarray:
        return (prints >> np.uint64(16 * k)).astype(np.uint16)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``prints`` and owners of the stored fingerprints near them, each pair once."""
        places, owners = [], []
        for k, (starts, order) in enumerate(self.blocks):
            block = self.block(prints, k)
            n = np.diff(starts)[block]
            at = np.flatnonzero(n)
            n = n[at]
            stored = order[np.repeat(starts[block[at]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            at = np.repeat(at, n)
            close = np.bitwise_count(prints[at] ^ self.prints[stored]) <= RADIUS
            places.append(at[close])
            owners.append(self.owners[stored[close]])
        pairs = np.unique(np.concatenate(places) << 32 | np.concatenate(owners))
        return pairs >> 32, pairs & 0xFFFFFFFF


class Weights:
    """Weight of any shingle: ``UNIT``, divided among the items that share it."""

    def __init__(self, shared: np.ndarray, items: np.ndarray):
        order = np.argsort(shared)
        self.shared = np.append(shared[order], np.uint64(2 ** 64 - 1))
        self.each = np.append(UNIT // items[order], UNIT)

    def __call__(self, found: np.ndarray) -> list[int]:
        at = np.searchsorted(self.shared, found)
        return np.where(self.shared[at] == found, self.each[at], UNIT).tolist()


class ItemIndex:
    """The items' shingles, and the fingerprints and short word runs by which items are looked up."""

    def __init__(self, items: list[tuple[int, str]], weigh: Weights):
        self.items, self.totals = [], []
        windows, self.short = {}, {}
        for (item, _), words in zip(items, item_words(pa.array([text for _, text in items], pa.string()))):
            found = shingles(words, SIZE)
            if len(found):
                bag = Counter(found.tolist())
                self.items.append((item, bag))
                self.totals.append(sum(w * n for w, n in zip(weigh(np.array(list(bag), np.uint64)), bag.values())))
                size = min(WINDOW, len(found))
                prints = fingerprints(found, size)
                chosen = np.unique(np.append(np.arange(0, len(prints), STEP), len(prints) - 1))
                windows.setdefault(size, []).append((prints[chosen], np.full(len(chosen), len(self.items) - 1)))
            elif len(words):
                runs = self.short.setdefault(len(words), {})
                runs.setdefault(int(shingles(words, len(words))[0]), []).append(item)
        self.windows = {size: HammingIndex(*map(np.concatenate, zip(*parts))) for size, parts in windows.items()}

    def hits(self, found: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], list[int]]:
        """Places, from a text's start, of the windows that are near one of an item, by text and item."""
        places = {}
        for size, index in self.windows.items():
            at, items = index.near(fingerprints(found, size))
            docs = np.searchsorted(first, at, "right") - 1
            inside = at + size + SIZE - 1 <= first[docs + 1]
            for place, doc, item in zip(*(x[inside].tolist() for x in (at - first[docs], docs, items))):
                places.setdefault((doc, item), []).append(place)
        return {key: sorted(at) for key, at in places.items()}

    def short_hits(self, words: np.ndarray, first: np.ndarray):
        """(text, item, first word) for items of under ``SIZE`` words; the earliest place of each."""
        seen = set()
        for size, runs in self.short.items():
            found = shingles(words, size)
            for at in np.flatnonzero(np.isin(found, np.array(list(runs), np.uint64))).tolist():
                doc = int(np.searchsorted(first, at, "right")) - 1
                if at + size <= first[doc + 1]:
                    for item in runs[int(found[at])]:
                        if (doc, item) not in seen:
                            seen.add((doc, item))
                            yield doc, item, at - int(first[doc])

    def best_run(self, item: int, text: np.ndarray, places: list[int], weigh: Weights) -> tuple[float, int]:
        """Similarity and start of the run most like the item that holds one of the places.

        Runs have the item's length; those over an end of the text are cut there.
        """
        bag, whole = self.items[item][1], self.totals[item]
        length, best, k = bag.total(), (0.0, 0), 0
        while k < len(places):
            low = places[k] - length + 1
            while k + 1 < len(places) and places[k + 1] - places[k] < length:
                k += 1
            high, k = places[k], k + 1
            offset = max(low, 0)
            near = text[offset:high + length]
            weights, near = weigh(near), near.tolist()
            seen, own, both = Counter(), 0, 0
            for end in range(low, high + length):
                if 0 <= end - offset < len(near):
                    x, w = near[end - offset], weights[end - offset]
                    own += w
                    both += w * (seen[x] < bag[x])
                    seen[x] += 1
                start = end - length + 1
                if start > offset:
                    x, w = near[start - 1 - offset], weights[start - 1 - offset]
                    own -= w
                    seen[x] -= 1
                    both -= w * (seen[x] < bag[x])
                if start >= low:
                    best = max(best, (both / (whole + own - both), -max(start, 0)))
        return best[0], -best[1]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item found in it: place in words and similarity.

    Items go to the executors in blocks of about ``ITEMS_PER_PASS``, each with
    one pass over the documents. Only the table of shingles that several items
    share, 16 bytes each, grows with the benchmark.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    shared = (benchmark.select("text").mapInArrow(_distinct_shingles, "shingle long").groupBy("shingle")
              .agg(F.count("*").alias("n")).filter("n > 1").toPandas())
    weigh = Weights(shared["shingle"].to_numpy(np.int64).view(np.uint64), shared["n"].to_numpy(np.int64))
    sent = docs.sparkSession.sparkContext.broadcast(weigh)
    found = None
    for k in range(passes):
        block = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        items = [(r.item_id, r.text) for r in block.select("item_id", "text").collect()]
        part = docs.mapInArrow(_searcher(docs, ItemIndex(items, weigh), sent),
                               "doc_id long, item_id long, first_word long, similarity double")
        found = part if found is None else found.unionByName(part)
    return found


def _distinct_shingles(batches):
    for batch in batches:
        found = [np.unique(shingles(x, SIZE)) for x in item_words(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))],
                                         ["shingle"])


def _searcher(docs, index, weigh):
    index = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        for batch in few_rows(batches):
            best, ids = {}, batch.column(0).to_pylist()
            for row, _, data, offsets in slices(batch.column(1), SLICE):
                hashes, _, _, first = tokens(LOWER[data], offsets, SPACED)
                for doc, item, start in index.value.short_hits(hashes, first):
                    best.setdefault((ids[row + doc], item), (start, 1.0))
                found = shingles(hashes, SIZE)
                for (doc, item), at in index.value.hits(found, first).items():
                    text = found[first[doc]:first[doc + 1] - SIZE + 1]
                    alike, start = index.value.best_run(item, text, at, weigh.value)
                    key = ids[row + doc], index.value.items[item][0]
                    if alike >= SIMILARITY and alike > best.get(key, (0, 0))[1]:
                        best[key] = start, alike
            rows = [(*key, *value) for key, value in best.items()]
            columns = list(zip(*rows)) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()])],
                ["doc_id", "item_id", "first_word", "similarity"])
    return run
