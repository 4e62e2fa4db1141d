"""Near-duplicate groups by min-max hashing.

Every hash function gives two signature values, the smallest and the largest
hash of the document's shingles, so a signature needs half the evaluations.
Bands of the signature form buckets. Members of a bucket are first compared
with a few of its members, which joins a group of copies of any size. Members
that are still apart then meet where they share one of their rarest shingles,
as all similar texts do. So neither copies nor texts with a common passage are
paired all with all. A pair is linked only after its full shingle sets agree.

Equal texts are compared once. A document without words has no shingles and
no links; one shorter than a shingle has its whole word sequence as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import LOWER, SPACED, few_rows, mix, shingles, slices, stored, tokens

HASHES = 40          # functions; the signature has twice as many values
BAND = 4             # values in a band
GUIDES = 4           # members of a bucket that all its members are compared with at first
SIZE = 5             # words in a shingle
SIMILARITY = 85      # percent
ORDER = 1 << 17      # slots in which shingles are counted to order them
MAYBE = 0.62         # share of equal signature values below which a pair can't be similar


def shingle_sets(column: pa.Array, size: int = SIZE):
    """Yield the sorted distinct shingle hashes of every text, in order."""
    for _, _, data, offsets in slices(column):
        hashes, _, _, first = tokens(LOWER[data], offsets, SPACED)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            found = shingles(hashes[a:b], min(size, b - a)) if b > a else hashes[:0]
            yield np.unique(found)


def signature(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Smallest and largest value of each hash function, side by side."""
    out = np.empty(2 * len(keys), np.uint64)
    for k, key in enumerate(keys):
        h = found * key
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        out[2 * k], out[2 * k + 1] = h.min(), h.max()
    return out


def _signatures(batches):
    keys = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in few_rows(batches):
        n, content, bands, sketch = [], [], [], []
        for found in shingle_sets(batch.column(1)):
            n.append(len(found))
            if not len(found):
                content.append(None), bands.append([]), sketch.append(None)
                continue
            content.append(int(mix(np.array([found.sum() ^ np.uint64(len(found))]))[0]
                               ^ mix(found[:1] * found[-1:])[0]) - (1 << 63))
            values = signature(found, keys)
            rows = mix(values).reshape(-1, BAND)
            band = np.arange(len(rows), dtype=np.uint64)
            for c in range(BAND):
                band = mix(band * np.uint64(31) + rows[:, c])
            bands.append(band.view(np.int64))
            sketch.append((mix(values) & np.uint64(255)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(content, pa.int64()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
            ["doc_id", "n_shingles", "content", "bands", "sketch"])


def _alike(batches):
    """Keep pairs whose sketches agree often enough to be similar."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, 2 * HASHES)
                for i in (2, 3))
        keep = pa.array((a == b).mean(axis=1) >= MAYBE)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(keep)


def _sets(batches):
    for batch in few_rows(batches):
        found = [x.view(np.int64) for x in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                         ["doc_id", "shingles"])


SIMILAR_SIZES = (f"100 * least(a.n_shingles, b.n_shingles) >= {SIMILARITY} * greatest(a.n_shingles, b.n_shingles)")


def _compared(pairs: DataFrame) -> DataFrame:
    """Distinct ids of the pairs of structs a and b whose sketches agree."""
    one = "a.doc_id < b.doc_id"
    return pairs.filter(SIMILAR_SIZES).selectExpr(
        f"if({one}, a.doc_id, b.doc_id) a", f"if({one}, b.doc_id, a.doc_id) b", "a.sketch", "b.sketch other"
    ).mapInArrow(_alike, "a long, b long").distinct()


MEMBER = "struct(doc_id, n_shingles, sketch)"


def candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pairs (a, b) of a bucket's members and its guides, alike by their sketches.

    A guide is the first member of a slot of the bucket, found by partial
    aggregation, so a bucket of any size gives at most ``GUIDES`` pairs a member.
    """
    members = signatures.select(F.expr(MEMBER).alias("a"), F.explode("bands").alias("band"))
    slot = F.pmod(F.xxhash64("a.doc_id", "band"), F.lit(GUIDES))
    guides = stored(members.groupBy("band", slot.alias("slot")).agg(F.min("a").alias("g"), F.count("*").alias("n"))
                    .groupBy("band").agg(F.collect_list("g").alias("guides"), F.sum("n").alias("n"))
                    .filter("n > 1").select("band", "guides"), "guides")
    return _compared(members.join(guides, "band").select("a", F.explode("guides").alias("b"))
                     .filter("a.doc_id != b.doc_id"))


def _split(members: DataFrame, key: str) -> DataFrame:
    """Keys whose members lie in several components, with the largest of these."""
    return (members.groupBy(key, "part").agg(F.count("*").alias("n"))
            .groupBy(key).agg(F.max(F.struct("n", "part")).alias("top"), F.count("*").alias("parts"))
            .filter("parts > 1").selectExpr(key, "top.part largest"))


def _frequencies(batches):
    total = np.zeros(ORDER, np.int64)
    for batch in few_rows(batches):
        for found in shingle_sets(batch.column(0)):
            np.add.at(total, (found % np.uint64(ORDER)).astype(np.int64), 1)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["k", "n"])


def _rarest(frequency):
    """Each text's rarest shingles and their places in its order, from 0."""
    def run(batches):
        for batch in few_rows(batches):
            n, keys = [], [np.empty(0, np.int64)]
            for found in shingle_sets(batch.column(2)):
                own = len(found) + 1 + -SIMILARITY * len(found) // 100
                often = frequency.value[(found % np.uint64(ORDER)).astype(np.int64)]
                keys.append(found[np.lexsort((found, often))[:own]].view(np.int64))
                n.append(len(found))
            times = [len(x) for x in keys[1:]]
            ids, parts = (np.repeat(np.array(batch.column(i), np.int64), times) for i in (0, 1))
            places = np.concatenate([np.empty(0, np.int64), *map(np.arange, times)])
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (ids, parts, np.repeat(np.array(n, np.int64), times), places, np.concatenate(keys)))],
                ["doc_id", "part", "n_shingles", "place", "shingle"])
    return run


def remaining_pairs(docs: DataFrame, signatures: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) that may be similar among bucket mates in different components.

    A bucket of texts that only share a passage can be large, so its members
    aren't paired. All shingles get one fixed order, the rare ones first. The first
    common shingle of two similar texts then lies in the first 15 percent of
    the larger and the first 8 of the smaller, where a shared passage isn't.
    The order uses counts in ``ORDER`` slots: a collision makes it less sharp,
    never wrong.
    """
    members = (signatures.join(labels, "doc_id", "left")
               .selectExpr("doc_id", "coalesce(component_id, doc_id) part", "explode(bands) band"))
    apart = stored(members.join(stored(_split(members, "band"), "split-buckets"), "band", "left_semi")
                   .select("doc_id", "part").distinct(), "apart")
    texts = docs.join(apart, "doc_id").select("doc_id", "part", "text")
    frequency = np.zeros(ORDER, np.int64)
    for r in (texts.select("text").mapInArrow(_frequencies, "k long, n long")
              .groupBy("k").agg(F.sum("n").alias("n")).collect()):
        frequency[r.k] = r.n
    rarest = stored(texts.mapInArrow(_rarest(docs.sparkSession.sparkContext.broadcast(frequency)),
                                     "doc_id long, part long, n_shingles long, place long, shingle long"), "rarest")
    enough = f"{100 + SIMILARITY} * least(a.n_shingles - a.place, b.n_shingles - b.place) >= " \
             f"{SIMILARITY} * (a.n_shingles + b.n_shingles)"
    shared = stored(rarest.join(stored(_split(rarest, "shingle"), "split-shingles"), "shingle")
                    .withColumn("early", F.expr(f"{100 + SIMILARITY} * (n_shingles - place) >= "
                                                f"{2 * SIMILARITY} * n_shingles")), "shared")
    outside, largest = F.col("part") != F.col("largest"), F.col("part") == F.col("largest")
    found = [small.alias("a").join(large.alias("b"), "shingle")
             .filter("a.part != b.part and a.n_shingles <= b.n_shingles").filter(enough)
             .selectExpr("least(a.doc_id, b.doc_id) a", "greatest(a.doc_id, b.doc_id) b")
             for small, large in ((shared.filter(outside & F.col("early")), shared),
                                  (shared.filter(largest & F.col("early")), shared.filter(outside)))]
    return found[0].unionByName(found[1]).distinct()


def similar_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    sets = stored(docs.join(wanted, "doc_id", "left_semi")
                  .mapInArrow(_sets, "doc_id long, shingles array<long>"), "sets")
    left, right = (sets.selectExpr(f"doc_id {k}", f"shingles {k}s") for k in "ab")
    return stored(pairs.join(left, "a").join(right, "b")
                  .select("a", "b", F.size(F.array_intersect("as", "bs")).alias("both"),
                          (F.size("as") + F.size("bs")).alias("all"))
                  .filter(f"100 * both >= {SIMILARITY} * (all - both)").select("a", "b"), "similar")


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id in links (a, b), as (doc_id, component_id).

    Labels spread to neighbours and then jump to their label's label, until
    none changes; every round is written to shared storage.
    """
    both = stored(links.select("a", "b").unionByName(links.selectExpr("b a", "a b")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("l"))
                    .selectExpr("a doc_id", "least(a, l) component_id"), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("doc_id", "b"), "b")
                .groupBy("a").agg(F.min("component_id").alias("near")))
        step = labels.join(near, labels.doc_id == near.a).selectExpr(
            "doc_id", "component_id old", "least(component_id, near) l")
        jump = labels.selectExpr("doc_id l", "component_id far")
        new = stored(step.join(jump, "l", "left").selectExpr(
            "doc_id", "old", "least(l, far) component_id"), "labels")
        labels = new.select("doc_id", "component_id")
        if new.filter("old != component_id").isEmpty():
            return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document its shingle count, component and whether it is the one kept."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, content long, bands array<long>, sketch binary"),
        "signatures")
    same = stored(signed.filter("content is not null").groupBy("content")
                  .agg(F.min("doc_id").alias("first")), "contents")
    distinct = signed.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    pairs = stored(candidate_pairs(distinct), "pairs")
    links = similar_pairs(docs, pairs)
    linked = components(links)
    rest = stored(remaining_pairs(docs, distinct, linked).join(pairs, ["a", "b"], "left_anti"), "remaining-pairs")
    if not rest.isEmpty():
        more = similar_pairs(docs, rest)
        if not more.isEmpty():
            linked = components(links.unionByName(more))
    groups = stored(same.join(linked, same["first"] == linked["doc_id"], "left")
                    .selectExpr("content", "coalesce(component_id, first) component_id"), "groups")
    return (signed.select("doc_id", "n_shingles", "content").join(groups, "content", "left")
            .selectExpr("doc_id", "n_shingles", "coalesce(component_id, doc_id) component_id")
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
