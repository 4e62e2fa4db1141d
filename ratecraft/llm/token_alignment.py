"""Alignment of two tokenizers' tokens over a corpus.

Both tokenizers encode a text, and byte offsets where a token of each ends cut
their tokens into groups. All documents of a slice advance in lockstep: one
vector holds each lane's place among the first tokenizer's tokens, one among the
second's. A step moves the pointer whose token ends first, or both at a cut, and
lanes that are done leave the vectors. A long document gets several lanes, each
starting at a cut, so that it does not hold up the others.

How often two tokens are linked is counted over the whole corpus. Documents are
kept in blocks of about ``BLOCK_BYTES`` of text, and each block gets the counts
of just the pairs that it holds, so no task needs the table of all pairs.

Texts that are null or empty, or whose tokens do not spell the text after one
space, have no tokens: all their numbers are 0 and their digest is empty.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.bpe import byte_letters
from ratecraft.llm.text import SLICE_BYTES, slices, stored

LANE_TOKENS = 512
BLOCK_BYTES = 8 * SLICE_BYTES
SMALL_GROUP = 64
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizers:
    """A byte-level BPE vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        letters = byte_letters()
        vocab = json.loads(byte_level)["model"]["vocab"]
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if all(c in letters for c in token)}
        special = {t["content"] for t in json.loads(byte_level)["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if token.decode("latin-1") not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size, self.b_size = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of every text by A and B, none where their bytes are not those of a space and the text."""
        out, none = [], np.empty(0, np.int64)
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = b" " + text.encode()
            if b and b"".join([self.b_bytes[i] for i in b]) == whole:
                a = self.a.encode_to_numpy(whole.decode(), disallowed_special=()).astype(np.int64)
                if self.a_size[a].sum() == len(whole):
                    out.append((a, np.fromiter(b, np.int64, len(b))))
                    continue
            out.append((none, none))
        return out


def lanes(end_a: np.ndarray, end_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of A and B at which the lanes begin: every start, and a cut about every ``LANE_TOKENS`` tokens."""
    near = np.arange(LANE_TOKENS, len(end_a), LANE_TOKENS) - 1
    while True:
        off = end_b[np.searchsorted(end_b, end_a[near])] != end_a[near]
        if not off.any():
            break
        near[off] += 1
    a = np.union1d(starts, near + 1)
    a = a[a < len(end_a)]
    return a, np.searchsorted(end_b, np.concatenate([[0], end_a])[a], "right")


def cuts(end_a: np.ndarray, end_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last tokens of A and B in every group, by walking all lanes in lockstep.

    ``end_a`` and ``end_b`` are where the tokens end in the joined bytes of all
    documents, and ``starts`` the first token of A in each document.
    """
    a, b = lanes(end_a, end_b, starts)
    stop = np.append(a[1:], len(end_a))
    found = [(a[:0], b[:0])]
    while len(a):
        to_a, to_b = end_a[a], end_b[b]
        cut = to_a == to_b
        found.append((a[cut], b[cut]))
        a, b = a + (to_a <= to_b), b + (to_b <= to_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.sort(np.concatenate(x)) for x in zip(*found))


def digit_table(n: int) -> np.ndarray:
    """Decimal digits of every id below ``n``, followed by zero bytes."""
    return np.arange(n).astype(f"S{len(str(n)) + 1}").view(np.uint8).reshape(n, -1)


class Aligner:
    """Counts, digests and links of the documents of one slice after another."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.digits = digit_table(max(len(tokenizers.a_size), len(tokenizers.b_size)))
        self.digits_size = (self.digits > 0).sum(1)

    def spelled(self, a, b, last_a, last_b) -> tuple[np.ndarray, np.ndarray]:
        """Groups as ``a1,a2|b1;a3|b2``, each with a mark behind it, and where each token's text ends."""
        before_b = np.concatenate([[0], last_b[:-1] + 1]) if len(last_b) else last_b
        place = np.concatenate([np.arange(len(a)) + np.repeat(before_b, np.diff(last_a, prepend=-1)),
                                np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))])
        mark = np.full(len(place), ord(","), np.uint8)
        mark[last_a], mark[len(a) + last_b] = ord("|"), ord(";")
        ids, marks = np.empty(len(place), np.int64), np.empty(len(place), np.uint8)
        ids[place], marks[place] = np.concatenate([a, b]), mark
        text, size = self.digits[ids], self.digits_size[ids]
        text[np.arange(len(ids)), size] = marks
        text = text.ravel()
        return text[text > 0], np.concatenate([[0], np.cumsum(size + 1)])

    def align(self, texts: list[str]) -> tuple:
        """Per text n_a, n_b, n_groups and n_links, its digest, and all links as ``linked`` gives them."""
        ids = self.tokenizers.encode(texts)
        a, b = (np.concatenate(x) for x in zip(*ids))
        end_a, end_b = (np.concatenate([[0], np.cumsum([len(i[k]) for i in ids])]) for k in range(2))
        last_a, last_b = cuts(np.cumsum(self.tokenizers.a_size[a]), np.cumsum(self.tokenizers.b_size[b]), end_a[:-1])
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        groups = np.searchsorted(last_a, end_a)
        links = np.concatenate([[0], np.cumsum(size_a * size_b)])[groups]
        text, ends = self.spelled(a, b, last_a, last_b)
        bounds = ends[end_a + end_b]
        digests = [hashlib.sha256(text[i:j - 1]).hexdigest() if i < j else ""
                   for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        owner = np.repeat(np.arange(len(texts)), np.diff(groups))
        return [np.diff(x) for x in (end_a, end_b, groups, links)], digests, \
            *linked(a, b, last_a, last_b, size_a, size_b, owner)


def linked(a, b, last_a, last_b, size_a, size_b, owner) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens that share a group: owner of the group, id pair, and how often it occurs there."""
    large = np.flatnonzero(size_a * size_b > SMALL_GROUP)
    n = size_a * size_b
    n[large] = 0
    group = np.repeat(np.arange(len(n)), n)
    k = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
    first_a, first_b = (last_a - size_a + 1)[group], (last_b - size_b + 1)[group]
    owners, pairs = [owner[group]], [a[first_a + k // size_b[group]] << 32 | b[first_b + k % size_b[group]]]
    times = [np.ones(len(group), np.int64)]
    for g in large.tolist():
        (ids_a, n_a), (ids_b, n_b) = (np.unique(x[last[g] - size[g] + 1:last[g] + 1], return_counts=True)
                                      for x, last, size in ((a, last_a, size_a), (b, last_b, size_b)))
        pairs.append((ids_a[:, None] << 32 | ids_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
        owners.append(np.full(len(pairs[-1]), owner[g]))
    return tuple(map(np.concatenate, (owners, pairs, times)))


BLOCK_ROWS = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "places array<int>, times array<long>, place int, pair long, n_docs long")


BLOCK_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "places", "times")


def _rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """Rows of ``BLOCK_ROWS``; columns that are not given are null."""
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "array<int>": pa.list_(pa.int32()),
             "array<long>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in BLOCK_ROWS.split(", ")]
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [columns[name].cast(types[kind]) if name in columns else pa.nulls(n, types[kind]) for name, kind in fields],
        [name for name, _ in fields])


def _block(number: int, ids: list, parts: list) -> list[pa.RecordBatch]:
    """A block's documents, each with the places of its pairs in the block's list of pairs, and that list."""
    numbers, digests, owners, pairs, times = zip(*parts)
    shift = np.cumsum([0, *map(len, digests)])
    owner = np.concatenate([o + s for o, s in zip(owners, shift)])
    pairs, place = np.unique(np.concatenate(pairs), return_inverse=True)
    held, where = np.unique(owner * max(1, len(pairs)) + place, return_inverse=True)
    times = np.bincount(where, np.concatenate(times), len(held)).astype(np.int64)
    owner, place = np.divmod(held, max(1, len(pairs)))
    bounds = pa.array(np.searchsorted(owner, np.arange(len(ids) + 1)), pa.int32())
    counts = map(pa.array, map(np.concatenate, zip(*numbers)))
    docs = {"block": pa.array([number] * len(ids)), "doc_id": pa.array(ids, pa.int64()),
            **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts)),
            "groups_sha256": pa.array([d for part in digests for d in part], pa.string()),
            "places": pa.ListArray.from_arrays(bounds, pa.array(place, pa.int32())),
            "times": pa.ListArray.from_arrays(bounds, pa.array(times))}
    listed = {"block": pa.array(np.full(len(pairs), number)), "place": pa.array(np.arange(len(pairs))),
              "pair": pa.array(pairs), "n_docs": pa.array(np.bincount(place, minlength=len(pairs)))}
    return [_rows(docs), _rows(listed)]


def _counted(key, docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """A block's documents with the sums over their links."""
    n, best = np.zeros((2, pairs.num_rows), np.int64)
    place = pairs["place"].to_numpy()
    n[place], best[place] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
    docs = docs.combine_chunks()
    places, times = (docs[c].combine_chunks() for c in ("places", "times"))
    ends = places.offsets.to_numpy()
    places, times = places.values.to_numpy(), times.values.to_numpy()
    sums = [pa.array(np.diff(np.concatenate([[0], np.cumsum(x[places] * times)])[ends])) for x in (best, n)]
    return pa.table([*(docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), *sums, docs["groups_sha256"]],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document.

    A encodes a space and the text, B the text. Per document: tokens of A and
    B, groups between cuts, links (pairs of tokens in one group), links whose
    pair is the most frequent one of its A token (``n_best``), the sum of the
    pairs' frequencies, and the digest of ``a1,a2|b1;a3|b2``. A pair's
    frequency is the number of documents in which it is linked.
    """
    with open(byte_level_file, encoding="utf-8") as f, open(pieces_file, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def run(batches):
        aligner, task, number = Aligner(Tokenizers(*files.value)), TaskContext.get().partitionId() << 32, 0
        ids, parts, size = [], [], 0
        for batch in batches:
            for a, b, data, _ in slices(batch.column(1)):
                parts.append(aligner.align([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()]))
                ids += batch.column(0).slice(a, b - a).to_pylist()
                size += len(data)
                if size >= BLOCK_BYTES:
                    yield from _block(task + number, ids, parts)
                    ids, parts, size, number = [], [], 0, number + 1
        if ids:
            yield from _block(task + number, ids, parts)

    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK_ROWS), "token-blocks")
    pairs = blocks.filter("pair is not null").select("block", "place", "pair", "n_docs")
    totals = stored(pairs.groupBy("pair").agg(F.sum("n_docs").alias("n")), "token-pairs")
    # One row per token of A at most.
    highest = totals.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("highest"))
    known = (pairs.join(totals, "pair").withColumn("a", F.shiftright("pair", 32)).join(F.broadcast(highest), "a")
             .select("block", "place", "n", F.expr("int(n = highest)").alias("best")))
    aligned = blocks.filter("pair is null").select(F.col("block").alias("of_block"), *BLOCK_COLUMNS)
    return aligned.groupBy("of_block").cogroup(known.groupBy("block")).applyInArrow(
        _counted, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                  "groups_sha256 string")
