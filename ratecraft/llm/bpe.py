"""Byte-level BPE encoding and decoding.

Every piece of text keeps its adjacent pairs in a segment tree of merge
ranks. The root is the leftmost pair of the lowest rank; a merge changes at
most three leaves. So a piece of n bytes takes O(n log n), however long it is.
A null text is encoded as an empty one.
"""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = 1 << 62
CACHED_PIECES = 200_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encode and decode with the vocabulary of a tokenizer file's JSON text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.table = [b""] * (max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1)
        for token, i in vocab.items():
            self.table[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) \
                else token.encode()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.table[i] = token.encode()
        self.single = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        self.cache: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge the bytes of one piece until no pair has a rank."""
        ids = [self.single[b] for b in piece]
        n = len(ids)
        if n < 2:
            return ids
        merges, size = self.merges, 1 << (n - 1).bit_length()
        tree = [NO_PAIR] * (2 * size)
        for i in range(n - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                tree[size + i] = found[0] << 32 | i
        for node in range(size - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]

        def put(leaf: int, value: int) -> None:
            node = size + leaf
            tree[node] = value
            while node > 1:
                a, b = tree[node], tree[node ^ 1]
                node >>= 1
                least = a if a < b else b
                if tree[node] == least:
                    break
                tree[node] = least

        while (top := tree[1]) != NO_PAIR:
            i = top & 0xFFFFFFFF
            gone = after[i]
            ids[i] = merges[ids[i], ids[gone]][1]
            ids[gone] = -1
            after[i] = nxt = after[gone]
            if tree[size + gone] != NO_PAIR:
                put(gone, NO_PAIR)
            found = None
            if nxt < n:
                before[nxt] = i
                found = merges.get((ids[i], ids[nxt]))
            put(i, found[0] << 32 | i if found else NO_PAIR)
            if (prev := before[i]) >= 0:
                found = merges.get((ids[prev], ids[i]))
                put(prev, found[0] << 32 | prev if found else NO_PAIR)
        return [i for i in ids if i >= 0]

    def packed(self, piece: str) -> bytes:
        """The piece's ids as little-endian 32-bit integers."""
        out = np.array(self.merge(piece.encode()), "<u4").tobytes()
        if len(piece) < 64:
            if len(self.cache) >= CACHED_PIECES:
                self.cache.clear()
            self.cache[piece] = out
        return out

    def encode(self, text: str) -> bytes:
        out = []
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            for piece in PIECES.findall(part):
                out.append(self.cache.get(piece) or self.packed(piece))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        table = self.table
        return b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]) \
            .decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer_file: str, ids: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each whole text, decode the ids again, and digest both.

    With ``ids`` the result also has the ids, packed as little-endian 32-bit
    integers. The file is read once on the driver and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        codec = BytePairCodec(spec.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                packed = codec.encode(text.as_py() or "")
                rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(),
                             hashlib.sha256(codec.decode(packed).encode()).hexdigest(), packed))
            n, a, b, c = zip(*rows) if rows else ((),) * 4
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.string()),
                       pa.array(b, pa.string())] + [pa.array(c, pa.binary())] * ids
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
            yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(
        run, schema + ", ids binary" * ids)
