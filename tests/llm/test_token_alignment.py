"""Token alignment against a plain walk over both tokenizers' tokens. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ratecraft.llm import token_alignment
from ratecraft.llm.bpe import byte_letters
from ratecraft.llm.token_alignment import align_tokens, cuts, linked


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(rows):
    """Expected rows, by the tokenizers' own libraries and sets of offsets."""
    byte_level, pieces = files()
    a, b, letters = Tokenizer.from_file(byte_level), sentencepiece.SentencePieceProcessor(model_file=pieces), byte_letters()
    a.encode_special_tokens = True
    groups, counts = {}, Counter()
    for doc, text in rows:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        tokens = [[bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                  [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i in ids[1] for p in [b.id_to_piece(i)]]]
        groups[doc] = []
        if not text or any(b"".join(t) != f" {text}".encode() for t in tokens):
            continue
        ends = [np.cumsum([len(x) for x in t]).tolist() for t in tokens]
        at = [0, 0]
        for cut in sorted({*ends[0]} & {*ends[1]}):
            to = [e.index(cut) + 1 for e in ends]
            groups[doc].append(tuple(ids[k][at[k]:to[k]] for k in range(2)))
            at = to
        counts.update({(x, y) for xs, ys in groups[doc] for x in xs for y in ys})
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    for doc, found in groups.items():
        links = [(x, y) for xs, ys in found for x in xs for y in ys]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        yield (doc, sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(links),
               sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
               hashlib.sha256(text.encode()).hexdigest() if found else "")


@pytest.mark.parametrize("block_bytes", [2000, token_alignment.BLOCK_BYTES])
def test_alignment_equals_a_plain_walk(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    texts = [None, "", " ", "a", "▁ is no space", "<s> <|endoftext|> are plain", "\x00\t\r\n", "é ü 日本語 🙂🙂", "  wide   gaps  ",
             "x" * 3000, " " * 3000, "=" * 777 + "-" * 333, "the same text", "the same text"]
    texts += ["".join(rng.choice(["token", "iz", "ation", " ", " the", "é", "\n", "9", "99", ".", "🙂"])
                      for _ in range(rng.choice([3, 30, 2000]))) for _ in range(60)]
    rows = [(k, text) for k, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, block int, pair string")
    got = [tuple(r) for r in align_tokens(docs.repartition(3), *files()).collect()]
    assert sorted(got) == sorted(plain(rows))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (None, "one text")], "doc_id long, text string")
    got = align_tokens(docs, *files()).collect()
    assert sorted(map(str, (r.doc_id for r in got))) == ["1", "1", "None"] and len({r[1:] for r in got}) == 1
    assert got[0].count_sum == 3 * got[0].n_links
    assert align_tokens(docs.limit(0), *files()).count() == 0


def test_lockstep_cuts_are_the_shared_ends():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = int(rng.integers(1, 4000))
        ends = [np.append(np.flatnonzero(rng.random(n - 1) < share) + 1, n) for share in rng.random(2)]
        a, b = cuts(*ends, np.zeros(1, np.int64))
        shared = np.intersect1d(*ends)
        assert (ends[0][a] == shared).all() and (ends[1][b] == shared).all()


def test_large_groups_link_all_their_tokens():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 9, 50), rng.integers(0, 9, 60)
    last_a, last_b = np.array([1, 49]), np.array([2, 59])
    owner, pairs, times = linked(a, b, last_a, last_b, np.array([2, 48]), np.array([3, 57]), np.array([4, 5]))
    got = Counter()
    for o, p, n in zip(owner.tolist(), pairs.tolist(), times.tolist()):
        got[o, p >> 32, p & 0xFFFFFFFF] += n
    assert got == Counter([(4, x, y) for x in a[:2].tolist() for y in b[:3].tolist()]
                          + [(5, x, y) for x in a[2:].tolist() for y in b[3:].tolist()])
