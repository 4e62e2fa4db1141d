"""The filter audit against applying every order of filters to every document. All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from ratecraft.llm.filter_audit import audit_filters, surviving


def corpus():
    rng = random.Random(6)
    texts = [None, "", "", " \t\n", "# " * 60, "ABC " * 55, "é ü 日本語 " * 20, "\x85 \x1c " * 30]
    for _ in range(150):
        own = [f"w{rng.randrange(rng.choice([30, 900]))}" for _ in range(rng.choice([5, 49, 50, 51, 120]))]
        own += rng.choice([[], ["LOUD" * 6], ["$"], ["a&b"]])
        texts.append(rng.choice([" ", "\n"]).join(own))
    texts += rng.choices(texts, k=60)
    return [(k, text, rng.choice(["web", "books", "", None]), "extra") for k, text in enumerate(texts)]


def plain(rows, labels):
    marks = {doc: (quality, toxic) for doc, quality, toxic in labels}
    seen, parts = set(), {}
    for doc, text, source, *_ in sorted(rows):
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(own) < 50, "B": 100 * len(set(own)) < 65 * len(own),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": text in seen}
        seen.add(text)
        quality, toxic = marks.get(doc, (0, 0))
        parts.setdefault(source or "", []).append(({k for k in fails if fails[k]}, quality == 1, toxic == 1))
    for part, docs in parts.items():
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for k, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                steps.append((part, "".join(order), k, len(left), len(gone), sum(name in d[0] for d in docs) - len(gone),
                              sum(d[0] == {name} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)))
        yield from ((*step, shapley[step[1][step[2] - 1]]) for step in steps)


def test_audit_equals_applying_every_order(spark):
    rows, rng = corpus(), random.Random(1)
    labels = [(doc, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for doc, *_ in rows[::2]] + [(10 ** 6, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask string").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = [tuple(r) for r in audit_filters(docs, marks).collect()]
    assert len(got) == 3 * 600 and sorted(got) == sorted(plain(rows, labels))


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "x", "s"), (1, "x", "s"), (1, "x", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    last = [r for r in audit_filters(docs, labels).collect() if r.filter_order == "EABCD" and r.step == 1]
    assert [(r.kept, r.removed) for r in last] == [(1, 2)]
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_walk_visits_every_subset():
    cells = np.random.default_rng(4).integers(0, 99, (2, 3, 32))
    states = surviving(cells)
    for subset in range(32):
        alive = [mask for mask in range(32) if not mask & subset]
        assert (states[..., subset] == cells[..., alive].sum(-1)).all()
