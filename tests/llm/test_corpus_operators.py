"""Every corpus operator against a plain version of its rules, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ratecraft.llm import decontamination, hmm, warc
from ratecraft.llm.bpe import encode_documents
from ratecraft.llm.decontamination import find_benchmark_passages
from ratecraft.llm.grading import grade_documents
from ratecraft.llm.hmm import score_texts
from ratecraft.llm.licenses import TEMPLATES, Template, scan_licenses, word_hashes
from ratecraft.llm.id_filter import mark_listed, without
from ratecraft.llm.line_dedup import aligned_blocks, chain, rare_runs, remove_repeated_passages
from ratecraft.llm.minhash import near_duplicates
from ratecraft.llm.quality_rules import apply_quality_rules
from ratecraft.llm.urls import judge_urls
from ratecraft.session import stored

DOCS = "doc_id long, text string, n_shingles string, word string"


def words(rng, n, size=400):
    return [f"w{int(size * rng.random() ** 2)}" for _ in range(n)]


def corpus() -> list[tuple]:
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "Two words", "a b c d e", "A B  C\nD E", "é ü ñ 日本語 🙂", "x" * 5000,
             "the the the the the the", "don't  stop<|endoftext|>we'll 123 go!!\r\n\n ok ", "# $ % & | < >\n#\n#\n",
             "Released under the MIT License.", "licensed under the apache license, version 2.0. MIT License",
             "cc by\ncc by-nc", "\x1c\x85\u2003z"]
    for _ in range(12):
        base = words(rng, 120)
        texts += [" ".join(base), " ".join(base), "\n".join(" ".join(base[k:k + 12]) for k in range(0, 120, 12))]
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randrange(5)):
                edited[rng.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited))
    texts.append(" ".join(words(rng, 30_000)))
    return [(i * 7, t, "extra", "column") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_bpe_equals_the_tokenizers_library(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    got = {r.doc_id: r for r in encode_documents(docs, file, ids=True).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        assert got[i].ids == packed and got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(packed).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_quality_rules_count_as_the_plain_rules_do(spark, docs, rows):
    trusted = spark.createDataFrame([(14 * 7,), (None,), (10 ** 9,)], "doc_id long")
    got = {r.doc_id: r for r in apply_quality_rules(docs, trusted).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        own, text = split(text), text or ""
        lines = [x for x in text.split("\n") if split(x)]
        windows = Counter(tuple(own[k:k + 3]) for k in range(len(own) - 2))
        repeated = {k + j for k in range(len(own) - 2) if windows[tuple(own[k:k + 3])] > 1 for j in range(3)}
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated), len(own) < 50 or 2 * len(repeated) > len(own))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want
        assert not (r.base_failed and r.kept)


def test_license_phrases_and_templates(docs, rows):
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for i, text, *_ in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text))
        places = [(k, label) for p, label in phrases.items() for k in range(len(own))
                  if own[k:k + len(p.split())] == p.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(own), len(places))
        assert r.first_word == min((k for k, _ in places), default=None)
        assert r.last_word == max((k for k, _ in places), default=None)
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[12 * 7].labels == "mit,mit-notice" and got[13 * 7].labels == "apache,apache-2.0,mit"


def test_license_texts_match_only_as_a_whole():
    for name in ("mit-text", "bsd-2-clause-text", "bsd-3-clause-text"):
        template = Template(TEMPLATES[name])
        whole = re.sub(r"\{\d+\}", "the authors and their friends", re.sub(r"[\[\]]", "", TEMPLATES[name]))
        assert template.match(word_hashes(whole)) == 1
        assert template.match(word_hashes(re.sub(r"\[[^\]]*\]", "", TEMPLATES[name]).replace("{20}", "anyone"))) == 1
        assert template.match(word_hashes(whole.replace("notice", "nothing"))) < 1
        assert template.match(word_hashes(" ".join(whole.split()[:40]))) < 0.5


def families():
    """Made-up families of texts, each a few edits from a random earlier one: chains, stars and near misses."""
    rng, rows = random.Random(5), []
    for _ in range(8):
        first = len(rows)
        rows.append((first, " ".join(words(rng, 120))))
        for _ in range(60):
            text = rng.choice(rows[first:])[1].split(" ")
            for at in rng.sample(range(len(text)), rng.randint(1, 4)):
                text[at] = f"edit{rng.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(text)))
    return rows


@pytest.mark.parametrize("made", ["corpus", "families"])
def test_near_duplicates_equal_all_pairs(spark, docs, rows, made):
    if made == "families":
        rows = families()
        docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {}
    for i, text, *_ in rows:
        own = split(small(text))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    label = {i: i for i in sets}

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                label[y] = x
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == \
        {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_repeated_passages_stay_only_in_the_first_document(spark):
    passage = "\n".join(f"shared line {k} of a passage that many have" for k in range(8))
    hidden = "\n".join(f"another long passage with line {k} in it" for k in range(5))
    rows = [(1, f"first\n{passage}\nend", 0), (2, f"{hidden}\nsecond\n{passage}", 0), (3, f"{passage}\nthird\n{hidden}", 0),
            (4, "first\nend", 0), (5, None, 0), (6, "", 0), (7, f"x\n{passage}\ny\n{passage}\n", 0), (8, passage, 0)]
    got = {r.doc_id: r.text for r in
           remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, gone int")).collect()}
    assert got == {1: rows[0][1], 2: f"{hidden}\nsecond", 3: "third", 4: "first\nend", 5: None, 6: "", 7: "x\ny\n", 8: ""}


def test_passages_go_in_whatever_order_lines_are_shared(spark):
    passage = " ".join(f"word{k}" for k in range(25))
    rows = [(1, f"menu\nx\n{passage}"), (2, f"{passage}\ny\nmenu")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "y\nmenu"}


def test_aligned_blocks_cover_all_common_runs():
    rng = random.Random(2)
    for _ in range(300):
        size = np.array([0, *(rng.choice([1, 3, 8, 25]) for _ in range(9))])
        old, new = ([rng.randint(1, 9) for _ in range(rng.randrange(30))] for _ in range(2))
        at = rng.randrange(len(old) + 1)
        new += old[at:at + 6] + new[:3]
        runs = {tuple(old[a:b]) for a in range(len(old)) for b in range(a + 1, len(old) + 1)}
        want = {j for a in range(len(new)) for b in range(a + 1, len(new) + 1)
                if tuple(new[a:b]) in runs and size[new[a:b]].sum() >= 20 for j in range(a, b)}
        own = np.repeat([0, 1], [len(old), len(new)])
        both = np.array([*old, *new], np.int64)
        first, end, (run, proof) = rare_runs(both.astype(np.uint64), size[both], own)
        assert all(own[a] == own[b - 1] for a, b in zip(first, end))
        held = {}
        for a, b, *h in zip(first.tolist(), end.tolist(), run.tolist(), proof.tolist()):
            if a < len(old):
                held.setdefault(tuple(h), a)
        shared = [(a - len(old), b - 1 - len(old), held[tuple(h)]) for a, b, *h in
                  zip(first.tolist(), end.tolist(), run.tolist(), proof.tolist()) if a >= len(old) and tuple(h) in held]
        got = {j for a, b in aligned_blocks(shared) for j in range(a, b + 1)}
        assert got == want


def test_chains_are_the_longest_increasing_ones():
    rng = random.Random(3)
    for _ in range(300):
        places = [rng.randrange(9) for _ in range(rng.randrange(9))]
        found = chain(places)
        assert found == sorted(found) and all(places[i] < places[j] for i, j in zip(found, found[1:]))
        longest = []
        for k, place in enumerate(places):
            longest.append(1 + max((longest[j] for j in range(k) if places[j] < place), default=0))
        assert len(found) == max(longest, default=0)


def plain_dedup(rows):
    """Texts without the runs of lines of at least 20 words that an earlier text has."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        lines = [(k, x) for k, x in enumerate((text or "").split("\n")) if split(x)]
        runs = {(a, b): tuple(x for _, x in lines[a:b]) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)
                if sum(len(split(x)) for _, x in lines[a:b]) >= 20}
        gone = {lines[j][0] for (a, b), run in runs.items() if run in seen for j in range(a, b)}
        seen |= set(runs.values())
        out[doc] = text if not gone else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
    return out


def test_passage_dedup_equals_comparing_all_runs(spark):
    rng = random.Random(11)
    passages = [[" ".join(words(rng, rng.choice([1, 4, 12, 30]))) for _ in range(rng.randrange(1, 6))] for _ in range(8)]
    rows = [(0, None), (1, ""), (2, "\n \n")]
    for k in range(3, 90):
        parts = [rng.choice(passages) for _ in range(rng.randrange(4))] + [[rng.choice(["", "menu", " ".join(words(rng, 25))])]]
        rng.shuffle(parts)
        rows.append((k, "\n".join(line for part in parts for line in part)))
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id int, text string, n_removed int, gone string")
    got = remove_repeated_passages(docs.repartition(4)).collect()
    assert {r.doc_id: r.text for r in got} == plain_dedup(rows) and all(r.gone == "x" for r in got)
    assert {r.doc_id for r in got if r.n_removed} == {k for k, text in plain_dedup(rows).items() if text != dict(rows)[k]}


def test_ids_are_told_apart_without_losing_any(spark):
    docs = spark.range(5000).selectExpr("if(id = 7, null, id) doc_id", "cast(id as string) text")
    listed = stored(spark.range(0, 6000, 3).selectExpr("id doc_id"), "listed")
    marked = {r.doc_id: r.maybe_listed for r in mark_listed(docs, "doc_id", listed).collect()}
    assert all(marked[i] for i in range(0, 5000, 3)) and sum(marked.values()) < 1667 + 700
    assert {r.text for r in without(docs, listed).collect()} == {str(i) for i in range(5000) if i % 3}


def test_benchmark_passages_are_found_wherever_they_start(spark):
    rng = random.Random(3)
    items = [(k, " ".join(words(rng, 14 + k, 3000))) for k in range(46)] + [(99, None), (98, "short one")]
    rows = [(0, None, 1), (1, "", 1), (2, " ".join(words(rng, 20_000, 3000)), 1)]
    rows += [(10 + k, " ".join(words(rng, 3 * k, 3000) + [text.upper()] + words(rng, 50, 3000)), 1) for k, text in items[:46]]
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string, item_id int"),
                                    spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(10 + k, k, 3 * k) for k in range(46)}
    assert all(r.similarity == pytest.approx(1) for r in found)


def test_items_of_a_few_words_are_found(spark):
    docs = spark.createDataFrame([(1, "Paris is the Capital  of\nFrance today"), (2, "the capital of"), (3, "France"), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "capital of france"), (8, "france"), (9, " "), (10, "paris is the capital of france today")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.similarity) for r in find_benchmark_passages(docs, items).collect()}
    assert found == {(1, 7, 3, 1.0), (1, 8, 5, 1.0), (3, 8, 0, 1.0), (1, 10, 0, 1.0)}


def test_multi_index_finds_all_fingerprints_within_the_radius():
    rng = np.random.default_rng(1)
    stored_prints = rng.integers(0, 1 << 64, 3000, np.uint64)
    asked = stored_prints[rng.integers(0, 3000, 2000)].copy()
    for k in range(len(asked)):
        for bit in rng.choice(64, rng.integers(0, 6), replace=False):
            asked[k] ^= np.uint64(1) << np.uint64(bit)
    places, found = decontamination.HammingIndex(stored_prints, np.arange(3000)).near(asked)
    near = np.bitwise_count(asked[:, None] ^ stored_prints) <= decontamination.RADIUS
    assert set(zip(places.tolist(), found.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


@pytest.mark.parametrize("items_per_pass", [10_000, 30])
def test_edited_benchmark_passages_equal_all_runs(spark, monkeypatch, items_per_pass):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", items_per_pass)
    rng = random.Random(8)
    items = [(k, " ".join(words(rng, rng.choice([30, 50, 59, 84, 124]), 3000))) for k in range(60)]
    items += [(60 + k, items[k][1] + " " + " ".join(words(rng, 5))) for k in range(10)]
    items += [(70, "the " * 60), (71, items[0][1])]
    rows = []
    for k, text in items * 3:
        own = text.split()
        for at in rng.sample(range(len(own)), rng.randint(1, 3)):
            own[at] = rng.choice(["edited", "", "two words"])
        own = own[rng.choice([0, 0, 4]):]
        rows.append((len(rows), " ".join(words(rng, rng.randrange(90), 3000) + own + words(rng, rng.randrange(90), 3000))))

    def bag(text):
        own = text.split()
        return [tuple(own[k:k + 5]) for k in range(len(own) - 4)]

    bags = {k: Counter(bag(text)) for k, text in items}
    shared = Counter(x for b in bags.values() for x in b)
    want = {}
    for i, text in rows:
        own = bag(text)
        for k, b in bags.items():
            n = b.total()
            for start in range(1 - n, len(own)) if b.keys() & set(own) else ():
                run = Counter(own[max(start, 0):start + n])
                both, either = (sum(c / (shared[x] or 1) for x, c in y.items()) for y in (b & run, b | run))
                if both / either >= 0.8 - 1e-12:
                    want[i, k] = max(want.get((i, k), 0), both / either)
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"),
                                    spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(want) > 50
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(want)


def test_language_model_base_scores_and_proper_model(docs, rows):
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, *_ in rows}
    texts = {i: [*split(small(t)), None] for i, t, *_ in rows}
    counts = Counter(w for i, own in texts.items() if not held[i] for w in own)
    total = sum(counts.values())
    got = {r.doc_id: r for r in score_texts(docs).collect()}
    assert len(got) == len(rows)
    for i, own in texts.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == \
            (held[i], len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(
            sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own), rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_language_model_does_not_depend_on_partitions(spark, docs, rows):
    one, seven = ({r.doc_id: r.score for r in score_texts(docs.repartition(n)).collect()} for n in (1, 7))
    assert one == pytest.approx(seven, rel=1e-6)


def test_blocks_follow_each_text_from_its_start():
    """Expected counts against summing over all paths of states."""
    rng = np.random.default_rng(3)
    start, later = rng.dirichlet(np.ones(2), 2)
    moves, emits = rng.dirichlet(np.ones(2), 2), rng.dirichlet(np.ones(hmm.CLASSES), 2)
    texts = [np.array(x) for x in ([5, 0], [1, 2, 3, 0], [0], [])]
    blocks, begins = hmm.text_blocks(texts)
    assert begins.tolist() == [True] * 3 and (blocks != hmm.PAD).sum() == 7
    got = hmm.expected_counts(start, later, moves, emits, blocks, begins)
    want = np.zeros(len(got))
    for text in texts[:3]:
        paths = {}
        for path in itertools.product(range(2), repeat=len(text)):
            p = start[path[0]] * np.prod([emits[s, x] for s, x in zip(path, text)])
            paths[path] = p * np.prod([moves[a, b] for a, b in zip(path, path[1:])])
        total = sum(paths.values())
        for path, p in paths.items():
            want[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                want[2 + 2 * a + b] += p / total
            for s, x in zip(path, text.tolist()):
                want[6 + hmm.CLASSES * s + x] += p / total
        want[-1] += np.log(total)
        assert hmm.forward(start, moves, emits, [text])[0] == pytest.approx(np.log10(total))
    assert got == pytest.approx(want)


def test_language_model_learns_from_the_order_of_words(spark):
    """Texts switch between two vocabularies now and then; counts of single words cannot tell."""
    rng, rows = random.Random(4), []
    for i in range(400):
        own, side = [], 0
        for _ in range(200):
            side ^= rng.random() < 0.05
            own.append(f"{'ab'[side]}{rng.randrange(40)}")
        rows.append((i, " ".join(own)))
    got = [r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.held_out]
    tokens = sum(r.n_tokens for r in got)
    assert sum(r.score - r.base_score for r in got) / tokens > 0.15


def test_grades_order_held_out_documents(spark):
    rng = random.Random(9)
    marks = {0: "awful", 1: "!!", 2: "fine"}
    rows = [(i, " ".join(words(rng, 60) + [marks[i % 3]] * 3), i % 3) for i in range(600)] + [(1000, None, 1), (1001, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    got = {r.doc_id: r for r in grade_documents(docs, docs.filter("doc_id < 450").select("doc_id", "grade")).collect()}
    right = [got[i].kept == (i % 3 == 2) for i in range(450, 600)]
    assert len(got) == len(rows) and sum(right) > 0.9 * len(right)


def test_url_rules_and_list(spark):
    urls = {1: "http://a.org/x", 2: "https://WWW.Example.org/es/1", 3: "http://example.org/en/12?q", 4: "http://x.com/fr/1",
            5: "http://x.com/de/", 6: None, 7: "no scheme", 8: "http://a.org", 9: "http://bad.net/p/?x=1", 10: "http://ok.net/p",
            11: "http://notexample.org/es/", 12: "http://x.org#/a://b/"}
    pages = spark.createDataFrame([(k, u, "w") for k, u in urls.items()], "page_id long, url string, word string")
    got = {r.page_id: (r.rule, r.verdict) for r in
           judge_urls(pages, spark.createDataFrame([("https://www.bad.net/p",), (None,)], "url string")).collect()}
    assert got == {1: ("org/", "allow"), 2: ("example.org/es/", "block"), 3: ("example.org/en/1", "block"),
                   4: ("com/fr/", "allow"), 5: ("com/de/", "block"), 6: (None, "allow"), 7: (None, "allow"),
                   8: (None, "allow"), 9: (None, "block"), 10: (None, "allow"), 11: ("org/", "allow"), 12: (None, "allow")}


def test_archives_return_every_page(spark):
    html = {1: "x" * 200, 2: "x" * 200, 3: "short", 4: "short", 5: None, 6: "", 7: "é" * 60, 8: "x" * 200}
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://a/{k}\r\nb", h, 1) for k, h in html.items()],
                                  "page_id long, url string, html string, first int")
    got = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert len(got) == len(html)
    for k, h in html.items():
        body = (h or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (got[k].record_type, got[k].refers_to) == (("revisit", 1) if k in (2, 8) else ("response", None))


def test_salvage_goes_on_after_damage():
    """The damage is made for the test."""
    records = [warc.record(k, "http://a/", f"page {k} " * 50, hashlib.sha256((f"page {k} " * 50).encode()).hexdigest(), None)
               for k in range(4)]
    members = [gzip.compress(r) for r in records]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 255
    data = members[0] + bytes(broken) + records[2] + b"noise" + members[3] + members[0][:40]
    found = [(at, n, error is None, f.get("warc-record-id")) for at, n, error, f, _ in warc.salvage(data)]
    assert [x[3] for x in found] == ["<urn:page:0>", None, "<urn:page:2>", None, "<urn:page:3>", None]
    assert sum(n for _, n, _, _ in found) == len(data) and found[1][:2] == (len(members[0]), len(broken))


def test_salvage_keeps_the_good_records_of_a_member():
    """The damage is made for the test."""
    records = [warc.record(k, "http://a/", f"page {k}", hashlib.sha256(f"page {k}".encode()).hexdigest(), None) for k in range(4)]
    records[1] = records[1].replace(b"page 1", b"page X")
    data = gzip.compress(b"".join(records)) + gzip.compress(records[0])
    found = list(warc.salvage(data))
    assert [f.get("warc-record-id") for *_, f, _ in found] == \
        ["<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>", "<urn:page:0>"]
    a = len(records[0])
    assert found[1][2] == f"wrong payload digest (bytes {a} to {a + len(records[1])} of the member's content)"


def test_pages_with_long_urls_are_read():
    url = "http://a/" + "x" * 200_000
    (_, _, error, fields, content), = warc.salvage(gzip.compress(warc.record(1, url, "", hashlib.sha256().hexdigest(), None)))
    assert error is None and fields["warc-target-uri"] == url and content[0] == b""


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = spark.createDataFrame([], "doc_id long, grade int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for df in (encode_documents(none, file), apply_quality_rules(none, ids), scan_licenses(none), near_duplicates(none),
               remove_repeated_passages(none), find_benchmark_passages(docs, items), score_texts(none),
               grade_documents(none, ids), judge_urls(pages, pages), warc.archive_round_trip(pages)):
        assert df.count() == 0
