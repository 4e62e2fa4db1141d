"""Language-model scores by a hidden Markov model over word classes.

The model draws a class from the current state and a word from the class by
its smoothed count. Baum-Welch trains transitions and class emissions until the
likelihood no longer grows: tasks sum expected counts over their training
tokens, and Spark adds them up. From states that are nearly alike it would hardly
move for dozens of passes, so it starts from a model fitted to the counts of
neighbouring words. The scaled forward recursion then gives each text's exact
likelihood.

Word counts are exact. The at most ``FREQUENT`` words that hold a large share
of all tokens are looked up in a broadcast table; the others, which no longer
have hot keys, are joined. A null text is an empty one: just its end token.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.text import LOWER, SPACED, mix, owners, slices, stored, tokens

FREQUENT = 1 << 17
CLASSES = 1024
STATES = 6
GROUPS = 256         # for neighbour counts: the most common classes, and all others as one
CONVERGED = 1e-4     # least gain in log likelihood per training token for another pass
LONGEST_STEP = 1.9   # Baum-Welch steps are lengthened up to this factor while the likelihood grows
BLOCK = 64           # training tokens of a text that are followed in one go
PAD = CLASSES        # fills the last block of a text
END = np.uint64(1)   # stands for the end token; its class is 0


def held_out(ids) -> np.ndarray:
    return np.array([zlib.crc32(str(i).encode()) % 5 == 1 for i in ids], bool)


def word_classes(words: np.ndarray) -> np.ndarray:
    classes = 1 + (mix(words) % np.uint64(CLASSES - 1)).astype(np.int64)
    classes[words == END] = 0
    return classes.astype("<u2")


def token_stream(data, offsets):
    """All words of the texts, each text followed by its end, and the texts' bounds."""
    hashes, _, _, first = tokens(LOWER[data], offsets, SPACED)
    out = np.insert(hashes, first[1:], END)
    return out, first + np.arange(len(first))


def _training_counts(batches):
    for batch in batches:
        held = held_out(batch.column(0).to_pylist())
        parts = [np.empty(0, np.uint64)]
        for a, b, data, offsets in slices(batch.column(1)):
            words, first = token_stream(data, offsets)
            parts.append(words[~held[a:b][owners(first)]])
        words, n = np.unique(np.concatenate(parts), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _encoder(lookup):
    """Classes of all texts, known sums over frequent words, and the other words."""
    def run(batches):
        words_known, logs = lookup.value
        for batch in batches:
            held, rows = held_out(batch.column(0).to_pylist()), []
            for a, b, data, offsets in slices(batch.column(1)):
                words, first = token_stream(data, offsets)
                own, classes = owners(first), word_classes(words)
                known = np.zeros(len(words), bool)
                value = np.zeros(len(words))
                if len(words_known):
                    at = np.minimum(np.searchsorted(words_known, words), len(words_known) - 1)
                    known = words_known[at] == words
                    value[known] = logs[at[known]]
                sums, seen = np.bincount(own, value, b - a), np.bincount(own[known], minlength=b - a)
                for k, (i, j) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    rows.append((bool(held[a + k]), j - i, int(seen[k]), float(sums[k]), classes[i:j].tobytes(),
                                 words[i:j][~known[i:j]].view(np.int64)))
            columns = list(zip(*rows)) if rows else [()] * 6
            kinds = [pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                ["doc_id", "held_out", "n_tokens", "seen", "logs", "classes", "rare"])
    return run


def text_blocks(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``BLOCK`` tokens, every text beginning a new one, and which rows begin a text."""
    lengths = np.array([len(x) for x in texts], np.int64)
    rows = -(-lengths // BLOCK)
    first = np.cumsum(rows) - rows
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    blocks = np.full((rows.sum(), BLOCK), PAD)
    blocks[np.repeat(first, lengths) + place // BLOCK, place % BLOCK] = np.concatenate(texts)
    begins = np.zeros(len(blocks), bool)
    begins[first[lengths > 0]] = True
    return blocks, begins


def expected_counts(start, later, moves, emits, blocks, begins):
    """Forward-backward over blocks: expected starts of texts, moves, emissions, and the log likelihood.

    Blocks that begin a text start from ``start``, the others from ``later``.
    Each block is followed in the precision of ``emits``; sums over blocks are double.
    """
    # States come first and blocks last, so that every step works on long rows.
    (rows, length), states, kind = blocks.shape, len(start), emits.dtype
    tokens_at = np.ascontiguousarray(blocks.T)
    alpha, drawn, scale = (np.empty((length, *shape), kind) for shape in ((states, rows), (states, rows), (rows,)))
    by_class = np.hstack([emits, np.ones((states, 1), kind)])
    ahead_moves, back_moves = np.ascontiguousarray(moves.T, kind), moves.astype(kind)
    a = np.where(begins, start[:, None], later[:, None]).astype(kind)
    for t in range(length):
        by_class.take(tokens_at[t], axis=1, out=drawn[t], mode="clip")
        a = (ahead_moves @ a if t else a) * drawn[t]
        a.sum(axis=0, out=scale[t])
        drawn[t] /= scale[t]
        a = np.divide(a, scale[t], out=alpha[t])
    beta, moved, posterior = np.ones_like(a), np.zeros(moves.shape), np.empty((states, length, rows), kind)
    for t in range(length - 1, -1, -1):
        np.multiply(alpha[t], beta, out=posterior[:, t])
        if t:
            ahead = drawn[t] * beta
            moved += (alpha[t - 1] @ (ahead * (tokens_at[t] != PAD)).T) * moves
            beta = back_moves @ ahead
    flat = tokens_at.ravel()
    emitted = [np.bincount(flat, posterior[s].ravel(), CLASSES + 1)[:CLASSES] for s in range(states)]
    return np.concatenate([posterior[:, 0, begins].sum(axis=1, dtype=float), moved.ravel(), *emitted,
                           [np.log(scale).sum(dtype=float)]])


def _expectations(model):
    def run(batches):
        start, moves, emits = model.value
        later = np.full(STATES, 1 / STATES) @ np.linalg.matrix_power(moves, 64)
        emits = emits.astype(np.float32)     # half the memory traffic of the dearest step
        total = np.zeros(STATES * (1 + STATES + CLASSES) + 1)
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks, begins = text_blocks([np.frombuffer(x, "<u2") for x in batch.column(0).to_pylist()])
            for at in range(0, len(blocks), 2048):
                total += expected_counts(start, later, moves, emits, blocks[at:at + 2048], begins[at:at + 2048])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["k", "n"])
    return run


def _neighbours(group):
    """Counts of neighbouring groups; every text follows an end."""
    def run(batches):
        total = np.zeros(GROUPS * GROUPS)
        for batch in batches:
            stream = group[np.frombuffer(b"".join([b"\0\0", *batch.column(0).to_pylist()]), "<u2")]
            total += np.bincount(stream[:-1] * GROUPS + stream[1:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["k", "n"])
    return run


def _summed(training: DataFrame, run, size: int) -> np.ndarray:
    total = np.zeros(size)
    for r in training.mapInArrow(run, "k long, n double").groupBy("k").agg(F.sum("n").alias("n")).collect():
        total[r.k] = r.n
    return total


def fit_neighbours(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joint shares of neighbouring states, and group emissions, by expectation maximization."""
    rng, last = np.random.default_rng(1), -np.inf
    common = counts.sum(axis=0) + 1
    counts = counts + np.outer(common, common) / common.sum() ** 2
    joint = rng.dirichlet(np.full(STATES * STATES, 5.0)).reshape(STATES, STATES)
    emits = common * rng.gamma(0.3, size=(STATES, len(counts))) + 1e-9
    emits /= emits.sum(axis=1, keepdims=True)
    while True:
        expected = emits.T @ joint @ emits
        likelihood = (counts * np.log(expected)).sum() / counts.sum()
        if likelihood - last < CONVERGED / 100:
            return joint, emits
        last, ratio = likelihood, counts / expected
        ahead, back = emits @ ratio, emits @ ratio.T
        emits, joint = emits * (joint @ back + joint.T @ ahead) + 1e-9, joint * (ahead @ emits.T)
        emits, joint = emits / emits.sum(axis=1, keepdims=True), joint / joint.sum()


def train(encoded: DataFrame, class_share: np.ndarray):
    """Start, transition and emission probabilities once Baum-Welch has converged."""
    sc, training = encoded.sparkSession.sparkContext, encoded.filter("not held_out").select("classes")
    group = np.minimum(np.argsort(np.argsort(-class_share, kind="stable")), GROUPS - 1)
    joint, emits = fit_neighbours(_summed(training, _neighbours(group), GROUPS * GROUPS).reshape(GROUPS, GROUPS))
    start, moves = joint.sum(axis=1), joint + 1e-6
    emits = 0.99 * emits[:, group] * class_share / np.bincount(group, class_share)[group] + 0.01 * class_share
    moves /= moves.sum(axis=1, keepdims=True)
    model, last, step = (start, moves, emits), -np.inf, 1.0
    while True:
        total = _summed(training, _expectations(sc.broadcast(model)), STATES * (1 + STATES + CLASSES) + 1)
        start, moves, emits, likelihood = np.split(total, np.cumsum([STATES, STATES * STATES, STATES * CLASSES]))
        likelihood = likelihood[0] / max(1, emits.sum())
        if likelihood < last and step > 1:      # the longer step went too far
            model, step = plain, 1.0
            continue
        start = (start + 0.1) / (start + 0.1).sum()
        moves, emits = moves.reshape(STATES, STATES) + 0.1, emits.reshape(STATES, CLASSES) + 0.1 * class_share
        plain = (start, *(x / x.sum(axis=1, keepdims=True) for x in (moves, emits)))
        if likelihood - last <= CONVERGED:
            return plain
        last, step = likelihood, min(step * 1.3, LONGEST_STEP)
        model = tuple(_further(x, y, step) for x, y in zip(model, plain))


def _further(old: np.ndarray, new: np.ndarray, step: float) -> np.ndarray:
    """Probabilities ``step`` times as far from ``old`` as ``new`` is, on the log scale."""
    moved = old * (new / old) ** step
    return moved / moved.sum(axis=-1, keepdims=True)


def forward(start, moves, emits, texts: list[np.ndarray]) -> np.ndarray:
    """log10 likelihood of every class sequence, all texts a step at a time."""
    lengths = np.array([len(x) for x in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    stream = np.concatenate([texts[k] for k in order]).astype(np.int64) if texts else np.empty(0, np.int64)
    lengths = lengths[order]
    first, out, by_class = np.cumsum(lengths) - lengths, np.zeros(len(texts)), emits.T
    a = np.tile(start, (len(texts), 1))
    live = len(texts) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), "right")
    for t, n in enumerate(live.tolist()):
        a = (a[:n] @ moves if t else a[:n]) * by_class[stream[first[:n] + t]]
        scale = a.sum(axis=1)
        out[:n] += np.log10(scale)
        a /= scale[:, None]
    result = np.empty(len(texts))
    result[order] = out
    return result


def _likelihoods(model):
    def run(batches):
        start, moves, emits, within = model.value
        for batch in batches:
            texts = [np.frombuffer(x, "<u2") for x in batch.column(1).to_pylist()]
            less = np.array([within[x].sum() for x in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array(forward(start, moves, emits, texts) - less)],
                ["doc_id", "held_out", "n_tokens", "seen", "logs", "classes_score"])
    return run


def score_texts(docs: DataFrame) -> DataFrame:
    """Per document its token counts, unigram score and model score, both in log10."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sc = docs.sparkSession.sparkContext
    counts = stored(docs.mapInArrow(_training_counts, "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = F.col("n") > total / FREQUENT
    top = counts.filter(frequent).toPandas().astype({"word": "int64", "n": "int64"})
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    lookup = sc.broadcast((words[order], np.log10(top["n"].to_numpy(float)[order] + 0.5)))

    def by_class(batches):
        for batch in batches:
            classes = word_classes(np.array(batch.column(0), np.int64).view(np.uint64))
            n = np.bincount(classes, np.array(batch.column(1), float), CLASSES)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(n),
                                              pa.array(np.bincount(classes, minlength=CLASSES))], ["k", "n", "v"])

    sizes = np.zeros((2, CLASSES))
    for r in (counts.mapInArrow(by_class, "k long, n double, v long").groupBy("k")
              .agg(F.sum("n").alias("n"), F.sum("v").alias("v")).collect()):
        sizes[:, r.k] = r.n, r.v
    encoded = stored(docs.mapInArrow(
        _encoder(lookup), "doc_id long, held_out boolean, n_tokens long, seen long, logs double, "
                          "classes binary, rare array<long>"), "encoded")
    share = (sizes[0] + 0.5) / (sizes[0] + 0.5).sum()
    within = np.log10(sizes[0] + 0.5 * (sizes[1] + 1))
    within[0] = np.log10(sizes[0, 0] + 0.5)   # the end is alone in its class
    model = sc.broadcast((*train(encoded, share), within))
    rare = (encoded.select("doc_id", F.explode("rare").alias("word"))
            .join(counts.filter(~frequent), "word", "left").groupBy("doc_id")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("also")))
    scored = encoded.select("doc_id", "classes", "held_out", "n_tokens", "seen", "logs").mapInArrow(
        _likelihoods(model), "doc_id long, held_out boolean, n_tokens long, seen long, logs double, "
                             "classes_score double")
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0))
    base = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("seen") + F.coalesce("also", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (logs - F.col("n_tokens") * base).alias("base_score"),
        (F.col("classes_score") + logs).alias("score"))
