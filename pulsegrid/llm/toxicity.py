"""Toxicity scores from a small recurrent network over words and their characters.

Each word enters as a learned vector of itself and the mean of its character
trigrams' vectors. A gated recurrent unit reads a window of words in both
directions, attention pools its states, and a document's score is that of its
most toxic window. All overlapping windows of every text are scored. The
network is fitted in numpy on a bounded sample of labelled documents, learning
from each one's most toxic window since labels don't say where a text is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.text import lower_words

WINDOW, STRIDE = 32, 16
SIZE = 8
WORD_ROWS, TRIGRAM_ROWS = 1 << 14, 1 << 12
CACHED_WORDS = 300_000

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 3) -> Weights:
    rng = np.random.default_rng(seed)
    shapes = {"word": (WORD_ROWS, SIZE), "tri": (TRIGRAM_ROWS, SIZE), "att": (2 * SIZE,), "out": (2 * SIZE,), "bias": (1,)}
    shapes |= {f"{k}{d}": s for d in "fb" for k, s in (("in", (2 * SIZE, 3 * SIZE)), ("gate", (3 * SIZE,)), ("re", (SIZE, 3 * SIZE)))}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shapes.items()}
    return w | {k: w[k] * 0 for k in ("word", "tri", "gatef", "gateb", "bias", "att")}


def word_rows(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word's own vector, rows of all trigrams, and where each word's trigrams begin."""
    own = np.array([xxhash.xxh32_intdigest(w.strip(b".,;:!?()\"'")) % WORD_ROWS for w in words], np.int64)
    text = np.frombuffer(b"\n" + b"\n\n".join(words) + b"\n\n", np.uint8).astype(np.int64)
    tri = (text[:-2] * 961 + text[1:-1] * 31 + text[2:]) * 40503 % (1 << 20) % TRIGRAM_ROWS
    ends = np.cumsum([len(w) + 2 for w in words])
    return own, tri, np.r_[0, ends[:-1]]


def word_inputs(w: Weights, words: list[bytes]) -> np.ndarray:
    own, tri, first = word_rows(words)
    n = np.diff(np.r_[first, len(tri)])[:, None]
    return np.hstack([w["word"][own], np.add.reduceat(w["tri"][tri], first) / n]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(w: Weights, d: str, gates: np.ndarray, keep: np.ndarray | None, tape: list | None = None) -> np.ndarray:
    """States (time, window, SIZE) of direction ``d`` over the words' ``gates`` (time, window, 3 SIZE); ``keep`` is 0 at padding."""
    steps = range(len(gates)) if d == "f" else range(len(gates) - 1, -1, -1)
    h, out = np.zeros((gates.shape[1], SIZE), np.float32), np.empty((*gates.shape[:2], SIZE), np.float32)
    for t in steps:
        again = h @ w["re" + d]
        rz = _sigmoid(gates[t, :, : 2 * SIZE] + again[:, : 2 * SIZE])
        r, z = rz[:, :SIZE], rz[:, SIZE:]
        n = np.tanh(gates[t, :, 2 * SIZE :] + r * again[:, 2 * SIZE :])
        new = n + z * (h - n)
        if keep is not None:
            new = h + keep[t] * (new - h)
        if tape is not None:
            tape.append((t, h, r, z, n, again[:, 2 * SIZE :]))
        out[t] = h = new
    return out


def _pooled(w: Weights, states: np.ndarray, keep: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    e = np.exp(states @ w["att"])
    if keep is not None:
        e *= keep[..., 0]
    a = e / (e.sum(0) + 1e-9)
    return a, np.einsum("tb,tbk->bk", a, states)


def window_logits(w: Weights, gates: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """Logit of each window in ``at`` (window, time): rows of ``gates``, -1 for padding."""
    at = at.T
    keep = (at >= 0)[..., None].astype(np.float32) if (at < 0).any() else None
    states = np.concatenate([_read(w, d, gates[d][at], keep) for d in "fb"], axis=2)
    return _pooled(w, states, keep)[1] @ w["out"] + w["bias"]


def window_starts(n: int) -> np.ndarray:
    """Starts of the overlapping windows over ``n`` words; the last one ends with the text."""
    return np.unique(np.r_[np.arange(0, max(1, n - WINDOW), STRIDE), max(0, n - WINDOW)])


def _windows(n_words: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all windows (window, time), -1 for padding, and each text's first window."""
    starts = [window_starts(n) for n in n_words]
    first = np.cumsum([0, *map(len, starts)])
    base = np.repeat(np.cumsum([0, *n_words])[:-1], np.diff(first))
    at = np.concatenate(starts)[:, None] + np.arange(WINDOW)
    return np.where(at < np.repeat(n_words, np.diff(first))[:, None], at + base[:, None], -1), first[:-1]


class Scorer(dict):
    """Scores texts; a word's inputs to the network are computed once while the word is kept."""

    def __init__(self, w: Weights) -> None:
        self.w, self.new, self.gates = w, [], {d: np.zeros((0, 3 * SIZE), np.float32) for d in "fb"}

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = row = len(self)
        return row

    def _rows(self, words: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.gates = {d: g[:0] for d, g in self.gates.items()}
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            x, self.new = word_inputs(self.w, self.new), []
            self.gates = {d: np.vstack([g, x @ self.w["in" + d] + self.w["gate" + d]]) for d, g in self.gates.items()}
        return rows

    def all_logits(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Logits of all windows of texts given as words, and each text's first window; without words, it has one of padding."""
        rows = np.r_[self._rows([x for words in texts for x in words]), -1]
        at, first = _windows([len(x) for x in texts])
        at, short = rows[at], (at < 0).any(axis=1)
        out = np.empty(len(at), np.float32)
        gates = self.gates if len(self.gates["f"]) else {d: np.zeros((1, 3 * SIZE), np.float32) for d in "fb"}
        for some in (np.flatnonzero(short), np.flatnonzero(~short)):
            for i in range(0, len(some), 2048):
                out[some[i : i + 2048]] = window_logits(self.w, gates, at[some[i : i + 2048]])
        return out, first

    def logits(self, texts: list[list[bytes]]) -> np.ndarray:
        """Largest window logit of each text."""
        return np.maximum.reduceat(*self.all_logits(texts))


def gradients(w: Weights, words: list[bytes], at: np.ndarray, y: np.ndarray) -> Weights:
    """Gradient of the mean log loss over windows ``at`` of ``words`` with labels ``y``."""
    own, tri, first = word_rows(words)
    lengths = np.diff(np.r_[first, len(tri)])
    x = word_inputs(w, words)
    at = at.T
    keep, tapes = (at >= 0)[..., None].astype(np.float32), {"f": [], "b": []}
    states = np.concatenate([_read(w, d, (x @ w["in" + d] + w["gate" + d])[at], keep, tapes[d]) for d in "fb"], axis=2)
    a, pooled = _pooled(w, states, keep)
    off = ((_sigmoid(pooled @ w["out"] + w["bias"]) - y) / len(y)).astype(np.float32)
    g = {"bias": off.sum(keepdims=True), "out": off @ pooled}
    to_pool = off[:, None] * w["out"]
    to_score = a * (np.einsum("tbk,bk->tb", states, to_pool) - (pooled * to_pool).sum(1))
    g["att"] = np.einsum("tb,tbk->k", to_score, states)
    to_states = a[..., None] * to_pool + to_score[..., None] * w["att"]
    to_x = np.zeros_like(x)
    for d, cut in (("f", slice(0, SIZE)), ("b", slice(SIZE, 2 * SIZE))):
        back, to_re, to_gates = np.zeros((at.shape[1], SIZE), np.float32), np.zeros_like(w["re" + d]), np.zeros((*at.shape, 3 * SIZE), np.float32)
        for t, h, r, z, n, again in reversed(tapes[d]):
            to_h = back + to_states[t][:, cut]
            new = to_h * keep[t]
            to_n = new * (1 - z) * (1 - n * n)
            to_gates[t] = np.hstack([to_n * again * r * (1 - r), new * (h - n) * z * (1 - z), to_n])
            to_again = np.hstack([to_gates[t][:, : 2 * SIZE], to_n * r])
            to_re += h.T @ to_again
            back = to_h * (1 - keep[t]) + new * z + to_again @ w["re" + d].T
        each = np.zeros((len(x), 3 * SIZE), np.float32)
        np.add.at(each, at[at >= 0], to_gates[at >= 0])
        g |= {"re" + d: to_re, "gate" + d: each.sum(0), "in" + d: x.T @ each}
        to_x += each @ w["in" + d].T
    g["word"], g["tri"] = np.zeros_like(w["word"]), np.zeros_like(w["tri"])
    np.add.at(g["word"], own, to_x[:, :SIZE])
    np.add.at(g["tri"], tri, np.repeat(to_x[:, SIZE:] / lengths[:, None], lengths, axis=0))
    return g


def fit(texts: list[list[bytes]], y: np.ndarray, rounds: int = 10, warm_up: int = 5, batches: int = 24, batch: int = 128, rate: float = 0.01, seed: int = 3) -> Weights:
    """Fit the network to texts given as words.

    The ``warm_up`` rounds read random windows of the texts, later ones each
    text's most toxic window. Three in ten texts of a batch are toxic, if both classes
    exist. Only words of three or more texts get a vector of their own; others
    would let the network recognise single texts.
    """
    rng, w = np.random.default_rng(seed), new_weights(seed)
    m, v, step = {k: x * 0 for k, x in w.items()}, {k: x * 0 for k, x in w.items()}, 0
    keep = np.array([i for i, x in enumerate(texts) if x], int)
    if not len(keep):
        return w
    texts, y = [texts[i] for i in keep], y[keep]
    words = [x for t in texts for x in t]
    at, first = _windows([len(t) for t in texts])
    often = np.zeros(WORD_ROWS, int)
    for t in texts:
        often[np.unique(word_rows(t)[0])] += 1
    share = np.where(y == 1, 0.3 / max(1, (y == 1).sum()), 0.7 / max(1, (y != 1).sum()))
    for r in range(rounds):
        if r >= warm_up:
            each = Scorer(w).all_logits(texts)[0]
            top = np.array([a + np.argmax(each[a:b]) for a, b in zip(first, np.r_[first[1:], len(each)])])
        for _ in range(batches):
            some = rng.choice(len(texts), batch, p=share / share.sum())
            n_windows = np.diff(np.r_[first, len(at)])[some]
            pick = top[some] if r >= warm_up else first[some] + (rng.random(batch) * n_windows).astype(int)
            used, inverse = np.unique(at[pick], return_inverse=True)
            inverse = inverse.reshape(batch, WINDOW) - int(used[0] < 0)
            g = gradients(w, [words[i] for i in used if i >= 0], inverse, y[some])
            g["word"][often < 3] = 0
            step += 1
            for k in w:
                m[k] += 0.1 * (g[k] - m[k])
                v[k] += 0.01 * (g[k] ** 2 - v[k])
                w[k] = w[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[list[list[bytes]], np.ndarray]:
    """All words and the labels of up to ``per_class`` documents a class, those with the least hashed ids."""
    ids = [labels.where(F.col("toxic") == y).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    rows = docs.select("doc_id", "text").join(ids[0].union(ids[1]), "doc_id").select("text", "toxic").collect()
    rows.sort(key=lambda r: (r.text or "", r.toxic))
    return [lower_words(r.text) for r in rows], np.array([r.toxic for r in rows], np.float32)


def fit_documents(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> Weights:
    """Fit on the whole texts of at most ``2 * per_class`` labelled documents (``labels``: doc_id, toxic)."""
    return fit(*labelled_sample(docs, labels, per_class))


def toxicity_of(text: str, w: Weights) -> Column:
    """Toxicity between 0 and 1 of the texts in a column; a null or empty text scores as one without words."""
    weights = SparkSession.active().sparkContext.broadcast(w)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(weights.value)
        for batch in texts:
            some = [scorer.logits([lower_words(x) for x in batch.iloc[i : i + 200]]) for i in range(0, len(batch), 200)]
            yield pd.Series(_sigmoid(np.concatenate(some).astype(np.float64)) if some else [], dtype=float)

    return F.pandas_udf(score, "double", F.PandasUDFType.SCALAR_ITER)(text)


def score_documents(docs: DataFrame, w: Weights) -> DataFrame:
    """``docs`` with the column ``toxicity`` (see :func:`toxicity_of`), in place of one that they may have."""
    return docs.withColumn("toxicity", toxicity_of("text", w))
