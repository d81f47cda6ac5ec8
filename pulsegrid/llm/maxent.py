"""Scores of texts under a hashed maximum-entropy language model.

Words are classes within classes: a tree whose nodes split their words into
sixteen classes of about equal frequency. At each node on a word's path, a
softmax over the sixteen classes predicts which one follows. It starts from
the classes' plain frequencies and adds weights of three features of the real
words before: the last one (with the node, a word pair), the last two, and the
one before the last (a skip pair). Features share a hashed table.

All training text is counted once: how often each class follows each feature.
A weight is the logarithm of its count times a factor for the feature's
frequency. Tasks compute the gradients that fit these factors, on texts whose
own words are taken out of the counts. Words outside the most frequent
ones share a leaf, within which they follow their counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.text import lower_words
from pulsegrid.session import materialize

#: Ends every text and counts as a word.
END = b""
#: Words with a leaf of their own, at most; tasks hold them in memory.
HEAD_WORDS = 200_000
CLASSES, BANDS = 16, 16
#: The feature table has a row for every other training word, up to this many (32 MB when scoring).
MOST_ROWS = 1 << 21
SLICES = 64
#: Words computed together.
BATCH = 8192
#: Counts are kept as eighths of a binary logarithm, weights as 32nds.
COUNT_OF = (2 ** (np.arange(256) / 8) - 1).astype(np.float32)
#: log(1 + 2 n): a count's weight before its factor.
GAIN_OF = np.log1p(2 * COUNT_OF).astype(np.float32)
#: The same with one occurrence less, as a text's own words are taken out.
GAIN_BUT_ONE = np.log1p(2 * np.maximum(COUNT_OF - 1, 0)).astype(np.float32)
#: Exponentials of summed weights, given in 32nds; three weights of one byte each are summed.
EXP_OF = np.exp(np.arange(3 * 255 + 1) / 32).astype(np.float32)


def word_counts(docs: DataFrame, flush: int = 300_000) -> DataFrame:
    """(word, c) over all texts, each text's end included; counted in tasks before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(lower_words(text))
                found[END] += 1
                if len(found) > flush:
                    yield pd.DataFrame({"word": list(found), "c": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"word": list(found), "c": list(found.values())})

    return docs.select("text").mapInPandas(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


class Vocabulary(dict):
    """Leaves of the most frequent words; any other word has leaf 0."""

    def read(self, texts: list[list[bytes]]) -> np.ndarray:
        return np.fromiter(map(self.get, chain.from_iterable(texts), repeat(0)), np.int64, sum(map(len, texts)))


def head_words(counts: DataFrame, size: int = HEAD_WORDS) -> tuple[list[bytes], np.ndarray]:
    """Words frequent enough that there are at most ``size`` of them, most frequent first, with their counts.

    A histogram of the counts' logarithms gives the limit, so only these words leave the tasks.
    """
    band = F.floor(F.log2("c") * 16)
    found, least = 0, None
    for r in sorted(counts.groupBy(band.alias("band")).agg(F.count("*").alias("words")).collect(), reverse=True):
        found += r.words
        if found > size:
            break
        least = r.band
    rows = [] if least is None else counts.where(band >= least).collect()
    rows.sort(key=lambda r: (-r.c, bytes(r.word)))
    return [bytes(r.word) for r in rows], np.array([r.c for r in rows], float)


class ClassTree:
    """Nodes and classes on the path to each leaf, and the frequencies of each node's classes."""

    def __init__(self, mass: np.ndarray) -> None:
        edge, nodes = np.r_[0, np.cumsum(mass)], 0
        low, high, step = np.array([0]), np.array([len(mass)]), np.arange(1, CLASSES)
        paths, shares = [np.zeros((3, 0), np.int64)], [np.zeros((0, CLASSES))]
        while True:
            low, high = low[high - low > 1], high[high - low > 1]
            if not len(low):
                break
            # Equal shares of the node's mass, but at least one leaf for each class while leaves last, and never all for one.
            cut = np.searchsorted(edge, edge[low][:, None] + (edge[high] - edge[low])[:, None] * step / CLASSES)
            cut = np.minimum(np.maximum.accumulate(np.maximum(cut - step, low[:, None]), axis=1) + step, high[:, None] - 1)
            bounds = np.c_[low, cut, high]
            part = np.diff(edge[bounds], axis=1)
            shares.append(np.maximum(np.log(np.maximum(part, 1e-30) / part.sum(axis=1, keepdims=True)), -30))
            of = np.repeat(np.arange(len(low)), high - low)
            leaf = np.arange(len(of)) + (low - np.r_[0, np.cumsum(high - low)[:-1]])[of]
            paths.append(np.stack([leaf, nodes + of, (leaf[:, None] >= cut[of]).sum(axis=1)]))
            nodes += len(low)
            low, high = bounds[:, :-1].ravel(), bounds[:, 1:].ravel()
        leaf, node, child = np.concatenate(paths, axis=1)
        order = np.argsort(leaf, kind="stable")
        self.start = np.searchsorted(leaf[order], np.arange(len(mass) + 1))
        self.node, self.child = node[order].astype(np.int32), child[order].astype(np.int8)
        self.share = np.concatenate(shares).astype(np.float32)
        self.portion = np.exp(self.share)

    def steps(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all nodes on the leaves' paths: the place in ``leaves``, the node and the class taken there."""
        n = self.start[leaves + 1] - self.start[leaves]
        of = np.repeat(np.arange(len(leaves)), n)
        at = np.arange(len(of)) + (self.start[leaves] - np.cumsum(n) + n)[of]
        return of, self.node[at], self.child[at].astype(np.int64)


def contexts(leaves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashed features of each word (feature, word), from the two words before it in its text; texts start at ``first``."""
    begin = np.zeros(len(leaves), np.int64)
    begin[first] = first
    begin = np.maximum.accumulate(begin)
    at = np.arange(len(leaves))
    one, two = (np.where(at - k >= begin, leaves[at - k] + 1, 0).astype(np.uint64) for k in (1, 2))
    keys = np.stack([one, (one << np.uint64(20)) + two + np.uint64(1 << 42), two + np.uint64(1 << 41)])
    keys *= np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(29)
    return (keys * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)


def table_rows(context: np.ndarray, node: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Row of each feature at each node, in a table of ``size`` rows, a power of two."""
    salt = node.astype(np.uint32) * np.uint32(2246822519)
    for c in context:
        yield ((c ^ salt) * np.uint32(2654435761) >> np.uint32(33 - size.bit_length())).astype(np.intp)


def _texts(batch: pd.Series, size: int = 200) -> Iterator[tuple[int, list[list[bytes]]]]:
    for i in range(0, len(batch), size):
        yield i, [[*lower_words(x), END] for x in batch.iloc[i : i + size]]


def _steps(tree: ClassTree, leaves: np.ndarray, first: np.ndarray, size: int) -> Iterator[tuple]:
    """Steps of all words, a batch at a time: where the batch starts, the steps' words, nodes, classes and table rows."""
    context = contexts(leaves, first)
    for i in range(0, len(leaves), BATCH):
        of, node, child = tree.steps(leaves[i : i + BATCH])
        yield i, of, node, child, list(table_rows(context[:, i : i + BATCH].take(of, axis=1), node, size))


def count_features(docs: DataFrame, model, size: int, tasks: int) -> np.ndarray:
    """How often each class follows each feature (row, class) over all texts, as eighths of log2(1 + n)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, tree = model.value
        total = np.zeros(size * CLASSES, np.int32)
        for batch in batches:
            for _, texts in _texts(batch["text"]):
                first = np.cumsum([0, *map(len, texts)])[:-1]
                for _, _, _, child, rows in _steps(tree, v.read(texts), first, size):
                    for row in rows:
                        np.add.at(total, row * CLASSES + child, np.int32(1))
        for i, part in enumerate(total.reshape(SLICES, -1)):
            # One byte a count, and apart from them what large ones have beyond it.
            large = np.flatnonzero(part > 255)
            beyond = np.stack([large.astype(np.int32), part[large] - 255])
            yield pd.DataFrame({"slice": [i], "n": [np.minimum(part, 255).astype(np.uint8).tobytes()], "beyond": [beyond.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, n, beyond in zip(batch["slice"], batch["n"], batch["beyond"]):
                total[i] = total.get(i, 0) + np.frombuffer(n, np.uint8).astype(np.int64)
                large, rest = np.frombuffer(beyond, np.int32).reshape(2, -1)
                total[i][large] += rest
        for i, n in total.items():
            yield pd.DataFrame({"slice": [i], "n": [np.minimum(np.rint(8 * np.log2(1 + n)), 255).astype(np.uint8).tobytes()]})

    counted = docs.select("text").coalesce(tasks).mapInPandas(count, "slice int, n binary, beyond binary")
    parts = counted.repartition(16, "slice").mapInPandas(add, "slice int, n binary")
    table = np.zeros((SLICES, size * CLASSES // SLICES), np.uint8)
    for r in parts.collect():
        table[r.slice] = np.frombuffer(r.n, np.uint8)
    return table.reshape(size, CLASSES)


def bands(total: np.ndarray) -> np.ndarray:
    """Frequency band of features counted ``total`` times."""
    return np.minimum(np.log2(total + 1), BANDS - 1).astype(np.int64)


def fit_factors(docs: DataFrame, model, table: np.ndarray) -> np.ndarray:
    """A factor for each band, fitted to ``docs``, the counted texts, in one pass over all of them.

    Every batch of words gives a slope and a curvature at the factors that its
    task has by then, and the task goes on from the best factors for what it
    has read. The result is the best for the batches of all tasks together.
    """
    # Bands of the features with one occurrence less, as a text's own words are taken out.
    rest_bands = [bands(np.maximum(COUNT_OF[part].sum(axis=1) - 1, 0)).astype(np.uint8) for part in np.array_split(table, 64)]
    counted = docs.sparkSession.sparkContext.broadcast((table, np.concatenate(rest_bands)))

    def best(pull: np.ndarray, curve: np.ndarray) -> np.ndarray:
        # Factors that few words depend on stay near their start.
        return np.clip(np.linalg.solve(curve + 5 * np.eye(BANDS), pull + 5 * 0.4), 0, 1)

    def gradient(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (v, tree), (table, band_of) = model.value, counted.value
        pull, curve = np.zeros(BANDS), np.zeros((BANDS, BANDS))
        for batch in batches:
            for _, texts in _texts(batch["text"]):
                first = np.cumsum([0, *map(len, texts)])[:-1]
                for _, _, node, child, rows in _steps(tree, v.read(texts), first, len(table)):
                    factors, each, x, parts = best(pull, curve), np.arange(len(child)), tree.share.take(node, axis=0), []
                    factor_of = np.repeat(factors.astype(np.float32)[:, None], CLASSES, axis=1)
                    for row in rows:
                        n = table.take(row, axis=0)
                        gain = GAIN_OF.take(n, mode="clip")
                        gain[each, child] = GAIN_BUT_ONE.take(n[each, child])
                        band = band_of.take(row).astype(np.int64)
                        x += factor_of.take(band, axis=0) * gain
                        parts.append((band, gain))
                    # At most 69, so no exponential overflows.
                    p, ones = np.exp(x, out=x), np.ones(CLASSES, np.float32)
                    total = p @ ones
                    rest = [gain[each, child] - (p * gain) @ ones / total for _, gain in parts]
                    slope, bend = np.zeros(BANDS), np.zeros((BANDS, BANDS))
                    for i, (band, _) in enumerate(parts):
                        slope += np.bincount(band, rest[i], BANDS)
                        # The slopes' products stand for the curvature, which they equal on average.
                        for j in range(i + 1):
                            both = np.bincount(band * BANDS + parts[j][0], rest[i] * rest[j], BANDS * BANDS).reshape(BANDS, BANDS)
                            bend += both if i == j else both + both.T
                    pull += slope + bend @ factors
                    curve += bend
        yield pd.DataFrame({"cell": range(BANDS + BANDS * BANDS), "value": np.r_[pull, curve.ravel()]})

    sums = np.zeros(BANDS + BANDS * BANDS)
    for cell, value in docs.select("text").mapInPandas(gradient, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect():
        sums[cell] = value
    counted.unpersist()
    return best(sums[:BANDS], sums[BANDS:].reshape(BANDS, BANDS))


def feature_weights(table: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Weight of each class after each feature (row, class), in 32nds."""
    out = np.empty_like(table)
    for i in range(0, len(table), 1 << 15):
        part = table[i : i + (1 << 15)]
        out[i : i + (1 << 15)] = np.minimum(np.rint(32 * factors[bands(COUNT_OF[part].sum(axis=1))][:, None] * GAIN_OF[part]), 255)
    return out


def leaf_log_p(tree: ClassTree, weights: np.ndarray, leaves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 probability of each word's leaf after the words before it."""
    out = np.zeros(len(leaves))
    for i, of, node, child, rows in _steps(tree, leaves, first, len(weights)):
        x = np.zeros((len(node), CLASSES), np.uint16)
        for row in rows:
            x += weights.take(row, axis=0)
        # All sums are in the table; clipping only spares a slower check of that.
        total = np.einsum("ij,ij->i", EXP_OF.take(x, mode="clip"), tree.portion.take(node, axis=0))
        taken = x[np.arange(len(child)), child] / 32 + tree.share[node, child]
        n = min(BATCH, len(leaves) - i)
        out[i : i + n] = np.bincount(of, taken - np.log(total), n) / np.log(10)
    return out


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) under models learned from ``training`` (text).

    Returned are n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-0.1 word frequencies) and score (the maximum-entropy
    model), both log10 probabilities of the whole text with its end. A null
    text is an empty one; without training text, every token is unknown.
    """
    context = docs.sparkSession.sparkContext
    counts = materialize(word_counts(training))
    n_all, v_all = (x or 0 for x in counts.agg(F.sum("c"), F.count("*")).first())
    words, head = head_words(counts)
    # What all rarer words weigh together, unknown ones as one word more.
    rare_mass = n_all - head.sum() + 0.1 * (v_all - len(words) + 1)
    vocabulary, tree = Vocabulary((w, i + 1) for i, w in enumerate(words)), ClassTree(np.r_[rare_mass, head + 0.1])
    model = context.broadcast((vocabulary, tree))
    size = min(1 << max(n_all // 2, 1 << 12).bit_length(), MOST_ROWS)
    table = count_features(training, model, size, tasks=1 + n_all // 5_000_000)
    factors = fit_factors(training, model, table)
    weights = context.broadcast(feature_weights(table, factors))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (v, tree), log_c = model.value, np.r_[0, np.log10(head + 0.1)]
        for batch in batches:
            for i, texts in _texts(batch["text"]):
                leaves = v.read(texts)
                ends = np.cumsum([0, *map(len, texts)])
                found, first = leaves > 0, ends[:-1]
                log_p = leaf_log_p(tree, weights.value, leaves, first) - ~found * np.log10(rare_mass)
                parts = {
                    "n_tokens": np.diff(ends),
                    "n_known": np.add.reduceat(found, first, dtype=np.int64),
                    "words": np.add.reduceat(log_c[leaves], first),
                    "score": np.add.reduceat(log_p, first),
                }
                ids = batch["row_id"].to_numpy()[i : i + len(texts)]
                # No word holds a space, so these rows join no count.
                yield pd.DataFrame({"row_id": ids, "doc_id": batch["doc_id"].iloc[i : i + len(texts)].array, "word": [b" %d" % k for k in ids], "times": 0, **parts})
                every = [x for text in texts for x in text]
                rare = Counter(zip(np.repeat(ids, np.diff(ends))[~found].tolist(), (every[k] for k in np.flatnonzero(~found))))
                if rare:
                    rows, words = zip(*rare)
                    yield pd.DataFrame({"row_id": rows, "doc_id": None, "word": words, "times": list(rare.values()), "n_tokens": 0, "n_known": 0, "words": 0.0, "score": 0.0})

    schema = "row_id long, doc_id long, word binary, times long, n_tokens long, n_known long, words double, score double"
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text").mapInPandas(score, schema)
    c = F.coalesce("c", F.lit(0))
    total = (
        rows.join(counts, "word", "left")
        .groupBy("row_id")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.sum(F.when(c > 0, F.col("times")).otherwise(0))).alias("n_known"),
            F.sum("words").alias("words"),
            F.sum("score").alias("score"),
            F.sum(F.col("times") * F.log10(c + 0.1)).alias("rare"),
        )
    )
    return total.select(
        "doc_id", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("words") + F.col("rare") - F.col("n_tokens") * float(np.log10(n_all + 0.1 * (v_all + 1)))).alias("base_score"),
        (F.col("score") + F.col("rare")).alias("score"),
    )
