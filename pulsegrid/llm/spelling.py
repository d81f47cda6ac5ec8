"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

A sorted vocabulary is scanned as ranges of words that share their first
characters. For every word searched for, a range carries one row of the edit
matrix, of which only the three cells around the diagonal can hold a distance
of 0 or 1. Ranges split where neighbouring words' common prefixes end, the new
ones reuse the row so far, and a range is skipped as soon as its prefix is more
than one edit away.

The vocabulary is dealt to tasks in groups small enough for one scan. Two words
that are one edit apart agree before and after some stretch of positions that
holds the edit, so they meet in the group of the characters outside of it.
Stretches start as halves of a word and are halved again in groups that are
still too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.session import materialize

#: Words that one scan compares. A group of one position has fewer for any alphabet of up to this size.
GROUP_WORDS = 2000


def common_prefixes(letters: np.ndarray) -> np.ndarray:
    """Number of leading characters that each row of a character matrix shares with the row before it; 0 for the first."""
    same = letters[1:] == letters[:-1]
    return np.r_[0, np.where(same.all(1), letters.shape[1], np.argmin(same, axis=1))]


def near_pairs(words: list[str], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ordered pairs (i, j) of words one edit apart within a group, and the length of their common prefix.

    ``words`` are distinct within a group and sorted by ``group``, then by characters.
    """
    n = len(words)
    if not n:
        return (np.zeros(0, int),) * 3
    letters = np.array([*words, ""]).view(np.uint32).reshape(n + 1, -1)[:n]
    # Padding on both sides: a word has no character before its first and after its last.
    padded = np.pad(letters, ((0, 0), (1, 3)))
    shared = common_prefixes(letters)
    shared[np.r_[True, group[1:] != group[:-1]]] = -1
    size = np.char.str_len(np.array(words))
    bounds = np.append(np.flatnonzero(shared < 0), n)
    of_group = np.searchsorted(bounds, np.arange(n), side="right") - 1
    # One row for each searched word and range: distances of the range's prefix to one character less, as many and one more.
    word, first, last = np.arange(n), bounds[of_group], bounds[of_group + 1]
    less, equal, more = np.full(n, 2), np.zeros(n, int), np.ones(n, int)
    prefix, found, depth = np.zeros(n, int), [], 0
    while len(word):
        starts = np.append(np.flatnonzero(shared <= depth), n)
        a, b = np.searchsorted(starts, first), np.searchsorted(starts, last)
        row = np.repeat(np.arange(len(word)), b - a)
        at = np.arange(len(row)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[row]
        word, first, last, prefix = word[row], starts[at], starts[at + 1], prefix[row]
        less, equal, more = less[row], equal[row], more[row]
        letter = padded[first, depth + 1]
        ended = letter == 0
        away = size[word] - depth
        distance = np.select([away == -1, away == 0, away == 1], [less, equal, more], 2)
        hit = ended & (distance == 1)
        found.append((word[hit], first[hit], prefix[hit]))
        new_less = np.minimum(less + (padded[word, depth] != letter), equal + 1)
        new_equal = np.minimum(np.minimum(equal + (padded[word, depth + 1] != letter), more + 1), new_less + 1)
        new_more = np.minimum(more + (padded[word, depth + 2] != letter), new_equal + 1)
        depth += 1
        prefix = np.where(new_equal == 0, depth, prefix)
        go = ~ended & (np.minimum(np.minimum(new_less, new_equal), new_more) <= 1)
        word, first, last, prefix = word[go], first[go], last[go], prefix[go]
        less, equal, more = new_less[go], new_equal[go], new_more[go]
    return tuple(np.concatenate(x) for x in zip(*found))


def _keyed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``key``: the characters outside the stretch from ``low`` to before ``high`` of a pair's ``longer`` word."""
    return rows.withColumn("key", F.expr("concat_ws(':', longer, low, high, substring(word, 1, low), right(word, longer - high))"))


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice, for both halves of its stretch."""
    halves = F.expr("array(struct(low, (low + high) div 2 high), struct((low + high) div 2 low, high))")
    return _keyed(rows.select("word", "n", "longer", F.inline(halves)))


def scan_groups(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """Rows (word, n, longer, low, high, key) that bring any two near words of ``words`` (word, n) together under one key.

    No key has more than ``group_words`` words, unless its stretch is one
    position, which leaves fewer than the alphabet has letters.
    """
    size = F.length("word").cast("long")
    lengths = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
    rows = _halved(lengths.withColumns({"low": F.lit(0).cast("long"), "high": F.col("longer")}))
    done = []
    while True:
        rows = materialize(rows)
        large = rows.where("high - low > 1").groupBy("key").count().where(F.col("count") > group_words).select("key")
        large = materialize(large)
        if large.isEmpty():
            return reduce(DataFrame.union, done, rows)
        done.append(rows.join(large, "key", "left_anti").select(*rows.columns))
        rows = _halved(rows.join(large, "key", "left_semi"))


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, n_near, best_n, best) of the distinct words of ``words`` (word, n) that have near ones.

    ``best`` is the near word of largest ``n``, the first in code-point order if several have it.
    """

    def scan(rows: pd.DataFrame) -> pa.RecordBatch:
        rows = rows[rows["key"].duplicated(keep=False)]
        word, n = rows["word"].to_numpy(object), rows["n"].to_numpy()
        i, j, prefix = near_pairs(list(word), pd.factorize(rows["key"])[0])
        size = np.array([len(w) for w in word], int)
        longer, low, high = (rows[c].to_numpy()[i] for c in ("longer", "low", "high"))
        # Other groups can hold the pair too; it counts in that of its length and first differing position.
        here = (np.maximum(size[i], size[j]) == longer) & (low <= prefix) & (prefix < high)
        i, j = i[here], j[here]
        order = np.lexsort((j, -n[j], i))
        i, j = i[order], j[order]
        at, first, count = np.unique(i, return_index=True, return_counts=True)
        best = j[first]
        columns = [pa.array(word[at], pa.string()), pa.array(count), pa.array(n[best]), pa.array(word[best], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "best_n", "best"])

    def scan_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = batch.to_pandas()
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            whole = int((rows["key"] != rows["key"].iloc[-1]).sum())
            rest = rows.iloc[whole:]
            yield scan(rows.iloc[:whole])
        if rest is not None:
            yield scan(rest)

    grouped = scan_groups(words, group_words).repartition("key").sortWithinPartitions("key", "word")
    found = grouped.mapInArrow(scan_all, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("b")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("b.less")).alias("best_n"), "b.best")


def _with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form), whose links lead to ever more frequent words, with the last word of each chain as ``root``."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def document_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """(doc_id, word): every run of at least ``shortest`` Western letters in ``docs`` (doc_id, text), A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\u00C0-\u00FF]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", ascii_uppercase, ascii_lowercase))


def count_words(words: DataFrame, shortest: int = 7, least_n: int = 2) -> DataFrame:
    """(word, n) of the words that occur ``least_n`` times or more in ``words`` (word)."""
    long_enough = words.where(F.length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_n)


def variant_forms(words: DataFrame, factor: int = 10, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the distinct, non-null words of ``words`` (word, n).

    ``n_near`` counts the words one edit away. The most frequent of them, the first in
    code-point order if several are, is a word's ``form`` if it occurs at least
    ``factor`` times as often; otherwise ``form`` is null. ``root`` is where
    following the forms ends, the word itself if it has none.
    """
    words = materialize(words)
    near = near_words(words, group_words)
    is_form = F.col("best_n") >= factor * F.col("n")
    rated = materialize(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
        )
    )
    roots = _with_roots(rated.where("form is not null"))
    return rated.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
