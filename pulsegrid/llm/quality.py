"""Quality rules whose thresholds keep the loss of good documents under control.

Rules measure a text; labelled documents decide how strict each may be. For
every language and rule, cutoffs are tried from the loosest to the strictest:
one is certified when the exact binomial tail says that a false-rejection
rate above ``risk`` would hardly show so few rejected good documents. The
first cutoff that fails ends the trial, which needs no correction for the
number of cutoffs, and the error is divided by the number of (language, rule)
trials. DataFrame operations only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.text import WORD
from pulsegrid.session import materialize

#: Rule name to its cutoffs, loosest first; a text fails if its value is above the certified cutoff.
CUTOFFS = {
    "symbols_per_word": (2.5, 2.0, 1.5, 1.0, 0.6, 0.4, 0.3, 0.2, 0.1),
    "capital_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3),
    "repeat_share": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
    "dup_lines_share": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, whatever number of lambdas read it."""
    return F.transform(F.array(value), use)[0]


def _pairs(hashes: Column, step: int) -> Column:
    """Hash of each element with the one ``step`` further on."""
    return _bound(
        hashes,
        lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - step, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + step))
        ),
    )


def repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in ``words``, first occurrences included."""
    windows = _pairs(_pairs(_pairs(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)

    def covered(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        again = _bound(
            ordered,
            lambda s: F.filter(s, lambda x, k: (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h)),
        )
        starts = F.array_sort(F.transform(again, lambda x: x.i))
        # A window's words up to the next repeated window's start, 8 at most.
        spans = _bound(starts, lambda p: F.transform(p, lambda x, k: F.least(F.lit(8), F.coalesce(F.get(p, k + 1) - x, F.lit(8)))))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda a, x: a + x)

    return _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` without its text but with the measures of it; a null text measures as an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    length = F.length(text).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    stats = _bound(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    line_stats = _bound(
        lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))
    )
    n = F.greatest(F.col("n_words"), F.lit(1))
    return (
        docs.withColumn("w", stats)
        .withColumn("l", line_stats)
        .withColumn("word_chars", F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"))
        .withColumn("n_symbols", length - F.length(F.regexp_replace(text, "[#*$%&|<>]+", "")))
        .withColumn("capitals", length - F.length(F.regexp_replace(text, "[A-Z]+", "")))
        .select(
            "*", F.col("w.n_words").alias("n_words"), F.col("l.again").alias("n_dup_lines"),
            F.col("w.n_repeat_words").alias("n_repeat_words"),
        )
        .withColumn("symbols_per_word", F.col("n_symbols") / n)
        .withColumn("capital_share", F.col("capitals") / F.greatest(F.col("word_chars"), F.lit(1)))
        .withColumn("repeat_share", F.col("n_repeat_words") / n)
        .withColumn("dup_lines_share", F.col("n_dup_lines") / F.greatest(F.col("l.n"), F.lit(1)))
        .drop("w", "l", "capitals", "text")
    )


def _ln_gamma(x: Column) -> Column:
    """Stirling's series after a shift by 8, exact to about 1e-12 for x >= 1."""
    y = x + 8
    shift = sum((F.log(x + i) for i in range(1, 8)), F.log(x))
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k < n p; 1 otherwise.

    Terms fall from k downwards at least geometrically near the mean, so those
    more than 40 deviations below add nothing that a double could hold.
    """
    log_term = (
        _ln_gamma(n + 1) - _ln_gamma(k + 1) - _ln_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    steps = F.least(k, F.ceil(40 * F.sqrt(n * p)) + 40).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), steps),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct(
            (a.term * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"), (a["sum"] + a.term).alias("sum")
        ),
        lambda a: a["sum"],
    )
    return F.when(k < n * p, F.least(F.lit(1.0), F.exp(log_term) * total)).otherwise(F.lit(1.0))


def certified_cutoffs(labelled: DataFrame, risk: float = 0.05, error: float = 0.1, loss: float = 5.0) -> DataFrame:
    """(lang, rule, cutoff) from measured documents with ``quality`` 1 (good) or 0.

    With probability ``1 - error``, no rule rejects more than ``risk`` of the
    good documents of any language. Of a rule's certified cutoffs, the best is
    returned where losing a good document weighs ``loss`` times keeping a bad
    one, the loosest of equals.
    Too few labels certify nothing.
    """
    tried = [
        F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(cut).alias("cutoff"), (F.col(rule) > cut).alias("out"))
        for rule, cuts in CUTOFFS.items()
        for i, cut in enumerate(cuts)
    ]
    good, out = F.col("quality") == 1, F.col("out").cast("double")
    counts = (
        labelled.select("lang", "quality", F.inline(F.array(*tried)))
        .groupBy("lang", "rule", "step", "cutoff")
        .agg(
            F.count(F.when(good, 1)).cast("double").alias("n"),
            F.coalesce(F.sum(F.when(good, out)), F.lit(0.0)).alias("k"),
            F.coalesce(F.avg(F.when(~good, out)), F.lit(0.0)).alias("bad_out"),
        )
        .where("n > 0")
    )
    trials = F.size(F.collect_set(F.struct("lang", "rule")).over(Window.partitionBy()))
    in_turn = Window.partitionBy("lang", "rule").orderBy("step")
    tested = counts.withColumn("fails", (binomial_tail(F.col("k"), F.col("n"), risk) > error / trials).cast("int"))
    return (
        tested.withColumn("failed", F.sum("fails").over(in_turn))
        .where("failed = 0")
        .groupBy("lang", "rule")
        .agg(F.max_by("cutoff", F.struct(F.round(F.col("bad_out") - loss * F.col("k") / F.col("n"), 6), "cutoff")).alias("cutoff"))
    )


def apply_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.1) -> DataFrame:
    """Measures of every document with ``base_failed`` and ``kept``.

    Texts of under 20 words, or with over 30 % of their words in repeated
    8-word windows, fail outright; others fail by a certified cutoff of their
    language (null is a language). With probability ``1 - error``, all cutoffs
    together reject at most ``risk`` of any language's good documents. ``labels`` has doc_id and quality, 1 for
    good; null or missing labels teach nothing. Repeated rows stay rows of
    their own; empty tables give an empty result.
    """
    measured = materialize(text_measures(docs.select("doc_id", "text", "lang")))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = measured.withColumn("base_failed", base)
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = rows.where("not base_failed").select("doc_id", "lang", *CUTOFFS).join(known, "doc_id")
    limits = (
        certified_cutoffs(labelled, risk / len(CUTOFFS), error)
        .groupBy(F.col("lang").alias("of_lang"))
        .agg(*(F.min(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"max_{r}") for r in CUTOFFS))
    )
    above = [F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in CUTOFFS]
    fails = F.greatest(*above)
    return (
        rows.join(materialize(limits), F.expr("lang <=> of_lang"), "left")
        .withColumn("kept", ~F.col("base_failed") & ~fails)
        .drop("of_lang")
    )
