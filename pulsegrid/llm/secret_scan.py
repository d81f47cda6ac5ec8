"""Find and redact secrets in texts.

Format rules find assignments, access keys and long hex strings. Random
strings without such a format are told from ordinary identifiers by two
character Markov models: of each run of 16 or more key characters, the part is reported
whose log-likelihood ratio favours the random one most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Whole runs of key characters; starts inside a run are ruled out at once.
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: A part of a run, up to its next sign.
PART = re.compile(r"[A-Za-z0-9]+[+/_=-]?|[+/_=-]")
#: Every assignment holds one of these once it is lower-cased.
KEYS = ("passw", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")
ALPHABETS = (
    "0123456789abcdef",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
)
SPANS = "array<struct<kind:string,start:int,end:int>>"


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans that the format rules find, by rule; those of one rule never overlap."""
    low = text.lower()
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12] if any(k in low for k in KEYS) else []
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found


def pair_counts(samples: list[str]) -> np.ndarray:
    """128 x 128 counts of neighbouring characters; 0 starts and ends a string."""
    codes = np.frombuffer(("\0" + "\0".join(samples) + "\0").encode("ascii", "replace"), np.uint8).astype(np.int64)
    return np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128).reshape(128, 128)


def random_samples(n: int = 2000, seed: int = 7) -> list[str]:
    """Random strings of 16 to 64 characters over the usual key alphabets."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list(a), rng.integers(16, 65))) for a in ALPHABETS for _ in range(n)]


def likelihood_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character pair, from both classes' counts."""

    def log_p(counts: np.ndarray) -> np.ndarray:
        # A pair not seen falls back on how often its second character comes at all.
        # Pairs seen once teach nothing: a secret among the ordinary words would vouch for itself.
        counts = np.maximum(counts - 1, 0)
        any_first = (counts.sum(0) + 0.5) / (counts.sum() + 64)
        return np.log((counts + 8 * any_first) / (counts.sum(1, keepdims=True) + 8))

    return log_p(random) - log_p(ordinary)


def fit_ratios(docs: DataFrame, sample_docs: int = 5000) -> np.ndarray:
    """Train both models on labelled strings.

    Random strings are generated; ordinary ones are the words of 8 or more key
    characters, outside any format rule's span, of the ``sample_docs``
    documents whose hashed text comes first. Only hashes and counts leave the
    tasks that read the texts.
    """
    hashed = docs.where("text is not null").select("text", F.xxhash64("text").alias("h"))
    first = [r.h for r in hashed.select("h").orderBy("h").limit(sample_docs).collect()]
    last = first[-1] if first else 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pairs of the texts before the last one and of the last one's copies; behind them, the number of texts.
        total = np.zeros((2, 128 * 128 + 1), np.int64)
        for batch in batches:
            for text, h in zip(batch["text"], batch["h"]):
                plain = HEX.sub(" ", ACCESS.sub(" ", ASSIGN.sub(" ", text)))
                total[int(h == last), :-1] += pair_counts(re.findall(r"[A-Za-z0-9+/_=-]{8,}", plain)).ravel()
                total[int(h == last), -1] += 1
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total.ravel()[cells]})

    total = np.zeros((2, 128 * 128 + 1), np.int64)
    counts = hashed.where(F.col("h") <= last).mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    for r in counts.collect():
        total.flat[r.cell] = r.n
    # Of the last text's copies, only as many count as the sample has room for.
    ordinary = total[0, :-1] + total[1, :-1] * first.count(last) // max(total[1, -1], 1)
    return likelihood_ratios(pair_counts(random_samples()), ordinary.reshape(128, 128))


def secret_finder(ratios: np.ndarray, least: float = 10.0) -> Callable[[str | None], list[tuple[str, int, int]]]:
    """A function that returns the spans (kind, start, end) of a text's secrets, by start and then kind.

    What format rules leave of a run of key characters is cut at its signs into
    parts. Neighbouring parts of 16 or more characters in all are random if their log-likelihood
    ratio is at least ``least``; those with the largest are taken. So a key is found
    behind a path or beside a hex string, and the path stays. Null and empty texts have no spans.
    """
    table = {chr(a) + chr(b): float(ratios[a, b]) for a in range(128) for b in range(128)}

    def ratio(s: str) -> float:
        return sum(map(table.__getitem__, map(str.__add__, s, s[1:])))

    def random_part(text: str, start: int, end: int) -> tuple[int, int] | None:
        """The part of a stretch with the largest ratio."""
        whole, best, found = f"\0{text[start:end]}\0", 0.0, None
        total, begin = 0.0, start
        for part in PART.finditer(text, start, end):
            a, b = part.span()
            # A few characters say little for either model; they stay with the key that they touch.
            here = ratio(whole[a - start : b - start + 1]) + min(2.0, 8.0 / (b - a))
            if total <= 0:
                total, begin = 0.0, a
            total += here
            if total > best:
                best, found = total, (begin, b)
        if found and found[1] - found[0] >= 16 and ratio(whole[found[0] - start : found[1] - start + 2]) >= least:
            return found
        return None

    def spans(text: str | None) -> list[tuple[str, int, int]]:
        if not text:
            return []
        found = base_spans(text)
        for run in RUN.finditer(text):
            a, b = run.span()
            found += [("hex", *m.span()) for m in HEX.finditer(text, a, b)]
            at = a
            for _, x, y in [*sorted((f for f in found if f[1] < b and a < f[2]), key=lambda f: f[1]), ("", b, b)]:
                if x - at >= 16 and (part := random_part(text, at, x)):
                    found.append(("random", *part))
                at = max(at, y)
        return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))

    return spans


def find_secrets(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with ``secret_spans``: kind, start and end in code points, by start and then kind."""

    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spans = secret_finder(ratios)
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans(x)] for x in batch])

    return docs.withColumn("secret_spans", F.pandas_udf(scan, SPANS, F.PandasUDFType.SCALAR_ITER)("text"))


def span_list(spans: str) -> F.Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def redact_secrets(docs: DataFrame, ratios: np.ndarray, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; overlapping spans become one mark.

    Only ``text`` changes, and ``n_chars`` where there is one.
    """

    def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
        out, at = [], 0
        for _, start, end in spans:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def redact(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        spans = secret_finder(ratios)
        for batch in texts:
            yield pd.Series([redacted(x, found) if (found := spans(x)) else x for x in batch], dtype=object)

    out = docs.withColumn("text", F.pandas_udf(redact, "string", F.PandasUDFType.SCALAR_ITER)("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
