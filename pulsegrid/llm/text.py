"""Words as every text operator here counts them.

A word is a run of characters other than the space and the ASCII controls
tab to carriage return; other Unicode spaces belong to words.
"""

from __future__ import annotations

#: One word, for Spark's and Python's regular expressions alike.
WORD = r"[^\x20\x09-\x0D]+"


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words of ``text`` with A-Z lower-cased; none for a null text.

    ``bytes`` methods touch ASCII only, which is exactly the rule of ``WORD``.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []
