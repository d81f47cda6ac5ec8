"""Model-call pricing from token counts and a USD-per-million price list.

Input cost counts cache reads at the cache-read price and only the rest of
the input (never below zero) at the input price; cache writes have their own
price.  Costs are computed in decimal arithmetic and converted to double
once, so sums do not depend on the order of addition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_COLUMNS = ("input_tokens", "output_tokens", "cache_write_tokens", "cache_read_tokens")
PRICE_COLUMNS = ("input", "output", "cache_write", "cache_read")
PER_TOKENS = 1_000_000


def tokens(col: str) -> Column:
    """A token count with null as 0."""
    return F.coalesce(F.col(col), F.lit(0)).cast("long")


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def _per_million(amount: Column) -> Column:
    """USD from token-price products: exact ``decimal(28,12)`` (no digit is lost,
    since prices have 4 decimals)."""
    return amount.cast("decimal(20,4)") / F.lit(PER_TOKENS).cast("decimal(7,0)")


def _price(prefix: str, name: str) -> Column:
    """A price with an unknown model (null price) as 0."""
    return F.coalesce(F.col(prefix + name), F.lit(0).cast("decimal(10,4)"))


def input_cost_dec(prefix: str = "p_") -> Column:
    regular = F.greatest(tokens("input_tokens") - tokens("cache_read_tokens"), F.lit(0))

    def price(name: str) -> Column:
        return _price(prefix, name)

    return _per_million(
        _dec(regular) * price("input")
        + _dec(tokens("cache_write_tokens")) * price("cache_write")
        + _dec(tokens("cache_read_tokens")) * price("cache_read")
    )


def output_cost_dec(prefix: str = "p_") -> Column:
    price = _price(prefix, "output")
    return _per_million(_dec(tokens("output_tokens")) * price)
