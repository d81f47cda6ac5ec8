"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this module is a SELECT over the input
tables registered as views under their names.  Files may use the shared
building blocks ``observations`` (one reading per metric and timestamp) and
``enriched`` (the enriched table computed with whole-metric windows), which
are prepended as common table expressions.  Tests run these against DuckDB
and compare with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"
_BLOCKS = ("observations", "enriched")


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(name: str) -> str:
    body = _read(name)
    ctes = []
    if "enriched" in body:
        ctes = ["observations", "enriched"]
    elif "observations" in body:
        ctes = ["observations"]
    if not ctes:
        return body
    prefix = ",\n".join(f"{c} AS (\n{_read(c)}\n)" for c in ctes)
    if body[:4].upper() == "WITH":
        return f"WITH {prefix},\n{body[4:].lstrip()}"
    return f"WITH {prefix}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {
        p.stem: reference_sql(p.stem)
        for p in sorted(_HERE.glob("*.sql"))
        if p.stem not in _BLOCKS
    }
