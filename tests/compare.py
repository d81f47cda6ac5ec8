"""Compare a Spark result with a DuckDB result: schema, row count and values."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame

TABLES = ("readings", "metric_exports", "hourly_history", "chat_turns", "traces", "generations", "tool_spans", "model_prices")

DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "BOOLEAN": "boolean",
}


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - v.utcoffset()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300) or abs(a - b) < 1e-12
    return a == b


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when equal)."""
    problems = []
    cur = con.execute(sql)
    duck_cols = [(d[0], str(d[1])) for d in cur.description]
    duck_rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    spark_cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if [c for c, _ in duck_cols] != [c for c, _ in spark_cols]:
        problems.append(f"columns differ: spark {spark_cols} duck {duck_cols}")
        return problems
    for (name, dt), (_, st) in zip(duck_cols, spark_cols):
        want = DUCK_TO_SPARK.get(dt, dt.lower())
        if want != st:
            problems.append(f"type of {name}: spark {st} duck {dt}")
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count spark {len(spark_rows)} duck {len(duck_rows)}")
        return problems
    s_sorted = sorted(spark_rows, key=_key)
    d_sorted = sorted(duck_rows, key=_key)
    bad = 0
    for a, b in zip(s_sorted, d_sorted):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark {a} duck {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
