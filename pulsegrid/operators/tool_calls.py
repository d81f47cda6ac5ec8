"""Answers many logged period questions in one pass over the enriched table.

A question is a filter by date, weekday and hours. The table is reduced once to
partial sums for each hour of each date, which are rolled up over all dates and
over all weekdays. Every filter then is a sum over at most 24 cells found by
key, so thousands of questions cost one scan and one join of small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.json import json_object, whole_number
from pulsegrid.functions.numeric import away

FILTER = ("date", "day_of_week", "hour_start", "hour_end")


def hour_cells(e: DataFrame) -> DataFrame:
    """Partial sums of the enriched rows ``e`` by (date, day_of_week, hour), and by these with null for all dates or all weekdays."""
    x = F.col("store_count")
    cells = e.groupBy(F.date_format("date", "yyyy-MM-dd").alias("date"), "day_of_week", "hour").agg(
        F.count("*").alias("n"), F.count_if("is_anomaly").alias("anomalies"), F.min(x).alias("least"), F.max(x).alias("most"),
        F.sum(x.cast("decimal(20,0)")).alias("total"), F.sum(x.cast("decimal(19,0)") * x).alias("squares"),
    )
    sets = [[F.col(c) for c in s] for s in (("date", "day_of_week", "hour"), ("date", "hour"), ("day_of_week", "hour"), ("hour",))]
    sums = [F.sum(c).alias(c) for c in ("n", "anomalies", "total", "squares")]
    return cells.groupingSets(sets, "date", "day_of_week", "hour").agg(*sums, F.min("least").alias("least"), F.max("most").alias("most"))


def answer_filters(filters: DataFrame, cells: DataFrame) -> DataFrame:
    """``filters`` (date, day_of_week, hour_start, hour_end; null keeps everything) with statistics of the rows each one keeps.

    Hours are inclusive and don't wrap past midnight. A filter that keeps no rows has counts of 0 and null statistics.
    """
    low, high = F.greatest(F.coalesce("hour_start", F.lit(0)), F.lit(0)), F.least(F.coalesce("hour_end", F.lit(23)), F.lit(23))
    hours = F.when(low <= high, F.sequence(low.cast("int"), high.cast("int"))).otherwise(F.array().cast("array<int>"))
    asked = filters.select(*FILTER).distinct().select("*", F.explode_outer(hours).alias("hour")).alias("a")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("date", "day_of_week", "hour")]
    n, total = F.sum("n"), F.sum("total")
    # Whole numbers up to the division, so the order of the sums doesn't matter.
    variance = (n * F.sum("squares") - total * total).cast("double") / n / (n - 1)
    return asked.join(cells.where("hour is not null").alias("c"), same[0] & same[1] & same[2], "left").groupBy(*[f"a.{c}" for c in FILTER]).agg(
        F.coalesce(n, F.lit(0)).alias("total_points"),
        F.coalesce(F.sum("anomalies"), F.lit(0)).alias("anomaly_count"),
        away(total.cast("double") / n, 0).alias("avg_count"),
        F.min("least").alias("min_count"),
        F.max("most").alias("max_count"),
        F.when(n > 1, away(F.sqrt(variance), 0)).alias("std_dev"),
    )


def _filter(period: Column, hour_start: str, hour_end: str) -> Column:
    """A filter from the fields of a logged question; what is no hour keeps nothing."""
    text = lambda k: F.when(period[k] != "", period[k])
    hour = lambda k: F.when(text(k).isNotNull(), F.coalesce(whole_number(period[k]), F.lit(-1)))
    end = F.when(hour(hour_end) < 0, F.lit(-1)).otherwise(hour(hour_end))
    start = F.when(hour(hour_start) < 0, F.lit(24)).otherwise(hour(hour_start))
    return F.struct(text("date").alias("date"), text("day_of_week").alias("day_of_week"), start.alias("hour_start"), end.alias("hour_end"))


def logged_questions(spans: DataFrame) -> DataFrame:
    """The distinct anomaly and comparison calls among ``spans``, one row for each period asked about.

    Adds ``side`` (``window``, ``a`` or ``b``), the filter's columns and ``logged_points``,
    the number of rows that the answer named at the time.
    """
    calls = spans.where(F.col("tool_name").isin("analyze_anomaly", "compare_periods")).distinct()
    calls = calls.select("*", json_object(F.col("input")).alias("q"), json_object(F.col("output")).alias("r")).where("q is not null")
    q, nested = F.col("q"), lambda c: F.from_json(c, "map<string,string>")
    only_hour = F.map_filter(q, lambda k, _: k.isin("date", "hour"))
    labels = [F.coalesce(q[f"label_{s}"], F.lit(f"Period {s.upper()}")) for s in "ab"]

    def side(name: str, asked: Column, answer: Column) -> Column:
        points = whole_number(nested(answer)["total_points"])
        return F.struct(F.lit(name).alias("side"), asked.alias("filter"), points.alias("logged_points"))

    window = F.array(side("window", _filter(only_hour, "hour", "hour"), F.col("r")["context"]))
    both = F.array(*[
        side(s, _filter(nested(q[f"period_{s}"]), "hour_start", "hour_end"), F.when(labels[0] != labels[1], F.col("r")[label]))
        for s, label in zip("ab", labels)
    ])
    sides = F.inline(F.when(F.col("tool_name") == "analyze_anomaly", window).otherwise(both))
    return calls.select("trace_id", "tool_name", "started_at", "input", sides).select("*", "filter.*").drop("filter")


def replay_calls(spans: DataFrame, e: DataFrame) -> DataFrame:
    """Every logged question answered anew from the enriched rows ``e`` of one metric, beside the number of rows named then."""
    asked = logged_questions(spans).alias("q")
    answers = answer_filters(asked, hour_cells(e)).alias("s")
    same = [F.col(f"q.{c}").eqNullSafe(F.col(f"s.{c}")) for c in FILTER]
    return asked.join(answers, same[0] & same[1] & same[2] & same[3]).select(
        "trace_id", "tool_name", "started_at", "input", "side", "total_points", "anomaly_count", "avg_count", "min_count",
        "max_count", "std_dev", "logged_points", (F.col("logged_points") == F.col("total_points")).alias("agrees"),
    )
