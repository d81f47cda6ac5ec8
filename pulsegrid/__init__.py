"""pulsegrid: Spark jobs for store-availability monitoring series.

The library turns raw wide metric exports and a long-form readings feed into
a deduplicated, enriched per-metric series table, answers operational
questions over it (uptime, weekly patterns, distributions, anomalies, period
comparisons), and screens the chat assistant's conversations and rolls up its
model-usage costs.  Everything is expressed with Spark DataFrame operators so
that Catalyst plans it and the work spreads over the cluster.

Subpackages:

* ``functions`` - column expressions shared by the operators (rounding,
  IEEE division, calendar fields, periods, guard patterns, pricing).
* ``sources``   - readers and writers: the readings feed, raw export files,
  the headed-CSV availability table.
* ``operators`` - DataFrame -> DataFrame building blocks (deduplication,
  ordered-series numbering, enrichment, episodes, as-of matching, ...).
* ``plans``     - the reports and batch jobs, each a function of
  ``(spark, tables_root, ...)`` that reads the named tables and returns a
  DataFrame.
* ``streaming`` - Structured Streaming versions of the ingestion and live
  monitoring jobs.
"""

__version__ = "0.1.0"
