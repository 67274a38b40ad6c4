"""proclens: process-telemetry analytics on Spark.

Tables and streams of per-process CPU and memory samples, collected once per
tick on every machine of a fleet, are normalised, enriched with users, probe
results and process trees, stored as hour-partitioned Parquet with retention,
and summarised into dashboard reports (summaries, leaderboards, timelines,
user and process lists).

Layout:

* ``proclens.sources``   – readers for the stored and raw tables, the
  hour-partitioned writer and retention.
* ``proclens.functions`` – column expressions (hour keys, rounding, labels,
  listing parsers, child lists).
* ``proclens.operators`` – DataFrame -> DataFrame operators.
* ``proclens.plans``     – runnable jobs ``(spark, data_dir, ...)`` that read the
  tables of a directory and return a result DataFrame.
* ``proclens.streaming`` – Structured Streaming versions of ingest and of the
  live dashboard.
"""

__version__ = "0.1.0"
