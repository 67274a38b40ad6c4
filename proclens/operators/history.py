"""Long-term history: per process and minute, the figures worth keeping.

The history is a table of partial figures by UTC day. Each delivery of samples
appends the figures of those samples that the history does not know yet, and
reading adds the parts up. Every part lists its ticks, so samples that come
again are recognised even after the store has let them expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proclens.functions.columns import utc_day
from proclens.sources.store import SAMPLE_KEY, dedupe_samples
from proclens.sources.writer import partition_values, tasks_for

KEY = ["host", "pid", "create_time", "bucket_start"]
#: Columns of the stored parts.
PARTS_DDL = ("host string, pid long, create_time double, bucket_start timestamp, ticks array<double>, "
             "cpu_samples long, cpu_sum double, max_cpu double, max_rss long, max_fds long, "
             "last_ts double, name string, user_name string, day date")


def usage_parts(samples: DataFrame) -> DataFrame:
    """Figures of distinct samples per process and bucket, in the form that is stored.
    ``start`` is the time at which a sample's bucket begins."""
    cpu = F.col("cpu_percent").cast("double")
    parts = samples.groupBy("host", "pid", "create_time", "start").agg(
        F.collect_list("ts").alias("ticks"), F.count(cpu).alias("cpu_samples"),
        F.sum(cpu).alias("cpu_sum"), F.max(cpu).alias("max_cpu"), F.max("mem_rss").alias("max_rss"),
        F.max("num_fds").alias("max_fds"), F.max("ts").alias("last_ts"),
        F.max_by(F.struct("name", "user_name"), "ts").alias("latest"))
    return parts.select(
        "host", "pid", "create_time", F.timestamp_seconds("start").alias("bucket_start"), "ticks",
        "cpu_samples", "cpu_sum", "max_cpu", "max_rss", "max_fds", "last_ts", "latest.*",
        utc_day("start").alias("day"))


def add_to_history(spark: SparkSession, samples: DataFrame, path: str, bucket: int = 60) -> None:
    """Add a delivery of samples to the history at ``path``.

    Deliveries may come in any order, overlap or repeat. A history keeps to one
    ``bucket`` length. Only the days that the delivery spans are read.
    """
    start = F.floor(F.col("ts") / bucket) * bucket
    rows = dedupe_samples(
        samples.select(*SAMPLE_KEY, "create_time", "name", "user_name", "cpu_percent", "mem_rss", "num_fds",
                       start.alias("start")),
        together=["host", "pid", "create_time", "start"], tasks=tasks_for(spark, samples.count()))
    if partition_values(spark, path, "day"):
        day = utc_day(start)
        first, last = samples.agg(F.min(day), F.max(day)).first()
        known = spark.read.schema(PARTS_DDL).parquet(path).where(F.col("day").between(first, last))
        rows = rows.join(known.select("host", "pid", F.explode("ticks").alias("ts")), SAMPLE_KEY, "left_anti")
    (usage_parts(rows).hint("rebalance", "day")
     .write.mode("append").partitionBy("day").parquet(path))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history at ``path``, one row per process and bucket. Name and owner are
    those of the bucket's latest sample; figures without any value are null."""
    parts = spark.read.schema(PARTS_DDL).parquet(path)
    return parts.groupBy(*KEY).agg(
        F.max_by(F.struct("name", "user_name"), "last_ts").alias("latest"),
        F.sum(F.size("ticks")).alias("samples"), F.sum("cpu_samples").alias("cpu_samples"),
        F.try_divide(F.sum("cpu_sum"), F.sum("cpu_samples")).alias("avg_cpu"),
        F.max("max_cpu").alias("max_cpu"), F.max("max_rss").alias("max_rss"),
        F.max("max_fds").alias("max_fds"),
    ).select(*KEY, "latest.*", "samples", "cpu_samples", "avg_cpu", "max_cpu", "max_rss", "max_fds")
