"""Hourly figures of each process, so that questions about weeks need not read every sample.

Each stored hour has a rollup: per process, name and owner the sum and count of its
CPU samples and its peak memory. These add up to the same results as the samples
themselves. A question about a long window takes samples only for the hour in which
the window begins, and rollups for all later hours.

A rollup bears the stamp of the sample files it was made from. Once late samples
or a merge of files change an hour, its stamp no longer fits, and questions read that
hour's samples until :func:`roll_up` has run again. Results are thus never stale.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proclens.operators.scope import filter_user, hour_of
from proclens.sources.fs import hadoop_fs
from proclens.sources.store import dedupe_samples
from proclens.sources.writer import partition_values, tasks_for

KEY = ["host", "pid", "name", "user_name"]
SAMPLES_DDL = ("host string, ts double, pid long, name string, user_name string, cpu_percent double, "
               "mem_rss long, hour string")
ROLLUP_DDL = ("host string, pid long, name string, user_name string, cpu_sum double, cpu_n long, "
              "peak_rss long, hour string, stamp string")


def _stamps(spark: SparkSession, store: str) -> dict[str, str]:
    """For each stored hour, a stamp of its files: names, sizes and times of change."""
    stamps = {}
    for hour in partition_values(spark, store, "hour"):
        fs, folder = hadoop_fs(spark, f"{store}/hour={hour}")
        files, found = fs.listFiles(folder, True), []
        while files.hasNext():
            st = files.next()
            found.append(f"{st.getPath().getName()} {st.getLen()} {st.getModificationTime()}")
        stamps[hour] = f"s{zlib.crc32(chr(10).join(sorted(found)).encode()):08x}"
    return stamps


def _fresh(spark: SparkSession, rollups: str, stamps: dict[str, str]) -> set[str]:
    """The hours whose rollup was made from the files that are there now."""
    return {hour for hour in partition_values(spark, rollups, "hour")
            if stamps.get(hour) in partition_values(spark, f"{rollups}/hour={hour}", "stamp")}


def hourly_figures(samples: DataFrame, tasks: int | None = None) -> DataFrame:
    """Figures per hour, process, name and owner; repeated samples count once. ``tasks`` as in
    :func:`~proclens.sources.store.dedupe_samples`."""
    rows = dedupe_samples(samples.select(*KEY, "ts", "cpu_percent", "mem_rss", "hour"),
                          together=["hour", "host", "pid"], tasks=tasks)
    return rows.groupBy("hour", *KEY).agg(
        F.sum("cpu_percent").alias("cpu_sum"), F.count("cpu_percent").alias("cpu_n"),
        F.max("mem_rss").alias("peak_rss"))


def roll_up(spark: SparkSession, store: str, rollups: str) -> list[str]:
    """Bring ``rollups`` up to date with the hour-partitioned ``store``.

    Only hours whose files have changed are read; returns them.
    """
    stamps = _stamps(spark, store)
    due = sorted(stamps.keys() - _fresh(spark, rollups, stamps))
    if due:
        changed = spark.read.schema(SAMPLES_DDL).parquet(store).where(F.col("hour").isin(due))
        stamp = spark.createDataFrame([(h, stamps[h]) for h in due], "hour string, stamp string")
        (hourly_figures(changed, tasks_for(spark, changed.count())).join(F.broadcast(stamp), "hour").hint("rebalance", "hour")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", "stamp").parquet(rollups))
    return due


def long_window(spark: SparkSession, store: str, rollups: str, as_of: float, window: float,
                user: str | None = None) -> DataFrame:
    """Figures of each process since ``as_of - window``, one row per hour, name and owner.

    Samples are read for the hour in which the window begins and for hours without
    an up-to-date rollup.
    """
    cutoff = float(as_of) - float(window)
    stamps = {h: s for h, s in _stamps(spark, store).items() if h >= hour_of(cutoff)}
    whole = sorted(_fresh(spark, rollups, stamps) - {hour_of(cutoff)})
    single = sorted(stamps.keys() - set(whole))
    parts = []
    if single or not whole:
        rows = (spark.read.schema(SAMPLES_DDL).parquet(store) if stamps
                else spark.createDataFrame([], SAMPLES_DDL))
        rows = rows.where(F.col("hour").isin(single) & (F.col("ts") > cutoff))
        parts.append(hourly_figures(filter_user(rows, user)))
    if whole:
        current = F.concat("hour", "stamp").isin([h + stamps[h] for h in whole])
        rows = spark.read.schema(ROLLUP_DDL).parquet(rollups).where(F.col("hour").isin(whole) & current)
        parts.append(filter_user(rows, user).drop("stamp"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
