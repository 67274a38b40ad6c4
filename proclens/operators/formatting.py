"""Readable labels for report rows, as the dashboard shows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proclens.functions.columns import time_of_day
from proclens.functions.labels import MIB, byte_label, cpu_label, proc_label
from proclens.operators.reports import _ranked


def add_labels(df: DataFrame, cpu: str = "avg_cpu", rss: str = "rss", name: str = "name",
               pid: str = "pid", ts: str = "last_ts") -> DataFrame:
    """Add ``cpu_label``, ``rss_label``, ``rss_mib``, ``proc_label`` and
    ``time_label`` computed from the named columns."""
    return df.withColumns({
        "cpu_label": cpu_label(cpu),
        "rss_label": byte_label(rss),
        "rss_mib": F.col(rss) / MIB,
        "proc_label": proc_label(name, pid),
        "time_label": time_of_day(ts),
    })


def format_report(scoped: DataFrame, limit: int = 10) -> DataFrame:
    """The CPU-hog leaderboard (top ``(host, name, pid)`` by unrounded mean
    CPU) with labels for CPU, peak memory, process and last-seen time."""
    groups = scoped.groupBy("host", "name", "pid").agg(
        F.avg(F.col("cpu_percent").cast("double")).alias("avg_cpu"),
        F.max("mem_rss").alias("rss"), F.max("ts").alias("last_ts"))
    order = [F.col("avg_cpu").desc_nulls_last(), F.col("host").asc_nulls_last(),
             F.col("name").asc_nulls_last(), F.col("pid").asc_nulls_last()]
    top = add_labels(_ranked(groups, order, limit))
    return top.select("rank", "host", "pid", "cpu_label", "rss_label", "rss_mib",
                      "proc_label", "time_label")
