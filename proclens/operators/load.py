"""CPU time per account, and stretches of high load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proclens.functions.columns import utc_day
from proclens.operators.enrich import TICK, resolve_users
from proclens.sources.store import dedupe_samples

PROCESS = ["host", "pid", "create_time"]


def successive_ticks(samples: DataFrame) -> DataFrame:
    """Each tick ``(host, ts)`` with its tick ``numbers``, and ``before``, the same
    of the host's previous tick (null for its first one).

    The tick before is looked up within a day, and for the first tick of a day
    among the last ticks of earlier days, so no task holds a host's whole history.
    """
    ticks = samples.groupBy(*TICK).agg(F.collect_set("tick_no").alias("numbers")) \
        .withColumn("day", utc_day("ts"))
    tick = F.struct("ts", "numbers")
    earlier = ticks.groupBy("host", "day").agg(F.max_by(tick, "ts").alias("last")).select(
        "host", "day", F.lag("last").over(Window.partitionBy("host").orderBy("day")).alias("earlier"))
    before = F.lag(tick).over(Window.partitionBy("host", "day").orderBy("ts"))
    return (ticks.withColumn("before", before).join(earlier, ["host", "day"])
            .select(*TICK, "numbers", F.coalesce("before", "earlier").alias("before")))


def tick_lengths(samples: DataFrame) -> DataFrame:
    """Seconds since the host's previous tick, for each ``(host, ts, tick_no)``
    that directly follows it; ticks after a pause of the collector have no row."""
    return (successive_ticks(samples).select(*TICK, "before", F.explode("numbers").alias("tick_no"))
            .where(F.array_contains("before.numbers", F.col("tick_no") - 1))
            .select(*TICK, "tick_no", (F.col("ts") - F.col("before.ts")).alias("seconds")))


def with_cpu_seconds(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Add ``cpu_seconds`` to distinct ``rows`` of the readings ``raw``.

    A reading's load holds since the host's previous tick, so hosts count alike
    whatever their interval; after a pause of the collector it counts nothing.
    """
    spent = F.col("cpu_percent").cast("double") / 100 * F.col("seconds")
    return (rows.join(tick_lengths(raw), [*TICK, "tick_no"], "left")
            .withColumn("cpu_seconds", F.coalesce(spent, F.lit(0.0))).drop("seconds"))


def cpu_time_by_user(raw: DataFrame, users: DataFrame) -> DataFrame:
    """CPU seconds (see :func:`with_cpu_seconds`) and processes of each account per UTC day.

    Readings without a known account go to ``''``. Repeated rows count once.
    """
    rows = dedupe_samples(raw.select(*TICK, "tick_no", "pid", "start_time", "uid", "cpu_percent"))
    process = ["host", "pid", "start_time"]
    per_uid = (with_cpu_seconds(rows, raw)
               .groupBy(utc_day("ts").alias("day"), "uid", *process)
               .agg(F.sum("cpu_seconds").alias("cpu_seconds")))
    named = resolve_users(per_uid, users).withColumn("user_name", F.coalesce("user_name", F.lit("")))
    return (named.groupBy("day", "user_name", *process).agg(F.sum("cpu_seconds").alias("cpu_seconds"))
            .groupBy("day", "user_name")
            .agg(F.sum("cpu_seconds").alias("cpu_seconds"), F.count("*").alias("procs")))


def busy_rows(raw: DataFrame, threshold: float = 30) -> DataFrame:
    """Readings at or above ``threshold`` percent CPU; no other row can be part of a stretch."""
    return raw.where(F.col("cpu_percent") >= threshold).select(
        "host", "pid", F.col("start_time").cast("double").alias("create_time"), "tick_no", "ts",
        F.col("cpu_percent").cast("double").alias("cpu_percent"), "name")


def busy_stretches(busy: DataFrame, seconds: float = 30) -> DataFrame:
    """Stretches of consecutive ticks in :func:`busy_rows` (one row per process and
    tick) that last ``seconds`` or more."""
    order = Window.partitionBy(*PROCESS).orderBy("tick_no")
    return (busy.withColumn("stretch", F.col("tick_no") - F.row_number().over(order))
            .groupBy(*PROCESS, "stretch")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.max_by(F.struct("name"), "tick_no")["name"].alias("name"),
                 F.count("*").alias("samples"), F.avg("cpu_percent").alias("avg_cpu"),
                 F.max("cpu_percent").alias("peak_cpu"))
            .where(F.col("last_ts") - F.col("first_ts") >= seconds).drop("stretch"))
