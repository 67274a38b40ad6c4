"""Fleet reports: sizing of machines, odd ones out, launches and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proclens.operators.load import successive_ticks
from proclens.sources.store import dedupe_samples

#: CPU percents are added up as whole numbers of this fraction, so that the order
#: of addition can't make equal loads differ.
CPU_UNIT = 1e-11


def _cpu_units() -> Column:
    return F.round(F.col("cpu_percent").cast("double") / CPU_UNIT).try_cast("long")


def _share_of_ticks(share: float, column: str) -> Column:
    """The smallest value that at least ``share`` of the group's rows don't exceed."""
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column})")


def host_sizing(samples: DataFrame) -> DataFrame:
    """Per host, the CPU and memory that all its processes need at one tick: usually
    (median), nearly always (95 % of ticks) and at the peak, and the program that
    drives the CPU peak.

    A null CPU share adds nothing. Of equal peaks the earliest counts; of
    programs with equal load the first by name, those without a name last.
    """
    rows = dedupe_samples(samples.select("host", "ts", "pid", "name", "cpu_percent", "mem_rss"))
    programs = rows.groupBy("host", "ts", "name").agg(
        F.coalesce(F.sum(_cpu_units()), F.lit(0)).alias("load"), F.sum("mem_rss").alias("rss"))
    ticks = programs.groupBy("host", "ts").agg(
        F.min(F.struct(-F.col("load"), F.col("name").isNull(), "name"))["name"].alias("name"),
        F.sum("load").alias("load"), F.sum("rss").alias("rss"))
    peak = F.min(F.struct(-F.col("load"), "ts", "name"))
    hosts = ticks.groupBy("host").agg(
        F.count("*").alias("ticks"), _share_of_ticks(0.5, "load").alias("cpu_p50"),
        _share_of_ticks(0.95, "load").alias("cpu_p95"), F.max("load").alias("cpu_peak"),
        _share_of_ticks(0.95, "rss").cast("long").alias("rss_p95"), F.max("rss").alias("rss_peak"),
        peak.alias("peak"))
    return hosts.select(
        "host", "ticks", *((F.col(c) * CPU_UNIT).alias(c) for c in ("cpu_p50", "cpu_p95", "cpu_peak")),
        "rss_p95", "rss_peak", F.col("peak.ts").alias("peak_ts"), F.col("peak.name").alias("peak_name"))


def program_outliers(samples: DataFrame) -> DataFrame:
    """Per program and host, mean CPU and memory, and how far they lie from those of
    the program's other hosts.

    A score is the distance from the median host, in units of the median distance.
    It is null without a value, or if at least half of the hosts are equal. Medians are
    values of a host: the lower one of the middle two.
    """
    rows = dedupe_samples(samples.select("host", "ts", "pid", "name", "cpu_percent", "mem_rss"))
    out = rows.groupBy("name", "host").agg(F.avg(F.col("cpu_percent").cast("double")).alias("avg_cpu"),
                                           F.avg("mem_rss").alias("avg_rss"))
    # Rounding takes away what the order of addition leaves in equal means.
    out = out.withColumns({"hosts": F.count("*").over(Window.partitionBy("name")),
                           "cpu": F.round("avg_cpu", 9), "rss": F.round("avg_rss", 3)})
    for x in ("cpu", "rss"):
        middle = "percentile_disc(0.5) WITHIN GROUP (ORDER BY {}) OVER (PARTITION BY name)"
        out = out.withColumn("off", F.col(x) - F.expr(middle.format(x)))
        out = out.withColumn("spread", F.expr(middle.format("abs(off)")))
        out = out.withColumn(f"{x}_score", F.when(F.col("spread") > 0, F.col("off") / F.col("spread")))
    return out.select("name", "host", "hosts", "avg_cpu", "cpu_score", "avg_rss", "rss_score")


def launches_by_parent(samples: DataFrame) -> DataFrame:
    """Which programs start which others: launches, hosts, share of the program's
    launches, and the first one.

    A process is ``(host, pid, create_time)``; its first sample counts as its
    launch. The parent is looked up at the same tick and is null if it isn't there.
    """
    launch = F.min_by(F.struct("ts", "ppid", "name"), "ts")
    launches = samples.groupBy("host", "pid", "create_time").agg(launch.alias("launch")).select(
        "host", "pid", "create_time", "launch.*")
    parents = samples.select("host", "ts", F.col("pid").alias("ppid"), F.col("name").alias("parent_name"))
    # Repeated samples of a parent repeat the launch; removing them here touches one row per process.
    known = launches.join(parents, ["host", "ts", "ppid"], "left").distinct()
    by_host = known.groupBy("parent_name", "name", "host").agg(
        F.count("*").alias("launches"), F.min("ts").alias("ts"))
    pairs = by_host.groupBy("parent_name", "name").agg(
        F.sum("launches").alias("launches"), F.count("*").alias("hosts"),
        F.min(F.struct("ts", "host")).alias("first"))
    share = F.col("launches") / F.sum("launches").over(Window.partitionBy("name"))
    return pairs.select("parent_name", "name", "launches", "hosts", share.alias("share"),
                        F.col("first.ts").alias("first_ts"), F.col("first.host").alias("first_host"))


def collector_outages(raw: DataFrame) -> DataFrame:
    """The times at which a host went unwatched: length, missed ticks, and how many
    processes lived through it (none: the machine was restarted).

    An outage lies between two successive ticks whose numbers don't follow each
    other. ``missed_ticks`` is null if the collector began to count anew.
    """
    ticks = successive_ticks(raw).where(F.col("before").isNotNull())
    follows = F.exists("numbers", lambda n: F.array_contains("before.numbers", n - 1))
    missed = F.array_min("numbers") - F.array_max("before.numbers") - 1
    outages = ticks.where(~follows).select(
        "host", F.col("before.ts").alias("from_ts"), F.col("ts").alias("to_ts"),
        F.when(missed >= 0, missed).alias("missed_ticks"))
    ends = outages.select("*", F.explode(F.array("from_ts", "to_ts")).alias("ts"))
    key = ["host", "from_ts", "to_ts", "missed_ticks"]
    processes = ends.join(raw.select("host", "ts", "pid", "start_time"), ["host", "ts"]).groupBy(
        *key, "pid", "start_time").agg((F.min("ts") < F.max("ts")).alias("survived"))
    return processes.groupBy(*key).agg(F.count_if("survived").alias("survivors")).select(
        "host", "from_ts", "to_ts", (F.col("to_ts") - F.col("from_ts")).alias("seconds"),
        "missed_ticks", "survivors", (F.col("survivors") == 0).alias("restarted"))
