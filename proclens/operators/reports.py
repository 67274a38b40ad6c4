"""Dashboard reports over a scoped sample table.

All reports take the output of :func:`proclens.operators.scope.scope` (or a
table with the same columns). Aggregation is two-level wherever a figure is a
sum over processes: first per process (``host, pid``), which Spark combines
map-side before the shuffle, then over processes. The per-process key holds
``ts``-distinct rows only, so a single long-running process is bounded by the
number of ticks, not by the size of the fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proclens.functions.columns import epoch_to_timestamp, hour_key, round_half_up
from proclens.functions.listings import open_file_names
from proclens.operators.scope import SYSTEM_USERS, filter_user
from proclens.session import checkpoint_root

PROCESS = ["host", "pid"]


def _cpu() -> Column:
    return F.col("cpu_percent").cast("double")


def process_rollup(scoped: DataFrame, by=()) -> DataFrame:
    """Per process (``host, pid``): mean non-null CPU and peak resident memory.

    A reused pid is one row. ``by`` adds grouping columns in front.
    """
    keys = [*by, *PROCESS]
    return scoped.groupBy(*keys).agg(
        F.avg(_cpu()).alias("avg_cpu"),
        F.max("mem_rss").alias("peak_rss"))


def _summary_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("active_procs"),
            F.coalesce(F.sum("avg_cpu"), F.lit(0.0)).alias("total_cpu"),
            F.coalesce(F.sum("peak_rss"), F.lit(0)).cast("long").alias("total_rss")]


def summary(scoped: DataFrame) -> DataFrame:
    """One row: active processes, sum of per-process mean CPU, sum of peaks.

    Empty scope gives ``(0, 0.0, 0)``. Not the load at any instant: a process
    counts with its mean and its peak over the whole window.
    """
    return process_rollup(scoped).agg(*_summary_aggs())


def summary_by(scoped: DataFrame, *keys: str) -> DataFrame:
    """The summary per group of ``keys`` (e.g. per host); empty groups give no row."""
    return process_rollup(scoped, by=keys).groupBy(*keys).agg(*_summary_aggs())


def summary_by_host(scoped: DataFrame) -> DataFrame:
    """The summary for every host of the fleet at once."""
    return summary_by(scoped, "host")


def summary_by_user(scoped: DataFrame) -> DataFrame:
    """The user card for every account: processes, CPU and memory of its rows.

    A null owner is reported as ``''``.
    """
    named = scoped.withColumn("user_name", F.coalesce("user_name", F.lit("")))
    return summary_by(named, "user_name")


def _group_rollup(scoped: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and process: CPU sum and count, peak memory."""
    return scoped.groupBy(*keys, *PROCESS).agg(
        F.sum(_cpu()).alias("cpu_sum"), F.count(_cpu()).alias("cpu_n"),
        F.max("mem_rss").alias("peak_rss"))


def _group_figures(rolled: DataFrame, keys: list[str], instances: Column) -> DataFrame:
    return rolled.groupBy(*keys).agg(
        round_half_up(F.when(F.sum("cpu_n") > 0, F.sum("cpu_sum") / F.sum("cpu_n")), 2)
        .alias("avg_cpu"),
        F.max("peak_rss").alias("peak_rss"),
        instances.alias("instances"))


def group_stats(scoped: DataFrame, by=()) -> DataFrame:
    """Per ``(name, user_name)``: mean CPU over samples (2 decimals), peak
    single-sample memory and the number of distinct processes.

    Null names and owners form their own groups. The mean is over samples,
    not per process, so the figures are rolled up per process first and the
    instance count is the number of per-process rows.
    """
    keys = [*by, "name", "user_name"]
    rolled = _group_rollup(scoped, keys)
    return _group_figures(rolled, keys, F.count(F.lit(1)))


def summary_of_figures(figures: DataFrame) -> DataFrame:
    """:func:`summary` from the hourly figures of :mod:`proclens.operators.rollups`."""
    return (figures.groupBy(*PROCESS)
            .agg(F.try_divide(F.sum("cpu_sum"), F.sum("cpu_n")).alias("avg_cpu"), F.max("peak_rss").alias("peak_rss"))
            .agg(*_summary_aggs()))


def top_cpu_of_figures(figures: DataFrame, limit: int = 10) -> DataFrame:
    """:func:`top_cpu` from the hourly figures of :mod:`proclens.operators.rollups`."""
    keys = ["name", "user_name"]
    rolled = figures.groupBy(*keys, *PROCESS).agg(
        F.sum("cpu_sum").alias("cpu_sum"), F.sum("cpu_n").alias("cpu_n"), F.max("peak_rss").alias("peak_rss"))
    stats = _group_figures(rolled, keys, F.count(F.lit(1)))
    return _ranked(stats, _leaderboard_order("avg_cpu"), limit)


def approx_group_stats(scoped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`group_stats`, with the instance count from a HyperLogLog
    sketch (relative standard deviation ``rsd``) instead of a distinct count."""
    keys = ["name", "user_name"]
    return scoped.groupBy(*keys).agg(
        round_half_up(F.avg(_cpu()), 2).alias("avg_cpu"),
        F.max("mem_rss").alias("peak_rss"),
        F.greatest(F.lit(1), F.approx_count_distinct(F.struct(*PROCESS), rsd))
        .cast("long").alias("instances"))


def approx_summary(scoped: DataFrame) -> DataFrame:
    """The summary for long windows.

    The CPU and memory totals are sums over per-process figures, so they need
    one row per process whatever the window; on those rows a plain count is
    already the distinct process count. It is therefore exact here (within
    any error bound) and costs nothing beyond the rollup, whereas a sketch
    would add work and error. :func:`approx_group_stats` is where a sketch
    pays, because its other figures need no per-process level.
    """
    return summary(scoped)


def _ranked(df: DataFrame, order: list[Column], limit: int, by=()) -> DataFrame:
    """First ``limit`` rows by ``order`` with ``rank`` from 1, per ``by`` group.

    Without groups this is a distributed top-k (each task keeps its best
    ``limit`` rows); with groups the rank filter lets Spark cut each group to
    ``limit`` rows before the shuffle.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
        return ranked.select(*by, F.col("rank").cast("int"),
                             *[c for c in df.columns if c not in by])
    top = df.orderBy(*order).limit(int(limit))
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def _leaderboard_order(first: str) -> list[Column]:
    return [F.col(first).desc_nulls_last(), F.col("name").asc_nulls_last(),
            F.col("user_name").asc_nulls_last()]


def top_cpu(scoped: DataFrame, limit: int = 10) -> DataFrame:
    """Leaderboard of ``(name, user_name)`` by rounded mean CPU."""
    return _ranked(group_stats(scoped), _leaderboard_order("avg_cpu"), limit)


def top_memory(scoped: DataFrame, limit: int = 10) -> DataFrame:
    """Leaderboard of ``(name, user_name)`` by largest single memory sample."""
    return _ranked(group_stats(scoped), _leaderboard_order("peak_rss"), limit)


def top_cpu_by_host(scoped: DataFrame, limit: int = 10) -> DataFrame:
    """Per host, the top names and owners by mean CPU."""
    return _ranked(group_stats(scoped, by=["host"]), _leaderboard_order("avg_cpu"),
                   limit, by=["host"])


def top_memory_by_host(scoped: DataFrame, limit: int = 10) -> DataFrame:
    """Per host, the top names and owners by largest memory sample."""
    return _ranked(group_stats(scoped, by=["host"]), _leaderboard_order("peak_rss"),
                   limit, by=["host"])


def list_processes(scoped: DataFrame) -> DataFrame:
    """Processes ``(host, pid, name, user_name)`` with the last time seen,
    ordered by name. Host and pid follow in the order, so that the processes
    of a common name spread over many sort tasks. Exact copies do not change
    the result."""
    return (scoped.groupBy("host", "pid", "name", "user_name")
            .agg(F.max("ts").alias("last_seen"))
            .orderBy(F.col("name").asc_nulls_last(), "host", "pid"))


def list_users(scoped: DataFrame) -> DataFrame:
    """Distinct owners, null shown as ``''``, in code point order."""
    return (scoped.select(F.coalesce("user_name", F.lit("")).alias("user_name"))
            .distinct().orderBy("user_name"))


def user_groups(users: DataFrame) -> DataFrame:
    """Selector entries from :func:`list_users`: ``''`` dropped, every system
    account folded into one leading ``(__system, system)`` entry."""
    u = F.col("user_name")
    system = u.startswith("_")
    entries = users.where(u != "").select(
        F.when(system, F.lit(SYSTEM_USERS)).otherwise(u).alias("value"),
        F.when(system, F.lit("system")).otherwise(u).alias("label")).distinct()
    return entries.orderBy(F.when(F.col("value") == SYSTEM_USERS, 0).otherwise(1), "value")


def user_card(scoped_all_users: DataFrame, user: str | None = None) -> DataFrame:
    """The dashboard card: with a user, that user's active process count;
    without, the number of selector entries.

    ``scoped_all_users`` is the windowed table without a user filter.
    """
    if user:
        mine = filter_user(scoped_all_users, user)
        return mine.agg(F.lit(user).alias("label"),
                        F.count_distinct("host", "pid").cast("long").alias("value"))
    groups = user_groups(list_users(scoped_all_users))
    return groups.agg(F.lit("distinct users").alias("label"),
                      F.count(F.lit(1)).cast("long").alias("value"))


def timeline(samples: DataFrame) -> DataFrame:
    """Samples of one process in time order, CPU to 2 decimals."""
    return (samples.select("ts", round_half_up(_cpu(), 2).alias("cpu_percent"), "mem_rss")
            .orderBy("ts"))


def cpu_hogs(scoped: DataFrame, limit: int = 10) -> DataFrame:
    """Top ``(host, name, pid)`` by unrounded mean CPU, with peak memory in MB."""
    groups = scoped.groupBy("host", "name", "pid").agg(
        F.avg(_cpu()).alias("avg_cpu"),
        (F.max("mem_rss") / 1_000_000).alias("max_rss_mb"))
    order = [F.col("avg_cpu").desc_nulls_last(), F.col("host").asc_nulls_last(),
             F.col("name").asc_nulls_last(), F.col("pid").asc_nulls_last()]
    return _ranked(groups, order, limit)


def memory_growth(samples: DataFrame) -> DataFrame:
    """Resident memory history of one process as ``(t, rss_mb)`` in time order."""
    return (samples.orderBy("ts")
            .select(epoch_to_timestamp("ts").alias("t"),
                    (F.col("mem_rss") / 1_000_000).alias("rss_mb")))


def memory_growth_top(scoped: DataFrame, limit: int = 10) -> DataFrame:
    """Processes ``(host, pid, create_time)`` whose memory grew most between
    their first and last sample in scope. Exact copies do not change it.

    The aggregation over all samples keeps to numbers, so it runs as a hash
    aggregation; the name at the last sample is looked up for the ``limit``
    winners only, by a broadcast of those few rows. The winners are computed
    when this function is called.
    """
    proc = ["host", "pid", "create_time"]
    per_proc = scoped.groupBy(*proc).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min_by("mem_rss", "ts").alias("first_rss"),
        F.max_by("mem_rss", "ts").alias("last_rss"))
    growth = per_proc.select(
        *proc, "first_ts", "last_ts",
        ((F.col("last_rss") - F.col("first_rss")) / 1_000_000).alias("growth_mb"))
    order = [F.col("growth_mb").desc_nulls_last(), F.col("host").asc(), F.col("pid").asc(),
             F.col("create_time").asc()]
    # The winners are used three times below; checkpointing the few rows once
    # keeps the aggregation over all samples from running three times.
    checkpoint_root(scoped.sparkSession)
    top = _ranked(growth, order, limit).checkpoint(eager=True)
    last_rows = F.broadcast(top.select(*proc, F.col("last_ts").alias("ts")))
    names = (scoped.join(last_rows, on=[*proc, "ts"], how="left_semi")
             .select(*proc, "name").dropDuplicates(proc))
    return (top.join(F.broadcast(names), on=proc, how="left")
            .select("rank", *proc, "name", "first_ts", "last_ts", "growth_mb")
            .orderBy("rank"))


def fd_growth_top(scoped: DataFrame, limit: int = 10) -> DataFrame:
    """Processes whose open-file count grew most between their first and last
    sample that has one. Exact copies do not change it."""
    proc = ["host", "pid", "create_time"]
    latest = F.max_by(F.struct("name", "num_fds"), "ts")
    growth = (scoped.where(F.col("num_fds").isNotNull()).groupBy(*proc)
              .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                   F.min_by("num_fds", "ts").alias("first_fds"), latest.alias("latest"))
              .select(*proc, "latest.name", "first_ts", "last_ts", "latest.num_fds",
                      (F.col("latest.num_fds") - F.col("first_fds")).alias("growth")))
    order = [F.col("growth").desc(), *(F.col(c).asc() for c in proc)]
    return _ranked(growth, order, limit).select(
        "rank", *proc, "name", "first_ts", "last_ts", "num_fds", "growth")


def host_clock_skew(samples: DataFrame) -> DataFrame:
    """Each host's newest tick against the fleet's newest one and against the
    median of all hosts, which a single fast clock does not move."""
    newest = samples.groupBy("host").agg(F.max("ts").alias("newest_ts"))
    fleet = newest.agg(F.max("newest_ts").alias("top"),
                       F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY newest_ts)").alias("mid"))
    return newest.crossJoin(F.broadcast(fleet)).select(
        "host", "newest_ts", (F.col("top") - F.col("newest_ts")).alias("behind_newest"),
        (F.col("newest_ts") - F.col("mid")).alias("skew"))


#: States counted by :func:`status_by_host_hour`.
STATES = ("run", "sleep", "idle", "stop", "zombie")


def status_by_host_hour(samples: DataFrame) -> DataFrame:
    """Per host and UTC hour, distinct processes seen in each state. Hours with
    other states only keep their row. Exact copies do not change it."""
    per_process = (samples.withColumn("hour", hour_key("ts"))
                   .groupBy("host", "hour", "pid", "create_time")
                   .agg(*(F.max(F.coalesce(F.col("status") == s, F.lit(False))).alias(s)
                          for s in STATES)))
    return per_process.groupBy("host", "hour").agg(*(F.count_if(s).alias(s) for s in STATES))


def hourly_usage(samples: DataFrame) -> DataFrame:
    """Per host and UTC hour: distinct pids, sum of per-pid mean CPU, sum of
    per-pid peak memory, and the number of samples."""
    hourly = samples.withColumn("hour", hour_key("ts"))
    per_pid = hourly.groupBy("host", "hour", "pid").agg(
        F.avg(_cpu()).alias("avg_cpu"), F.max("mem_rss").alias("peak_rss"),
        F.count(F.lit(1)).alias("n"))
    return per_pid.groupBy("host", "hour").agg(
        F.count(F.lit(1)).alias("active_procs"),
        F.coalesce(F.sum("avg_cpu"), F.lit(0.0)).alias("total_cpu"),
        F.sum("peak_rss").cast("long").alias("total_rss"),
        F.sum("n").cast("long").alias("samples"))


def open_files(listings: DataFrame, raw: DataFrame) -> DataFrame:
    """Per host and file: how many processes held it open, when, and which one held the
    most handles at one time (ties: the earliest, then the smallest pid).

    Listings are taken apart before anything is shuffled; repeated ones count once.
    """
    handles = listings.select("host", "ts", "pid", F.posexplode(open_file_names("fds_output")).alias("line", "file"))
    held = handles.groupBy("host", "file", "pid", "ts").agg(F.count_distinct("line").alias("handles"))
    most = F.min(F.struct(-F.col("handles"), "ts", "pid"))
    files = held.groupBy("host", "file", "pid").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.max("handles").alias("peak_handles"),
        most.alias("most"))
    files = files.groupBy("host", "file").agg(
        F.count("*").alias("procs"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.max("peak_handles").alias("peak_handles"), F.min("most").alias("most")).select(
        "*", F.col("most.ts").alias("peak_ts"), F.col("most.pid").alias("peak_pid")).drop("most")
    names = raw.select("host", F.col("ts").alias("peak_ts"), F.col("pid").alias("peak_pid"),
                       F.col("name").alias("peak_name"))
    # Repeated readings repeat a file's row; there are far fewer of these than readings.
    return files.join(names, ["host", "peak_ts", "peak_pid"], "left").distinct().select(
        "host", "file", "procs", "first_ts", "last_ts", "peak_handles", "peak_ts", "peak_pid", "peak_name")
