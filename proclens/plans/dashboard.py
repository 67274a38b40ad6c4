"""Dashboard questions over the stored samples of a data folder.

Each job reads ``proc_metrics`` and ``legacy_metrics`` by column name and
answers one question for the trailing window ending at ``as_of`` (default
2026-03-10T00:00:00Z). Jobs about one process take ``host`` and ``pid``;
left out, they follow the process with the most samples in the question's
scope, chosen inside the plan (no round trip to the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proclens.functions.children import parse_children
from proclens.functions.columns import hour_key
from proclens.operators import applications, fleet, history, reports
from proclens.operators.formatting import format_report as labels
from proclens.operators.scope import (DEFAULT_AS_OF, DEFAULT_WINDOW, filter_user,
                                      scope, trailing_window)
from proclens.plans.tables import store
from proclens.schema import SAMPLE_COLUMNS, STORE_COLUMNS
from proclens.session import new_work_dir
from proclens.sources.store import dedupe_samples, load_store, table_path

WEEK = 604800
DAY = 86400
HOUR = 3600


def load_metrics_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row of both generations, typed: children parsed into an
    array, ``hour`` derived from ``ts``."""
    m = store(spark, data_dir)
    return m.select(*[parse_children("children").alias("children") if c == "children"
                      else F.col(c) for c in STORE_COLUMNS],
                    hour_key("ts").alias("hour"))


def union_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both generations unioned by column name, duplicates kept."""
    return store(spark, data_dir)


def dedupe_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``(host, ts, pid)``, without the storage column ``src_file``."""
    return dedupe_samples(store(spark, data_dir).select(*SAMPLE_COLUMNS))


def trailing_window_rows(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                         window: float = DEFAULT_WINDOW) -> DataFrame:
    """Samples newer than ``as_of - window``: ``(host, ts, pid, user_name)``."""
    m = trailing_window(store(spark, data_dir), as_of, window)
    return dedupe_samples(m.select("host", "ts", "pid", "user_name"))


def filter_user_rows(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    """Samples of one account, all system accounts or everyone, any time."""
    m = store(spark, data_dir).select("host", "ts", "pid", "user_name")
    return dedupe_samples(filter_user(m, user))


def _busiest_process(scoped: DataFrame) -> DataFrame:
    """One row ``(host, pid)``: the process with the most samples in scope."""
    return (scoped.groupBy("host", "pid").agg(F.count_distinct("ts").alias("ticks"))
            .orderBy(F.col("ticks").desc(), "host", "pid").limit(1)
            .select("host", "pid"))


def _one_process(m: DataFrame, host: str | None, pid: int | None) -> DataFrame:
    if host is not None and pid is not None:
        return m.where((F.col("host") == host) & (F.col("pid") == int(pid)))
    target = _busiest_process(m.select("host", "pid", "ts"))
    return m.join(F.broadcast(target), on=["host", "pid"], how="left_semi")


def filter_pid_rows(spark: SparkSession, data_dir: str, host: str | None = None,
                    pid: int | None = None) -> DataFrame:
    """Every sample of one process id on one host across its whole history."""
    m = store(spark, data_dir).select("host", "ts", "pid", "name", "create_time",
                                      "cpu_percent", "mem_rss")
    rows = dedupe_samples(_one_process(m, host, pid))
    return rows.select("ts", "name", "create_time", "cpu_percent", "mem_rss")


def _scoped(spark, data_dir, as_of, window, user, dedupe=True, columns=None):
    # The window comes before the choice of columns, while the partition column
    # that lets it skip hour folders is still there.
    rows = scope(store(spark, data_dir), as_of, window, user, dedupe=False)
    if columns:
        rows = rows.select(*columns)
    return dedupe_samples(rows) if dedupe else rows


_FIGURES = ["host", "ts", "pid", "user_name", "cpu_percent", "mem_rss"]
_GROUPS = ["host", "ts", "pid", "name", "user_name", "cpu_percent", "mem_rss"]


def process_rollup(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                   window: float = DEFAULT_WINDOW, user: str | None = None) -> DataFrame:
    """Per process: mean CPU and peak resident memory."""
    return reports.process_rollup(_scoped(spark, data_dir, as_of, window, user, columns=_FIGURES))


def summary(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
            window: float = DEFAULT_WINDOW, user: str | None = None) -> DataFrame:
    """The dashboard headline: active processes, total CPU, total memory."""
    return reports.summary(_scoped(spark, data_dir, as_of, window, user, columns=_FIGURES))


def summary_by_host(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                    window: float = DEFAULT_WINDOW, user: str | None = None) -> DataFrame:
    """The headline figures for every host at once."""
    return reports.summary_by_host(_scoped(spark, data_dir, as_of, window, user, columns=_FIGURES))


def summary_by_user(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                    window: float = DEFAULT_WINDOW) -> DataFrame:
    """The headline figures for every owner at once."""
    return reports.summary_by_user(_scoped(spark, data_dir, as_of, window, None, columns=_FIGURES))


def group_stats(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                window: float = DEFAULT_WINDOW, user: str | None = None) -> DataFrame:
    """Per name and owner: mean CPU, peak memory, process instances."""
    return reports.group_stats(_scoped(spark, data_dir, as_of, window, user, columns=_GROUPS))


def top_cpu(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
            window: float = DEFAULT_WINDOW, user: str | None = None, limit: int = 10) -> DataFrame:
    """The main leaderboard: names and owners by mean CPU."""
    return reports.top_cpu(_scoped(spark, data_dir, as_of, window, user, columns=_GROUPS), limit)


def top_memory(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
               window: float = DEFAULT_WINDOW, user: str | None = None,
               limit: int = 10) -> DataFrame:
    """Names and owners by largest single memory sample."""
    return reports.top_memory(_scoped(spark, data_dir, as_of, window, user, columns=_GROUPS), limit)


def top_cpu_by_host(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                    window: float = DEFAULT_WINDOW, user: str | None = None,
                    limit: int = 10) -> DataFrame:
    """Per host, the top names and owners by mean CPU."""
    return reports.top_cpu_by_host(
        _scoped(spark, data_dir, as_of, window, user, columns=_GROUPS), limit)


def top_memory_by_host(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                       window: float = DEFAULT_WINDOW, user: str | None = None,
                       limit: int = 10) -> DataFrame:
    """Per host, the top names and owners by largest memory sample."""
    return reports.top_memory_by_host(
        _scoped(spark, data_dir, as_of, window, user, columns=_GROUPS), limit)


def list_processes(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                   window: float = DEFAULT_WINDOW, user: str | None = None) -> DataFrame:
    """The process drop-down: processes with their last-seen time."""
    scoped = _scoped(spark, data_dir, as_of, window, user, dedupe=False,
                     columns=["host", "ts", "pid", "name", "user_name"])
    return reports.list_processes(scoped)


def list_users(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
               window: float = DEFAULT_WINDOW) -> DataFrame:
    """Owners seen in the window, for the user selector."""
    scoped = _scoped(spark, data_dir, as_of, window, None, dedupe=False,
                     columns=["ts", "user_name"])
    return reports.list_users(scoped)


def user_groups(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                window: float = DEFAULT_WINDOW) -> DataFrame:
    """Selector entries with system accounts folded into one."""
    return reports.user_groups(list_users(spark, data_dir, as_of, window))


def user_card(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
              window: float = DEFAULT_WINDOW, user: str | None = None) -> DataFrame:
    """The user card: a user's process count, or the number of selectable users."""
    scoped = _scoped(spark, data_dir, as_of, window, None, dedupe=False,
                     columns=["host", "ts", "pid", "user_name"])
    return reports.user_card(scoped, user)


def timeline(spark: SparkSession, data_dir: str, host: str | None = None,
             pid: int | None = None, as_of: float = DEFAULT_AS_OF,
             window: float = HOUR) -> DataFrame:
    """One process's samples over the last hour, CPU to 2 decimals."""
    recent = trailing_window(store(spark, data_dir), as_of, window)
    m = recent.select("host", "ts", "pid", "cpu_percent", "mem_rss")
    rows = dedupe_samples(_one_process(m, host, pid))
    return reports.timeline(rows)


def cpu_hogs(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
             window: float = DEFAULT_WINDOW, limit: int = 10) -> DataFrame:
    """Top processes by unrounded mean CPU, with peak memory in MB."""
    scoped = _scoped(spark, data_dir, as_of, window, None,
                     columns=["host", "ts", "pid", "name", "cpu_percent", "mem_rss"])
    return reports.cpu_hogs(scoped, limit)


def memory_growth(spark: SparkSession, data_dir: str, host: str | None = None,
                  pid: int | None = None) -> DataFrame:
    """One process id's whole memory history as ``(t, rss_mb)``."""
    m = store(spark, data_dir).select("host", "ts", "pid", "mem_rss")
    return reports.memory_growth(dedupe_samples(_one_process(m, host, pid)))


def memory_growth_top(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                      window: float = DAY, user: str | None = None,
                      limit: int = 10) -> DataFrame:
    """Processes whose memory grew most over the window."""
    scoped = _scoped(spark, data_dir, as_of, window, user, dedupe=False,
                     columns=["host", "ts", "pid", "create_time", "name", "user_name",
                              "mem_rss"])
    return reports.memory_growth_top(scoped, limit)


def fd_growth_top(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                  window: float = DAY, user: str | None = None, limit: int = 10) -> DataFrame:
    """Processes whose open-file count grew most over the window. Older
    collectors store no counts, so only the current generation is read."""
    rows = scope(load_store(spark, table_path(data_dir, "proc_metrics")), as_of, window, user,
                 dedupe=False)
    return reports.fd_growth_top(rows, limit)


def host_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, how far its newest tick lies from the fleet's."""
    return reports.host_clock_skew(store(spark, data_dir))


def status_by_host_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and UTC hour, distinct processes seen in each state."""
    return reports.status_by_host_hour(store(spark, data_dir))


def hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and UTC hour over the whole store: the headline figures and
    the number of samples."""
    m = store(spark, data_dir).select("host", "ts", "pid", "cpu_percent", "mem_rss")
    return reports.hourly_usage(dedupe_samples(m))


def application_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, day and application: processes, CPU and memory of its whole process trees."""
    return applications.application_usage(store(spark, data_dir))


def host_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the CPU and memory it needs at one moment, usually and at its peak."""
    return fleet.host_sizing(store(spark, data_dir))


def program_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per program and host, how far its CPU and memory lie from those on other hosts."""
    return fleet.program_outliers(store(spark, data_dir))


def launches_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which programs start which others, how often and on how many hosts."""
    return fleet.launches_by_parent(store(spark, data_dir))


def usage_history(spark: SparkSession, data_dir: str, bucket: int = 60,
                  out: str | None = None) -> DataFrame:
    """Add the stored samples to the per-minute history ``out`` (by default a new
    one under the checkpoint root) and return that history."""
    out = out or f"{new_work_dir(spark, 'usage_history')}/history"
    history.add_to_history(spark, store(spark, data_dir), out, bucket)
    return history.read_history(spark, out)


def approx_active_procs(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                        window: float = WEEK, user: str | None = None) -> DataFrame:
    """The headline over long windows (default one week); see
    :func:`proclens.operators.reports.approx_summary` for the process count."""
    return reports.approx_summary(_scoped(spark, data_dir, as_of, window, user, columns=_FIGURES))


def approx_group_instances(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                           window: float = WEEK, user: str | None = None) -> DataFrame:
    """Per name and owner over long windows, with a sketched instance count."""
    return reports.approx_group_stats(
        _scoped(spark, data_dir, as_of, window, user, columns=_GROUPS))


def format_report(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                  window: float = DEFAULT_WINDOW, limit: int = 10) -> DataFrame:
    """The CPU-hog rows with the dashboard's readable labels."""
    scoped = _scoped(spark, data_dir, as_of, window, None,
                     columns=["host", "ts", "pid", "name", "cpu_percent", "mem_rss"])
    return labels(scoped, limit)
