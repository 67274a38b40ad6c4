"""The live dashboard: reports of moving windows kept current as samples stream in.

Windows are ``[start, start + window)`` for every ``start`` that is a multiple
of ``slide`` since the epoch (UTC). Every such window is a whole number of
*panes*, tumbling intervals of ``gcd(window, slide)`` seconds, so each sample
is summed up once, in its pane, instead of once per window it falls in (ten
times for the default 300 s window sliding by 30 s).

Three tables, each split by hour and micro-batch, take the place of stream state:
``samples`` as they arrived, the figures of every ``panes``, and the rows of every
window (``windows``). A batch works out anew only the panes that it brings samples
for and the windows that hold these, from the hours around them. So a batch costs the
same however long the stream has run, no row is ever too late, and a repeated batch
overwrites its own folders.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proclens.functions.columns import hour_key, round_half_up
from proclens.operators.reports import _ranked
from proclens.operators.scope import epoch_of, filter_user, hour_of
from proclens.sources.store import dedupe_samples
from proclens.sources.writer import partition_values, tasks_for, write_by_hour
from proclens.streaming.io import sized_session

#: Columns of a sample that live reports use.
SAMPLE = ["host", "ts", "pid", "name", "user_name", "cpu_percent", "mem_rss"]


def default_slide(window: int) -> int:
    """Refresh step of the dashboard for a window: 5 s up to a minute, 30 s
    up to 15 minutes, 60 s up to an hour, else 300 s."""
    if window <= 60:
        return 5
    if window <= 900:
        return 30
    if window <= 3600:
        return 60
    return 300


def pane_size(window: int, slide: int | None = None) -> int:
    """Length of the panes that tile every window of ``window`` and ``slide``."""
    return math.gcd(int(window), int(slide or default_slide(window)))


def _cpu() -> Column:
    return F.col("cpu_percent").cast("double")


def process_panes(*by: str) -> Callable[[DataFrame], DataFrame]:
    """Per pane and process: CPU sum and count, peak memory. ``by`` adds grouping columns."""
    return lambda samples: samples.groupBy("pane", *by, "host", "pid").agg(
        F.sum(_cpu()).alias("cpu_sum"), F.count(_cpu()).alias("cpu_n"), F.max("mem_rss").alias("peak_rss"))


def user_panes(samples: DataFrame) -> DataFrame:
    """Owners seen in each pane (null as ``''``)."""
    return samples.select("pane", F.coalesce("user_name", F.lit("")).alias("user_name")).distinct()


def name_panes(samples: DataFrame) -> DataFrame:
    """Per pane and ``(host, pid, name, user_name)``: last seen."""
    return samples.groupBy("pane", "host", "pid", "name", "user_name").agg(F.max("ts").alias("last_seen"))


WINDOW_KEY = ["window_start", "window_end"]


def spread_panes(panes: DataFrame, window: int, slide: int) -> DataFrame:
    """Pane rows repeated once for every window ``[s, s + window)``, ``s`` a multiple of
    ``slide``, that contains the whole pane: ``window_start, window_end`` in place of ``pane``."""
    first = F.ceil((F.col("pane") + pane_size(window, slide) - window) / slide).cast("long") * slide
    last = F.floor(F.col("pane") / slide).cast("long") * slide
    starts = F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("long")))
    start = F.col("start")
    return panes.withColumn("start", F.explode(starts)).select(
        F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + window).alias("window_end"),
        *(c for c in panes.columns if c != "pane"))


def process_figures(spread: DataFrame, *by: str) -> DataFrame:
    """Per window and process, from its panes: CPU sum and count, peak memory."""
    return spread.groupBy(*WINDOW_KEY, *by, "host", "pid").agg(
        F.sum("cpu_sum").alias("cpu_sum"), F.sum("cpu_n").alias("cpu_n"),
        F.max("peak_rss").alias("peak_rss"))


def summary_of_windows(state: DataFrame) -> DataFrame:
    """Per window: processes, sum of per-process mean CPU, sum of peaks."""
    per_proc = state.select(*WINDOW_KEY, (F.col("cpu_sum") / F.col("cpu_n")).alias("avg_cpu"),
                            "peak_rss")
    return per_proc.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("active_procs"),
        F.coalesce(F.sum("avg_cpu"), F.lit(0.0)).alias("total_cpu"),
        F.coalesce(F.sum("peak_rss"), F.lit(0)).cast("long").alias("total_rss"))


def leaderboard_of_windows(state: DataFrame, order_by: str, limit: int = 10) -> DataFrame:
    """Per window, the first ``limit`` names and owners by ``order_by``."""
    keys = [*WINDOW_KEY, "name", "user_name"]
    groups = state.groupBy(*keys).agg(
        round_half_up(F.when(F.sum("cpu_n") > 0, F.sum("cpu_sum") / F.sum("cpu_n")), 2)
        .alias("avg_cpu"),
        F.max("peak_rss").alias("peak_rss"),
        F.count(F.lit(1)).alias("instances"))
    order = [F.col(order_by).desc_nulls_last(), F.col("name").asc_nulls_last(),
             F.col("user_name").asc_nulls_last()]
    return _ranked(groups, order, limit, by=WINDOW_KEY)


@dataclass(frozen=True)
class LiveReport:
    """A report over moving windows: figures of a pane from its samples, and rows of
    windows from the figures of their panes (see :func:`spread_panes`)."""

    window: int
    slide: int
    user: str | None
    panes: Callable[[DataFrame], DataFrame]
    windows: Callable[[DataFrame], DataFrame]


def summary_report(window: int, slide: int | None, user: str | None) -> LiveReport:
    return LiveReport(window, slide or default_slide(window), user, process_panes(),
                      lambda spread: summary_of_windows(process_figures(spread)))


def leaderboard_report(window: int, slide: int | None, user: str | None, order_by: str,
                       limit: int) -> LiveReport:
    by = ("name", "user_name")
    return LiveReport(window, slide or default_slide(window), user, process_panes(*by),
                      lambda spread: leaderboard_of_windows(process_figures(spread, *by), order_by, limit))


def user_report(window: int, slide: int | None) -> LiveReport:
    return LiveReport(window, slide or default_slide(window), None, user_panes, lambda spread: spread.distinct())


def process_report(window: int, slide: int | None, user: str | None) -> LiveReport:
    key = [*WINDOW_KEY, "host", "pid", "name", "user_name"]
    return LiveReport(window, slide or default_slide(window), user, name_panes,
                      lambda spread: spread.groupBy(*key).agg(F.max("last_seen").alias("last_seen")))


#: Form of the batch ids in the folder names of a report's tables.
BATCH_NAME = "%012d"


def _read_hours(spark: SparkSession, path: str, schema: T.StructType, hours: set[str] | None = None) -> DataFrame:
    """Rows of some hours of a table split by hour and batch, or of all. Other hours aren't even listed."""
    schema = T.StructType([*schema.fields]).add("hour", "string").add("batch_id", "string")
    there = [h for h in partition_values(spark, path, "hour") if hours is None or h in hours]
    if not there:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/hour={h}" for h in there))


def _newest(rows: DataFrame, key: str, few_keys: bool = False) -> DataFrame:
    """The rows that the last batch wrote for each ``key``. A batch writes all rows of a key.

    With ``few_keys``, as for the panes around a batch, the rows stay where they are."""
    # The largest number is found without a sort of all rows, which the largest text would need.
    newest = F.format_string(BATCH_NAME, F.max(F.col("batch_id").cast("long")))
    last = rows.groupBy("hour", key).agg(newest.alias("batch_id"))
    last = F.broadcast(last) if few_keys else last
    return rows.join(last, ["hour", key, "batch_id"], "left_semi").drop("hour", "batch_id")


def window_rows(report: LiveReport, panes: DataFrame, windows: DataFrame) -> DataFrame:
    """The report's rows for ``windows``, from all ``panes`` that these may hold.

    A pane is repeated for each of its windows. So the panes of a process meet in one task
    first, and its windows are summed up there; the repeated rows are never shuffled."""
    process = [c for c in ("host", "pid") if c in panes.columns]
    panes = panes.repartition(*process) if process else panes
    spread = spread_panes(panes, report.window, report.slide)
    return report.windows(spread.join(F.broadcast(windows), WINDOW_KEY, "left_semi"))


def report_schemas(spark: SparkSession, report: LiveReport, samples: DataFrame) -> tuple[T.StructType, ...]:
    """Columns of the three tables of a report."""
    samples = filter_user(samples, report.user).select(*SAMPLE, F.lit(0).cast("long").alias("pane"))
    panes = report.panes(samples)
    return samples.schema, panes.schema, report.windows(spread_panes(panes, report.window, report.slide)).schema


def report_batch_writer(spark: SparkSession, out: str, report: LiveReport, schemas: tuple[T.StructType, ...]
                        ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the tables of ``report`` under ``out`` current."""
    sample_schema, pane_schema, _ = schemas
    size = pane_size(report.window, report.slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        name, count = BATCH_NAME % batch_id, batch.count()
        own = sized_session(spark, batch, count)
        pane = (F.floor(F.col("ts") / size) * size).cast("long")
        rows = filter_user(batch, report.user).select(*SAMPLE, pane.alias("pane"), hour_key(pane).alias("hour"))
        write_by_hour(rows, f"{out}/samples", batch_id=name, rows=count)
        hours = {r.hour for r in rows.select("hour").distinct().collect()}

        samples = _read_hours(own, f"{out}/samples", sample_schema, hours)
        touched = samples.where(F.col("batch_id") == name).select("hour", "pane").distinct()
        # However many samples there are, a batch has few panes; without them the samples need no shuffle here.
        again = samples.join(F.broadcast(touched), ["hour", "pane"], "left_semi").drop("hour", "batch_id")
        panes = report.panes(dedupe_samples(again, tasks=tasks_for(own, samples.count())))
        write_by_hour(panes.withColumn("hour", hour_key("pane")), f"{out}/panes", batch_id=name)

        windows = spread_panes(touched.select("pane"), report.window, report.slide).distinct()
        reach = math.ceil(report.window / 3600)
        around = {hour_of(epoch_of(h) + k * 3600) for h in hours for k in range(-reach, reach + 1)}
        panes = _newest(_read_hours(own, f"{out}/panes", pane_schema, around), "pane", few_keys=True)
        result = window_rows(report, panes, windows)
        write_by_hour(result.withColumn("hour", hour_key(F.unix_seconds("window_start"))), f"{out}/windows", batch_id=name)
    return write


def report_rows(spark: SparkSession, out: str, schemas: tuple[T.StructType, ...]) -> DataFrame:
    """The current rows of all windows of a report under ``out``."""
    return _newest(_read_hours(spark, f"{out}/windows", schemas[-1]), "window_start").select(*schemas[-1].names)
