"""Ingest: raw collector readings into stored samples.

``enrich`` is the whole chain as one plan with two shuffles:

1. on ``(host, pid)``: replayed copies are dropped, presence runs labelled
   and the latest probe carried forward (samples and probes in one window);
2. on ``(host, ts, node)``: every process meets its children once to attach
   child lists.

Owners come from a join with the account directory, which Spark broadcasts while
it is small, and the result is written partitioned by the UTC hour of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proclens.functions.children import parse_children
from proclens.functions.columns import hour_key
from proclens.functions.listings import cwd_from_listing, fd_count
from proclens.operators import enrich as E
from proclens.operators import fleet, load, profile, reports, runs, tree
from proclens.operators.scope import hour_of
from proclens.plans import tables
from proclens.schema import INGESTED_COLUMNS
from proclens.session import checkpoint_root, new_work_dir
from proclens.sources.store import SAMPLE_KEY, dedupe_samples
from proclens.sources.writer import partition_values, write_by_hour

#: Name of the process a tree report follows when no root is given.
DEFAULT_ROOT_NAME = "quillhost"


#: Columns of an ingested table on disk; a declared schema also reads a table without rows.
INGESTED_DDL = ("host string, ts double, pid bigint, ppid bigint, name string, "
                "user_name string, status string, cpu_percent double, mem_rss bigint, "
                "mem_vms bigint, num_threads bigint, create_time double, cwd string, "
                "num_fds bigint, children string, hour string, batch_id string")


def write_delivery(spark: SparkSession, samples: DataFrame, raw: DataFrame, out: str,
                   batch_id: str) -> None:
    """Add one delivery, the ``samples`` made from ``raw`` readings, to the store ``out``.

    Rows that other deliveries already stored are left out; the same delivery
    written again replaces itself. Only stored hours within the delivery's span
    of time are read.
    """
    span = raw.agg(F.min("ts"), F.max("ts")).first() if partition_values(spark, out, "hour") else (None, None)
    if span[0] is not None:
        others = spark.read.schema(INGESTED_DDL).parquet(out).where(
            F.col("hour").between(hour_of(span[0]), hour_of(span[1])) & (F.col("batch_id") != batch_id))
        samples = samples.join(others.select(*SAMPLE_KEY), list(SAMPLE_KEY), "left_anti")
    write_by_hour(samples, out, batch_id=batch_id)


def enrich(raw: DataFrame, users: DataFrame, probes: DataFrame | None) -> DataFrame:
    """Raw readings (any copies) to stored samples with ``children`` as an array."""
    carried = runs.carry_slow_fields(raw, probes)
    typed = carried.select(
        "host", "ts", "pid", "ppid", "name", "uid",
        F.lower("status").alias("status"),
        F.col("cpu_percent").cast("double").alias("cpu_percent"),
        "mem_rss", "mem_vms",
        F.coalesce(F.col("task_count") + 1, F.lit(1)).cast("long").alias("num_threads"),
        F.col("start_time").cast("double").alias("create_time"),
        "cwd", "num_fds")
    with_children = E.attach_children(typed)
    named = E.resolve_users(with_children, users)
    return named.withColumn("hour", hour_key("ts")).select(*INGESTED_COLUMNS)


def _probe_sources(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return E.all_probes(tables.probes(spark, data_dir), tables.listings(spark, data_dir))


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """An ingested table read back, ``children`` parsed into an array."""
    df = spark.read.schema(INGESTED_DDL).parquet(path)
    return df.withColumn("children", parse_children("children")).select(*INGESTED_COLUMNS)


def ingest_raw_samples(spark: SparkSession, data_dir: str, out: str | None = None,
                       batch_id: str = "first") -> DataFrame:
    """Enrich every raw reading and write it by hour under ``out`` (a new
    folder under the checkpoint root by default); returns the written table.

    ``batch_id`` names the delivery. Ingesting it again replaces its own rows;
    further deliveries into the same store get names of their own and add to it.
    """
    out = out or f"{new_work_dir(spark, 'ingest')}/samples"
    raw = tables.raw_samples(spark, data_dir)
    enriched = enrich(raw, tables.users(spark, data_dir), _probe_sources(spark, data_dir))
    write_delivery(spark, enriched, raw, out, batch_id)
    return read_ingested(spark, out)


def default_root(raw: DataFrame, name: str = DEFAULT_ROOT_NAME) -> DataFrame:
    """One row ``(host, root_pid)``: the process called ``name`` seen on the
    most ticks, or the busiest parent process when none has that name."""
    parents = raw.where(F.col("ppid").isNotNull()).select("host", F.col("ppid").alias("pid"))
    named = raw.select("host", "pid", (F.col("name") == name).alias("named"), "ts")
    cand = (named.groupBy("host", "pid")
            .agg(F.max(F.coalesce("named", F.lit(False))).alias("named"),
                 F.count_distinct("ts").alias("ticks"))
            .join(parents.distinct(), on=["host", "pid"], how="left_semi"))
    return (cand.orderBy(F.col("named").desc(), F.col("ticks").desc(), "host", "pid")
            .limit(1).select("host", F.col("pid").alias("root_pid")))


def _root(raw: DataFrame, host: str | None, root_pid: int | None):
    if host is not None and root_pid is not None:
        return raw.sparkSession.createDataFrame([(host, int(root_pid))],
                                                "host string, root_pid long")
    # Several steps look the root up; a reliable checkpoint finds it once.
    checkpoint_root(raw.sparkSession)
    return default_root(raw).checkpoint()


def process_subtree(spark: SparkSession, data_dir: str, host: str | None = None,
                    root_pid: int | None = None) -> DataFrame:
    """Per tick, the root and all its descendants: ``(ts, pid, ppid)``."""
    raw = tables.raw_samples(spark, data_dir)
    root = _root(raw, host, root_pid)
    samples = dedupe_samples(raw.join(F.broadcast(root.select("host")), "host", "left_semi")
                             .select("host", "ts", "pid", "ppid"))
    return tree.process_subtree(samples, root).select("ts", "pid", "ppid")


def subtree_usage(spark: SparkSession, data_dir: str, host: str | None = None,
                  root_pid: int | None = None) -> DataFrame:
    """Per tick, process count, CPU and memory of one process tree."""
    raw = tables.raw_samples(spark, data_dir)
    root = _root(raw, host, root_pid)
    samples = dedupe_samples(raw.join(F.broadcast(root.select("host")), "host", "left_semi"))
    sub = tree.process_subtree(samples, root)
    return tree.subtree_usage(samples, sub)


def ingest_process_subtree(spark: SparkSession, data_dir: str, host: str | None = None,
                           root_pid: int | None = None, out: str | None = None,
                           batch_id: str = "first") -> DataFrame:
    """Ingest only one process tree of one host, written by hour under ``out``.

    Child lists and carried probes are computed on the host's full ticks
    before the tree filter, as the collector does.
    """
    raw = tables.raw_samples(spark, data_dir)
    root = _root(raw, host, root_pid)

    def of_host(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(root.select("host")), "host", "left_semi")

    probes = E.all_probes(of_host(tables.probes(spark, data_dir)), of_host(tables.listings(spark, data_dir)))
    # The tree and the written rows both read the enriched host; a reliable
    # checkpoint computes it once and survives the loss of an executor.
    enriched = enrich(of_host(raw), tables.users(spark, data_dir), probes).checkpoint(eager=True)
    sub = tree.process_subtree(enriched.select("host", "ts", "pid", "ppid"), root)
    kept = enriched.join(sub.select("host", "ts", "pid"), on=SAMPLE_KEY, how="left_semi")
    out = out or f"{new_work_dir(spark, 'ingest_subtree')}/samples"
    write_delivery(spark, kept, kept, out, batch_id)
    return read_ingested(spark, out).select(
        "host", "ts", "pid", "ppid", "name", "user_name", "cpu_percent", "mem_rss",
        "cwd", "num_fds", "children", "hour")


def normalize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings typed as samples, one row per key."""
    return E.normalize_samples(tables.raw_samples(spark, data_dir))


def resolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw reading's owner name from the account directory."""
    raw = dedupe_samples(tables.raw_samples(spark, data_dir).select("host", "ts", "pid", "uid"))
    return E.resolve_users(raw, tables.users(spark, data_dir)) \
        .select("host", "ts", "pid", "uid", "user_name")


def extract_cwd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working directory parsed from each captured directory listing."""
    rows = tables.listings(spark, data_dir).select(
        "host", "ts", "pid", cwd_from_listing("cwd_output").alias("cwd"))
    return dedupe_samples(rows)


def count_fds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-file count parsed from each captured open-file listing."""
    rows = tables.listings(spark, data_dir).select(
        "host", "ts", "pid", fd_count("fds_output").alias("num_fds"))
    return dedupe_samples(rows)


def parse_listings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Parse every captured listing into a probe row and store the rows as a
    probe table under ``out``; returns the stored table."""
    out = out or f"{new_work_dir(spark, 'parsed_probes')}/probes"
    E.parse_listings(tables.listings(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("host", "ts", "pid", "cwd", "num_fds")


def children_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick and parent, the ascending child pids."""
    raw = dedupe_samples(tables.raw_samples(spark, data_dir).select("host", "ts", "pid", "ppid"))
    return E.children_map(raw)


def attach_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw reading with the pids of its direct children at that tick."""
    raw = tables.raw_samples(spark, data_dir).select("host", "ts", "pid", "ppid")
    ticks = dedupe_samples(raw, together=["host", "ts"])
    return E.attach_children(ticks).select("host", "ts", "pid", "children")


def presence_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading labelled with the start and length of its presence run."""
    return runs.presence_runs(tables.raw_samples(spark, data_dir))


def process_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per process, when it was first and last seen, how often and in how many unbroken runs."""
    return runs.process_lifetimes(tables.raw_samples(spark, data_dir))


def cpu_time_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU seconds and processes of each account per day, across the fleet."""
    return load.cpu_time_by_user(tables.raw_samples(spark, data_dir), tables.users(spark, data_dir))


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each host went unwatched, and whether it was restarted meanwhile."""
    return fleet.collector_outages(tables.raw_samples(spark, data_dir))


def cpu_flame_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU time per chain of parent processes, own and with everything below it."""
    return profile.cpu_flame_graph(tables.raw_samples(spark, data_dir))


def cpu_time_by_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU time spent in each directory, subdirectories included."""
    return profile.cpu_time_by_directory(tables.raw_samples(spark, data_dir), _probe_sources(spark, data_dir))


def open_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files are held open on each host, and by which process most."""
    return reports.open_files(tables.listings(spark, data_dir), tables.raw_samples(spark, data_dir))


def tick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick: processes sampled and whether probes were taken."""
    return E.tick_stats(tables.raw_samples(spark, data_dir).select("host", "ts", "pid"),
                        tables.probes(spark, data_dir), tables.listings(spark, data_dir))


def carry_slow_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the latest probe of its presence run."""
    raw = tables.raw_samples(spark, data_dir).select("host", "ts", "pid", "tick_no")
    return runs.carry_slow_fields(raw, tables.probes(spark, data_dir)) \
        .select("host", "ts", "pid", "cwd", "num_fds")
