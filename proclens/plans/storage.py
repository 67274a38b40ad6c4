"""Storage jobs: the hour-partitioned store, retention and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proclens.functions.children import children_json, parse_children
from proclens.functions.columns import hour_key
from proclens.operators import reports
from proclens.operators.quality import validate
from proclens.operators.rollups import long_window, roll_up
from proclens.operators.scope import DEFAULT_AS_OF, kept_since, retention_cutoff
from proclens.plans import tables
from proclens.schema import METRICS_SCHEMA, SAMPLE_COLUMNS
from proclens.session import created_here, new_work_dir
from proclens.sources.store import load_store, table_path
from proclens.sources.writer import expire, partition_values, spread_by_hour, write_by_hour

#: Default retention in days; 0 keeps everything.
DEFAULT_RETENTION_DAYS = 7

WEEK = 604800

STORED_COLUMNS = [*SAMPLE_COLUMNS, "hour", "batch_id"]


def write_batch(samples: DataFrame, path: str, batch_id: str) -> bool:
    """Write one batch of stored samples by hour under ``path``.

    One row per ``(host, ts, pid)``; children re-serialised as compact JSON.
    Writing the same batch again replaces its own folders only; an empty
    batch writes nothing. Returns whether anything was written.
    """
    count = samples.count()
    if not count:
        return False
    rows = spread_by_hour(samples.select(*SAMPLE_COLUMNS, hour_key("ts").alias("hour")), count).distinct()
    write_by_hour(rows.withColumn("children", children_json(parse_children("children"))), path,
                  batch_id=batch_id, spread=True)
    return True


def write_store_by_hour(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write each stored-sample table of ``data_dir`` as one batch, named
    after the table."""
    for name in tables.STORE_TABLES:
        write_batch(load_store(spark, table_path(data_dir, name)), out, batch_id=name)


def read_hour_store(spark: SparkSession, path: str) -> DataFrame:
    """An hour-partitioned store read back in its stored column order; no rows if nothing was written."""
    schema = T.StructType([*METRICS_SCHEMA.fields]).add("hour", "string").add("batch_id", "string")
    if not partition_values(spark, path, "hour"):
        return spark.createDataFrame([], schema).select(*STORED_COLUMNS)
    return spark.read.schema(schema).parquet(path).select(*STORED_COLUMNS)


def write_metrics_by_hour(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite the store partitioned by UTC hour and batch; returns the
    written table read back."""
    out = out or f"{new_work_dir(spark, 'store')}/samples"
    write_store_by_hour(spark, data_dir, out)
    return read_hour_store(spark, out)


def expire_metrics(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF,
                   days: float = DEFAULT_RETENTION_DAYS, out: str | None = None) -> DataFrame:
    """Write the store by hour, then apply retention from ``as_of``; returns
    the kept rows ``(host, ts, pid, hour)``.

    Expired files are removed from a store that this run made. In a lasting
    store they are only left out of the result; the storage's own life-cycle
    rules remove them."""
    out = out or f"{new_work_dir(spark, 'retained')}/samples"
    write_store_by_hour(spark, data_dir, out)
    if created_here(out):
        expire(spark, out, as_of, days)
    kept = kept_since(read_hour_store(spark, out), retention_cutoff(as_of, days)())
    return kept.select("host", "ts", "pid", "hour")


def validate_metrics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Check every distinct stored row; rows with a reason go to the
    quarantine part of ``out`` (``quarantined=true``), valid rows unchanged to
    ``quarantined=false``. Returns ``(host, ts, pid, src_file, reason)``."""
    out = out or f"{new_work_dir(spark, 'validated')}/samples"
    checked = validate(tables.store(spark, data_dir))
    (checked.withColumn("quarantined", F.col("reason").isNotNull())
        .write.mode("overwrite").partitionBy("quarantined").parquet(out))
    reasons = spark.read.schema("host string, ts double, pid long, src_file string, reason string").parquet(out)
    return reasons.drop("quarantined")


def _rolled_up(spark: SparkSession, data_dir: str, out: str | None) -> tuple[str, str]:
    """A store by hour and its hourly rollups under ``out``; both are made only where they are missing."""
    out = out or new_work_dir(spark, "rollups")
    store, rollups = f"{out}/samples", f"{out}/rollups"
    if not partition_values(spark, store, "hour"):
        write_store_by_hour(spark, data_dir, store)
    roll_up(spark, store, rollups)
    return store, rollups


def week_summary(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF, window: float = WEEK,
                 user: str | None = None, out: str | None = None) -> DataFrame:
    """The dashboard headline over a long window, from hourly rollups.

    ``out`` keeps the store and its rollups, so that later calls read only the
    rollups and the samples of the window's first hour."""
    figures = long_window(spark, *_rolled_up(spark, data_dir, out), as_of, window, user)
    return reports.summary_of_figures(figures)


def week_top_cpu(spark: SparkSession, data_dir: str, as_of: float = DEFAULT_AS_OF, window: float = WEEK,
                 user: str | None = None, limit: int = 10, out: str | None = None) -> DataFrame:
    """The CPU leaderboard over a long window, from hourly rollups; ``out`` as in :func:`week_summary`."""
    figures = long_window(spark, *_rolled_up(spark, data_dir, out), as_of, window, user)
    return reports.top_cpu_of_figures(figures, limit)
