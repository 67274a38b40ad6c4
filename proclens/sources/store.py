"""Reading stored and raw sample tables with explicit schemas.

Every reader declares its schema instead of inferring it, so that a folder of
thousands of flush files is planned without touching their footers, columns
are matched by name, and a column that older files lack reads as null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proclens.sources.fs import hadoop_fs, partition_columns
from proclens.schema import (LISTINGS_SCHEMA, METRICS_SCHEMA, PROBES_SCHEMA,
                             RAW_SAMPLES_SCHEMA, STORE_COLUMNS, USERS_SCHEMA,
                             UNSIGNED_64, read_schema)

#: Natural key of a sample: one process at one tick of one host.
SAMPLE_KEY = ["host", "ts", "pid"]
_HOUR = "__hour"


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file, or a folder holding Parquet files or
    partition folders (on any file system Spark reads)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return False
    if not fs.getFileStatus(jpath).isDirectory():
        return True
    return any(st.getPath().getName().endswith(".parquet") or "=" in st.getPath().getName()
               for st in fs.listStatus(jpath))


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet under ``path`` with ``schema``; a missing or empty folder gives no rows."""
    if not _has_data(spark, path):
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Stored samples of either collector generation, typed as the store.

    Accepts a file, a flat folder of flush files or an hour-partitioned
    folder; a partition column such as ``hour`` is kept. Unsigned 64-bit
    columns are read as decimal and cast to long, so signed and unsigned
    files read alike; columns a file lacks are null.
    """
    schema = read_schema(METRICS_SCHEMA)
    if _has_data(spark, path):
        for name in partition_columns(spark, path):
            if name not in schema.fieldNames():
                schema = schema.add(name, T.StringType())
    df = _read(spark, path, schema)
    casts = {c: F.col(c).cast("long") for c in UNSIGNED_64}
    return df.withColumns(casts)


def union_samples(*batches: DataFrame) -> DataFrame:
    """Union sample batches by column name, keeping duplicates.

    A column that a batch lacks is null in its rows.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def load_store(spark: SparkSession, *paths: str) -> DataFrame:
    """All stored sample files under ``paths`` as one table, duplicates kept.

    Columns are those of the store in stored order (``children`` as JSON text,
    ``cpu_percent`` as double), followed by any partition columns.
    """
    frames = [read_metrics(spark, p) for p in paths]
    df = union_samples(*frames)
    extra = [c for c in df.columns if c not in STORE_COLUMNS]
    return df.select(*STORE_COLUMNS, *extra)


def dedupe_samples(df: DataFrame, key=SAMPLE_KEY, copies_are_identical: bool = True,
                   together: Sequence[str] | None = None, tasks: int | None = None) -> DataFrame:
    """One row per ``(host, ts, pid)``.

    Replayed flushes write exact copies: rows equal on the key are equal in
    every column. Under that promise a plain ``distinct`` over the projected
    columns is the same thing and runs as a hash aggregation, whereas keeping
    one row per key with arbitrary other columns needs a sort-based one.
    ``copies_are_identical=False`` keeps the first row of each key whatever the
    other columns hold.

    Copies are rare, so rows are shuffled before any are compared: a task that
    reads a large file need not hold all its rows. The hours of each process
    stay together, which keeps the shuffle small, as a process's rows are much
    alike, and no busy process or host can concentrate in a single task.
    ``together`` names other columns whose equal rows stay together, for callers
    that group by them next. Spark sizes tasks by compressed bytes, and samples
    compress so well that a task may get millions; callers that know how many rows
    there are give the number of ``tasks``.
    """
    if not copies_are_identical:
        return df.dropDuplicates(list(key))
    number = [tasks] if tasks else []
    if together:
        return df.repartition(*number, *together).distinct()
    hours = df.withColumn(_HOUR, F.floor(F.col("ts") / 3600))
    return hours.repartition(*number, "host", "pid", _HOUR).distinct().drop(_HOUR)


def read_raw_samples(spark: SparkSession, path: str) -> DataFrame:
    """Raw collector readings (input to ingest)."""
    return _read(spark, path, RAW_SAMPLES_SCHEMA)


def read_probes(spark: SparkSession, path: str) -> DataFrame:
    """Parsed slow measurements ``(host, ts, pid, cwd, num_fds)``."""
    return _read(spark, path, PROBES_SCHEMA)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Captured probe text ``(host, ts, pid, cwd_output, fds_output)``."""
    return _read(spark, path, LISTINGS_SCHEMA)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The account directory ``(uid, user_name)``."""
    return _read(spark, path, USERS_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``name.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"

