"""Writing samples as hour-partitioned Parquet, and retention.

Samples are stored under ``hour=yyyy-MM-ddTHH`` folders derived from each
row's own ``ts`` (UTC), optionally split by ``batch_id``. Writes use dynamic
partition overwrite, so writing a batch again replaces exactly the folders
that batch writes and leaves every other folder alone: a replayed batch
never duplicates rows.

Before writing, rows are rebalanced on the hour by adaptive execution (hot
hours are split into several files of the advisory size, small ones merged)
and sorted by host and time inside each file, so that row-group statistics
let later scans skip on ``host`` and ``ts``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proclens.functions.children import children_json
from proclens.functions.columns import hour_key
from proclens.operators.scope import hour_of
from proclens.session import created_here, new_work_dir
from proclens.sources.fs import hadoop_fs


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the partition folders ``column=value`` directly under ``path``."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    prefix = f"{column}="
    return sorted(st.getPath().getName()[len(prefix):] for st in fs.listStatus(jpath)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def remove_created(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; only folders this library created in
    this run may be removed."""
    if not created_here(path):
        raise PermissionError(f"refusing to remove {path}: not created by this run")
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)


def stored_form(samples: DataFrame) -> DataFrame:
    """Samples as stored: ``children`` as compact JSON text and ``hour``."""
    out = samples
    if "children" in out.columns and dict(out.dtypes)["children"].startswith("array"):
        out = out.withColumn("children", children_json("children"))
    if "hour" not in out.columns:
        out = out.withColumn("hour", hour_key("ts"))
    return out


#: Rows that a task sorts at most, or nearly so, in a step whose number of rows is known.
ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """Tasks that keep to :data:`ROWS_PER_TASK`; None if one for each core is enough, as Spark
    sees to that by itself."""
    tasks = math.ceil(rows / ROWS_PER_TASK)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def spread_by_hour(samples: DataFrame, rows: int) -> DataFrame:
    """Deal ``rows`` samples with their ``hour`` out to tasks in order of hour, host and time.

    Copies meet in one task and hours lie in few, so copies can be dropped and the rest
    written by hour without another shuffle."""
    tasks = tasks_for(samples.sparkSession, rows)
    return samples.repartitionByRange(*([tasks] if tasks else []), "hour", "host", "ts")


def write_by_hour(samples: DataFrame, path: str, batch_id: str | None = None,
                  rows: int | None = None, spread: bool = False) -> None:
    """Write ``samples`` under ``path`` partitioned by hour (and batch id).

    Replaces only the partitions present in ``samples``; writing the same
    batch again leaves the table as it was. Rebalancing goes by compressed size,
    so a task may get very many rows if they are much alike. Callers that know
    the number of ``rows`` and can read them twice cheaply give it to prevent that.
    ``spread`` tells that the rows come from :func:`spread_by_hour` and stay where they are.
    """
    out = stored_form(samples)
    parts = ["hour"]
    if batch_id is not None:
        out = out.withColumn("batch_id", F.lit(str(batch_id)))
        parts.append("batch_id")
    order = [c for c in ("host", "ts") if c in out.columns]
    if spread:
        pass
    elif rows is not None and rows > ROWS_PER_TASK:
        out = out.repartitionByRange(math.ceil(rows / ROWS_PER_TASK), "hour", *order)
    else:
        out = out.hint("rebalance", "hour")
    (out.sortWithinPartitions(*parts, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path))


def daily_expiry() -> Callable[[SparkSession, str, float | None], None]:
    """A function that, called after every write with the current cutoff, removes expired rows of
    the store whenever the cutoff has moved on by a day.

    Only stores made by this run lose files. Readers of a lasting store leave expired rows out, and
    the storage's own life-cycle rules remove them."""
    last = None

    def run(spark: SparkSession, path: str, cutoff: float | None) -> None:
        nonlocal last
        if cutoff is None:
            return
        if last is not None and cutoff >= last + 86400 and created_here(path):
            remove_before(spark, path, cutoff)
        if last is None or cutoff >= last + 86400:
            last = cutoff
    return run


def expire(spark: SparkSession, path: str, as_of: float, days: float = 7) -> None:
    """Apply retention to an hour-partitioned store made by this run.

    Keeps rows with ``ts >= as_of - days * 86400`` (rows at the cutoff and
    after ``as_of`` stay); ``days = 0`` keeps everything. Hour folders wholly
    before the cutoff hour are removed; the cutoff hour's folders are
    rewritten with their kept rows only.
    """
    if days:
        remove_before(spark, path, float(as_of) - float(days) * 86400)


def remove_before(spark: SparkSession, path: str, cutoff: float) -> None:
    """Remove the rows with ``ts < cutoff`` from an hour-partitioned store made by this run."""
    cut_hour = hour_of(cutoff)
    hours = partition_values(spark, path, "hour")
    for h in hours:
        if h < cut_hour:
            remove_created(spark, f"{path}/hour={h}")
    if cut_hour not in hours:
        return
    edge = f"{path}/hour={cut_hour}"
    # Each folder is filtered on its own, so its batch id stays as it is written,
    # and its kept rows are stored elsewhere before the folder is replaced.
    staged = f"{new_work_dir(spark, 'retention')}/kept"
    for name in [f"/batch_id={b}" for b in partition_values(spark, edge, "batch_id")] or [""]:
        rows = spark.read.parquet(edge + name)
        rows.where(F.col("ts") >= F.lit(cutoff)).write.parquet(staged + name)
        kept = spark.read.schema(rows.schema).parquet(staged + name)
        if kept.isEmpty():
            remove_created(spark, edge + name)
        elif created_here(path):
            kept.write.mode("overwrite").parquet(edge + name)
        else:
            raise PermissionError(f"refusing to replace {edge}{name}: not created by this run")
