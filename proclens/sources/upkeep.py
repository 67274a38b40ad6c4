"""A sample store that stays healthy for weeks: few files per hour, no expired rows.

Collectors flush every half minute, so a plain store gathers thousands of small files
a day, and every question has to open them. This store has two kinds of parts:

* ``samples/part=f<batch>/hour=<hour>``: what arrived, written once per batch;
* ``samples/part=m…/hour=<hour>``: hours merged into a few sorted files.

A short list, ``lists/<number>``, names the merged part of every hour and the last batch
that the merge covers. It is written last and makes the merge count, so a merge that
breaks off changes nothing. Readers take the parts of the newest list and the batches
after it, which hold every sample; copies of replayed rows fall together in the next merge.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proclens.functions.columns import hour_key
from proclens.operators.scope import hour_of, kept_since
from proclens.schema import METRICS_SCHEMA
from proclens.session import created_here
from proclens.sources.fs import hadoop_fs
from proclens.sources.store import dedupe_samples
from proclens.sources.writer import partition_values, remove_created, tasks_for

#: Rows of a merged file.
ROWS_PER_FILE = 1_000_000
_STORED = T.StructType([*METRICS_SCHEMA.fields]).add("hour", "string")
_LIST = "hour string, part string, batch long, cutoff double"


@dataclass(frozen=True)
class PartList:
    """The merged part of each hour, the last batch that these cover, and the oldest time kept."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    batch: int = -1
    cutoff: float | None = None


def _lists(spark: SparkSession, out: str) -> list[PartList]:
    """The last two complete lists, newest first. A list has one row per hour, however many samples there are."""
    fs, folder = hadoop_fs(spark, f"{out}/lists")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    numbers = [int(st.getPath().getName()) for st in fs.listStatus(folder)] if fs.exists(folder) else []
    complete = sorted((n for n in numbers if fs.exists(path(folder, f"{n}/_SUCCESS"))), reverse=True)
    found = []
    for number in complete[:2]:
        rows = spark.read.schema(_LIST).parquet(f"{out}/lists/{number}").collect()
        parts = {r.hour: r.part for r in rows if r.hour is not None}
        found.append(PartList(number, parts, rows[0].batch, rows[0].cutoff))
    return found


def _flushed(spark: SparkSession, out: str) -> dict[int, str]:
    """Parts as they arrived, by batch."""
    return {int(p[1:]): p for p in partition_values(spark, f"{out}/samples", "part") if p.startswith("f")}


def flush(samples: DataFrame, out: str, batch_id: int) -> None:
    """Store one batch as it arrived. Writing the same batch again replaces it."""
    (samples.withColumn("hour", hour_key("ts")).hint("rebalance", "hour")
        .write.mode("overwrite").partitionBy("hour").parquet(f"{out}/samples/part=f{batch_id:012d}"))


def stored_rows(spark: SparkSession, out: str) -> DataFrame:
    """What the store holds, with ``hour`` and the ``file`` of each row.

    Rows that arrived again since the last merge are still there twice.
    """
    now = (_lists(spark, out) or [PartList()])[0]
    paths = [f"part={part}/hour={hour}" for hour, part in now.parts.items()]
    paths += [f"part={part}" for batch, part in _flushed(spark, out).items() if batch > now.batch]
    if not paths:
        return spark.createDataFrame([], _STORED).withColumn("file", F.lit(None).cast("string"))
    rows = (spark.read.schema(_STORED).option("basePath", f"{out}/samples")
            .parquet(*(f"{out}/samples/{p}" for p in paths)))
    return kept_since(rows.select(*_STORED.names, F.col("_metadata.file_path").alias("file")), now.cutoff)


def stored_samples(spark: SparkSession, out: str) -> DataFrame:
    """Every sample of the store exactly once, with its UTC ``hour``."""
    return dedupe_samples(stored_rows(spark, out).drop("file"))


def tidy(spark: SparkSession, out: str, cutoff: float | None, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Drop samples older than ``cutoff`` and merge the hours that batches came for since the last time.

    An hour of ``n`` samples ends up in at most ``1 + n / rows_per_file`` files, split and sorted by
    process. Files that this run made are removed once neither the new list nor the one before
    needs them, so a reader that began earlier can finish.
    """
    before = (_lists(spark, out) or [PartList()])[0]
    new = {batch: part for batch, part in _flushed(spark, out).items() if batch > before.batch}
    touched = {h for part in new.values() for h in partition_values(spark, f"{out}/samples/part={part}", "hour")}
    if cutoff is not None:
        touched |= {hour_of(cutoff)} & before.parts.keys()
    if not touched and (cutoff is None or min(before.parts, default="9") >= hour_of(cutoff)):
        return
    rows = stored_rows(spark, out).drop("file").where(F.col("hour").isin(sorted(touched)))
    rows = kept_since(rows, cutoff)
    # One row per hour, so this side of the join is always small.
    count = rows.count()
    keys = rows.select("hour", "host", "ts", "pid")
    files = (dedupe_samples(keys, tasks=tasks_for(spark, count)).groupBy("hour")
             .agg(F.floor(1 + F.count("*") / rows_per_file).alias("files")))
    name = f"m{uuid.uuid4().hex}"
    slotted = (rows.join(F.broadcast(files), "hour")
               .withColumn("slot", F.pmod(F.xxhash64("host", "pid"), "files")))
    tasks = tasks_for(spark, count)
    process = ["hour", "slot", "host", "pid"]
    # All rows are shuffled once: copies meet in the task that writes their file, where they lie side by side.
    (slotted.repartitionByRange(*([tasks] if tasks else []), "hour", "slot")
        .withColumn("before", F.lag("ts").over(Window.partitionBy(*process).orderBy("ts")))
        .where("before IS NULL OR before != ts").sortWithinPartitions(*process, "ts")
        .select(*_STORED.names)
        .write.partitionBy("hour").parquet(f"{out}/samples/part={name}"))

    kept = {h: p for h, p in before.parts.items() if h not in touched and (cutoff is None or h >= hour_of(cutoff))}
    kept |= dict.fromkeys(partition_values(spark, f"{out}/samples/part={name}", "hour"), name)
    batch = max(new, default=before.batch)
    listed = [(hour, part, batch, cutoff) for hour, part in kept.items()] or [(None, None, batch, cutoff)]
    spark.createDataFrame(listed, _LIST).coalesce(1).write.parquet(f"{out}/lists/{before.number + 1}")
    if created_here(out):
        _remove_unlisted(spark, out)


def _remove_unlisted(spark: SparkSession, out: str) -> None:
    """Remove parts, and hours of parts, that the last two lists have no use for."""
    lists = _lists(spark, out)
    oldest_batch = lists[-1].batch if len(lists) > 1 else -1
    used = {(part, hour) for listed in lists for hour, part in listed.parts.items()}
    for part in partition_values(spark, f"{out}/samples", "part"):
        folder = f"{out}/samples/part={part}"
        if part.startswith("f"):
            if int(part[1:]) <= oldest_batch:
                remove_created(spark, folder)
            continue
        hours = partition_values(spark, folder, "hour")
        unused = [h for h in hours if (part, h) not in used]
        for path in [folder] if len(unused) == len(hours) else [f"{folder}/hour={h}" for h in unused]:
            remove_created(spark, path)


def hours_of_store(spark: SparkSession, out: str, as_of: float) -> DataFrame:
    """Per stored hour: its ``samples``, the flush files they came in, whether it has ended by ``as_of``,
    and the data ``files`` that hold it now. Copies count until they are merged."""
    per_file = stored_rows(spark, out).groupBy("hour", "host", "src_file", "file").agg(F.count("*").alias("n"))
    return per_file.groupBy("hour").agg(
        F.sum("n").alias("samples"),
        F.count_distinct(F.struct("host", "src_file")).alias("flush_files"),
        (F.col("hour") < F.lit(hour_of(as_of))).alias("closed"),
        F.count_distinct("file").alias("files"))
