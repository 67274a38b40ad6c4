"""Streaming ingest with slow fields, corrected when late probes or ticks arrive.

Three tables under one folder, each split by hour and micro-batch, take the
place of stream state:

* ``readings``: samples and probes as they arrived;
* ``carried``: the working directory and open-file count that each process
  carries at each tick;
* ``samples``: the stored samples, with whole ticks written again when a row of
  theirs changes.

A micro-batch works out the carried pairs of its hosts anew from the earliest
tick that it brings, going on from what the tick before carried. Only pairs that
differ from the stored ones are written, and only their ticks are enriched again.
A replayed micro-batch sees what its first run saw and overwrites its own folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proclens.functions.columns import hour_key
from proclens.operators.runs import carry_slow_fields
from proclens.operators.scope import hour_of, kept_since
from proclens.plans.ingest import INGESTED_DDL, enrich
from proclens.schema import RAW_SAMPLES_SCHEMA
from proclens.sources.store import SAMPLE_KEY
from proclens.sources.writer import daily_expiry, partition_values, write_by_hour
from proclens.streaming.io import sized_session

#: Seconds of stored hours that are searched first for a host's tick before a batch.
USUAL_PAUSE = 3600

_PAIR = ["cwd", "num_fds"]
_CARRIED = [*SAMPLE_KEY, "tick_no", *_PAIR]
_CARRIED_DDL = ("host string, ts double, pid bigint, tick_no bigint, cwd string, num_fds bigint, "
                "hour string, batch_id string")
_READINGS = T.StructType([
    *RAW_SAMPLES_SCHEMA.fields,
    T.StructField("cwd", T.StringType()),
    T.StructField("num_fds", T.LongType()),
    T.StructField("is_probe", T.BooleanType()),
    T.StructField("hour", T.StringType()),
    T.StructField("batch_id", T.StringType()),
])


def all_readings(raw: DataFrame, probes: DataFrame) -> DataFrame:
    """Samples and parsed probes as one stream, told apart by ``is_probe``."""
    return raw.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumn("is_probe", F.lit(True)), allowMissingColumns=True)


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table split by hour and batch; without rows before its first batch."""
    if not partition_values(spark, path, "hour"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_samples(spark: SparkSession, out: str) -> DataFrame:
    """The stored samples under ``out`` in their newest form, ``children`` as JSON text."""
    path = f"{out}/samples"
    rows = _stored(spark, path, INGESTED_DDL)
    # Only hours that several batches wrote can hold older forms of a row.
    several = [h for h in partition_values(spark, path, "hour")
               if len(partition_values(spark, f"{path}/hour={h}", "batch_id")) > 1]
    if not several:
        return rows
    again = rows.where(F.col("hour").isin(several)).withColumn("batch", F.col("batch_id").cast("long"))
    # A batch that changes a row writes its whole tick.
    last = again.groupBy("host", "ts").agg(F.max("batch").alias("batch"))
    newest = again.join(last, ["host", "ts", "batch"], "left_semi").drop("batch")
    return rows.where(~F.col("hour").isin(several)).unionByName(newest)


def _newest(carried: DataFrame) -> DataFrame:
    # Few pairs have several versions, and a small file holds very many of them, so
    # they are shuffled before a task sorts any.
    return carried.repartition("host", "pid", "hour").groupBy(*SAMPLE_KEY, "hour").agg(
        F.max_by(F.struct("tick_no", *_PAIR), "batch_id").alias("last")).select(*SAMPLE_KEY, "last.*")


def carried_pairs(spark: SparkSession, out: str) -> DataFrame:
    """What each process carries at each tick: ``host, ts, pid, tick_no, cwd, num_fds``."""
    return _newest(_stored(spark, f"{out}/carried", _CARRIED_DDL))


def _tick_before(carried: DataFrame, since: DataFrame, first: float) -> DataFrame:
    """Carried pairs of each host's last tick before its ``since``, however long ago that was."""
    def last_ticks(rows: DataFrame, hosts: DataFrame) -> DataFrame:
        earlier = rows.select("host", "ts").join(hosts, "host").where(F.col("ts") < F.col("since"))
        return earlier.groupBy("host").agg(F.max("ts").alias("ts"))

    near = hour_of(first - USUAL_PAUSE)
    last = last_ticks(carried.where(F.col("hour") >= near), since)
    quiet = since.join(last, "host", "left_anti")
    if not quiet.isEmpty():
        last = last.union(last_ticks(carried.where(F.col("hour") < near), quiet))
    last = last.withColumn("hour", hour_key("ts"))
    return _newest(carried.join(last, ["host", "ts", "hour"], "left_semi"))


def carry_batch(spark: SparkSession, out: str, batch: DataFrame, name: str) -> DataFrame:
    """Store a batch of :func:`all_readings` and the carried pairs that it changes.

    The pairs of its hosts are worked out anew from the earliest tick that it
    brings. Returns the stored readings of the hours since then.
    """
    count = batch.count()
    spark = sized_session(spark, batch, count)
    write_by_hour(batch, f"{out}/readings", batch_id=name, rows=count)
    readings = _stored(spark, f"{out}/readings", _READINGS)
    since = (readings.where(F.col("batch_id") == name)
             .groupBy("host").agg(F.min("ts").alias("since")))
    first = since.agg(F.min("since")).first()[0]
    readings = readings.where(F.col("hour") >= hour_of(first))
    carried = _stored(spark, f"{out}/carried", _CARRIED_DDL).where(F.col("batch_id") < name)

    def recent(rows: DataFrame) -> DataFrame:
        return rows.join(since, "host").where(F.col("ts") >= F.col("since"))

    # The tick before stands in for all that came earlier: its pairs count as
    # probes, which runs that go on pick up.
    base = _tick_before(carried, since, first)
    samples = recent(readings).where(~F.col("is_probe")).select(*SAMPLE_KEY, "tick_no")
    probes = recent(readings).where("is_probe").select(*SAMPLE_KEY, *_PAIR)
    pairs = carry_slow_fields(samples.unionByName(base.select(*samples.columns)),
                              probes.unionByName(base.select(*probes.columns)))
    known = _newest(recent(carried.where(F.col("hour") >= hour_of(first)))).unionByName(base)
    write_by_hour(pairs.select(*_CARRIED).subtract(known.select(*_CARRIED)),
                  f"{out}/carried", batch_id=name)
    return readings


def carrying_batch_writer(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps :func:`carried_pairs` under ``out`` current."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            carry_batch(spark, out, batch, f"{batch_id:012d}")
    return write


def probed_batch_writer(out: str, users: DataFrame, cutoff: Callable[[], float | None]
                        ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a batch of :func:`all_readings` to
    the tables under ``out``. Samples older than the current ``cutoff`` are not
    stored, but their probes still count for later ones."""
    expire_daily = daily_expiry()

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark, name = batch.sparkSession, f"{batch_id:012d}"
        readings = carry_batch(users.sparkSession, out, batch, name)
        carried = _stored(spark, f"{out}/carried", _CARRIED_DDL).where(F.col("batch_id") <= name)
        ticks = kept_since(carried.where(F.col("batch_id") == name), cutoff()).select(
            "host", "ts", "hour").distinct()
        raw = (readings.where(~F.col("is_probe")).select(*RAW_SAMPLES_SCHEMA.names, "hour")
               .join(ticks, ["host", "ts", "hour"], "left_semi").drop("hour"))
        pairs = _newest(carried.join(ticks, ["host", "ts", "hour"], "left_semi"))
        write_by_hour(enrich(raw, users, pairs.select(*SAMPLE_KEY, *_PAIR)),
                      f"{out}/samples", batch_id=name)
        expire_daily(spark, f"{out}/samples", cutoff())
    return write
