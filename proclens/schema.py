"""Schemas of the stored and raw tables.

Stored samples follow the collector's file layout: fourteen sample columns
plus the fleet key ``host`` and the flush file name ``src_file``. Collectors
write ``mem_rss``, ``mem_vms`` and ``num_threads`` as unsigned 64-bit
integers, which Spark can only read as ``decimal(20,0)``; the readers declare
that type and cast to ``long`` so that signed and unsigned files read alike.
Unsigned 32-bit columns (``pid``, ``ppid``, ``num_fds``) read as ``long``
directly.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Columns stored as unsigned 64-bit integers by collectors.
UNSIGNED_64 = ("mem_rss", "mem_vms", "num_threads")

#: Sample columns of the current collector, in stored order.
METRICS_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.DoubleType()),
    T.StructField("pid", T.LongType()),
    T.StructField("ppid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("cpu_percent", T.DoubleType()),
    T.StructField("mem_rss", T.LongType()),
    T.StructField("mem_vms", T.LongType()),
    T.StructField("num_threads", T.LongType()),
    T.StructField("create_time", T.DoubleType()),
    T.StructField("cwd", T.StringType()),
    T.StructField("num_fds", T.LongType()),
    T.StructField("children", T.StringType()),
    T.StructField("src_file", T.StringType()),
])

#: Column order of the unified store (``load_store``): the sample columns
#: with ``children`` as JSON text and ``src_file``.
STORE_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]

#: Sample columns without the storage column ``src_file``.
SAMPLE_COLUMNS = [c for c in STORE_COLUMNS if c != "src_file"]

RAW_SAMPLES_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.DoubleType()),
    T.StructField("tick_no", T.LongType()),
    T.StructField("pid", T.LongType()),
    T.StructField("ppid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("uid", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("cpu_percent", T.FloatType()),
    T.StructField("mem_rss", T.LongType()),
    T.StructField("mem_vms", T.LongType()),
    T.StructField("task_count", T.LongType()),
    T.StructField("start_time", T.LongType()),
])

PROBES_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.DoubleType()),
    T.StructField("pid", T.LongType()),
    T.StructField("cwd", T.StringType()),
    T.StructField("num_fds", T.LongType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("ts", T.DoubleType()),
    T.StructField("pid", T.LongType()),
    T.StructField("cwd_output", T.StringType()),
    T.StructField("fds_output", T.StringType()),
])

USERS_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("user_name", T.StringType()),
])

#: Stored form of an ingested sample: the sample columns with ``children``
#: as an array, plus the UTC ``hour`` key.
INGESTED_COLUMNS = ["host", "ts", "pid", "ppid", "name", "user_name", "status",
                    "cpu_percent", "mem_rss", "mem_vms", "num_threads",
                    "create_time", "cwd", "num_fds", "children", "hour"]


def read_schema(schema: T.StructType) -> T.StructType:
    """The schema to hand to the Parquet reader: unsigned-64 columns as decimal."""
    return T.StructType([
        T.StructField(f.name, T.DecimalType(20, 0), True) if f.name in UNSIGNED_64
        else T.StructField(f.name, f.dataType, True)
        for f in schema.fields
    ])
