"""Checking stored samples against the stored schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proclens.functions.children import parse_children

#: Columns a stored sample must carry.
REQUIRED = ("host", "ts", "pid", "mem_rss", "mem_vms", "num_threads", "create_time")
KEY = ("host", "ts", "pid")


def validate(store: DataFrame) -> DataFrame:
    """Distinct stored rows with ``reason``: null when valid, else the first
    failing rule of ``null_field``, ``bad_children``, ``key_conflict``.

    ``bad_children``: the text is present but is not a JSON array of
    non-negative integers. ``key_conflict``: another row has the same key
    but differs in a column other than ``src_file``; found exactly by
    comparing the smallest and largest row of each key. The key window and
    the removal of copies share one shuffle on the key; rows with a null key
    fail the first rule anyway and skip the window, so they never pile up in
    one task.
    """
    null_field = F.lit(False)
    for c in REQUIRED:
        null_field = null_field | F.col(c).isNull()
    parsed = parse_children("children")
    bad_children = F.col("children").isNotNull() & (
        parsed.isNull()
        | ~F.col("children").rlike(r"^\s*\[[^\[\]]*\]\s*$")
        | F.exists(parsed, lambda x: x.isNull() | (x < 0)))
    data = F.struct(*[c for c in store.columns if c != "src_file"])
    has_key = F.col("host").isNotNull() & F.col("ts").isNotNull() & F.col("pid").isNotNull()
    # The key window partitions on the bits of the tick's text, an integer,
    # so the removal of copies that follows reuses its partitioning (a double
    # key is normalised differently by windows and aggregates); any double has
    # one, infinite ones included. A key holds a
    # handful of rows (copies), so no window partition grows with the data.
    tick_key = F.xxhash64(F.col("ts").cast("string"))
    per_key = Window.partitionBy("host", "pid", "_tick_key")
    keyed = (store.where(has_key).withColumn("_tick_key", tick_key)
             .withColumn("_conflict", F.min(data).over(per_key) != F.max(data).over(per_key))
             .distinct().drop("_tick_key"))
    unkeyed = store.where(~has_key).distinct().withColumn("_conflict", F.lit(False))
    reason = (F.when(null_field, F.lit("null_field"))
              .when(bad_children, F.lit("bad_children"))
              .when(F.col("_conflict"), F.lit("key_conflict")))
    return (keyed.withColumn("reason", reason).drop("_conflict")
            .unionByName(unkeyed.withColumn("reason", reason).drop("_conflict")))
