"""Process trees: a root process and all its descendants, per tick.

The collector can be told to record only one process and everything below
it. Reachability is computed per tick with a recursive query over the
``(host, ts, ppid) -> pid`` edges: the seed is the root at every tick of the
host, each step follows parent links one level down, and no step returns to
the root, which ends every cycle (a pid has one parent per tick, so any
cycle reachable from the root passes through it).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proclens.session import checkpoint_root

#: Spark's own bounds on recursive queries; the tree ends by itself, so they are lifted for it.
RECURSION_LIMITS = ("spark.sql.cteRecursionRowLimit", "spark.sql.cteRecursionLevelLimit")


def process_subtree(samples: DataFrame, host: str | DataFrame,
                    root_pid: int | None = None) -> DataFrame:
    """Rows ``(host, ts, pid, ppid)`` of the root and its descendants per tick.

    ``samples`` holds one row per ``(host, ts, pid)``. ``host`` and
    ``root_pid`` name the root; alternatively ``host`` is a one-row
    DataFrame ``(host, root_pid)`` so the root can be chosen from the data
    without a round trip to the driver. A tick without the root still keeps
    the rows naming it as parent and their descendants.
    """
    spark = samples.sparkSession
    if isinstance(host, DataFrame):
        root = host.select("host", F.col("root_pid").cast("long"))
    else:
        root = spark.createDataFrame([(host, int(root_pid))], "host string, root_pid long")
    checkpoint_root(spark)
    # Every recursion step reads the edges again; a reliable checkpoint keeps
    # that from re-running their whole lineage (scan, de-duplication).
    edges = samples.join(F.broadcast(root.select("host")), on="host", how="left_semi") \
        .select("host", "ts", "pid", "ppid").checkpoint(eager=True)
    tag = uuid.uuid4().hex[:12]
    edges_view, root_view = f"proclens_edges_{tag}", f"proclens_root_{tag}"
    edges.createOrReplaceTempView(edges_view)
    F.broadcast(root).createOrReplaceTempView(root_view)
    query = f"""
        WITH RECURSIVE reach (host, ts, pid, root_pid) AS (
            SELECT DISTINCT e.host, e.ts, r.root_pid, r.root_pid
            FROM {edges_view} e JOIN {root_view} r ON e.host = r.host
            UNION ALL
            SELECT e.host, e.ts, e.pid, p.root_pid
            FROM {edges_view} e
            JOIN reach p ON e.host = p.host AND e.ts = p.ts AND e.ppid = p.pid
            WHERE e.pid <> p.root_pid
        )
        SELECT host, ts, pid FROM reach
    """
    before = {key: spark.conf.get(key) for key in RECURSION_LIMITS}
    try:
        for key in RECURSION_LIMITS:
            spark.conf.set(key, "-1")
        # Computed here, while the limits are lifted.
        reach = spark.sql(query).checkpoint(eager=True)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return (edges.join(reach, on=["host", "ts", "pid"], how="left_semi")
            .select("host", "ts", "pid", "ppid"))


def subtree_usage(samples: DataFrame, subtree: DataFrame) -> DataFrame:
    """Per tick with at least one subtree row: process count, CPU and memory."""
    rows = samples.join(subtree.select("host", "ts", "pid"), on=["host", "ts", "pid"],
                        how="left_semi")
    return rows.groupBy("ts").agg(
        F.count(F.lit(1)).alias("procs"),
        F.sum(F.col("cpu_percent").cast("double")).alias("total_cpu"),
        F.sum("mem_rss").cast("long").alias("total_rss"))
