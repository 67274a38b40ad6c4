"""Ad-hoc SQL over the stored samples.

The store (both collector generations, copies kept, as on disk) is exposed to
Spark SQL as the view ``proc_metrics``; any query a user would type against
the files runs on Spark with named parameters bound safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from proclens.plans.tables import store

#: Which processes of the fleet load their machines most: mean CPU and peak
#: memory per machine and process over a trailing window. Flushes that were
#: stored twice are counted once, and equal pids on two machines stay apart.
CPU_HOGS_SQL = """
WITH readings AS (
    SELECT DISTINCT host, pid, name, ts, cpu_percent, mem_rss
    FROM proc_metrics
    WHERE ts > :as_of - :window
), load AS (
    SELECT host, pid, name, avg(cpu_percent) AS avg_cpu, max(mem_rss) AS peak_rss
    FROM readings
    GROUP BY ALL
)
SELECT host, name, pid, avg_cpu, peak_rss / 1e6 AS max_rss_mb
FROM load
ORDER BY avg_cpu DESC NULLS LAST, host, name, pid
LIMIT :limit
"""


def register_store(spark: SparkSession, data_dir: str, view: str = "proc_metrics") -> DataFrame:
    """Register the store of ``data_dir`` as a temporary view and return it."""
    df = store(spark, data_dir)
    df.createOrReplaceTempView(view)
    return df


def metrics_sql(spark: SparkSession, data_dir: str, sql: str = CPU_HOGS_SQL,
                args: dict | None = None) -> DataFrame:
    """Run ``sql`` against the view ``proc_metrics`` with named ``args``."""
    register_store(spark, data_dir)
    params = {"as_of": 1773100800.0, "window": 300, "limit": 10} if sql is CPU_HOGS_SQL else {}
    params.update(args or {})
    return spark.sql(sql, args=params) if params else spark.sql(sql)
