"""Load of whole applications: every process counts for the root of its tree.

Which process is a root depends on the process table of one tick. A few minutes
of one host are therefore looked at together: parents are resolved for all their
rows at once by pointer doubling, so a chain of n processes takes log(n) steps.
Everything after that is plain aggregation.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proclens.functions.columns import utc_day

# The roots are found in Python workers; shipping this module by value means
# that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Seconds of one host that are resolved together; they hold the host's process
#: table once per tick, whatever the size of the fleet.
SPAN = 600


def roots(tick: np.ndarray, pid: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """For each row, the position of the row of its root at the same tick.

    Rows are in order of (tick, pid), without copies; ``parent`` is -1 where
    there is none. A climb ends below an absent parent and below pids 0 and 1;
    in a loop of parents the smallest pid is the root.
    """
    n = len(pid)
    if not n:
        return np.empty(0, np.int64)
    known, place = np.unique(np.concatenate([pid, parent]), return_inverse=True)
    rows = tick * len(known) + place[:n]
    wanted = tick * len(known) + place[n:]
    at = np.minimum(np.searchsorted(rows, wanted), n - 1)
    climbs = (rows[at] == wanted) & (parent > 1)
    up = np.where(climbs, at, np.arange(n))
    least = np.minimum(np.arange(n), up)
    for _ in range(int(np.bincount(tick).max()).bit_length()):
        least = np.minimum(least, least[up])
        up = up[up]
    # Every climb has now reached its root or a loop, whose rows all know its smallest pid.
    return least[up]


def _with_app(rows: pa.Table) -> pa.Table:
    """Add ``app``, the name of each row's root, and drop repeated rows."""
    rows = rows.combine_chunks()
    ts, pid = rows["ts"].to_numpy(), rows["pid"].to_numpy()
    order = np.lexsort((pid, ts))
    ts, pid = ts[order], pid[order]
    first = np.ones(len(order), bool)
    first[1:] = (ts[1:] != ts[:-1]) | (pid[1:] != pid[:-1])
    rows, ts, pid = rows.take(pa.array(order[first])), ts[first], pid[first]
    tick = np.concatenate([[0], np.cumsum(ts[1:] != ts[:-1])]).astype(np.int64)
    parent = rows["ppid"].combine_chunks().fill_null(-1).to_numpy(zero_copy_only=False)
    app = rows["name"].take(pa.array(roots(tick, pid, parent)))
    return rows.drop_columns(["ppid", "name", "span"]).append_column("app", app)


def application_usage(samples: DataFrame) -> DataFrame:
    """Per host, UTC day and application: processes, mean CPU and peak memory of
    all its members together.

    The application of a process is the name of its root at that tick; roots of
    one name count together, and so do those without a name. CPU is summed over
    the members of a tick (a null adds nothing) and averaged over the ticks that
    have members. Repeated rows count once.
    """
    spans = samples.select("host", "ts", "pid", "ppid", "name", "create_time",
                           F.col("cpu_percent").cast("double").alias("cpu"), "mem_rss",
                           F.floor(F.col("ts") / SPAN).alias("span"))
    members = spans.groupBy("host", "span").applyInArrow(
        _with_app, "host string, ts double, pid long, create_time double, cpu double, "
                   "mem_rss long, app string").withColumn("day", utc_day("ts"))
    # One pass adds up the members of each tick and lists each process once.
    key = ["host", "day", "app"]
    parts = members.groupingSets(
        [[*key, "ts"], [*key, "pid", "create_time"]], *key, "ts", "pid", "create_time",
    ).agg(F.grouping("pid").alias("is_tick"),
          F.coalesce(F.sum("cpu"), F.lit(0.0)).alias("cpu"), F.sum("mem_rss").alias("rss"))
    tick = F.col("is_tick") == 1
    return parts.groupBy(*key).agg(
        F.count_if(~tick).alias("procs"),
        F.avg(F.when(tick, F.col("cpu"))).alias("avg_cpu"),
        F.max(F.when(tick, F.col("rss"))).alias("peak_rss"))
