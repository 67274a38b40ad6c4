"""Where CPU time goes: by chain of parent processes, and by project folder.

The chain of a process depends on the process table of one tick. As in
:mod:`proclens.operators.applications`, a few minutes of one host are looked at together;
what leaves them is one row per process and chain, not one per sample.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proclens.operators.load import with_cpu_seconds
from proclens.operators.runs import carry_slow_fields
from proclens.sources.store import dedupe_samples

# Chains are found in Python workers; shipping this module by value means that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Seconds of one host whose chains are found together.
SPAN = 600
PROCESS = ["host", "pid", "start_time"]


def parent_rows(tick: np.ndarray, pid: np.ndarray, ppid: np.ndarray) -> np.ndarray:
    """For each row the position of its parent's row at the same tick, or its own if it has none.

    Rows are distinct and in order of (tick, pid). A parent that is not among the rows of the tick counts as none.
    In a loop of parents the smallest pid has none.
    """
    n = len(pid)
    known, place = np.unique(np.concatenate([pid, ppid]), return_inverse=True)
    rows, wanted = tick * len(known) + place[:n], tick * len(known) + place[n:]
    at = np.minimum(np.searchsorted(rows, wanted), n - 1)
    up = np.where(rows[at] == wanted, at, np.arange(n))
    # After as many steps as a tick has processes, every climb stands at its top or in a loop.
    far, least = up, np.minimum(np.arange(n), up)
    for _ in range(int(np.bincount(tick).max()).bit_length()):
        least = np.minimum(least, least[far])
        far = far[far]
    loops = np.unique(far)
    first = loops[least[loops] == loops]
    up[first] = first
    return up


def chains(up: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Number the distinct chains of names from the top down to each row.

    Returns each row's chain, and for every chain the chain above it (-1: none) and its last name.
    """
    depth, far = (up != np.arange(len(up))).astype(np.int64), up
    while depth[far].any():
        depth, far = depth + depth[far], far[far]
    order = np.argsort(depth, kind="stable")
    chain, found = np.full(len(up), -1), []
    for level in np.split(order, np.cumsum(np.bincount(depth))[:-1]):
        above = np.where(up[level] == level, -1, chain[up[level]])
        kinds, which = np.unique(np.stack([above, name[level]], axis=1), axis=0, return_inverse=True)
        chain[level] = len(found) + which.ravel()
        found += [(int(a), int(b)) for a, b in kinds]
    return chain, found


def _by_chain(rows: pa.Table) -> pa.Table:
    """CPU seconds of each process and chain in a few minutes of one host."""
    rows = rows.sort_by([("ts", "ascending"), ("pid", "ascending")]).combine_chunks()
    ts, pid = rows["ts"].to_numpy(), rows["pid"].to_numpy()
    tick = np.concatenate([[0], np.cumsum(ts[1:] != ts[:-1])]).astype(np.int64)
    # A missing parent gets a number that no process has.
    ppid = rows["ppid"].fill_null(int(pid.min()) - 1).to_numpy()
    names = rows["name"].combine_chunks().dictionary_encode(null_encoding="encode")
    chain, found = chains(parent_rows(tick, pid, ppid), names.indices.to_numpy())
    words, paths = names.dictionary.to_pylist(), []
    for above, last in found:
        paths.append([*(paths[above] if above >= 0 else []), words[last]])
    sums = (rows.select(["host", "pid", "start_time", "cpu_seconds"]).append_column("chain", pa.array(chain))
            .group_by(["host", "pid", "start_time", "chain"]).aggregate([("cpu_seconds", "sum")]))
    path = pa.array(paths, pa.list_(pa.string())).take(sums["chain"].combine_chunks())
    return pa.table({"host": sums["host"], "pid": sums["pid"], "start_time": sums["start_time"],
                     "path": path, "seconds": sums["cpu_seconds_sum"]})


def cpu_flame_graph(raw: DataFrame) -> DataFrame:
    """CPU time per chain of parent processes over all hosts, own and with everything below.

    ``path`` lists process names from the topmost ancestor present at the tick
    down to the process itself. Repeated readings count once; chains without CPU
    time keep their row.
    """
    rows = dedupe_samples(raw.select(*PROCESS, "ts", "tick_no", "ppid", "name", "cpu_percent"))
    spans = with_cpu_seconds(rows, raw).select(
        *PROCESS, "ts", "ppid", "name", "cpu_seconds", F.floor(F.col("ts") / SPAN).alias("span"))
    own = (spans.groupBy("host", "span")
           .applyInArrow(_by_chain, "host string, pid long, start_time long, path array<string>, seconds double")
           .groupBy("path", *PROCESS).agg(F.sum("seconds").alias("seconds"))
           .groupBy("path").agg(F.sum("seconds").alias("seconds"), F.count("*").alias("procs")))
    # Each path adds its time to itself and to every path that it begins with.
    length = F.explode(F.sequence(F.lit(1), F.size("path"))).alias("length")
    itself = F.col("length") == F.size("path")
    return (own.select("*", length)
            .groupBy(F.slice("path", 1, F.col("length")).alias("path"))
            .agg(F.sum(F.when(itself, F.col("seconds")).otherwise(0.0)).alias("self_seconds"),
                 F.sum("seconds").alias("total_seconds"),
                 F.sum(F.when(itself, F.col("procs")).otherwise(0)).alias("procs")))


def cpu_time_by_directory(raw: DataFrame, probes: DataFrame | None) -> DataFrame:
    """CPU time of the processes working in each directory, own and with all subdirectories.

    The working directory is the latest probed one. Repeated and trailing slashes
    don't matter; ``/`` itself and readings without an absolute directory count nowhere.
    """
    rows = carry_slow_fields(raw.select(*PROCESS, "ts", "tick_no", "cpu_percent"), probes)
    rows = rows.where(F.col("cwd").startswith("/"))
    parts = F.filter(F.split("cwd", "/"), lambda part: part != "")
    spent = with_cpu_seconds(rows, raw).groupBy(*PROCESS, "cwd").agg(F.sum("cpu_seconds").alias("seconds"))
    levels = spent.withColumn("parts", parts).where(F.size("parts") > 0).select(
        *PROCESS, "seconds", "parts", F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("level"))
    own = F.when(F.col("level") == F.size("parts"), F.col("seconds")).otherwise(0.0)
    directory = F.concat(F.lit("/"), F.array_join(F.slice("parts", 1, F.col("level")), "/"))
    seconds = [F.sum("own").alias("own"), F.sum("seconds").alias("seconds")]
    return (levels.select(*PROCESS, "seconds", own.alias("own"), directory.alias("directory"))
            .groupBy("directory", *PROCESS).agg(*seconds)
            .groupBy("directory", "host").agg(*seconds, F.count("*").alias("procs"))
            .groupBy("directory").agg(F.sum("own").alias("own_seconds"), F.sum("seconds").alias("total_seconds"),
                                      F.sum("procs").alias("procs"), F.count("*").alias("hosts")))
