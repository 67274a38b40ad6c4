"""Streaming jobs: final results equal their batch statement, also across restarts."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from proclens.operators.scope import retention_cutoff
from proclens.schema import PROBES_SCHEMA
from proclens.session import new_work_dir
from proclens.sources import writer
from proclens.sources.writer import daily_expiry, write_by_hour
from proclens.streaming.probed import all_readings, carried_pairs, carrying_batch_writer


def _split(src: str, dst: str, parts: int, whole_ticks: bool = False) -> list[str]:
    """Write the rows of ``src`` in stored order as ``parts`` files under ``dst``.

    With ``whole_ticks`` a cut never falls inside a tick of a host.
    """
    table = pq.read_table(src)
    n = table.num_rows
    cuts = [round(n * i / parts) for i in range(parts + 1)]
    if whole_ticks:
        host, ts = table.column("host").to_pylist(), table.column("ts").to_pylist()
        for i in range(1, parts):
            c = cuts[i]
            while 0 < c < n and (host[c], ts[c]) in set(zip(host[:c], ts[:c])):
                c += 1
            cuts[i] = max(c, cuts[i - 1])
    os.makedirs(dst, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), name)
        names.append(name)
    return names


def _staged(tmp_dir, src, parts, whole_ticks=False):
    staging = os.path.join(tmp_dir, "staging")
    files = _split(src, staging, parts, whole_ticks)
    live = os.path.join(tmp_dir, "live")
    os.makedirs(live)
    return files, live


def _arrive(files, live):
    for f in files:
        os.link(f, os.path.join(live, os.path.basename(f)))


def _split_at(src: str, dst: str, cutoff: float) -> list[str]:
    """Rows of ``src`` with ``ts <= cutoff`` and the rest, as two files in stored order."""
    import pyarrow.compute as pc
    table = pq.read_table(src)
    early = pc.less_equal(table.column("ts"), cutoff)
    os.makedirs(dst, exist_ok=True)
    names = [os.path.join(dst, "part-000.parquet"), os.path.join(dst, "part-001.parquet")]
    pq.write_table(table.filter(early), names[0])
    pq.write_table(table.filter(pc.invert(early)), names[1])
    return names


#: Made-up ticks of one process: a restart that numbers ticks anew, a missed tick, a tick
#: number twice, a clock set four hours ahead, and a run that goes on over midnight.
RESTARTS = [*enumerate([5, 6, 7, 1, 2, 3, 5, 5, 6], 86_000), *enumerate([7, 8], 100_400), *enumerate([9, 10, 12], 172_799)]
#: The start and length of each run, and what its samples carry.
RUNS = ([(5, 3, None), (5, 3, "/a"), (5, 3, "/a")] + [(1, 3, None), (1, 3, "/b"), (1, 3, "/b")] + [(5, 1, None)]
        + [(5, 6, "/c")] * 3 + [(5, 6, None)] + [(5, 6, None)] * 2 + [(12, 1, None)])
PROBED = {86_001: "/a", 86_004: "/b", 86_007: "/c", 100_401: None}


def _restarted(spark, path):
    """Files with the ticks above, for a process that a copy on another host repeats, in a shuffled order."""
    raw = [(h, float(ts), tick, 9, 1, "p", 7, "Run", 1.0, 1, 1, 1, 1) for h in ("h1", "h2") for ts, tick in RESTARTS]
    ddl = ("host string, ts double, tick_no long, pid long, ppid long, name string, uid long, status string, "
           "cpu_percent float, mem_rss long, mem_vms long, task_count long, start_time long")
    probes = [(h, float(ts), 9, cwd, None) for h in ("h1", "h2") for ts, cwd in PROBED.items()]
    tables = {"raw_samples": spark.createDataFrame(raw, ddl),
              "probes": spark.createDataFrame(probes, "host string, ts double, pid long, cwd string, num_fds long"),
              "listings": spark.createDataFrame([], "host string, ts double, pid long, cwd_output string, fds_output string"),
              "users": spark.createDataFrame([(7, "u")], "uid long, user_name string")}
    for name, table in tables.items():
        rows = table.orderBy(F.xxhash64("ts")) if "ts" in table.columns else table
        rows.repartition(4 if name == "raw_samples" else 1).write.parquet(f"{path}/{name}.parquet")
    return tables


def test_stored_rows_expire_while_a_stream_runs(spark, tmp_dir, monkeypatch):
    day = 86_400
    now = [1000 * day]
    monkeypatch.setattr(time, "time", lambda: now[0])
    cutoff = retention_cutoff(20 * day, 7, moving=True)
    expire_daily = daily_expiry()
    out = new_work_dir(spark, "expiry-test")
    write_by_hour(spark.range(10, 22).selectExpr("id * 86400D AS ts", "'h' AS host"), out)
    kept = []
    for passed in (0, 0.5, 1, 3):
        now[0] = (1000 + passed) * day
        expire_daily(spark, out, cutoff())
        kept.append(spark.read.parquet(out).agg(F.min("ts") / day).first()[0])
    assert kept == [10, 10, 14, 16]
    assert retention_cutoff(20 * day, 7)() == 13 * day and retention_cutoff(20 * day, 0, True)() is None


def test_samples_much_alike_are_written_in_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(writer, "ROWS_PER_TASK", 1000)
    out = new_work_dir(spark, "alike")
    raw = spark.range(10000).selectExpr("'h' AS host", "id * 0.25D AS ts", "1L AS pid", "id AS tick_no")
    probes = spark.createDataFrame([("h", 0.0, 1, "/srv", 5)], PROBES_SCHEMA)
    carrying_batch_writer(spark, out)(all_readings(raw, probes), 0)
    tasks = spark.read.parquet(f"{out}/readings").groupBy(F.input_file_name()).count()
    assert tasks.agg(F.max("count")).first()[0] < 3000
    carried = carried_pairs(spark, out)
    assert carried.where("cwd = '/srv' AND num_fds = 5").count() == carried.count() == 10000
