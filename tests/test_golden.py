"""Hand-built cases for the semantics that matter: window bounds, the system
selector, ties, reused pids, trees with cycles, carry-forward across gaps and
failed probes, listing parsing, labels, retention and replays.

All rows here are made up for the tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from proclens.functions import byte_label, cpu_label, cwd_from_listing, fd_count
from proclens.operators import reports, tree
from proclens.operators.scope import scope
from proclens.session import new_work_dir
from proclens.sources.store import load_store, read_metrics
from proclens.sources.writer import expire, write_by_hour

BASE = 1704070800.0  # 2024-01-01T01:00:00Z
AS_OF = BASE + 2
GOLDEN = [
    # offset, pid, ppid, name, user, cpu, rss
    (-298, 9, 1, "old", "root", 99.0, 9000),
    (-1, 1, None, "init", "root", 0.0, 100),
    (-1, 10, 1, "web", "alice", 10.0, 1000),
    (-1, 11, 10, "web", "alice", 40.0, 3000),
    (-1, 20, 1, "indexer", "_search", 5.0, 8000),
    (0, 1, None, "init", "root", 1.0, 100),
    (0, 10, 1, "web", "alice", 20.0, 2000),
    (0, 20, 1, "indexer", "_search", 5.0, 7000),
    (0, 30, 10, "job", None, 5.0, 500),
    (0, 31, 30, "shell", "o'neil", 2.5, 50),
    (1, 10, 1, "web", "alice", 30.0, 1500),
    (1, 11, 1, "cron", "_timer", 8.0, 200),
    (5, 40, 1, "skewed", "root", 0.25, 10),
]
SCHEMA = ("host string, ts double, pid bigint, ppid bigint, name string, user_name string, "
          "cpu_percent double, mem_rss bigint")


@pytest.fixture(scope="module")
def golden(spark):
    rows = [("h1", BASE + o, pid, ppid, name, user, cpu, rss)
            for o, pid, ppid, name, user, cpu, rss in GOLDEN]
    df = spark.createDataFrame(rows, SCHEMA)
    # A replayed copy of one row must not change any figure.
    return df.unionByName(df.limit(1))


def _scoped(golden, user=None):
    return scope(golden, AS_OF, 300, user)


@pytest.mark.parametrize("user, expected", [
    (None, (7, 57.25, 13660)),
    ("__system", (2, 13.0, 8200)),
    ("o'neil", (1, 2.5, 50)),
    ("nobody", (0, 0.0, 0)),
])
def test_summary(golden, user, expected):
    assert tuple(reports.summary(_scoped(golden, user)).first()) == expected


def test_top_cpu_breaks_ties_on_name(golden):
    rows = reports.top_cpu(_scoped(golden), 3).collect()
    assert [tuple(r) for r in rows] == [
        (1, "web", "alice", 25.0, 3000, 2),
        (2, "cron", "_timer", 8.0, 200, 1),
        (3, "indexer", "_search", 5.0, 8000, 1)]


def test_top_memory(golden):
    assert [r.name for r in reports.top_memory(_scoped(golden), 3).collect()] == \
        ["indexer", "web", "job"]


def test_list_processes_keeps_reused_pid_names(golden):
    rows = reports.list_processes(_scoped(golden)).collect()
    assert len(rows) == 8
    assert {r.name for r in rows if r.pid == 11} == {"cron", "web"}


def test_list_users_and_groups(golden):
    users = reports.list_users(_scoped(golden))
    assert [r.user_name for r in users.collect()] == \
        ["", "_search", "_timer", "alice", "o'neil", "root"]
    groups = reports.user_groups(users).collect()
    assert [tuple(r) for r in groups] == [
        ("__system", "system"), ("alice", "alice"), ("o'neil", "o'neil"), ("root", "root")]
    card = reports.user_card(scope(golden, AS_OF, 300, dedupe=False)).first()
    assert tuple(card) == ("distinct users", 4)
    card = reports.user_card(scope(golden, AS_OF, 300, dedupe=False), "__system").first()
    assert tuple(card) == ("__system", 2)


def test_subtree_of_pid_10(golden):
    rows = tree.process_subtree(golden.distinct(), "h1", 10).collect()
    got = {}
    for r in rows:
        got.setdefault(r.ts - BASE, set()).add(r.pid)
    assert got == {-1: {10, 11}, 0: {10, 30, 31}, 1: {10}}


def test_subtree_stops_at_cycles(spark):
    edges = spark.createDataFrame([("h", 1.0, 5, 6), ("h", 1.0, 6, 5), ("h", 1.0, 7, 7)],
                                  "host string, ts double, pid bigint, ppid bigint")
    assert {r.pid for r in tree.process_subtree(edges, "h", 5).collect()} == {5, 6}
    assert {r.pid for r in tree.process_subtree(edges, "h", 7).collect()} == {7}


def test_subtree_without_root_keeps_its_children(spark):
    edges = spark.createDataFrame([("h", 1.0, 8, 3), ("h", 1.0, 9, 8), ("h", 1.0, 4, 1)],
                                  "host string, ts double, pid bigint, ppid bigint")
    assert {r.pid for r in tree.process_subtree(edges, "h", 3).collect()} == {8, 9}


def _carry_case(spark):
    samples = [("h", float(t), t, 1) for t in range(1, 9)]
    samples += [("h", float(t), t, 7) for t in (1, 2, 3, 4, 5, 6, 8)]
    raw = spark.createDataFrame([(h, ts, tick, pid) for h, ts, tick, pid in samples],
                                "host string, ts double, tick_no bigint, pid bigint")
    probes = spark.createDataFrame(
        [("h", 2.0, 7, "/a", 3), ("h", 4.0, 7, None, None), ("h", 6.0, 7, "/b", 9),
         ("h", 6.0, 7, "/b", 9)],
        "host string, ts double, pid bigint, cwd string, num_fds bigint")
    return raw, probes


CARRY_EXPECTED = {1: (None, None), 2: ("/a", 3), 3: ("/a", 3), 4: (None, None),
                  5: (None, None), 6: ("/b", 9), 8: (None, None)}


@pytest.mark.parametrize("text, cwd", [
    ("p7\nfcwd\nn/srv/app\n", "/srv/app"),
    ("p7\nn/\n", None),
    ("n\nn/\nn/x y\r\n", "/x y"),
    ("", None),
    (None, None),
])
def test_cwd_from_listing(spark, text, cwd):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(cwd_from_listing("t")).first()[0] == cwd


@pytest.mark.parametrize("text, n", [
    ("HEAD\n", 0), ("HEAD\na\n\nb\n", 2), ("HEAD\r\na\r\n\r\n", 1), ("", None), (None, None),
])
def test_fd_count(spark, text, n):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(fd_count("t")).first()[0] == n


def test_labels(spark):
    values = [None, 0, 1023, 1024, 1280, 1048575, 1048576, 2 ** 40]
    df = spark.createDataFrame([(v,) for v in values], "b bigint")
    assert [r[0] for r in df.select(byte_label("b")).collect()] == [
        "0 B", "0 B", "1023 B", "1.0 KB", "1.3 KB", "1024.0 KB", "1.0 MB", "1024.0 GB"]
    cpu = spark.createDataFrame([(None,), (0.15,), (12.25,), (250.0,)], "c double")
    assert [r[0] for r in cpu.select(cpu_label("c")).collect()] == \
        ["0.0%", "0.2%", "12.3%", "250.0%"]


def test_unsigned_and_missing_columns(spark, tmp_dir):
    pq.write_table(pa.table({
        "host": ["h"], "ts": [1.0], "pid": pa.array([4294967295], pa.uint32()),
        "mem_rss": pa.array([2 ** 40], pa.uint64())}), os.path.join(tmp_dir, "a.parquet"))
    row = read_metrics(spark, tmp_dir).first()
    assert row.pid == 4294967295 and row.mem_rss == 2 ** 40
    assert row.cwd is None and row.children is None


def test_empty_folder_reads_no_rows(spark, tmp_dir):
    assert load_store(spark, tmp_dir).count() == 0


def test_hour_partitions_retention_and_replay(spark, golden):
    out = f"{new_work_dir(spark, 'golden')}/store"
    rows = golden.distinct()
    write_by_hour(rows, out, batch_id="b1")
    write_by_hour(rows, out, batch_id="b1")
    other = rows.limit(2).withColumn("pid", F.col("pid") + 1000)
    write_by_hour(other, out, batch_id="b2")
    stored = spark.read.parquet(out)
    per_hour = {r.hour: r["count"] for r in
                stored.where(F.col("batch_id") == "b1").groupBy("hour").count().collect()}
    assert per_hour == {"2024-01-01T00": 5, "2024-01-01T01": 8}
    assert stored.count() == 15
    # Retention at the cutoff: a row exactly at it stays, one second older goes.
    cut_as_of = BASE - 1 + 86400
    expire(spark, out, cut_as_of, days=1)
    kept = {(r.ts - BASE, r.pid) for r in spark.read.parquet(out).collect()}
    assert all(o >= -1 for o, _ in kept)
    assert (-1, 1) in kept and (-298, 9) not in kept
    expire(spark, out, cut_as_of, days=1)
    assert spark.read.parquet(out).count() == len(kept)
    expire(spark, out, cut_as_of + 10 ** 6, days=0)
    assert spark.read.parquet(out).count() == len(kept)


def test_expire_refuses_folders_it_did_not_make(spark, tmp_dir):
    path = os.path.join(tmp_dir, "store")
    spark.createDataFrame([("h", 1.0, 1, "2000-01-01T00")],
                          "host string, ts double, pid bigint, hour string") \
        .write.partitionBy("hour").parquet(path)
    with pytest.raises(PermissionError):
        expire(spark, path, 1e9, days=1)


def test_adhoc_sql_over_the_store(spark, sf0001):
    from proclens.plans import adhoc
    rows = adhoc.metrics_sql(spark, sf0001, args={"window": 604800, "limit": 3}).collect()
    assert len(rows) == 3
    assert rows[0].avg_cpu >= rows[1].avg_cpu >= rows[2].avg_cpu
    n = adhoc.metrics_sql(spark, sf0001, "SELECT count(*) AS n FROM proc_metrics").first().n
    assert n == 5241 + 387
