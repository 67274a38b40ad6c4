"""Sizing, outliers, launches, outages, CPU profiles and open files: against SQL and made-up rows."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from proclens.operators.fleet import collector_outages, host_sizing
from proclens.operators.profile import chains, cpu_flame_graph, cpu_time_by_directory, parent_rows
from proclens.operators.reports import open_files
from proclens.plans import dashboard, ingest
from proclens.plans.sql import expected_sql
from tests.compare import assert_same
from tests.conftest import data_root

JOBS = {
    "host_sizing": dashboard.host_sizing,
    "program_outliers": dashboard.program_outliers,
    "launches_by_parent": dashboard.launches_by_parent,
    "collector_outages": ingest.collector_outages,
    "cpu_flame_graph": ingest.cpu_flame_graph,
    "cpu_time_by_directory": ingest.cpu_time_by_directory,
    "open_files": ingest.open_files,
}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    assert_same(JOBS[name](spark, folder), folder, expected_sql(name))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.dictionaries(st.integers(0, 12), st.integers(-1, 13), min_size=1), min_size=1, max_size=3))
def test_chains_follow_a_step_by_step_climb(ticks):
    rows = [(t, pid, parents[pid]) for t, parents in enumerate(ticks) for pid in sorted(parents)]

    def climb(parents, pid):
        path = [pid]
        while (up := parents[path[-1]]) in parents:
            loop = [up]
            while parents.get(loop[-1]) in parents and parents[loop[-1]] not in loop:
                loop.append(parents[loop[-1]])
            if parents.get(loop[-1]) == up and path[-1] in loop and path[-1] == min(loop):
                break
            path.append(up)
        return [p % 3 for p in reversed(path)]

    tick, pid, ppid = (np.array(c, np.int64) for c in zip(*rows, strict=True))
    chain, found = chains(parent_rows(tick, pid, ppid), pid % 3)
    paths = []
    for above, last in found:
        paths.append([*(paths[above] if above >= 0 else []), last])
    assert [paths[k] for k in chain] == [climb(ticks[t], p) for t, p, _ in rows]
    assert len({tuple(p) for p in paths}) == len(paths)


RAW = "host string, ts double, tick_no long, pid long, ppid long, start_time long, name string, cpu_percent float"


def test_flame_graph_adds_up(spark):
    rows = [("h", 0.0, 1, 1, None, 0, "init", 100.0), ("h", 10.0, 2, 1, None, 0, "init", 10.0),
            ("h", 10.0, 2, 5, 1, 0, "app", 50.0), ("h", 10.0, 2, 5, 1, 0, "app", 50.0), ("h", 10.0, 2, 6, 5, 0, "", 20.0),
            ("h", 10.0, 2, 8, 9, 0, "a", 10.0), ("h", 10.0, 2, 9, 8, 0, "b", 10.0), ("h", 99.0, 9, 7, 77, 0, "lost", 5.0)]
    got = {tuple(r.path): (round(r.self_seconds, 6), round(r.total_seconds, 6), r.procs)
           for r in cpu_flame_graph(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {("init",): (1, 8, 1), ("init", "app"): (5, 7, 1), ("init", "app", ""): (2, 2, 1),
                   ("a",): (1, 2, 1), ("a", "b"): (1, 1, 1), ("lost",): (0, 0, 1)}


def test_directories_count_for_those_above(spark):
    raw = spark.createDataFrame([("h", t, n, pid, None, 0, "x", 100.0) for t, n in ((0.0, 1), (1.0, 2)) for pid in range(4)], RAW)
    probes = spark.createDataFrame(
        [("h", 0.0, 0, "/a/b c//d/", 1), ("h", 0.0, 1, "/a/b", 1), ("h", 0.0, 2, "/", 1), ("h", 0.0, 3, "a/b", 1)],
        "host string, ts double, pid long, cwd string, num_fds long")
    got = {r.directory: tuple(r)[1:] for r in cpu_time_by_directory(raw, probes).collect()}
    assert got == {"/a": (0, 2, 2, 1), "/a/b c": (0, 1, 1, 1), "/a/b c/d": (1, 1, 1, 1), "/a/b": (1, 1, 1, 1)}


def test_outages(spark):
    raw = spark.createDataFrame(
        [("h", ts, n, pid, None, start, "x", 1.0) for ts, n, pid, start in
         [(0.0, 5, 1, 0), (0.0, 5, 2, 0), (10.0, 6, 1, 0), (50.0, 9, 1, 0), (50.0, 9, 2, 40), (90.0, 1, 1, 80), (90.0, 1, 1, 80)]], RAW)
    got = [tuple(r)[1:] for r in collector_outages(raw).orderBy("from_ts").collect()]
    assert got == [(10.0, 50.0, 40.0, 2, 1, False), (50.0, 90.0, 40.0, None, 0, True)]


def test_sizing_takes_the_earliest_of_equal_peaks(spark):
    # The same three loads in another order; added up as floats they would differ.
    rows = [("h", ts, k, name, cpu, 10) for ts, loads in ((0.0, (0.1, 0.2, 0.3)), (5.0, (0.3, 0.2, 0.1)))
            for k, (name, cpu) in enumerate(zip((None, "b", "a"), loads, strict=True))] + [("h", 9.0, 1, None, None, 99)]
    table = spark.createDataFrame(rows, "host string, ts double, pid long, name string, cpu_percent double, mem_rss long")
    (got,) = host_sizing(table).collect()
    assert (got.ticks, got.rss_p95, got.rss_peak, got.peak_ts, got.peak_name) == (3, 99, 99, 0.0, "a")
    assert (got.cpu_p50, got.cpu_peak) == (pytest.approx(0.6), pytest.approx(0.6))


def test_open_files_keep_spaces_in_names(spark):
    text = "COMMAND PID USER FD TYPE DEVICE SIZE/OFF NODE NAME\r\n\r\nx 1 u 3r  REG 1,4 9 7 /a b  c\r\nx 1 u 4r REG 1,4 9 7 /a b  c\nx 1 u 5 short\n"
    listings = spark.createDataFrame([("h", 1.0, 1, text), ("h", 1.0, 1, text), ("h", 2.0, 2, ""), ("h", 2.0, 3, None)],
                                     "host string, ts double, pid long, fds_output string")
    raw = spark.createDataFrame([("h", 1.0, 1, "x")], "host string, ts double, pid long, name string")
    assert [tuple(r) for r in open_files(listings, raw.union(raw)).collect()] == [("h", "/a b  c", 1, 1.0, 1.0, 2, 1.0, 1, "x")]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_empty_tables(spark, name, tmp_dir):
    assert JOBS[name](spark, tmp_dir).agg(F.count("*")).first()[0] == 0
