"""Applications, CPU time and history against figures worked out by hand."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from proclens.operators.applications import application_usage, roots
from proclens.operators.history import add_to_history, read_history
from proclens.operators.load import busy_rows, busy_stretches, cpu_time_by_user
from proclens.plans.tables import store

DAY = 86400.0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.dictionaries(st.integers(0, 12), st.integers(-1, 13), min_size=1), min_size=1, max_size=3))
def test_roots_follow_a_step_by_step_climb(ticks):
    rows = [(t, pid, parents[pid]) for t, parents in enumerate(ticks) for pid in sorted(parents)]
    want = []
    for t, pid, _ in rows:
        seen = [pid]
        while (up := ticks[t][seen[-1]]) in ticks[t] and up > 1 and up not in seen:
            seen.append(up)
        loops = up in seen and up > 1
        want.append((t, min(seen[seen.index(up):]) if loops else seen[-1]))
    got = roots(*(np.array(c, np.int64) for c in zip(*rows, strict=True)))
    assert [rows[k][:2] for k in got] == want


def test_helpers_count_for_their_application(spark):
    rows = [("h", 0.0, 1, None, "init", 1.0, 10), ("h", 0.0, 5, 1, "app", 2.0, 20), ("h", 0.0, 6, 5, "tab", 3.0, 30),
            ("h", 0.0, 6, 5, "tab", 3.0, 30), ("h", 5.0, 5, 1, "app", None, 25), ("h", 5.0, 7, 99, None, 8.0, 1)]
    table = spark.createDataFrame(
        rows, "host string, ts double, pid long, ppid long, name string, cpu_percent double, mem_rss long"
    ).withColumn("create_time", F.lit(0.0))
    got = {r.app: (r.procs, r.avg_cpu, r.peak_rss) for r in application_usage(table).collect()}
    assert got == {"init": (1, 1.0, 10), "app": (2, 2.5, 50), None: (1, 8.0, 1)}


def test_cpu_time_counts_from_the_tick_before_also_over_midnight(spark):
    raw = spark.createDataFrame(
        [("h", DAY - 10, 1, 7, 0, 1, 100.0), ("h", DAY + 10, 2, 7, 0, 1, 50.0), ("h", DAY + 10, 2, 7, 0, 1, 50.0),
         ("h", DAY + 90, 9, 7, 0, 1, 50.0), ("h", DAY + 95, 10, 8, 0, None, 20.0)],
        "host string, ts double, tick_no long, pid long, start_time long, uid long, cpu_percent float")
    users = spark.createDataFrame([(1, "ann")], "uid long, user_name string")
    got = {(r.day.day, r.user_name): (round(r.cpu_seconds, 6), r.procs) for r in cpu_time_by_user(raw, users).collect()}
    assert got == {(1, "ann"): (0.0, 1), (2, "ann"): (10.0, 1), (2, ""): (1.0, 1)}


def test_a_late_reading_joins_two_stretches(spark):
    raw = spark.createDataFrame(
        [("h", 1, 0, t, 10.0 * t, 40.0 + t, f"n{t}") for t in (1, 2, 3, 5, 6, 7)] + [("h", 1, 0, 8, 80.0, 5.0, "low")],
        "host string, pid long, start_time long, tick_no long, ts double, cpu_percent double, name string")
    late = raw.where("tick_no = 3").withColumns({"tick_no": F.lit(4), "ts": F.lit(40.0)})
    assert busy_stretches(busy_rows(raw)).count() == 0
    (alert,) = busy_stretches(busy_rows(raw.unionByName(late))).collect()
    assert (alert.first_ts, alert.last_ts, alert.samples, alert.name) == (10.0, 70.0, 7, "n7")


def test_history_is_the_same_whatever_the_deliveries(spark, sf0001, tmp_dir):
    rows = store(spark, sf0001)
    add_to_history(spark, rows, f"{tmp_dir}/whole")
    for part in ("pid % 3 = 0 OR ts % 7 < 2", "ts % 7 < 5", "true", "pid % 2 = 0"):
        add_to_history(spark, rows.where(part), f"{tmp_dir}/parts")
    whole, parts = (read_history(spark, f"{tmp_dir}/{d}").withColumn("avg_cpu", F.round("avg_cpu", 6))
                    for d in ("whole", "parts"))
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()
    assert whole.agg(F.sum("samples")).first()[0] == rows.select("host", "ts", "pid").distinct().count()


def test_history_dates_are_utc_days(spark, tmp_dir):
    row = spark.createDataFrame([("h", DAY + 61.5, 1)], "host string, ts double, pid long").withColumns(
        {"create_time": F.lit(0.0), "name": F.lit("x"), "user_name": F.lit(None).cast("string"),
         "cpu_percent": F.lit(None).cast("double"), "mem_rss": F.lit(5), "num_fds": F.lit(None).cast("long")})
    add_to_history(spark, row, f"{tmp_dir}/h")
    assert spark.read.parquet(f"{tmp_dir}/h").first().day == dt.date(1970, 1, 2)
    got = read_history(spark, f"{tmp_dir}/h").first()
    assert (got.samples, got.cpu_samples, got.avg_cpu, got.max_fds, got.user_name) == (1, 0, None, None, None)
