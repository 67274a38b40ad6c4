"""Physical plans have the shape the jobs are designed for."""

import re

from proclens.operators.scope import trailing_window
from proclens.plans import dashboard, ingest, tables
from proclens.plans.storage import write_store_by_hour
from proclens.session import new_work_dir
from proclens.sources.store import dedupe_samples, read_metrics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_samples_are_shuffled_before_copies_are_compared(spark):
    rows = spark.range(100).selectExpr("'h' AS host", "id * 60D AS ts", "id % 3 AS pid", "'sh' AS name")
    once = dedupe_samples(rows.union(rows))
    plan = _plan(once)
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):], plan
    assert (once.count(), once.columns) == (100, rows.columns)


def test_window_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(dashboard.top_cpu(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in plan
    assert "children" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_window_prunes_hour_folders(spark, sf001):
    out = f"{new_work_dir(spark, 'plan-test')}/store"
    write_store_by_hour(spark, sf001, out)
    scoped = trailing_window(read_metrics(spark, out), 1773100800, 300)
    plan = _plan(scoped)
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "isnull(hour" in partition_filters and "(hour#" in partition_filters and ">= 20" in partition_filters
    assert ">= 2026-03-09T23)" in plan
    # Pruning drops folders only: the kept rows are those of the flat tables.
    expected = sum(
        trailing_window(read_metrics(spark, f"{sf001}/{t}.parquet"), 1773100800, 300)
        .select("host", "ts", "pid").distinct().count()
        for t in ("proc_metrics", "legacy_metrics"))
    assert scoped.count() == expected


def test_account_directory_is_broadcast(spark, sf001):
    enriched = ingest.enrich(tables.raw_samples(spark, sf001), tables.users(spark, sf001), None)
    assert "BroadcastHashJoin" in _plan(enriched)


def test_no_python_in_batch_plans(spark, sf001):
    jobs = [dashboard.top_cpu, dashboard.summary, dashboard.hourly_usage,
            ingest.carry_slow_fields, ingest.attach_children, ingest.tick_stats]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, job.__name__


def test_ingest_shuffles_full_readings_twice(spark, sf001):
    """By process and day, and by tick. What passes from day to day is worked out from a few columns."""
    enriched = ingest.enrich(tables.raw_samples(spark, sf001), tables.users(spark, sf001),
                             ingest._probe_sources(spark, sf001))
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    by_day = re.findall(r"Exchange hashpartitioning\(host#\d+, pid#\d+L, day#\d+L, \d+\)", plan)
    days = re.findall(r"Exchange hashpartitioning\(host#\d+, pid#\d+L, \d+\)", plan)
    assert (len(by_day), len(days), plan.count("Exchange hashpartitioning")) == (2, 1, 4), plan
    scans = [re.sub(r"#\d+L?", "", s).split(",") for s in re.findall(r"FileScan parquet \[([^]]*tick_no[^]]*)\]", plan)]
    assert sorted(map(len, scans)) == [4, 13]


def test_ingest_rerun_leaves_table_unchanged(spark, sf001):
    out = f"{new_work_dir(spark, 'rerun-test')}/samples"
    first = ingest.ingest_raw_samples(spark, sf001, out=out)
    n, files = first.count(), sorted(first.inputFiles())
    second = ingest.ingest_raw_samples(spark, sf001, out=out)
    assert second.count() == n
    assert second.select("host", "ts", "pid").distinct().count() == n
    assert len(second.inputFiles()) == len(files)
