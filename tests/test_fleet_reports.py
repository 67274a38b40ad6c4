"""Fleet reports and store rules against figures worked out by hand."""

from pyspark.sql import functions as F

from proclens.operators.quality import validate
from proclens.operators.reports import fd_growth_top, host_clock_skew, status_by_host_hour
from proclens.operators.scope import trailing_window
from proclens.operators.tree import process_subtree
from proclens.plans import dashboard, ingest, storage
from proclens.plans.tables import store
from proclens.session import new_work_dir
from proclens.sources.writer import expire, partition_values, write_by_hour


def test_clock_skew_is_measured_from_the_median_host(spark):
    rows = spark.createDataFrame([("a", 10.0), ("a", 7.0), ("b", 12.0), ("c", 900.0), ("d", 11.0)], "host string, ts double")
    got = {r.host: (r.newest_ts, r.behind_newest, r.skew) for r in host_clock_skew(rows).collect()}
    assert got == {"a": (10.0, 890.0, -1.0), "b": (12.0, 888.0, 1.0), "c": (900.0, 0.0, 889.0), "d": (11.0, 889.0, 0.0)}


def test_states_count_processes_once_each(spark):
    rows = spark.createDataFrame(
        [("a", 0.0, 1, 0.0, "run"), ("a", 1.0, 1, 0.0, "sleep"), ("a", 1.0, 1, 0.0, "sleep"), ("a", 2.0, 1, 9.0, "run"),
         ("a", 3700.0, 2, 0.0, None), ("b", 0.0, 3, 0.0, "unknown(0)")],
        "host string, ts double, pid long, create_time double, status string")
    got = {(r.host, r.hour[-2:]): tuple(r)[2:] for r in status_by_host_hour(rows).collect()}
    assert got == {("a", "00"): (2, 1, 0, 0, 0), ("a", "01"): (0,) * 5, ("b", "00"): (0,) * 5}


def test_open_file_growth_ignores_samples_without_a_count(spark):
    rows = spark.createDataFrame(
        [("a", 1, 0.0, 1.0, "x", None), ("a", 1, 0.0, 2.0, "x", 5), ("a", 1, 0.0, 3.0, "y", 9), ("a", 2, 0.0, 1.0, "z", 7),
         ("a", 3, 0.0, 1.0, "w", None)],
        "host string, pid long, create_time double, ts double, name string, num_fds long")
    got = [(r["rank"], r.pid, r.name, r.first_ts, r.num_fds, r.growth) for r in fd_growth_top(rows).collect()]
    assert got == [(1, 1, "y", 2.0, 9, 4), (2, 2, "z", 1.0, 7, 0)]


def test_a_deep_chain_comes_back_whole_and_settings_stay(spark):
    before = spark.conf.get("spark.sql.cteRecursionLevelLimit")
    chain = [("h", 1.0, p, p - 1) for p in range(1, 151)]
    rows = spark.createDataFrame(chain, "host string, ts double, pid long, ppid long")
    assert process_subtree(rows, "h", 1).count() == 150
    assert spark.conf.get("spark.sql.cteRecursionLevelLimit") == before


def test_dashboard_jobs_skip_hour_folders(spark, sf0001, tmp_dir):
    for name in ("proc_metrics", "legacy_metrics"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        write_by_hour(rows, f"{tmp_dir}/{name}.parquet")
    for job in (dashboard.top_cpu, dashboard.summary, dashboard.timeline):
        plan = job(spark, tmp_dir)._jdf.queryExecution().executedPlan().toString()
        assert "hour#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_a_mixed_layout_returns_the_rows_of_a_flat_one(spark, sf0001, tmp_dir):
    write_by_hour(spark.read.parquet(f"{sf0001}/proc_metrics.parquet"), f"{tmp_dir}/proc_metrics.parquet")
    spark.read.parquet(f"{sf0001}/legacy_metrics.parquet").write.parquet(f"{tmp_dir}/legacy_metrics.parquet")
    counts = [trailing_window(store(spark, d), window=86400).count() for d in (tmp_dir, sf0001)]
    assert counts[0] == counts[1] > 0


def test_validation_survives_any_tick_and_rejects_text_after_the_array(spark, sf0001):
    row = store(spark, sf0001).where("ppid IS NOT NULL").limit(1)
    odd = [("ts", F.lit(v)) for v in (1.77e15, float("inf"), float("nan"))]
    odd += [("children", F.lit(v)) for v in ("[1] x", "[1][2]", "[1,2]", "[]")]
    rows = row.where("false")
    for n, (column, value) in enumerate(odd):
        rows = rows.unionByName(row.withColumn("pid", F.lit(n).cast("long")).withColumn(column, value))
    got = {r.pid: r.reason for r in validate(rows).collect()}
    assert got == {0: None, 1: None, 2: None, 3: "bad_children", 4: "bad_children", 5: None, 6: None}


def test_retention_keeps_numeric_batch_names(spark):
    out = f"{new_work_dir(spark, 'retention_case')}/store"
    rows = spark.createDataFrame([("h", float(t), 1) for t in (100, 200, 300)], "host string, ts double, pid long")
    write_by_hour(rows, out, batch_id="000000000012")
    expire(spark, out, 86400 + 200.0, days=1)
    assert partition_values(spark, f"{out}/hour=1970-01-01T00", "batch_id") == ["000000000012"]
    assert spark.read.parquet(out).count() == 2
    write_by_hour(rows, out, batch_id="000000000012")
    assert spark.read.parquet(out).count() == 3


def test_a_store_that_has_wholly_expired_reads_as_empty(spark, sf0001, tmp_dir):
    assert storage.expire_metrics(spark, sf0001, as_of=9e9).count() == 0
    assert storage.expire_metrics(spark, sf0001, as_of=9e9, out=f"{tmp_dir}/lasting").count() == 0


def test_a_second_delivery_adds_to_the_store(spark, sf0001, tmp_dir):
    first = ingest.ingest_raw_samples(spark, sf0001, out=f"{tmp_dir}/store").count()
    again = ingest.ingest_raw_samples(spark, sf0001, out=f"{tmp_dir}/store", batch_id="second").count()
    assert first == again > 0
