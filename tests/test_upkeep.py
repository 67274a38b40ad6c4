"""A store filled by a stream: merged hours, expired rows, and merges that break off."""

import os

import pytest
from pyspark.sql import functions as F

from proclens.plans import storage
from proclens.plans.sql import expected_sql
from proclens.schema import METRICS_SCHEMA, read_schema
from proclens.session import new_work_dir
from proclens.sources import upkeep
from proclens.sources.writer import partition_values
from proclens.streaming.upkeep import store_upkeep
from tests.compare import assert_same

HOUR = 3600.0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_hours_of_the_store(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    assert_same(store_upkeep(spark, folder), folder, expected_sql("store_upkeep"))


def samples(spark, first, count, host="h"):
    """Invented samples, one every ten minutes."""
    rows = spark.range(first, first + count).selectExpr(f"'{host}' AS host", "id * 600D AS ts", "id % 3 AS pid", "'f' AS src_file")
    return upkeep.dedupe_samples(spark.createDataFrame([], upkeep._STORED).drop("hour").unionByName(rows, allowMissingColumns=True))


def state(spark, out):
    """Samples in the store and the files of each hour."""
    files = {r.hour: r.files for r in upkeep.hours_of_store(spark, out, 0).collect()}
    return sorted(r.ts / 600 for r in upkeep.stored_samples(spark, out).collect()), files


def test_late_repeated_and_expired_rows(spark):
    out = new_work_dir(spark, "upkeep-test")
    assert state(spark, out) == ([], {})
    for batch in range(4):
        upkeep.flush(samples(spark, batch * 5, 8), out, batch)
    everything = [float(k) for k in range(23)]
    assert state(spark, out)[0] == everything
    upkeep.tidy(spark, out, None)
    assert state(spark, out) == (everything, {f"1970-01-01T0{h}": 1 for h in range(4)})

    upkeep.flush(samples(spark, 2, 3), out, 4)
    upkeep.flush(samples(spark, 30, 1), out, 5)
    upkeep.flush(samples(spark, 15, 8), out, 3)  # the stream repeats a batch that is merged already
    assert state(spark, out)[0] == [*everything, 30.0]
    upkeep.tidy(spark, out, 1.5 * HOUR)
    assert state(spark, out) == ([*everything[9:], 30.0], {f"1970-01-01T0{h}": 1 for h in (1, 2, 3, 5)})
    upkeep.tidy(spark, out, 4 * HOUR)
    upkeep.tidy(spark, out, 9 * HOUR)
    upkeep.tidy(spark, out, 9 * HOUR)
    assert state(spark, out) == ([], {})


def test_large_hours_take_more_files(spark):
    out = new_work_dir(spark, "upkeep-test")
    rows = spark.range(1000).selectExpr("'h' AS host", "0D AS ts", "id AS pid")
    upkeep.flush(spark.createDataFrame([], upkeep._STORED).drop("hour").unionByName(rows, allowMissingColumns=True), out, 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else files this small become one
    try:
        upkeep.tidy(spark, out, None, rows_per_file=300)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = upkeep.hours_of_store(spark, out, HOUR).first()
    assert (got.samples, got.closed) == (1000, True)
    assert 1 < got.files <= 4


def test_a_merge_that_breaks_off_changes_nothing(spark, monkeypatch):
    out = new_work_dir(spark, "upkeep-test")
    upkeep.flush(samples(spark, 0, 8), out, 0)
    upkeep.tidy(spark, out, None)
    upkeep.flush(samples(spark, 4, 8), out, 1)
    before = state(spark, out)

    def fail(*_):
        raise OSError("storage is gone")

    with monkeypatch.context() as broken:
        broken.setattr(spark, "createDataFrame", fail)  # the list of parts can't be written
        with pytest.raises(OSError):
            upkeep.tidy(spark, out, None)
    assert state(spark, out) == before
    upkeep.tidy(spark, out, None)
    assert state(spark, out) == (before[0], {"1970-01-01T00": 1, "1970-01-01T01": 1})


def test_a_reader_that_began_before_a_merge_can_finish(spark):
    out = new_work_dir(spark, "upkeep-test")
    upkeep.flush(samples(spark, 0, 8), out, 0)
    reader = upkeep.stored_samples(spark, out)
    upkeep.tidy(spark, out, None)
    assert reader.agg(F.count("*")).first()[0] == 8
    upkeep.flush(samples(spark, 8, 1), out, 1)
    upkeep.tidy(spark, out, None)
    assert not any(p.startswith("f") and int(p[1:]) == 0 for p in partition_values(spark, f"{out}/samples", "part"))


def test_storage_jobs_without_rows(spark, tmp_dir):
    schemas = {"proc_metrics": read_schema(METRICS_SCHEMA), "legacy_metrics": read_schema(METRICS_SCHEMA)}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_dir}/{name}.parquet")
    for job in (storage.write_metrics_by_hour, storage.expire_metrics, storage.validate_metrics, store_upkeep):
        assert job(spark, tmp_dir).collect() == []
