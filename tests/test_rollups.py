"""Questions about long windows give the same answers from rollups as from samples."""

import os

import pytest
from pyspark.sql import functions as F

from proclens.operators import reports
from proclens.operators.rollups import long_window, roll_up
from proclens.operators.scope import DEFAULT_AS_OF, scope
from proclens.plans import storage
from proclens.plans.tables import store
from proclens.sources.writer import write_by_hour


def test_few_rows_are_read_and_late_samples_count_at_once(spark, sf001, tmp_dir):
    samples, rollups = f"{tmp_dir}/samples", f"{tmp_dir}/rollups"
    storage.write_store_by_hour(spark, sf001, samples)
    hours = roll_up(spark, samples, rollups)
    assert hours and roll_up(spark, samples, rollups) == []
    stored = store(spark, sf001)

    def check(rows, window, user=None):
        figures = long_window(spark, samples, rollups, DEFAULT_AS_OF, window, user)
        got, want = reports.summary_of_figures(figures).first(), reports.summary(
            scope(rows, DEFAULT_AS_OF, window, user)).first()
        assert (got[0], got[2]) == (want[0], want[2]) and got[1] == pytest.approx(want[1])
        return figures

    week = check(stored, 604800 - 1234)
    files = week.inputFiles()
    first_hour = {f.split("hour=")[1][:13] for f in files if "/samples/" in f}
    assert len(first_hour) <= 1 and any("/rollups/" in f for f in files)
    check(stored, 5000, "__system")

    late = stored.where("pid > 1").limit(1).withColumns(
        {"ts": F.lit(DEFAULT_AS_OF - 86400.5), "pid": F.lit(987654321), "mem_rss": F.lit(1 << 40)})
    late = spark.createDataFrame(late.collect(), late.schema)
    write_by_hour(late, samples, batch_id="late")
    check(stored.unionByName(late), 604800)
    assert len(roll_up(spark, samples, rollups)) == 1
    check(stored.unionByName(late), 604800)


def test_without_samples(spark, tmp_dir):
    assert storage.week_summary(spark, tmp_dir).first()[0] == 0
    assert storage.week_top_cpu(spark, tmp_dir).count() == 0
