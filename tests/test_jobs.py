"""End-to-end jobs on small landing zones written by the tests (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException

from batchprep.functions.paths import Bucket
from batchprep.plans import daily_count, rewrite
from batchprep.sources import scan_date
from tests.layout import bank_layout, feed_rows, write_day

T = dt.datetime


def test_daily_row_count_outcomes(spark, scratch):
    counts = bank_layout(spark, scratch)
    base = os.path.join(scratch, "data", "input")
    b = Bucket(scratch)
    assert daily_count.daily_row_count(spark, base, "2020-01-19", b.count_output("2020-01-19")).collect() == [(8,)]
    empty = daily_count.daily_row_count(spark, base, "2020-04-18", b.count_output("2020-04-18"))
    assert empty.count() == 0 and empty.dtypes == [("result", "bigint")]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        daily_count.daily_row_count(spark, base, "2020-05-18", b.count_output("2020-05-18"))
    assert not os.path.exists(b.count_output("2020-05-18"))
    open(os.path.join(base, "2020-05-18", "_SUCCESS"), "w").close()
    assert daily_count.daily_row_count(spark, base, "2020-05-18", b.count_output("2020-05-18")).count() == 0
    assert scan_date(spark, base, "2020-05-18").columns == scan_date(spark, base, "2020-01-19").columns
    assert daily_count.row_counts_by_date(spark, base, ["2020-05-18"]).first().status == "empty"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        daily_count.daily_row_count(spark, base, "2020-06-17", b.count_output("2020-06-17"))
    assert not os.path.exists(b.count_output("2020-06-17"))
    with pytest.raises(ValueError):
        daily_count.daily_row_count(spark, base, "2020-01-1*", b.count_output("x"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        daily_count.daily_row_count(spark, base, "2020-04-18", b.count_output("2020-04-18"), empty_mode="errorifexists")
    assert counts["2020-01-19"] == 8


def test_row_counts_by_date_agrees_with_single_days(spark, scratch):
    bank_layout(spark, scratch)
    base = os.path.join(scratch, "data", "input")
    out = os.path.join(scratch, "out")
    days = ["2020-01-19", "2020-02-18", "2020-04-18", "2020-06-17", "2020-01-19"]
    got = daily_count.row_counts_by_date(spark, base, days, output_for=lambda d: f"{out}/{d}_row_count.parquet")
    rows = {r.batch_date: (r.result, r.status) for r in got.collect()}
    assert rows == {
        "2020-01-19": (8, "ok"),
        "2020-02-18": (3, "ok"),
        "2020-04-18": (None, "empty"),
        "2020-06-17": (None, "missing"),
    }
    assert got.count() == 4
    assert spark.read.parquet(f"{out}/2020-01-19_row_count.parquet").collect() == [(8,)]
    assert spark.read.parquet(f"{out}/2020-04-18_row_count.parquet").count() == 0
    assert not os.path.exists(f"{out}/2020-06-17_row_count.parquet")
    listed = spark.createDataFrame([("2020-05-18",)], "batch_date STRING")
    with_listing = daily_count.row_counts_by_date(spark, base, ["2020-05-18", "2020-01-19"], listed=listed)
    assert {r.batch_date: r.status for r in with_listing.collect()} == {"2020-05-18": "empty", "2020-01-19": "missing"}
    assert daily_count.row_counts_by_date(spark, os.path.join(scratch, "none"), ["2020-01-19"]).first().status == "missing"


def test_single_task_capped_write(spark, scratch):
    rows = feed_rows("2020-01-01", range(2500))
    df = spark.createDataFrame(rows, spark.read.parquet(write_day(spark, os.path.join(scratch, "d"), "2020-01-01", rows[:1])[0]).schema)
    sizes = sorted(r.n_rows for r in rewrite.single_task_capped_write(df, os.path.join(scratch, "capped"), 1000).collect())
    assert sizes == [500, 1000, 1000]


RUNS_SCHEMA = "run_id BIGINT, dag_id STRING, scheduled_ts TIMESTAMP_NTZ, bucket STRING, date_arg STRING, attempt INT"


def test_multi_date_counts_agree_with_single_date_job(spark, scratch):
    bank_layout(spark, scratch)
    base = os.path.join(scratch, "data", "input")
    days = ["2020-01-19", "2020-02-18", "2020-04-18", "2020-05-18", "2020-06-17"]
    many = {r.batch_date: r.result for r in daily_count.row_counts_by_date(spark, base, days).collect()}
    for day in days:
        try:
            single = daily_count.daily_row_count(spark, base, day, os.path.join(scratch, "single", day)).collect()
        except AnalysisException:
            assert many[day] is None
            continue
        assert many[day] == (single[0].result if single else None)
