"""Reports over the feed tables, against their SQL and their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from batchprep.plans import reports as R
from tests.helpers import PYTHON_NODES, assert_same, data_dir, duck, plan_text

WITH_SQL = [
    (R.landed_bytes_total, R.LANDED_BYTES_TOTAL_SQL),
    (R.bank_amount_total, R.BANK_AMOUNT_TOTAL_SQL),
    (R.bank_row_count, R.BANK_ROW_COUNT_SQL),
    (R.bank_label_distribution, R.BANK_LABEL_DISTRIBUTION_SQL),
    (R.bank_description, R.BANK_DESCRIPTION_SQL),
    (R.partner_preview, R.PARTNER_PREVIEW_SQL),
    (R.feed_label_distributions, R.FEED_LABEL_DISTRIBUTIONS_SQL),
    (R.feed_schema_drift, R.FEED_SCHEMA_DRIFT_SQL),
    (R.bank_late_arrivals, R.BANK_LATE_ARRIVALS_SQL),
    (R.bank_duplicates, R.BANK_DUPLICATES_SQL),
    (R.bank_daily_labels, R.BANK_DAILY_LABELS_SQL),
    (R.feed_daily_counts, R.FEED_DAILY_COUNTS_SQL),
    (R.part_file_row_counts, R.PART_FILE_ROW_COUNTS_SQL),
    (R.landing_folder_inventory, R.LANDING_FOLDER_INVENTORY_SQL),
    (R.csv_quarantine, R.CSV_BAD_LINES_SQL),
    (R.partner_day_overwrite, R.PARTNER_DAY_OVERWRITE_SQL),
    (R.partner_day_create_only, R.PARTNER_DAY_CREATE_ONLY_SQL),
    (R.latest_transactions, R.LATEST_TRANSACTIONS_SQL),
    (R.unified_label_counts, R.UNIFIED_LABEL_COUNTS_SQL),
    (R.partner_clean_feed, R.PARTNER_CLEAN_FEED_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", WITH_SQL, ids=[f.__name__ for f, _ in WITH_SQL])
def test_report_matches_sql(spark, sf, fn, sql):
    d = data_dir(sf)
    assert_same(fn(spark, d), duck(d), sql)


def test_head_sample_laws(spark):
    d = data_dir("odd")
    feed = spark.read.parquet(f"{d}/transactions.parquet")
    head = R.bank_head(spark, d)
    assert head.count() == 5 and head.schema == feed.schema
    assert head.join(feed, ["tx_id", "batch_date", "file_name"], "left_anti").count() == 0
    ordered = [r.tx_id for r in R.bank_head(spark, d, order_by="tx_id").collect()]
    assert ordered == sorted(r.tx_id for r in feed.orderBy("tx_id").limit(5).collect())


def test_random_sample_laws(spark):
    d = data_dir("sf0.01")
    feed = spark.read.parquet(f"{d}/transactions.parquet")
    n, p = feed.count(), 0.01
    kept = R.bank_random_sample(spark, d)
    assert abs(kept.count() - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    assert kept.schema == feed.schema
    assert kept.join(feed, ["tx_id", "batch_date", "file_name"], "left_anti").count() == 0
    per_day = kept.groupBy("batch_date").count().join(feed.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n")), "batch_date")
    for r in per_day.collect():
        if r.n * p >= 20:
            assert abs(r["count"] / r.n - p) <= 4 * math.sqrt(p * (1 - p) / r.n)
    again = R.bank_random_sample(spark, d)
    assert sorted(r.tx_id for r in kept.collect()) == sorted(r.tx_id for r in again.collect())


def test_sampled_fraud_rate_bounds(spark):
    d = data_dir("sf0.01")
    feed = spark.read.parquet(f"{d}/transactions.parquet").where("tx_fraud IS NOT NULL")
    truth = {r.batch_date: (r.m, r.r) for r in feed.groupBy("batch_date").agg(F.count(F.lit(1)).alias("m"), F.avg("tx_fraud").alias("r")).collect()}
    for row in R.bank_sampled_fraud_rate(spark, d).collect():
        m, r = truth[row.batch_date]
        assert abs(row.fraud_rate - r) <= 4 * math.sqrt(r * (1 - r) / row.n_sampled) + 1 / row.n_sampled
        assert abs(row.n_sampled - 0.01 * m) <= 4 * math.sqrt(0.01 * m) + 1


def test_pinned_sample_report(spark):
    d = data_dir("odd")
    got = R.partner_pinned_sample(spark, d)
    feed = spark.read.parquet(f"{d}/partner_transactions.parquet")
    assert got.count() == 5 and got.schema == feed.schema


def test_capped_rewrite_laws(spark, scratch):
    d = data_dir("sf0.001")
    got = R.bank_capped_rewrite(spark, d, output_path=f"{scratch}/rewrite", max_rows_per_file=7)
    want = {r.batch_date: r["count"] for r in spark.read.parquet(f"{d}/transactions.parquet").groupBy("batch_date").count().collect()}
    rows = got.collect()
    assert {r.batch_date: r.n_rows for r in rows} == want
    assert all(r.max_file_rows <= 7 for r in rows)
    again = R.bank_capped_rewrite(spark, d, output_path=f"{scratch}/rewrite", max_rows_per_file=7)
    assert sum(r.n_rows for r in again.collect()) == sum(want.values())


def test_label_column_pick(spark):
    got = {r.dataset: r.label_column for r in R.feed_label_columns(spark, data_dir("sf0.001")).collect()}
    assert got == {"transactions": "tx_fraud", "partner_transactions": "fraud_tx"}


def test_count_reads_no_column_and_filters_reach_the_scan(spark):
    d = data_dir("sf0.001")
    plan = plan_text(R.bank_row_count(spark, d))
    assert "ReadSchema: struct<>" in plan
    day = spark.read.parquet(f"{d}/partner_transactions.parquet").where(F.col("batch_date") == "2024-03-01")
    assert "EqualTo(batch_date,2024-03-01)" in plan_text(day)
    assert "ReadSchema: struct<batch_date:string,tx_fraud:int,_tmp_metadata_row_index:bigint>" in plan_text(R.bank_sampled_fraud_rate(spark, d))
    for fn, _ in WITH_SQL[:14]:
        assert not any(node in plan_text(fn(spark, d)) for node in PYTHON_NODES), fn.__name__


@pytest.mark.parametrize("fn,sql", [
    (R.bank_late_arrivals, R.BANK_LATE_ARRIVALS_SQL),
    (R.landing_folder_inventory, R.LANDING_FOLDER_INVENTORY_SQL),
    (R.latest_transactions, R.LATEST_TRANSACTIONS_SQL),
], ids=["late_arrivals", "folder_inventory", "latest_transactions"])
def test_reports_do_not_depend_on_the_session_time_zone(spark, fn, sql):
    d = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same(fn(spark, d), duck(d), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
