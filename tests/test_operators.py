"""Operators against brute-force Python on small rows built here (made up for the test)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchprep.operators import inspect, quality
from tests.helpers import plan_text
from tests.layout import FEED_SCHEMA

D = decimal.Decimal
T = dt.datetime


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


ROWS = [
    # exact copies in one file
    (1, T(2024, 3, 1, 10), "2024-03-01", "f1", 7, 9, "pos", D("10.00"), ["chip"], 0, None),
    (1, T(2024, 3, 1, 10), "2024-03-01", "f1", 7, 9, "pos", D("10.00"), ["chip"], 0, None),
    # re-delivered two days later in another file
    (2, T(2024, 3, 1, 11), "2024-03-01", "f1", 7, 9, "online", None, None, None, "é"),
    (2, T(2024, 3, 1, 11), "2024-03-03", "f3", 7, 9, "online", None, None, None, "é"),
    # correction: new amount and label
    (3, T(2024, 3, 2, 0), "2024-03-02", "f2", None, 9, "atm", D("5.00"), [], 0, None),
    (3, T(2024, 3, 2, 0), "2024-03-04", "f4", None, 9, "atm", D("-5.00"), [], 1, None),
    # tags compared as ordered lists
    (4, None, "2024-03-02", "f2", 8, 9, "", D("1.00"), ["a", "b"], 1, None),
    (4, None, "2024-03-02", "f2", 8, 9, "", D("1.00"), ["b", "a"], 1, None),
    # alone
    (5, T(2024, 2, 1, 0), "2024-03-05", "f5", 8, 9, "pos", D("2.50"), None, 0, None),
]


def test_describe_dataset(spark):
    got = inspect.describe_dataset(_feed(spark, ROWS)).orderBy("ordinal").collect()
    assert [r.column_name for r in got] == [f.split()[0] for f in FEED_SCHEMA.split(", ")]
    assert got[7].data_type == "decimal(12,2)" and got[8].data_type == "array<string>"
    assert {r.row_count for r in got} == {len(ROWS)}


def test_schema_compare_and_label_pick(spark):
    left = _feed(spark, ROWS)
    right = left.withColumnRenamed("tx_fraud", "fraud_tx").withColumn("amount", F.col("amount").cast("double"))
    rows = {r.column_name: r for r in inspect.schema_compare(spark, left, right).collect()}
    assert rows["tx_fraud"].right_type is None and rows["fraud_tx"].left_type is None
    assert rows["amount"].same_type is False and rows["tx_id"].same_type is True
    picked = {r.dataset: r.label_column for r in inspect.label_column_pick(spark, {"a": left, "b": right}).collect()}
    assert picked == {"a": "tx_fraud", "b": "fraud_tx"}


def _key(row):
    return tuple(tuple(x) if isinstance(x, list) else x for x in row)


def _brute_duplicates(rows):
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    out = {}
    for k, rs in by_id.items():
        if len(rs) < 2:
            continue
        distinct = {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rs}
        amounts = {r[7] for r in rs}
        out[k] = (len(rs), len(distinct), len({r[2] for r in rs}), len(amounts))
    return out


def test_duplicate_report_matches_brute_force(spark):
    got = {r.tx_id: (r.n_rows, r.n_distinct, r.n_folders, r.n_amounts) for r in quality.duplicate_report(_feed(spark, ROWS)).collect()}
    assert got == _brute_duplicates(ROWS)


def test_late_arrival_counts(spark):
    got = {(r.batch_date, r.lag_days): r.n_rows for r in quality.late_arrival_counts(_feed(spark, ROWS)).collect()}
    want = Counter(
        (r[2], None if r[1] is None else (dt.date.fromisoformat(r[2]) - r[1].date()).days) for r in ROWS
    )
    assert got == dict(want)


def test_label_distribution_by_dataset_keeps_raw_text(spark):
    partner = spark.createDataFrame([(1, "1"), (2, " 1"), (3, "true"), (4, None), (5, "1")], "tx_id BIGINT, fraud_tx STRING")
    got = quality.label_distribution_by_dataset({"p": partner, "t": _feed(spark, ROWS)})
    rows = {(r.dataset, r.label): r["count"] for r in got.collect()}
    assert rows[("p", "1")] == 2 and rows[("p", " 1")] == 1 and rows[("p", None)] == 1
    assert rows[("t", "0")] == 4 and rows[("t", None)] == 2


def test_latest_rows_are_sorted_after_they_are_brought_together(spark):
    plan = plan_text(quality.latest_rows(_feed(spark, ROWS)), "simple")
    assert "Exchange" in plan and "Sort" not in plan.split("Exchange")[-1]


def test_latest_rows_keeps_the_latest_delivery(spark):
    got = {r.tx_id: r for r in quality.latest_rows(_feed(spark, ROWS)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[2].batch_date == "2024-03-03" and got[3].amount == D("-5.00") and got[3].tx_fraud == 1
    assert got[4].tags == ["b", "a"]


def test_label_as_int(spark):
    df = spark.createDataFrame([(v,) for v in ["0", "1", " 1", "true", "false", "0.0", "TRUE", "2", "", None]], "v STRING")
    got = [r[0] for r in df.select(quality.label_as_int("v")).collect()]
    assert got == [0, 1, 1, 1, 0, 0, 1, None, None, None]


@pytest.mark.parametrize("values", [
    ["0", "1", " 1", "1 ", "true", "TRUE", "True ", "false", "0.0", "1.0", "yes", "n", "2", "-1", "", " ", "nan", None],
])
def test_label_as_int_matches_its_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    got = [r[0] for r in df.orderBy("i").select(quality.label_as_int("v")).collect()]

    def rule(v):
        if v is None:
            return None
        t = v.strip(" ").lower()
        return 1 if t in quality.TRUE_LABELS else 0 if t in quality.FALSE_LABELS else None

    assert got == [rule(v) for v in values]
    ints = spark.createDataFrame([(0,), (1,), (2,), (None,)], "v INT")
    assert [r[0] for r in ints.select(quality.label_as_int("v")).collect()] == [0, 1, None, None]
