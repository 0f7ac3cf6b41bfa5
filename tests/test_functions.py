"""Column expressions: dates, paths, text cells, CSV fields and literal tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchprep.functions import paths, text
from batchprep.functions.dates import date_span, iso_date_col, parse_iso_date
from batchprep.functions.literals import literal_table
from tests.helpers import PYTHON_NODES, plan_text

# Raw date arguments as a scheduler might pass them; made up for the test.
GOOD_DATES = ["2024-03-05", "2024-02-29", "2024-12-31"]
BAD_DATES = [
    "2024-3-05",
    "2024/03/05",
    " 2024-03-05",
    "2024-03-05 ",
    "",
    "２０２４-03-05",
    "2024-03-*",
    "2024-02-30",
    "2023-02-29",
    "2024-03-05T00:00:00",
    "20240305",
    "2024-13-01",
    "../2024-03-05",
    "05.03.2024",
]


@pytest.mark.parametrize("value", GOOD_DATES)
def test_parse_iso_date_accepts(value):
    assert parse_iso_date(value).isoformat() == value


@pytest.mark.parametrize("value", BAD_DATES + [None, 20240305])
def test_parse_iso_date_refuses(value):
    with pytest.raises(ValueError):
        parse_iso_date(value)


def test_iso_date_col_agrees_with_python(spark):
    values = GOOD_DATES + BAD_DATES + [None]
    df = spark.createDataFrame([(v,) for v in values], "d STRING")
    got = {r.d: r.parsed for r in df.select("d", iso_date_col("d").alias("parsed")).collect()}
    for v in values:
        want = None
        try:
            want = parse_iso_date(v)
        except ValueError:
            pass
        assert got[v] == want, v


def test_date_span():
    assert date_span("2024-02-28", "2024-03-01") == ["2024-02-28", "2024-02-29", "2024-03-01"]


def test_path_helpers(spark):
    df = spark.createDataFrame(
        [
            ("data/input/2024-03-01/part-00000-a.c000.snappy.parquet",),
            ("data/input/2024-03-01/_SUCCESS",),
            ("data/input/2024-03-01/.part-00000-a.c000.snappy.parquet.crc",),
            ("data/input/2024-03-01/part-00006-b.parquet.tmp",),
        ],
        "p STRING",
    )
    rows = df.select(paths.is_part_file("p").alias("part"), paths.date_of_path("p").alias("d")).collect()
    assert [r.part for r in rows] == [True, False, False, False]
    assert {r.d for r in rows} == {"2024-03-01"}
    assert paths.is_part_name("x/part-1.parquet") and not paths.is_part_name("x/part-1.parquet.tmp")


def test_relative_to_handles_uri_spellings(spark):
    df = spark.createDataFrame([("file:/tmp/b/input_data/x.csv",), ("file:///tmp/b/input_data/y.csv",)], "p STRING")
    got = [r[0] for r in df.select(paths.relative_to("p", "file:///tmp/b")).collect()]
    assert got == ["input_data/x.csv", "input_data/y.csv"]


def test_bucket_layout():
    b = paths.Bucket("s3a://bkt", output_root="s3a://out")
    assert b.csv_glob == "s3a://bkt/input_data/*.csv"
    assert b.bank_dir("2024-03-01") == "s3a://bkt/data/input/2024-03-01"
    assert b.count_output("2024-03-01") == "s3a://out/output_data/2024-03-01_row_count.parquet"
    with pytest.raises(ValueError):
        b.bank_dir("../2024-03-01")


def test_truncate_cell(spark):
    twenty, twenty_one = "a" * 20, "é" * 21
    df = spark.createDataFrame([(twenty,), (twenty_one,), (None,), ("line\nbreak",)], "s STRING")
    got = [r[0] for r in df.select(text.truncate_cell("s", 20)).collect()]
    assert got == [twenty, "é" * 17 + "...", None, "line\nbreak"]
    assert [r[0] for r in df.select(text.truncate_cell("s", None)).collect()][1] == twenty_one


# Lines of a CSV drop folder, including the awkward ones: made up for the test.
ODD_LINES = [
    "10", "-3", "+4", "007", '"8"', "2147483647", "-2147483648", "2147483648", "9,99", "# c", "", "   ",
    "  # c", "5 # c", " 6", "6 ", "field", "1.5", ",1", '"1,000"', "٣", "NULL", "0x1F", "n/a", '""', "+", "-0",
]


LINE = st.text(alphabet=list("0123456789+-,\" #ab.٣") , min_size=0, max_size=8).filter(lambda s: "\n" not in s)


def test_literal_table_round_trip(spark):
    rows = [
        ("it's a \\ quote", 1, 1.5, True, dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 12, 0, 1), decimal.Decimal("1.25"), ["a", None]),
        (None, None, float("nan"), None, None, None, None, None),
    ]
    schema = "s STRING, i BIGINT, d DOUBLE, b BOOLEAN, dt DATE, ts TIMESTAMP_NTZ, m DECIMAL(12,2), arr ARRAY<STRING>"
    got = literal_table(spark, rows, schema).collect()
    assert got[0].s == "it's a \\ quote" and got[0].ts == dt.datetime(2024, 3, 1, 12, 0, 1)
    assert got[0].arr == ["a", None] and got[0].m == decimal.Decimal("1.25")
    assert got[1].s is None and got[1].d != got[1].d
    assert literal_table(spark, [], schema).count() == 0
    assert literal_table(spark, [], schema).dtypes == literal_table(spark, rows, schema).dtypes


def test_literal_table_is_one_partition_without_python(spark):
    df = literal_table(spark, [(i,) for i in range(50)], "x BIGINT")
    assert df.rdd.getNumPartitions() == 1
    assert not any(node in plan_text(df) for node in PYTHON_NODES)
    assert df.agg(F.sum("x")).first()[0] == sum(range(50))


DATE_LIKE = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.text(alphabet=list("0123456789-/ T:２"), min_size=0, max_size=12),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(DATE_LIKE, min_size=1, max_size=60))
def test_iso_date_rule_same_in_spark_and_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, d STRING")
    got = [r.p for r in df.orderBy("i").select(iso_date_col("d").alias("p")).collect()]
    want = []
    for v in values:
        try:
            want.append(parse_iso_date(v))
        except ValueError:
            want.append(None)
    assert got == want


def test_under_matches_folders_not_name_prefixes():
    assert paths.under("file:/a/out/part-0.parquet", "/a/out")
    assert paths.under("file:///a/out/x/part-0.parquet", "file:/a/out/")
    assert paths.under("s3a://bkt/a/out/p.parquet", "s3a://bkt/a")
    assert not paths.under("file:/a/output/part-0.parquet", "/a/out")
    assert not paths.under("s3a://bkt/b/p.parquet", "s3a://bkt/a")
    assert paths.same_file("file:/a/b.parquet", "file:///a/b.parquet")
