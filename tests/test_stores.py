"""Stores with settings of their own, copies between them and feeds that changed their columns.

Hadoop's view file system stands in for object stores: like a bucket behind an endpoint,
a ``viewfs`` address leads nowhere without its settings. All rows are made up.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from batchprep.functions.paths import Bucket
from batchprep.plans import feed_copy
from batchprep.sinks import OutputHoldsInputError
from batchprep.sources import Store, connect, s3_store, scan_parquet
from batchprep.sources.drift import folder_schemas, scan_drifting, schema_report
from tests.layout import FEED_SCHEMA, add_clutter, feed_rows, write_day


def view(name: str, folder: str) -> Store:
    """A store that only its own settings lead to."""
    return Store(f"viewfs://{name}/data", {f"fs.viewfs.mounttable.{name}.link./data": f"file://{folder}"})


def feeds(spark, root):
    write_day(spark, f"{root}/data/input", "2024-03-01", feed_rows("2024-03-01", range(1, 30)) * 2, files=3)
    write_day(spark, f"{root}/data/input", "2024-03-02", [])
    add_clutter(f"{root}/data/input/2024-03-03")
    write_day(spark, f"{root}/parquet", "2024-03-01", feed_rows("2024-03-01", range(50, 60)))
    rows = [("transactions", f"2024-03-0{i}") for i in (1, 2, 3, 1)] + [("partner_transactions", "2024-03-01")]
    return spark.createDataFrame(rows, "dataset string, batch_date string")


def test_copy_between_stores_of_the_same_name(spark, scratch):
    listed = feeds(spark, f"{scratch}/a")
    os.makedirs(f"{scratch}/b")
    source, target = view("lake", f"{scratch}/a"), view("lake", f"{scratch}/b")
    want = [
        ("partner_transactions", "2024-03-01", 10, 10, "ok"), ("transactions", "2024-03-01", 58, 58, "ok"),
        ("transactions", "2024-03-02", 0, 0, "empty"), ("transactions", "2024-03-03", 0, 0, "empty"),
    ]
    for _ in range(2):
        assert sorted(map(tuple, feed_copy.copy_feeds(spark, source, target, listed).collect())) == want
    assert sorted(os.listdir(f"{scratch}/b/data/input")) == ["2024-03-01", "2024-03-02", "2024-03-03"]
    empty = scan_parquet(spark, f"{scratch}/b/data/input/2024-03-03")
    assert empty.count() == 0 and empty.columns == spark.createDataFrame([], FEED_SCHEMA).columns


def test_copy_refuses_its_own_source(spark, scratch):
    listed = feeds(spark, f"{scratch}/a")
    here = Store(f"file://{scratch}/a")
    for target in (here, Store(f"{scratch}/a/copy"), Store(scratch), view("other", f"{scratch}/a")):
        with pytest.raises(OutputHoldsInputError):
            feed_copy.copy_feeds(spark, here, target, listed)
    feed_copy.check_apart(spark, s3_store(f"file://{scratch}/a", "http://one"), s3_store(f"file://{scratch}/a", "http://two"))


def test_comparison_matches_each_row_once(spark):
    kinds = "a double, b string, tags array<string>, _folder string"
    nan, rows = float("nan"), lambda *r: spark.createDataFrame(r, kinds)
    source = rows((nan, None, ["x", "y"], "1"), (nan, None, ["x", "y"], "1"), (1.0, "q", None, "1"), (2.0, "", [], "2"))
    target = rows((nan, None, ["x", "y"], "1"), (1.0, "q", None, "1"), (3.0, "q", None, "1"), (2.0, None, [], "2"))
    got = {r[0]: tuple(r)[1:] for r in feed_copy.compare_folders(source, target).collect()}
    assert got == {"1": (3, 2, 3), "2": (1, 0, 1)}


def test_s3_settings(spark):
    store = s3_store("s3a://lake-one", "https://store.example", path_style=True)
    assert store.options == {
        "fs.s3a.endpoint": "https://store.example", "fs.s3a.path.style.access": "true", "fs.s3a.impl.disable.cache": "true",
    }
    connect(spark, store)
    assert spark.conf.get("fs.s3a.bucket.lake-one.endpoint") == "https://store.example"
    assert spark.conf.get("fs.s3a.endpoint", None) is None


def test_folders_with_other_columns_are_read_as_one_table(spark, scratch):
    spark.sql("SELECT 1L AS id, 2.50BD AS amount, 1 AS tx_fraud, 'n' AS note").write.parquet(f"{scratch}/feed/a")
    spark.sql("SELECT 'true' AS fraud_tx, 3.1D AS amount, 2L AS id").write.parquet(f"{scratch}/feed/b")
    spark.sql("SELECT '0' AS fraud_tx, 0.07D AS amount, 3L AS id").write.parquet(f"{scratch}/feed/c")
    spark.sql("SELECT 4L AS id").write.parquet(f"{scratch}/feed/d")
    schemas = folder_schemas(spark, f"{scratch}/feed")
    wanted = spark.createDataFrame([], "id long, amount decimal(12,2), tx_fraud int, note string").schema
    got = scan_drifting(spark, schemas, wanted, {"tx_fraud": ("tx_fraud", "fraud_tx")})
    assert got.schema.simpleString() == wanted.simpleString()
    rows = sorted((r.id, r.amount and str(r.amount), r.tx_fraud, r.note) for r in got.collect())
    assert rows == [(1, "2.50", 1, "n"), (2, "3.10", None, None), (3, "0.07", 0, None), (4, None, None, None)]
    report = schema_report(spark, schemas)
    assert report.where("folder = 'b'").orderBy("ordinal").select("column_name", "data_type").collect() == [
        ("fraud_tx", "string"), ("amount", "double"), ("id", "bigint"),
    ]
    assert scan_drifting(spark, {}, wanted).count() == 0
