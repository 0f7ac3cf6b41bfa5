"""Small landing-zone layouts written by the tests themselves.

Rows, ids and labels here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = (
    "tx_id BIGINT, tx_ts TIMESTAMP_NTZ, batch_date STRING, file_name STRING, customer_id BIGINT, "
    "terminal_id BIGINT, channel STRING, amount DECIMAL(12,2), tags ARRAY<STRING>, tx_fraud INT, note STRING"
)


def feed_rows(day: str, ids: range, labels=None) -> list[tuple]:
    labels = labels or [0] * len(ids)
    d = dt.date.fromisoformat(day)
    rows = []
    for i, label in zip(ids, labels):
        ts = dt.datetime.combine(d, dt.time(hour=i % 24)) if i % 7 else None
        amount = None if i % 11 == 0 else decimal.Decimal(f"{i}.25")
        tags = None if i % 5 == 0 else ["chip"] * (i % 3)
        rows.append((i, ts, day, "", 100 + i % 3, 500 + i % 2, "pos", amount, tags, label, None))
    return rows


def write_day(spark: SparkSession, base: str, day: str, rows: list[tuple], files: int = 1) -> list[str]:
    """Write rows as ``files`` part files of ``{base}/{day}/``; return their paths."""
    folder = os.path.join(base, day)
    df: DataFrame = spark.createDataFrame(rows, FEED_SCHEMA) if rows else spark.createDataFrame([], FEED_SCHEMA)
    df.repartition(files).write.mode("append").parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def add_clutter(folder: str) -> None:
    """A marker, a hidden checksum file and a stray unreadable .tmp file."""
    os.makedirs(folder, exist_ok=True)
    open(os.path.join(folder, "_SUCCESS"), "w").close()
    with open(os.path.join(folder, ".part-00000-x.c000.snappy.parquet.crc"), "wb") as fh:
        fh.write(b"checksum")
    with open(os.path.join(folder, "part-00009-x.parquet.tmp"), "wb") as fh:
        fh.write(b"partial upload, not parquet")


def bank_layout(spark: SparkSession, root: str) -> dict[str, int]:
    """A bank feed below ``{root}/data/input``; returns rows per written day.

    * 2020-01-19: two part files (8 rows) plus clutter
    * 2020-02-18: one part file (3 rows)
    * 2020-04-18: one zero-row part file
    * 2020-05-18: a folder with no files
    * 2020-06-17: absent
    """
    base = os.path.join(root, "data", "input")
    write_day(spark, base, "2020-01-19", feed_rows("2020-01-19", range(1, 9), [0, 0, 1, 0, None, 0, 1, 0]), files=2)
    add_clutter(os.path.join(base, "2020-01-19"))
    write_day(spark, base, "2020-02-18", feed_rows("2020-02-18", range(9, 12), [0, 1, 1]))
    write_day(spark, base, "2020-04-18", [])
    os.makedirs(os.path.join(base, "2020-05-18"), exist_ok=True)
    return {"2020-01-19": 8, "2020-02-18": 3, "2020-04-18": 0}


def csv_drop_folder(root: str) -> str:
    """The CSV file set of the drop folder; returns the ``*.csv`` glob.

    a.csv and b.csv give 8 rows, 5 of them valid, summing to 4294967310;
    c.txt and d.CSV must not be read.
    """
    folder = os.path.join(root, "input_data")
    os.makedirs(os.path.join(folder, "archive"), exist_ok=True)
    files = {
        "a.csv": ["# note", "10", "-3", "", "2147483647"],
        "b.csv": ["field", "2147483647", "1.5", "9,99", "2147483648"],
        "c.txt": ["1000"],
        "d.CSV": ["1000"],
        "archive/e.csv": ["1000"],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    return os.path.join(folder, "*.csv")
