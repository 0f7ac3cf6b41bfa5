"""Keep rows with missing values out of the tables that downstream jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sinks.parquet import write_parquet
from ..sources.tables import read_table

#: Columns that a usable transaction must have, by their short names in the report.
REQUIRED = {"time": "tx_ts", "customer": "customer_id", "amount": "amount"}

FEED_QUARANTINE_SQL = """
SELECT batch_date, count(*) AS n_rows,
       count(*) FILTER (WHERE tx_ts IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL) AS n_clean,
       count(*) FILTER (WHERE tx_ts IS NULL OR customer_id IS NULL OR amount IS NULL) AS n_quarantined,
       count(*) FILTER (WHERE tx_ts IS NULL) AS n_no_time, count(*) FILTER (WHERE customer_id IS NULL) AS n_no_customer,
       count(*) FILTER (WHERE amount IS NULL) AS n_no_amount
FROM transactions GROUP BY batch_date
"""


def split_feed(feed: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Store complete rows by date folder and the others apart, with the names of what they lack in ``missing``.

    Every row goes to one of the two tables, repeats included. A rerun replaces both.
    Returns the counts per date folder, taken from the stored tables.
    """
    lacks = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED.values()]
    marked = feed.withColumn("missing", F.array_compact(F.array(*lacks)))
    complete = F.size("missing") == 0
    clean = marked.where(complete).drop("missing").hint("rebalance", "batch_date")
    write_parquet(clean, clean_path, partition_by=["batch_date"])
    write_parquet(marked.where(~complete), quarantine_path)
    read = feed.sparkSession.read
    stored = read.schema(feed.schema).parquet(clean_path).select("batch_date", F.array().cast("array<string>").alias("missing"))
    stored = stored.unionByName(read.schema(marked.schema).parquet(quarantine_path).select("batch_date", "missing"))
    return stored.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(complete).alias("n_clean"), F.count_if(~complete).alias("n_quarantined"),
        *[F.count_if(F.array_contains("missing", c)).alias(f"n_no_{name}") for name, c in REQUIRED.items()],
    )


def bank_quarantine(spark: SparkSession, lake_dir: str, output_path: str | None = None) -> DataFrame:
    """Split the bank feed into ``clean`` and ``quarantine`` below ``output_path`` (a work folder by default)."""
    path = output_path or work_dir(spark, "feed-quarantine")
    return split_feed(read_table(spark, lake_dir, "transactions"), f"{path}/clean", f"{path}/quarantine")
