"""Both feeds as one stream with common columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..functions.paths import date_of_path
from .feeds import feed_stream

#: Columns taken from each feed's files; the date is known from their folder only.
BANK_COLUMNS = "tx_id BIGINT, tx_ts TIMESTAMP_NTZ, customer_id BIGINT, terminal_id BIGINT, amount DECIMAL(12,2), tx_fraud INT"
PARTNER_COLUMNS = "tx_id BIGINT, tx_ts TIMESTAMP_NTZ, customer_id BIGINT, terminal_id BIGINT, amount DOUBLE, fraud_tx STRING"
UNIFIED_COLUMNS = (
    "feed STRING, batch_date DATE, tx_id BIGINT, tx_ts TIMESTAMP_NTZ, customer_id BIGINT, terminal_id BIGINT, "
    "amount DOUBLE, is_fraud INT"
)


def fraud_flag(label: Column) -> Column:
    """A text label as INT: 1, 0, or null if it is neither; outer spaces and case don't matter."""
    text = F.lower(F.trim(label))
    return F.when(text.isin("1", "1.0", "true"), 1).when(text.isin("0", "0.0", "false"), 0)


def _common(rows: DataFrame, feed: str, is_fraud: Column) -> DataFrame:
    amount = F.col("amount").cast("double")
    return rows.select(
        F.lit(feed).alias("feed"), F.to_date(date_of_path("_metadata.file_path")).alias("batch_date"),
        "tx_id", "tx_ts", "customer_id", "terminal_id",
        F.when(~F.isnan(amount), amount).alias("amount"), is_fraud.alias("is_fraud"),
    )


def unified_stream(
    spark: SparkSession,
    bank_base: str,
    partner_base: str,
    checkpoint: str,
    table_path: str,
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Append newly landed files of both feeds to one Parquet table (``UNIFIED_COLUMNS``).

    A row's date is its folder's. One query reads both feeds, so one checkpoint says
    which files are in the table, each exactly once across restarts, however old it is.
    """
    bank = _common(
        feed_stream(spark, bank_base, BANK_COLUMNS, max_files_per_trigger), "transactions", F.col("tx_fraud")
    )
    partner = _common(
        feed_stream(spark, partner_base, PARTNER_COLUMNS, max_files_per_trigger), "partner_transactions",
        fraud_flag(F.col("fraud_tx")),
    )
    return (
        bank.unionByName(partner).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table_path)
    )
