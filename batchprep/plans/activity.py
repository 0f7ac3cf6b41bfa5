"""Who used what, and how risky it was: summaries per card holder and per terminal.

Rows are first brought to one per transaction and key, which removes copies and
re-deliveries and spreads a busy terminal or card holder over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

CUSTOMER_ACTIVITY_SQL = """
WITH uses AS (
  SELECT customer_id, tx_id, true AS bank, tx_fraud = 1 AS fraud, tx_ts FROM transactions
  UNION ALL
  SELECT customer_id, tx_id, false, lower(trim(fraud_tx)) IN ('1', '1.0', 'true'), tx_ts FROM partner_transactions)
SELECT customer_id,
       count(DISTINCT tx_id) FILTER (WHERE bank) AS n_bank_tx,
       count(DISTINCT tx_id) FILTER (WHERE NOT bank) AS n_partner_tx,
       count(DISTINCT tx_id) FILTER (WHERE bank AND fraud)
         + count(DISTINCT tx_id) FILTER (WHERE NOT bank AND fraud) AS n_fraud_tx,
       min(tx_ts) AS first_ts, max(tx_ts) AS last_ts
FROM uses WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_activity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per card holder of either feed: distinct transactions in each, frauds, first and last use.

    A transaction is a fraud when any of its rows for that card holder says so.
    """
    bank = read_table(spark, lake_dir, "transactions").select(
        "customer_id", "tx_id", F.lit(True).alias("bank"), (F.col("tx_fraud") == 1).alias("fraud"), "tx_ts"
    )
    partner_fraud = F.lower(F.trim("fraud_tx")).isin("1", "1.0", "true")
    partner = read_table(spark, lake_dir, "partner_transactions").select(
        "customer_id", "tx_id", F.lit(False).alias("bank"), partner_fraud.alias("fraud"), "tx_ts"
    )
    per_tx = bank.unionByName(partner).where("customer_id IS NOT NULL").groupBy("customer_id", "tx_id", "bank").agg(
        F.max("fraud").alias("fraud"), F.min("tx_ts").alias("first_ts"), F.max("tx_ts").alias("last_ts")
    )
    return per_tx.groupBy("customer_id").agg(
        F.count_if("bank").alias("n_bank_tx"),
        F.count_if(~F.col("bank")).alias("n_partner_tx"),
        F.count_if("fraud").alias("n_fraud_tx"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


TERMINAL_RISK_SQL = """
WITH days AS (
  SELECT terminal_id, CAST(tx_ts AS DATE) AS event_day, count(DISTINCT tx_id) AS n_tx,
         count(DISTINCT tx_id) FILTER (WHERE tx_fraud = 1) AS n_fraud
  FROM transactions WHERE tx_ts IS NOT NULL GROUP BY ALL),
past AS (
  SELECT *, CAST(coalesce(sum(n_tx) OVER w, 0) AS BIGINT) AS n_tx_28d,
         CAST(coalesce(sum(n_fraud) OVER w, 0) AS BIGINT) AS n_fraud_28d
  FROM days WINDOW w AS (PARTITION BY terminal_id ORDER BY event_day
                         RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, CASE WHEN n_tx_28d > 0 THEN n_fraud_28d / n_tx_28d END AS risk_28d FROM past
"""


def terminal_risk_history(spark: SparkSession, lake_dir: str, days: int = 28) -> DataFrame:
    """Each terminal's fraud rate over the ``days`` before every day it was used.

    A day's own rows never enter its rate, so the rate may serve as a model's input.
    The window runs over one row per terminal and day.
    """
    day = F.col("tx_ts").cast("date")
    per_tx = (
        read_table(spark, lake_dir, "transactions").where("tx_ts IS NOT NULL")
        .groupBy("terminal_id", day.alias("event_day"), "tx_id").agg(F.max(F.col("tx_fraud") == 1).alias("fraud"))
    )
    per_day = per_tx.groupBy("terminal_id", "event_day").agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_if("fraud").alias("n_fraud")
    )
    before = Window.partitionBy("terminal_id").orderBy(F.unix_date("event_day")).rangeBetween(-days, -1)
    history = per_day.withColumns({
        f"{name}_{days}d": F.coalesce(F.sum(name).over(before), F.lit(0)).cast("long") for name in ("n_tx", "n_fraud")
    })
    return history.withColumn(f"risk_{days}d", F.try_divide(f"n_fraud_{days}d", f"n_tx_{days}d"))
