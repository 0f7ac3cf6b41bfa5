"""What a card did before each of its uses, and terminals where cards may have been stolen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import latest_rows
from ..sources.tables import read_table

#: Each use becomes several points in time once it has been moved, so tasks get fewer rows than their size suggests.
ROWS_PER_TASK = 200_000

CARD_HISTORY_SQL = """
WITH latest AS (
  SELECT * FROM transactions QUALIFY row_number() OVER (
    PARTITION BY tx_id ORDER BY batch_date DESC NULLS LAST, file_name DESC NULLS LAST, tx_ts DESC NULLS LAST,
      customer_id DESC NULLS LAST, terminal_id DESC NULLS LAST, channel DESC NULLS LAST, amount DESC NULLS LAST) = 1)
SELECT tx_id, customer_id, tx_ts, count(*) OVER d1 AS n_1d, count(*) OVER d7 AS n_7d, count(*) OVER d30 AS n_30d,
       coalesce(sum(amount) OVER d1, 0) AS amount_1d, coalesce(sum(amount) OVER d7, 0) AS amount_7d,
       coalesce(sum(amount) OVER d30, 0) AS amount_30d,
       max(tx_ts) OVER (PARTITION BY customer_id ORDER BY tx_ts
                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev_ts
FROM latest WHERE customer_id IS NOT NULL AND tx_ts IS NOT NULL
WINDOW d1 AS (PARTITION BY customer_id ORDER BY tx_ts
              RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       d7 AS (PARTITION BY customer_id ORDER BY tx_ts
              RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       d30 AS (PARTITION BY customer_id ORDER BY tx_ts
               RANGE BETWEEN INTERVAL 720 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
UNION ALL
SELECT tx_id, customer_id, tx_ts, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM latest WHERE customer_id IS NULL OR tx_ts IS NULL
"""


def card_history(spark: SparkSession, lake_dir: str, days: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per transaction: number, amount and last time of its card's uses in the ``days`` before it.

    Later uses never count, so the figures may serve as a model's input. What lies
    between two times is the card's running total at one less that at the other.
    Time is cut into periods as long as the longest look back. Each use goes to its own
    period and, as history, to the next one, so totals run within a card's period and a
    card in constant use is spread over as many tasks as it has periods.
    """
    columns = ["tx_id", "batch_date", "file_name", "tx_ts", "customer_id", "terminal_id", "channel", "amount"]
    feed = read_table(spark, lake_dir, "transactions").select(*columns)
    latest = latest_rows(feed)
    known = "customer_id IS NOT NULL AND tx_ts IS NOT NULL"
    uses = latest.where(known).selectExpr(
        "tx_id", "customer_id", "tx_ts", "amount", f"int(floor(unix_date(date(tx_ts)) / {max(days)})) AS own"
    )
    shared = uses.selectExpr("*", "explode(array(own, own + 1)) AS period").repartition(
        feed.count() // ROWS_PER_TASK + 1, "customer_id", "period"
    )
    times = ", ".join(f"named_struct('ago', {d}, 'at', tx_ts - INTERVAL '{d}' DAY)" for d in (0, *days))
    points = shared.selectExpr(
        "tx_id", "customer_id", "period", "own", "amount",
        f"inline(if(own = period, array({times}), array(named_struct('ago', 0, 'at', tx_ts))))",
    )
    before = (
        "OVER (PARTITION BY customer_id, period ORDER BY at"
        " RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    )
    totals = points.selectExpr(
        "tx_id", "customer_id", "period", "own", "ago", "at", f"coalesce(sum(int(ago = 0)) {before}, 0) AS n",
        f"coalesce(sum(if(ago = 0, amount, NULL)) {before}, 0) AS amount", f"max(if(ago = 0, at, NULL)) {before} AS used",
    ).where("own = period")
    # The last use of any earlier period, for cards that were not used for long.
    earlier = uses.groupBy("customer_id", F.col("own").alias("period")).agg(F.max("tx_ts").alias("used")).selectExpr(
        "customer_id", "period", "max(used) OVER (PARTITION BY customer_id ORDER BY period"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS used_earlier",
    )

    def at(ago: int, column: str) -> Column:
        return F.max(F.when(F.col("ago") == ago, F.col(column)))

    history = totals.groupBy("customer_id", "period", "tx_id").agg(
        at(0, "at").alias("tx_ts"),
        *[(at(0, "n") - at(d, "n")).alias(f"n_{d}d") for d in days],
        *[(at(0, "amount") - at(d, "amount")).cast("decimal(22,2)").alias(f"amount_{d}d") for d in days],
        at(0, "used").alias("used"),
    ).join(earlier, ["customer_id", "period"]).select(
        "tx_id", "customer_id", "tx_ts", *[f"n_{d}d" for d in days], *[f"amount_{d}d" for d in days],
        F.greatest("used", "used_earlier").alias("prev_ts"),
    )
    unknown = latest.where(f"NOT ({known})").select("tx_id", "customer_id", "tx_ts")
    return history.unionByName(unknown, allowMissingColumns=True)


EXPOSED_TERMINALS_SQL = """
WITH uses AS (
  SELECT customer_id, terminal_id, tx_ts, tx_fraud = 1 AS fraud FROM transactions
  UNION ALL
  SELECT customer_id, terminal_id, tx_ts, lower(trim(fraud_tx)) IN ('1', '1.0', 'true') FROM partner_transactions),
known AS (SELECT * FROM uses WHERE customer_id IS NOT NULL AND tx_ts IS NOT NULL),
frauds AS (SELECT customer_id, min(tx_ts) AS first_fraud FROM known WHERE fraud GROUP BY customer_id)
SELECT terminal_id, count(DISTINCT customer_id) AS n_cards,
       count(DISTINCT customer_id) FILTER (WHERE tx_ts < first_fraud AND tx_ts >= first_fraud - INTERVAL 720 HOUR) AS n_hit,
       n_hit / n_cards AS hit_share
FROM known LEFT JOIN frauds USING (customer_id) GROUP BY terminal_id
"""


def exposed_terminals(spark: SparkSession, lake_dir: str, days: int = 30) -> DataFrame:
    """Per terminal: cards used there, and those whose first fraud, anywhere, came within ``days`` after such a use.

    Many of these at one terminal hint that cards are copied there. Rows are brought
    to one per terminal and card first, so a busy terminal is counted by many tasks.
    """
    bank = read_table(spark, lake_dir, "transactions").selectExpr(
        "customer_id", "terminal_id", "tx_ts", "tx_fraud = 1 AS fraud"
    )
    partner = read_table(spark, lake_dir, "partner_transactions").selectExpr(
        "customer_id", "terminal_id", "tx_ts", "lower(trim(fraud_tx)) IN ('1', '1.0', 'true') AS fraud"
    )
    uses = bank.unionByName(partner).where("customer_id IS NOT NULL AND tx_ts IS NOT NULL")
    frauds = uses.where("fraud").groupBy("customer_id").agg(F.min("tx_ts").alias("first_fraud"))
    hit = F.expr(f"tx_ts < first_fraud AND tx_ts >= first_fraud - INTERVAL '{days}' DAY")
    per_card = uses.join(frauds, "customer_id", "left").groupBy("terminal_id", "customer_id").agg(F.max(hit).alias("hit"))
    return per_card.groupBy("terminal_id").agg(F.count(F.lit(1)).alias("n_cards"), F.count_if("hit").alias("n_hit")).withColumn(
        "hit_share", F.col("n_hit") / F.col("n_cards")
    )
