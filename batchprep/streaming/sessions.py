"""Sessions of card use from a stream of files.

The stream keeps each batch's uses in a folder of its own; sessions are formed when they
are read. A late file can thus still join two sessions that were apart before, and
neither the order of files nor restarts change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from .feeds import feed_stream

USES = "customer_id BIGINT, tx_ts TIMESTAMP_NTZ, tx_id BIGINT, terminal_id BIGINT"


def card_use_stream(
    spark: SparkSession, base: str, schema: StructType | str, checkpoint: str, table_path: str, late_days: int = 7,
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """Store card uses as files land, and count the rows that came too late.

    A row is late if its folder's date is more than ``late_days`` after the day of use.
    Rows without time or card holder are left out. A batch that is repeated after a stop
    replaces what it had written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        late = F.datediff(F.to_date("batch_date"), F.to_date("tx_ts")) > late_days
        rows = batch.where("tx_ts IS NOT NULL AND customer_id IS NOT NULL")
        rows.where(~late).select("customer_id", "tx_ts", "tx_id", "terminal_id").write.mode("overwrite").parquet(
            f"{table_path}/uses/batch={batch_id}"
        )
        rows.where(late).agg(F.count(F.lit(1)).alias("n_late")).write.mode("overwrite").parquet(f"{table_path}/late/batch={batch_id}")

    rows = feed_stream(spark, base, schema, max_files_per_trigger)
    return rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def late_rows(spark: SparkSession, table_path: str) -> int:
    """How many rows came too late so far."""
    return spark.read.schema("n_late BIGINT").parquet(f"{table_path}/late").agg(F.coalesce(F.sum("n_late"), F.lit(0))).first()[0]


def card_sessions(uses: DataFrame, gap: str = "30 MINUTES") -> DataFrame:
    """Sessions per card holder: uses at most ``gap`` apart belong together.

    Uses are put in order within a card holder's day, then days are linked, so one very
    busy card is spread over as many tasks as it has days. Sessions within one day are
    counted where that day's uses already are; only those that go on over midnight are
    brought together anew.
    """
    pause = F.expr(f"INTERVAL {gap}")
    day = Window.partitionBy("customer_id", "day").orderBy("tx_ts")
    before = F.lag("tx_ts").over(day)
    # Where a session starts within the day; whether a day's first use starts one depends on the day before.
    marked = uses.withColumn("day", F.to_date("tx_ts")).repartition("customer_id", "day")
    marked = marked.withColumn("start", F.when(F.col("tx_ts") > before + pause, F.col("tx_ts")))
    marked = marked.withColumns({"start": F.max("start").over(day), "day_start": F.min("tx_ts").over(day)})
    days = marked.groupBy("customer_id", "day").agg(
        F.min("tx_ts").alias("first_ts"), F.max("tx_ts").alias("last_ts"), F.max("start").alias("last_start")
    )
    in_order = Window.partitionBy("customer_id").orderBy("day")
    comes_on = F.coalesce(F.col("first_ts") <= F.lag("last_ts").over(in_order) + pause, F.lit(False))
    goes_on = F.coalesce(F.lead("first_ts").over(in_order) <= F.col("last_ts") + pause, F.lit(False))
    days = days.withColumns({"comes_on": comes_on, "goes_on": goes_on})
    days = days.withColumn("opened", F.when(~F.col("comes_on"), F.col("first_ts")))
    # The session that is open when the day begins: the last start of any earlier day.
    latest = F.last(F.coalesce("last_start", "opened"), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    links = days.withColumn("carried", F.when(F.col("comes_on"), latest)).where("comes_on OR goes_on").select(
        "customer_id", "day", "carried", "goes_on", "last_start"
    )
    over_midnight = "(start IS NULL AND carried IS NOT NULL) OR (goes_on AND start <=> last_start)"
    sessions = marked.join(links, ["customer_id", "day"], "left").select(
        "customer_id", "day", "tx_ts", "tx_id", "terminal_id", F.coalesce("start", "carried", "day_start").alias("session_start"),
        F.coalesce(F.expr(over_midnight), F.lit(False)).alias("over_midnight"),
    )
    end = F.max("tx_ts").alias("session_end")
    # A set holds no more than one card's uses of a day; counting distinct values would move the rows once more.
    within = sessions.where("NOT over_midnight").groupBy("customer_id", "day", "session_start").agg(
        end, *[F.size(F.collect_set(c)).cast("long").alias(n) for c, n in (("tx_id", "n_tx"), ("terminal_id", "n_terminals"))]
    )
    across = sessions.where("over_midnight").groupBy("customer_id", "session_start").agg(
        end, F.count_distinct("tx_id").alias("n_tx"), F.count_distinct("terminal_id").alias("n_terminals")
    )
    return within.drop("day").unionByName(across)


def read_sessions(spark: SparkSession, table_path: str, gap: str = "30 MINUTES") -> DataFrame:
    """All sessions of the uses stored so far, open ones included."""
    return card_sessions(spark.read.schema(USES).parquet(f"{table_path}/uses"), gap)
