"""One name per merchant, from names as they were typed when terminals were registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.names import close_names
from ..sources.tables import read_table


def merchant_names(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every spelling of a merchant's name with the most used spelling close to it, to group terminals by merchant.

    Case and outer spaces don't count. Of spellings used at equally many terminals the
    closer one wins, then the first by code point. A main name is not resolved further.
    """
    name = F.lower(F.trim("merchant_name"))
    spellings = (
        read_table(spark, lake_dir, "merchant_registrations").select(name.alias("spelling"), "terminal_id")
        .where("spelling <> ''").groupBy("spelling").agg(F.count_distinct("terminal_id").alias("n_terminals"))
    )
    use = spellings.select(F.col("spelling").alias("other"), F.col("n_terminals").alias("n_other"))
    choices = close_names(spellings.select(F.col("spelling").alias("name"))).join(use, "other")
    rank = F.struct((-F.col("n_other")).alias("order"), "distance", "other")
    best = choices.groupBy(F.col("name").alias("spelling")).agg(F.min(rank).alias("best"))
    itself = F.struct((-F.col("n_terminals")).alias("order"), F.lit(0).alias("distance"), F.col("spelling").alias("other"))
    return spellings.join(best, "spelling", "left").withColumn("best", F.least("best", itself)).select(
        "spelling", "n_terminals", F.col("best.other").alias("main_name"), F.col("best.distance").alias("distance")
    )
