"""Questions about any range of dates, answered from one small stored summary per date folder.

A folder is read once, when it is new. Its summary is a sketch that merges with others
in any order, so later questions never scan the feed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sinks.parquet import replace_partitions
from ..sources.parquet import scan_stored
from ..sources.tables import read_table

#: 2**14 registers: a standard error of about 0.8 percent.
HOLDER_SKETCH_SIZE = 14
#: Ranks within about 0.5 percent.
AMOUNT_SKETCH_SIZE = 800
HOLDER_SUMMARY = "holders BINARY, batch_date STRING"
AMOUNT_SUMMARY = "n_amounts BIGINT, amounts BINARY, batch_date STRING"
#: Two distributions are compared by so many quantiles of each, which adds 1 in 2 * GRID to the error.
GRID = 200


def summarized_days(spark: SparkSession, path: str) -> list[str]:
    """The dates that have a stored summary."""
    return [r[0] for r in scan_stored(spark, path, "batch_date STRING").distinct().collect()]


def add_summaries(rows: DataFrame, path: str, schema: str, *summary: Column, refresh: tuple[str, ...] = ()) -> DataFrame:
    """Store a summary for every ``batch_date`` of ``rows`` that has none yet, or is named in ``refresh``.

    Each date is a folder of its own, replaced as a whole, so a rerun changes nothing.
    Returns all stored summaries.
    """
    spark = rows.sparkSession
    known = [day for day in summarized_days(spark, path) if day not in refresh]
    new = rows.where(~F.col("batch_date").isin(known)) if known else rows
    replace_partitions(new.groupBy("batch_date").agg(*summary), path, "batch_date")
    return spark.read.schema(schema).parquet(path)


def _moved(days: Column) -> Column:
    """The date ``days`` after a summary's own, as text."""
    return F.date_format(F.date_add(F.to_date("batch_date"), days), "yyyy-MM-dd")


def store_holders(rows: DataFrame, path: str) -> DataFrame:
    """Summarise the card holders (``customer_id``) of new date folders."""
    sketch = F.hll_sketch_agg("customer_id", F.lit(HOLDER_SKETCH_SIZE))
    return add_summaries(rows, path, HOLDER_SUMMARY, sketch.alias("holders"))


def holders_between(summaries: DataFrame, first: str, last: str) -> int:
    """About how many distinct card holders there are from date ``first`` to ``last``."""
    chosen = summaries.where(F.col("batch_date").between(first, last))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("holders")), F.lit(0))).first()[0]


def recent_holders(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Distinct card holders of the ``spans`` days up to every stored date."""
    reach = summaries.select("holders", "batch_date", F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age"))
    wide = reach.select(_moved(F.col("age")).alias("batch_date"), "holders", "age", F.explode(F.array(*map(F.lit, spans))).alias("n_days"))
    merged = wide.where("age < n_days").join(summaries.select("batch_date"), "batch_date", "left_semi")
    return merged.groupBy("batch_date", "n_days").agg(F.hll_sketch_estimate(F.hll_union_agg("holders")).alias("n_holders"))


def active_card_holders(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Card holders active in the last day, week and four weeks at every folder date, over both feeds."""
    bank, partner = (read_table(spark, lake_dir, t).select("batch_date", "customer_id") for t in ("transactions", "partner_transactions"))
    return recent_holders(store_holders(bank.unionByName(partner), work_dir(spark, "holder-summaries")))


def store_amounts(rows: DataFrame, path: str) -> DataFrame:
    """Summarise the amounts of new date folders; null amounts are left out."""
    amounts = rows.where("amount IS NOT NULL").select("batch_date", F.col("amount").cast("double").alias("amount"))
    sketch = F.kll_sketch_agg_double("amount", F.lit(AMOUNT_SKETCH_SIZE))
    return add_summaries(amounts, path, AMOUNT_SUMMARY, F.count(F.lit(1)).alias("n_amounts"), sketch.alias("amounts"))


def amount_drift(summaries: DataFrame, days: int = 28) -> DataFrame:
    """How far each folder's amounts are from those of the ``days`` days before it.

    ``drift`` is the largest difference of the two distribution functions: 0 if they are
    equal, 1 if they do not overlap. It is null, like ``median_before``, without earlier amounts.
    """
    ages = F.explode(F.sequence(F.lit(1), F.lit(days)))
    earlier = summaries.select("batch_date", "amounts", ages.alias("age")).groupBy(_moved(F.col("age")).alias("batch_date")).agg(
        F.kll_merge_agg_double("amounts").alias("before")
    )
    grid = F.array(*[F.lit((i + 0.5) / GRID) for i in range(GRID)])
    both = summaries.join(earlier, "batch_date", "left").withColumns({
        "now": F.kll_sketch_get_quantile_double("amounts", grid), "then": F.kll_sketch_get_quantile_double("before", grid),
    })

    def share(quantiles: str, x: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= x)) / GRID

    apart = F.transform(F.array_union("now", "then"), lambda x: F.abs(share("now", x) - share("then", x)))
    middle = F.lit(0.5)
    return both.select(
        "batch_date", "n_amounts", F.when(F.col("before").isNotNull(), F.array_max(apart)).alias("drift"),
        F.kll_sketch_get_quantile_double("amounts", middle).alias("median_amount"),
        F.kll_sketch_get_quantile_double("before", middle).alias("median_before"),
    )


def amount_drift_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every bank-feed folder's amounts against those of the four weeks before."""
    rows = read_table(spark, lake_dir, "transactions")
    return amount_drift(store_amounts(rows, work_dir(spark, "amount-summaries")))
