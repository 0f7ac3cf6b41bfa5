"""Mix sources to target weights by hash thresholds.

A source's target is a number of words. Whole passes over the source come
first; the rest is the set of documents whose hash lies below a threshold.
Histograms of words per hash bucket locate the threshold: each level splits only
the bucket that the target falls into, so no documents are sorted and reruns
pick the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchprep.llm.common import join_lookup, materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the document hash that one histogram level resolves, and the number of levels.
LEVEL_BITS = 12
LEVELS = 3


def n_words(text: Column) -> Column:
    """Number of whitespace-separated words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give each row of ``sources`` (``source``, ...) the next of ``weights``, by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, (F.row_number().over(order) - 1) % len(weights)))


def targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight``), one row per source.

    ``share`` times all words is dealt by weight. No source gets more than
    ``max_repeats`` times its size; what exceeds that is dealt again among the
    others. Sources in order of size per weight reach their limit first, so one
    running sum finds where the limits stop.
    """
    cap = F.lit(float(max_repeats)) * F.col("source_size")
    every = Window.partitionBy()
    order = Window.orderBy(cap / F.col("weight"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    rate = left / F.sum("weight").over(after)
    open_rate = F.max(F.when(F.col("_rate") * F.col("weight") <= cap, F.col("_rate"))).over(every)
    return (
        sources.withColumn("_rate", rate)
        .withColumn("target", F.least(cap, F.coalesce(open_rate * F.col("weight"), cap)))
        .drop("_rate")
    )


def _thresholds(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source: whole passes and the hash below which documents are taken once more."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = sources.withColumn("passes", passes.cast("long")).select(
        "source_key", "n_rows", "passes",
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("need"),
        F.lit(0).cast("long").alias("threshold"),
    )
    for level in range(1, LEVELS + 1):
        width = 1 << LEVEL_BITS * (LEVELS - level)
        span = width << LEVEL_BITS
        inside = join_lookup(docs, state.select("source_key", "n_rows", "threshold"), "source_key", "n_rows").where(
            (F.col("hash") >= F.col("threshold")) & (F.col("hash") - F.col("threshold") < span)
        )
        bucket = F.floor((F.col("hash") - F.col("threshold")) / width).cast("long")
        histogram = inside.groupBy("source_key", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source_key").orderBy("bucket"))
        # Buckets that fit below the target as a whole; the next one holds the boundary.
        fits = (
            histogram.withColumn("upto", running).join(state.select("source_key", "need"), "source_key")
            .groupBy("source_key")
            .agg(
                F.max(F.when(F.col("upto") <= F.col("need"), F.col("upto"))).alias("used"),
                F.min(F.when(F.col("upto") > F.col("need"), F.struct("bucket", "words"))).alias("boundary"),
            )
        )
        need = F.col("need") - F.coalesce(F.col("used"), F.lit(0))
        step = F.coalesce(F.col("boundary.bucket"), F.lit(1 << LEVEL_BITS))
        if level == LEVELS:
            # The last bucket is taken whole when that comes nearer to the target.
            step = step + F.when(F.col("boundary.words") - need < need, 1).otherwise(0)
        state = materialize(
            state.join(fits, "source_key", "left").select(
                "source_key", "n_rows", "passes", need.alias("need"),
                (F.col("threshold") + step * F.lit(width)).alias("threshold"),
            ),
            "mix-thresholds",
        )
    return state.drop("need")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_repeats: int = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How often each document enters a mix whose sources have given weights.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words its
    source should give) and ``copies`` (0 to ``max_repeats``), after the columns ``keep``
    of ``docs``, one row per row of ``docs``. A null source is a source of its own.
    Repeated ids are taken or left together; rows with a null id are drawn by their text. Empty texts have size 0 and come along with their hash. An empty
    table gives no rows.
    """
    # A prefix keeps the null source apart from every real name.
    key = F.coalesce(F.concat(F.lit("s"), F.col(source_col)), F.lit(""))
    # The hash passes over nulls, so the text counts only where there is no id.
    drawn_by = F.xxhash64(F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))
    sized = materialize(
        docs.select(
            *keep, F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), key.alias("source_key"),
            n_words(F.col(text_col)).alias("size"),
            F.shiftrightunsigned(drawn_by, 64 - LEVEL_BITS * LEVELS).alias("hash"),
        ),
        "mix-sizes",
    )
    per_source = sized.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows")
    )
    sources = materialize(targets(cyclic_weights(per_source, weights), share, max_repeats), "mix-targets")
    plan = sources.drop("n_rows", "source", "weight").join(_thresholds(sized, sources), "source_key")
    once_more = (F.col("hash") < F.col("threshold")).cast("long")
    copies = F.least(F.col("passes") + once_more, F.lit(max_repeats)).cast("long")
    return join_lookup(sized, plan, "source_key", "n_rows").select(
        *keep, "doc_id", "size", "source_size", "target", copies.alias("copies")
    )
