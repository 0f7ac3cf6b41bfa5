"""Feed profiles and clean-ups: duplicates, late arrivals, label distributions,
label resolution, the latest row per id and a cleaned partner feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..functions.text import as_text
from .aggregates import LABEL_CANDIDATES, pick_label


def duplicate_report(
    df: DataFrame,
    key: str = "tx_id",
    folder: str = "batch_date",
    amount: str = "amount",
) -> DataFrame:
    """Ids on two or more rows, telling exact copies from re-deliveries and corrections.

    ``n_rows`` rows carry the id; ``n_distinct`` distinct rows among them over all
    columns (nulls equal, arrays compared as ordered lists); ``n_folders``
    distinct folders; ``n_amounts`` distinct amounts, null counting as a value.

    Ids are counted first, from their column alone, and only rows of repeated ids go
    on. These are grouped by every column, which collapses exact copies on each task
    before the shuffle and spreads even a hot id over many tasks because the hash
    covers the whole row; the distinct rows are then grouped by id.
    """
    cols = df.columns
    repeated = df.groupBy(F.col(key).alias("_id")).count().where("count > 1").select("_id")
    rows = df.join(repeated, F.col(key).eqNullSafe(F.col("_id")), "left_semi")
    distinct_rows = rows.groupBy(*[F.col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct(F.col(folder)).alias("n_folders"),
        (F.count_distinct(F.col(amount)) + F.max(F.col(amount).isNull().cast("long"))).alias("n_amounts"),
        F.max(F.col(folder).isNull().cast("long")).alias("_null_folder"),
    )
    return per_id.where(F.col("n_rows") >= 2).select(
        key,
        F.col("n_rows").cast("long"),
        F.col("n_distinct").cast("long"),
        (F.col("n_folders") + F.col("_null_folder")).cast("long").alias("n_folders"),
        F.col("n_amounts").cast("long"),
    )


def late_arrival_counts(df: DataFrame, folder: str = "batch_date", ts: str = "tx_ts") -> DataFrame:
    """Rows per folder and lag in days between the event date and the folder date.

    ``lag_days`` is null when the event time is null; that is its own group.
    """
    lag = F.datediff(F.to_date(F.col(folder)), F.to_date(F.col(ts))).cast("int")
    return df.groupBy(F.col(folder), lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n_rows"))


def daily_label_distribution(df: DataFrame, label: str = "tx_fraud", folder: str = "batch_date") -> DataFrame:
    """Rows per folder and label value; null is its own group."""
    return df.groupBy(F.col(folder), F.col(label)).agg(F.count(F.lit(1)).alias("count"))


def label_distribution_by_dataset(
    feeds: Mapping[str, DataFrame],
    candidates: Sequence[str] = LABEL_CANDIDATES,
) -> DataFrame | None:
    """Label distribution of each feed, with the label column found per feed.

    Labels are compared as stored text, so ``' 1'``, ``'1'`` and ``'true'`` stay
    apart; integers print in plain decimal. Feeds without a label are skipped
    with a warning. The per-feed aggregates are unioned, one small result each.
    """
    parts = []
    for name, df in feeds.items():
        label = pick_label(df.columns, candidates)
        if label is None:
            continue
        parts.append(
            df.groupBy(as_text(F.col(label)).alias("label"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(
                F.lit(name).alias("dataset"),
                F.lit(label).alias("label_column"),
                "label",
                "count",
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Spellings of a true / false label seen in loosely typed feeds, compared after trimming.
TRUE_LABELS = ("1", "1.0", "true", "t", "yes", "y")
FALSE_LABELS = ("0", "0.0", "false", "f", "no", "n")


def label_as_int(c: Column | str) -> Column:
    """A fraud label of any stored type as INT 1 / 0, or null when unreadable.

    Integers pass through (only 0 and 1 count); text is trimmed and lower-cased
    and matched against the known spellings, so ``' 1'``, ``'true'`` and
    ``'0.0'`` resolve while anything else stays null.
    """
    s = F.col(c) if isinstance(c, str) else c
    text = F.lower(F.trim(s.cast("string")))
    return (
        F.when(text.isin(*TRUE_LABELS), F.lit(1))
        .when(text.isin(*FALSE_LABELS), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def unified_label_counts(
    feeds: Mapping[str, DataFrame], candidates: Sequence[str] = LABEL_CANDIDATES
) -> DataFrame | None:
    """Rows per feed and resolved label (1, 0 or null), with the raw spellings seen.

    ``n_spellings`` is the number of distinct stored values that resolved to the
    label, so a feed whose label needs cleaning stands out.
    """
    parts = []
    for name, df in feeds.items():
        label = pick_label(df.columns, candidates)
        if label is None:
            continue
        raw = df.groupBy(F.col(label).alias("_raw")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            raw.groupBy(label_as_int("_raw").alias("label"))
            .agg(F.sum("_n").cast("long").alias("count"), F.count(F.lit(1)).alias("n_spellings"))
            .select(F.lit(name).alias("dataset"), F.lit(label).alias("label_column"), "label", "count", F.col("n_spellings").cast("long"))
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_rows(df: DataFrame, key: str = "tx_id", order: Sequence[str] = ("batch_date", "file_name")) -> DataFrame:
    """One row per ``key``: the one that ranks last on ``order``, then on every other column.

    Re-deliveries and corrections land in later folders, so the latest folder
    wins. Remaining ties fall to the other columns in stored order, each ranked
    with nulls lowest; exact copies are equal anyway, so the choice is repeatable.
    Rows are brought together by key before they are sorted. Ids seldom repeat, so
    sorting each task's share of the input first would drop few rows, and large shares
    would not fit into memory.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    ranks = []
    for c in (*order, *rest):
        value = F.array_join(F.col(c), "\u001f") if isinstance(df.schema[c].dataType, ArrayType) else F.col(c)
        ranks.append(value.desc_nulls_last())
    place = F.row_number().over(Window.partitionBy(key).orderBy(*ranks))
    return df.repartition(F.col(key)).withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def clean_partner_rows(df: DataFrame, key: str = "tx_id", label: str = "fraud_tx") -> DataFrame:
    """The partner feed in one clean shape: one row per id, typed label, tidy codes.

    Rows equal in ``key`` are copies, so one per id is kept (the one that ranks
    last, see :func:`latest_rows`). The currency code is trimmed and
    upper-cased, a NaN amount becomes null, the merchant name loses outer
    padding, and the label becomes INT 1 / 0 / null (:func:`label_as_int`).
    """
    one = latest_rows(df, key=key)
    amount = F.when(F.isnan("amount"), F.lit(None).cast("double")).otherwise(F.col("amount"))
    return one.select(
        key,
        "tx_ts",
        "batch_date",
        "customer_id",
        "terminal_id",
        F.trim("merchant").alias("merchant"),
        amount.alias("amount"),
        F.upper(F.trim("currency")).alias("currency"),
        label_as_int(label).alias("fraud"),
    )
