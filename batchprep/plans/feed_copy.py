"""Copy date-foldered feeds from one object store to another and verify the copy."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.literals import literal_table
from ..functions.paths import date_of_path, under
from ..operators.inventory import STATUS_EMPTY, STATUS_OK
from ..sinks.parquet import OutputHoldsInputError, write_parquet
from ..sources.object_store import Store, file_system
from ..sources.parquet import dates_glob, scan_date, scan_parquet

#: Where each feed's date folders lie below a store's root.
FEED_FOLDERS = {"transactions": "data/input", "partner_transactions": "parquet"}
STATUS_DIFFERS = "differs"
_FOLDER, _SENT, _KEPT = "_folder", "_sent", "_kept"


def check_apart(spark: SparkSession, source: Store, target: Store) -> None:
    """Raise when one store's root lies in the other's, so that a copy would overwrite its source.

    Equal addresses behind different endpoints are different places.
    """
    if source.settings.get("fs.s3a.endpoint") != target.settings.get("fs.s3a.endpoint"):
        return
    places = []
    for store in (source, target):
        files, root = file_system(spark, store.root, store.options)
        # A path that exists is followed to where it really leads.
        root = files.resolvePath(root) if files.exists(root) else files.makeQualified(root)
        places.append(root.toUri())
    a, b = places
    same_host = (a.getScheme(), a.getAuthority()) == (b.getScheme(), b.getAuthority())
    if same_host and (under(a.getPath(), b.getPath()) or under(b.getPath(), a.getPath())):
        raise OutputHoldsInputError(f"refusing to copy {source.root} to {target.root}: they are the same place")


def compare_folders(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per ``_folder``: rows in ``source``, those also in ``target`` (``n_copied``), and rows in ``target``.

    Rows are equal if all columns are; null equals null, NaN equals NaN, and each row is
    matched once. Every distinct row is counted on its task before it is shuffled.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = source.withColumns({_SENT: one, _KEPT: none}).unionByName(target.withColumns({_SENT: none, _KEPT: one}))
    rows = both.groupBy(*source.columns).agg(F.sum(_SENT).alias(_SENT), F.sum(_KEPT).alias(_KEPT))
    return rows.groupBy(_FOLDER).agg(
        F.sum(_SENT).alias("n_rows"), F.sum(F.least(_SENT, _KEPT)).alias("n_copied"), F.sum(_KEPT).alias("n_target")
    )


def copy_feed(
    spark: SparkSession, source: Store, target: Store, folder: str, days: list[str], parallel: int = 32
) -> DataFrame:
    """Copy the date folders ``days`` of one feed below ``folder``, then compare them row by row.

    Each folder is replaced as a whole, so a rerun leaves the same copy. One without rows
    is written as a readable folder without rows. Returns ``_folder``, ``n_rows``,
    ``n_copied`` and ``n_target``, without rows for empty folders.
    """
    base = source.path(folder)
    schema = scan_parquet(spark, f"{base}/*", options=source.options).schema

    def copy(day: str) -> None:
        rows = scan_date(spark, base, day, schema=schema, options=source.options)
        write_parquet(rows, target.path(folder, day), guard_inputs=False, options=target.options)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(copy, days))

    def read(store: Store) -> DataFrame:
        rows = scan_parquet(spark, dates_glob(store.path(folder), days), schema=schema, options=store.options)
        return rows.select("*", date_of_path("_metadata.file_path").alias(_FOLDER))

    return compare_folders(read(source), read(target))


def copy_feeds(
    spark: SparkSession, source: Store, target: Store, listed: DataFrame, feeds: Mapping[str, str] = FEED_FOLDERS
) -> DataFrame:
    """Copy every listed date folder of ``feeds`` and report on each.

    ``listed`` has ``dataset`` and ``batch_date`` of the folders that exist. Returns
    ``dataset``, ``batch_date``, ``n_rows``, ``n_copied`` and ``status``: ``ok``,
    ``empty``, or ``differs`` if the target lacks rows or holds others. Reads and writes
    each use their own store's settings. A target that is the source is refused.
    """
    check_apart(spark, source, target)
    # One row per date folder.
    folders = [tuple(r) for r in listed.select("dataset", "batch_date").distinct().collect()]
    reports = literal_table(spark, [], "dataset STRING, _folder STRING, n_rows BIGINT, n_copied BIGINT, n_target BIGINT")
    for dataset, folder in feeds.items():
        days = sorted(day for name, day in folders if name == dataset)
        if days:
            found = copy_feed(spark, source, target, folder, days)
            reports = reports.unionByName(found.withColumn("dataset", F.lit(dataset)))
    wanted = literal_table(spark, [f for f in sorted(folders) if f[0] in feeds], "dataset STRING, batch_date STRING")
    n_rows, n_copied = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n_rows", "n_copied"))
    status = (
        F.when((n_rows != n_copied) | (n_rows != F.coalesce("n_target", F.lit(0))), STATUS_DIFFERS)
        .when(n_rows == 0, STATUS_EMPTY).otherwise(STATUS_OK)
    )
    return wanted.join(reports.withColumnRenamed(_FOLDER, "batch_date"), ["dataset", "batch_date"], "left").select(
        "dataset", "batch_date", n_rows.alias("n_rows"), n_copied.alias("n_copied"), status.alias("status")
    )
