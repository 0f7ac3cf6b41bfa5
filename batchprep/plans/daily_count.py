"""Row counts of date folders: one day, or many days in one scan.

Three outcomes are kept apart: a folder with rows (``ok``), a folder holding
only zero-row files (``empty``: a table with no rows, never a row holding 0)
and a folder that does not exist (``missing``: an error for a single day, a
status when several days are asked for).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.dates import iso_day
from ..functions.literals import literal_table
from ..functions.paths import date_of_path
from ..operators.aggregates import count_if_any
from ..operators.inventory import STATUS_EMPTY, STATUS_MISSING, STATUS_OK
from ..sinks.parquet import write_parquet
from ..sources.parquet import COUNT_SCHEMA, dates_glob, folder_exists, scan_date, scan_parquet

RESULT_SCHEMA = StructType([StructField("result", LongType(), True)])
DATE_RESULT_SCHEMA = StructType(
    [
        StructField("batch_date", StringType(), False),
        StructField("result", LongType(), True),
        StructField("status", StringType(), False),
    ]
)


def daily_row_count(
    spark: SparkSession,
    base: str,
    day: object,
    output_path: str,
    empty_mode: str = "overwrite",
) -> DataFrame:
    """Count one day's rows and store ``result``, an empty table, or fail.

    The date is validated before any read. Only ``{base}/{day}/`` is listed;
    the scan reads no column (row counts come from Parquet footers' row groups).
    A missing folder raises ``PATH_NOT_FOUND`` and nothing is written. With rows
    the output is one row; without, an empty ``result BIGINT`` table, written
    with ``empty_mode`` (``"errorifexists"`` keeps an earlier result instead).
    """
    day = iso_day(day)
    # Cached so the emptiness test and the write share one scan; the count is
    # deterministic, so a lost block is simply recomputed.
    pinned = count_if_any(scan_date(spark, base, day, schema=COUNT_SCHEMA)).cache()
    try:
        mode = "overwrite" if pinned.take(1) else empty_mode
        write_parquet(pinned, output_path, mode=mode, guard_inputs=False)
    finally:
        pinned.unpersist()
    return spark.read.schema(RESULT_SCHEMA).parquet(output_path)


def counts_by_date(spark: SparkSession, base: str, days: Iterable[object]) -> DataFrame | None:
    """``batch_date, n_rows`` of the requested folders with rows, in one scan; ``None`` if no folder exists."""
    try:
        scan = scan_parquet(spark, dates_glob(base, days), schema=COUNT_SCHEMA)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return scan.groupBy(date_of_path(F.col("_metadata.file_path")).alias("batch_date")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def row_counts_by_date(
    spark: SparkSession,
    base: str,
    days: Iterable[object],
    listed: DataFrame | None = None,
    output_for: Callable[[str], str] | None = None,
    parallel_writes: int = 32,
) -> DataFrame:
    """Row count and status for each requested day, scanning all folders at once.

    ``listed`` (a ``batch_date`` column) names the folders that exist, e.g. from
    an object-store inventory; without it, each requested folder is looked up and
    exists when it holds any object. A date asked twice gives one row; a missing date does not stop the
    others. With ``output_for``, each ``ok`` or ``empty`` date also gets its own
    one-day result written to ``output_for(day)`` (nothing for missing dates),
    several small writes at a time.
    """
    wanted = sorted({iso_day(d) for d in days})
    requested = literal_table(spark, [(d,) for d in wanted], "batch_date STRING")
    counts = counts_by_date(spark, base, wanted)
    if listed is None:
        folders = [(d,) for d in wanted if folder_exists(spark, f"{base.rstrip('/')}/{d}")]
        listed = literal_table(spark, folders, "batch_date STRING")
    if counts is None:
        counts = literal_table(spark, [], "batch_date STRING, n_rows BIGINT")
    flagged = listed.select("batch_date").distinct().select("batch_date", F.lit(True).alias("_listed"))
    j = requested.join(flagged, "batch_date", "left").join(counts, "batch_date", "left")
    is_listed = F.coalesce(F.col("_listed"), F.lit(False))
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    status = F.when(~is_listed, F.lit(STATUS_MISSING)).when(n == 0, F.lit(STATUS_EMPTY)).otherwise(F.lit(STATUS_OK))
    result = j.select(
        "batch_date",
        F.when(is_listed & (n > 0), n).cast("long").alias("result"),
        status.alias("status"),
    )
    # One row per requested date: a report-sized table, collected once so the
    # scan is not repeated for every output written below.
    rows = [tuple(r) for r in result.collect()]
    if output_for is not None:

        def write_one(row: tuple) -> None:
            day, value, _status = row
            one = literal_table(spark, [(value,)] if value is not None else [], RESULT_SCHEMA)
            write_parquet(one, output_for(day), mode="overwrite", guard_inputs=False)

        todo = [r for r in rows if r[2] != STATUS_MISSING]
        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            list(pool.map(write_one, todo))
    return literal_table(spark, rows, DATE_RESULT_SCHEMA)
