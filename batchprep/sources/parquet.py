"""Parquet scans of date-foldered feeds.

A feed is a base folder holding one bare-date folder per day
(``{base}/2024-03-01/part-….parquet``). Only ``part-*.parquet`` objects are
data: ``_SUCCESS`` markers and hidden ``.crc`` files are skipped by Spark, and
stray ``part-….parquet.tmp`` files are kept out by the same name filter.

Partition pruning is done by path: only requested folders are listed and read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..functions.dates import iso_day
from ..functions.literals import literal_table
from ..functions.paths import PART_FILE_GLOB
from .object_store import file_system

# A schema that skips inference where only row counts and file paths are needed:
# counting reads no column, so the placeholder never has to exist in the files.
COUNT_SCHEMA = "_count_placeholder INT"


def _reader(
    spark: SparkSession, schema: StructType | str | None, part_files_only: bool, options: Mapping[str, str] | None = None
):
    reader = spark.read.format("parquet").options(**(options or {}))
    if part_files_only:
        reader = reader.option("pathGlobFilter", PART_FILE_GLOB)
    if schema is not None:
        reader = reader.schema(schema)
    return reader


def scan_parquet(
    spark: SparkSession,
    *paths: str,
    schema: StructType | str | None = None,
    part_files_only: bool = True,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files or folders with the schema stored in their footers; ``options`` may hold a store's settings."""
    return _reader(spark, schema, part_files_only, options).load(list(paths))


def scan_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table the library keeps for itself, without rows before anything was stored."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return literal_table(spark, [], schema)


def folder_exists(spark: SparkSession, folder: str, options: Mapping[str, str] | None = None) -> bool:
    """Whether ``folder`` holds any object, markers and hidden files included.

    Object stores know no empty folders, so one without objects does not exist.
    """
    files, path = file_system(spark, folder, options)
    return files.exists(path) and len(files.listStatus(path)) > 0


def scan_date(
    spark: SparkSession,
    base: str,
    day: object,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read only the folder of one day.

    The day is checked as an ISO date before any path is built. A folder that is
    missing or holds no object raises ``PATH_NOT_FOUND``. One with only zero-row
    files gives no rows; one with only markers too, with the schema of the feed's
    other folders.
    """
    folder = f"{base.rstrip('/')}/{iso_day(day)}"
    if not folder_exists(spark, folder, options):
        raise AnalysisException(f"[PATH_NOT_FOUND] Path does not exist: {folder}")
    try:
        return scan_parquet(spark, folder, schema=schema, options=options)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return scan_parquet(spark, folder, schema=scan_parquet(spark, f"{base.rstrip('/')}/*", options=options).schema, options=options)


def dates_glob(base: str, days: Iterable[object]) -> str:
    """A brace glob over the requested day folders; absent folders match nothing."""
    names = sorted({iso_day(d) for d in days})
    if not names:
        raise ValueError("no dates requested")
    inner = names[0] if len(names) == 1 else "{" + ",".join(names) + "}"
    return f"{base.rstrip('/')}/{inner}"


def scan_dates(
    spark: SparkSession,
    base: str,
    days: Iterable[object],
    schema: StructType | str | None = None,
) -> DataFrame | None:
    """Read the folders of several days in one scan; ``None`` if none exists.

    Spark lists only the requested folders. Rows keep no trace of their folder
    unless the caller selects ``_metadata.file_path``.
    """
    try:
        return scan_parquet(spark, dates_glob(base, days), schema=schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """The part files of a folder (or glob), zero-row files included, sorted.

    Listing goes through Spark's file index, the same listing the scan would
    use, so it also works on object stores.
    """
    return sorted(_reader(spark, COUNT_SCHEMA, True).load(folder).inputFiles())


def scan_first_parts(
    spark: SparkSession,
    folder: str,
    max_files: int | None = 1,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the first ``max_files`` part files of a folder in place.

    "First" means the smallest paths, so the slice is repeatable. Zero-row files
    count as files. ``max_files=None`` reads every part file. Raises
    ``FileNotFoundError`` when the folder has no part file.
    """
    files = list_part_files(spark, folder)
    if not files:
        raise FileNotFoundError(f"no {PART_FILE_GLOB} file in {folder}")
    chosen = files if max_files is None else files[:max_files]
    return scan_parquet(spark, *chosen, schema=schema, part_files_only=False)
