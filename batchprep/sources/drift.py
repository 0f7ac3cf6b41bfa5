"""Feeds whose folders changed their columns over time, read as one typed table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..functions.literals import literal_table
from .object_store import file_system
from .parquet import scan_parquet


def folder_schemas(
    spark: SparkSession, base: str, options: Mapping[str, str] | None = None, parallel: int = 16
) -> dict[str, StructType]:
    """The columns of every folder directly below ``base``, from one of its files' footers each."""
    files, location = file_system(spark, base, options)
    folders = sorted(s.getPath().toString() for s in files.listStatus(location) if s.isDirectory())
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        found = pool.map(lambda folder: scan_parquet(spark, folder, options=options).schema, folders)
        return dict(zip(folders, found))


def schema_report(spark: SparkSession, schemas: Mapping[str, StructType]) -> DataFrame:
    """One row per folder and column: ``folder``, ``ordinal`` from 1, ``column_name`` and ``data_type``."""
    rows = [
        (folder.rsplit("/", 1)[-1], i, column.name, column.dataType.simpleString())
        for folder, schema in schemas.items() for i, column in enumerate(schema, 1)
    ]
    return literal_table(spark, rows, "folder STRING, ordinal INT, column_name STRING, data_type STRING")


def _resolved(column: StructField, stored: StructType, spellings: Sequence[str]) -> Column:
    """The wanted column from whichever of its spellings is stored, as the wanted type; null if none is."""
    there = [F.col(name).try_cast(column.dataType) for name in spellings if name in stored.names]
    return (F.coalesce(*there) if there else F.lit(None).cast(column.dataType)).alias(column.name)


def scan_drifting(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    wanted: StructType,
    spellings: Mapping[str, Sequence[str]] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all folders of ``schemas`` (from :func:`folder_schemas`) as one table with the columns ``wanted``.

    ``spellings`` lists the names a column has had. Values are cast to the wanted type,
    unreadable ones become null, and so do columns that a folder lacks. Folders with the
    same columns share one scan, so the plan grows with the number of changes, not of folders.
    """
    alike: dict[str, list[str]] = {}
    for folder, schema in schemas.items():
        alike.setdefault(schema.json(), []).append(folder)
    parts = []
    for folders in alike.values():
        stored = schemas[folders[0]]
        rows = scan_parquet(spark, *folders, schema=stored, options=options)
        parts.append(rows.select(*[_resolved(c, stored, (spellings or {}).get(c.name, (c.name,))) for c in wanted]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], wanted)
