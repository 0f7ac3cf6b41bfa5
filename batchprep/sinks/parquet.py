"""Parquet sinks.

* ``mode="overwrite"`` replaces the output so reruns do not accumulate rows.
  Spark would happily let a job overwrite its own input and keep only what it
  had read so far, so such a write is refused before anything is deleted.
* ``mode="errorifexists"`` writes only to a new path (``PATH_ALREADY_EXISTS``
  otherwise) and leaves the old rows intact.
* ``max_rows_per_file`` starts a new file every n rows within each task.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame

from ..sources.object_store import file_system


class OutputHoldsInputError(ValueError):
    """An overwrite would delete files that the same write reads."""


def _location(uri: str) -> tuple[str, str, str]:
    """Scheme, bucket or host, and decoded path of a qualified URI."""
    parts = urlsplit(uri)
    return parts.scheme, parts.netloc, unquote(parts.path).rstrip("/") + "/"


def check_not_input(df: DataFrame, path: str, options: Mapping[str, str] | None = None) -> None:
    """Raise when ``path`` holds any file ``df`` reads.

    The output is resolved by its own file system, so relative paths, ``..``,
    spaces and other letters are compared as the write would see them. The inputs
    are the files Spark planned for the scan, fetched in one call; a cached
    DataFrame reports none, so call this on the plan before caching.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    files, output = file_system(spark, path, options)
    scheme, host, folder = _location(files.makeQualified(output).toUri().toString())
    files = jvm.org.apache.hadoop.util.StringUtils.join("\n", df._jdf.inputFiles())
    for file in files.split("\n"):
        if _location(file)[:2] == (scheme, host) and _location(file)[2].startswith(folder):
            raise OutputHoldsInputError(f"refusing to overwrite {path}: it holds input file {file}")


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    max_rows_per_file: int | None = None,
    partition_by: list[str] | None = None,
    guard_inputs: bool = True,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to ``path`` as Parquet; ``options`` may hold a store's settings."""
    if mode == "overwrite" and guard_inputs:
        check_not_input(df, path, options)
    writer = df.write.format("parquet").mode(mode).options(**(options or {}))
    if max_rows_per_file is not None:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, key: str) -> None:
    """Replace only those ``key=…`` folders of a table for which ``df`` has rows.

    Old folders stay until the new ones are complete, so ``df`` may be computed from the same table.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path)
