"""Named tables of a lake folder: ``{lake_dir}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Read one table of a lake folder with the schema stored in its files."""
    return spark.read.parquet(f"{lake_dir.rstrip('/')}/{name}.parquet")
