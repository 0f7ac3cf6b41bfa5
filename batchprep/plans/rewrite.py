"""Row-capped writes and folder rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.parquet import write_parquet


def rows_per_written_file(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """``file, n_rows`` for every data file below ``path`` that holds rows."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def single_task_capped_write(df: DataFrame, path: str, max_rows_per_file: int = 1000) -> DataFrame:
    """Write ``df`` from one task as files of at most ``max_rows_per_file`` rows.

    One task gives ``floor(N / c)`` full files and one remainder file, which a
    downstream reader can rely on. Meant for one day's folder, not a whole feed:
    use :func:`capped_folder_rewrite` for that. Returns rows per written file.
    """
    write_parquet(df.repartition(1), path, mode="overwrite", max_rows_per_file=max_rows_per_file)
    return rows_per_written_file(df.sparkSession, path, df.schema).select("n_rows")


def capped_folder_rewrite(
    df: DataFrame, path: str, max_rows_per_file: int = 100_000, folder: str = "batch_date"
) -> DataFrame:
    """Rewrite a feed as ``{path}/{folder}=YYYY-MM-DD/`` with no file over the cap.

    A rebalance on the folder column lets adaptive execution split a hot day
    over several tasks and merge small days, so output files are few and no
    task carries a skewed day alone. The cap holds per task. A rerun replaces
    the whole output. Returns per folder the rows written and the largest file.
    """
    out = df.hint("rebalance", folder)
    write_parquet(out, path, mode="overwrite", max_rows_per_file=max_rows_per_file, partition_by=[folder])
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    per_file = back.groupBy(F.col(folder), F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_file.groupBy(folder).agg(
        F.sum("n").cast("long").alias("n_rows"), F.max("n").cast("long").alias("max_file_rows")
    )
