"""Helpers the training-data operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchprep.session import work_dir

#: A key holding more than one row in so many counts as heavy; there are at most as many heavy keys.
HEAVY_SHARE = 2000


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage.

    A lost executor then costs a re-read instead of a recomputation, and values
    such as generated row ids no longer change.
    """
    return store(df, name)[0]


def store(df: DataFrame, name: str, compression: str = "snappy") -> tuple[DataFrame, str]:
    """Like :func:`materialize`, but also gives the new folder, so that it can be deleted once it is no longer needed."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def delete_stored(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`store` made in this run; nothing may read it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, weight: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``lookup`` (one row per ``key``) when few keys may hold most rows.

    ``lookup[weight]`` says how many rows carry the key. Keys above
    1/``HEAVY_SHARE`` of all rows, at most ``HEAVY_SHARE`` of them, are broadcast,
    so their rows stay where they are; the others are shuffled. Both inputs are
    read more than once, so pass stored tables. ``weight`` is not returned.
    """
    total = lookup.agg(F.sum(weight)).first()[0] or 0
    heavy = F.col(weight) > total / HEAVY_SHARE
    top = F.broadcast(lookup.where(heavy))
    near = rows.join(top.drop(weight), key)
    far = rows.join(top.select(key), key, "left_anti").join(lookup.where(~heavy).drop(weight), key, how)
    return near.unionByName(far)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of ``rows``, so Python holds the words of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether CRC-32 of the id's decimal text leaves remainder ``fold``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold
