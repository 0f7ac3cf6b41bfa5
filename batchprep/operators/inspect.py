"""Dataset descriptions and schema comparisons, returned as tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from ..functions.literals import literal_table
from .aggregates import LABEL_CANDIDATES, pick_label


def describe_dataset(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, type, nullability, plus the row count.

    The schema comes from the plan; the count is one aggregate over the data
    (a scan that reads no column). The per-column rows are generated from that
    single aggregate row, so no join is needed.
    """
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("ordinal"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.nullable).alias("nullable"),
            F.col("_rows").alias("row_count"),
        )
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    return df.agg(F.count(F.lit(1)).alias("_rows")).select(F.inline(F.array(*entries)))


def schema_compare(spark: SparkSession, left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per column name of either side, with both types and a match flag.

    Names are compared exactly, so a label spelled differently shows up as two
    one-sided rows. Types are Spark's short names (``decimal(12,2)``).
    """
    lt = {f.name: f.dataType.simpleString() for f in left.schema.fields}
    rt = {f.name: f.dataType.simpleString() for f in right.schema.fields}
    names = list(lt) + [n for n in rt if n not in lt]
    rows = [(n, lt.get(n), rt.get(n), n in lt and n in rt and lt[n] == rt[n]) for n in names]
    schema = StructType(
        [
            StructField("column_name", StringType(), False),
            StructField("left_type", StringType(), True),
            StructField("right_type", StringType(), True),
            StructField("same_type", BooleanType(), False),
        ]
    )
    return literal_table(spark, rows, schema)


def label_column_pick(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    candidates: Sequence[str] = LABEL_CANDIDATES,
) -> DataFrame:
    """For each named feed, the first label spelling it carries and its columns.

    Feeds without any candidate get a null label column and a warning.
    """
    rows = [(name, pick_label(df.columns, candidates), list(df.columns)) for name, df in feeds.items()]
    schema = StructType(
        [
            StructField("dataset", StringType(), False),
            StructField("label_column", StringType(), True),
            StructField("columns", ArrayType(StringType(), False), False),
        ]
    )
    return literal_table(spark, rows, schema)
