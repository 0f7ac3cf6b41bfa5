"""Store documents in shards along a Hilbert curve through their metadata.

Each metadata column is cut into ranges that hold about as many rows each, which
makes every document a cell of a grid. The Hilbert curve visits all cells and always
moves to a neighbour, so a run of it covers a small range in every column. Files cut
from the sorted documents can therefore be skipped by filters on any of the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from batchprep.llm.common import delete_stored, store

#: Row ids of a partition count up from a multiple of this.
PARTITION_ROWS = 1 << 33


def hilbert_index(cell: Column, dimensions: int, bits: int) -> Column:
    """Place on the Hilbert curve of a cell given as an array of ``dimensions`` longs below 2**``bits``.

    From the coarsest bit down, each axis turns or mirrors what is below that bit, as the
    curve does in its sub-cubes. The bits are then read axis by axis as a Gray code.
    """
    def steps(last_bit: int) -> Column:
        return F.array(*[
            F.struct(F.lit(axis).alias("axis"), F.lit(1 << bit).cast("long").alias("bit"))
            for bit in range(bits - 1, last_bit - 1, -1) for axis in range(dimensions)
        ])

    def turn(x: Column, step: Column) -> Column:
        below, own = step["bit"] - 1, F.get(x, step["axis"])
        mirrored = own.bitwiseAND(step["bit"]) != 0
        change = F.when(mirrored, below).otherwise(F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(below))
        return F.transform(x, lambda v, i: F.when(
            (i == 0) | (i == step["axis"]) & ~mirrored, v.bitwiseXOR(change)
        ).otherwise(v))

    def read(x: Column) -> Column:
        return F.aggregate(steps(0), F.lit(0).cast("long"), lambda index, step: index * 2 + index.bitwiseAND(F.lit(1)).bitwiseXOR(
            (F.get(x, step["axis"]).bitwiseAND(step["bit"]) != 0).cast("long")
        ))

    return F.aggregate(steps(1), cell, turn, read) if bits > 1 else read(cell)


def _as_number(docs: DataFrame, name: str) -> Column:
    """A number that orders like the column; texts that share their first seven bytes count as equal."""
    if isinstance(docs.schema[name].dataType, StringType):
        start = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 7)), 14, "0")
        return F.conv(start, 16, 10).cast("double")
    return F.col(name).cast("double")


def grid_cell(docs: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    """The cell of every document: per column the number of its range, 0 for null."""
    ranges = (1 << bits) - 1
    shares = [i / ranges for i in range(1, ranges)]
    numbers = [_as_number(docs, name) for name in dimensions]
    cuts = docs.agg(*[F.percentile_approx(n, shares) for n in numbers]).first() if shares else [None] * len(numbers)
    cells = []
    for number, found in zip(numbers, cuts):
        bounds = F.array(*[F.lit(c) for c in sorted(set(found or []))]).cast("array<double>")
        place = F.size(F.filter(bounds, lambda c: c <= number)) + 1
        cells.append(F.when(number.isNull(), 0).otherwise(place).cast("long"))
    return F.array(*cells)


def write_shards(
    docs: DataFrame, path: str, shards: int, dimensions: Sequence[str] = ("source", "lang", "doc_id"),
    bits: int = 5, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write ``docs`` to ``path`` as folders ``shard=0`` to ``shard=<shards - 1>`` and return them as read back.

    Shards differ by one row at most. Column ``slot`` numbers the rows of a shard along
    the curve, from 0. Within a cell, equal texts stand together, then rows are ordered
    by id. ``dimensions`` are text or number columns; one that tells long documents from
    short ones makes shards of very different sizes in bytes. Nulls come first, repeated rows all
    stay, and existing columns ``shard`` and ``slot`` are replaced. With fewer rows than
    shards some stay empty; an empty table gives no rows.
    """
    spark = docs.sparkSession
    if len(dimensions) * bits > 62:
        raise ValueError("the curve's index has 62 bits at most")
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(
        F.struct(*names).alias("doc"), hilbert_index(grid_cell(docs, dimensions, bits), len(dimensions), bits).alias("curve"),
        F.xxhash64(text_col).alias("same"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("tie"),
    )
    order = ["curve", "same", "id", "tie"]
    by_curve, sorted_path = store(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc", F.monotonically_increasing_id().alias("place")),
        "shards-sorted", "zstd",
    )
    part = F.floor(F.col("place") / PARTITION_ROWS)
    # One row per partition of the sort.
    sizes = by_curve.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    starts = sizes.select("part", before.alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    position = F.col("before") + F.col("place") % PARTITION_ROWS
    placed = (
        by_curve.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("position", position)
        .withColumn("shard", F.expr(f"int(position * {shards} div total)"))
        .withColumn("slot", F.expr(f"position - (shard * total + {shards - 1}) div {shards}"))
    )
    placed.select("doc.*", "slot", "shard").sortWithinPartitions("shard", "slot").write.option(
        "compression", "zstd"
    ).partitionBy("shard").parquet(path)
    delete_stored(spark, sorted_path)
    schema = docs.select(*names).schema.add("slot", "long").add("shard", "integer")
    return spark.read.schema(schema).parquet(path)
