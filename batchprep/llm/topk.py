"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are stored in blocks, each with the largest and smallest value of every
component. These give an upper bound of any score in the block for a query.
Blocks are scored from the highest bound down, until no bound reaches the
query's k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchprep.llm.common import materialize

#: Vectors per block, blocks that one task searches for one block of queries, and queries in such a block.
#: Every block of queries takes a copy of the vectors, so queries fill blocks as large as a task holds with ease.
BLOCK_ROWS = 256
BLOCKS_PER_LANE = 32
QUERIES_PER_BLOCK = 8192
#: Below this, products and sums of whole numbers are exact in double precision.
EXACT = 2.0**53

BLOCK_SCHEMA = "block long, width int, ids binary, data binary"


def whole_numbers(vector: str, scale: int = 256) -> str:
    """SQL for a vector's components as floor(scale * x), or null if any is null, NaN or infinite."""
    bad = f"exists({vector}, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"
    return f"CASE WHEN NOT coalesce({bad}, true) THEN transform({vector}, x -> floor({scale} * double(x))) END"


def pack_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (``id``, ``vector`` of longs) into blocks of at most ``rows``, in input order, by vector length."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            widths = lists.value_lengths().to_numpy()
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(widths)
            for width in np.unique(widths):
                chosen = np.flatnonzero(widths == width)
                for start in range(0, len(chosen), rows):
                    part = chosen[start:start + rows]
                    data = np.concatenate([flat[ends[i] - width:ends[i]] for i in part]).astype(np.int64)
                    small = np.abs(data).max(initial=0) < 2**15
                    yield pa.RecordBatch.from_pylist([{
                        "block": int(ids[part[0]]), "width": int(width), "ids": ids[part].astype(np.int64).tobytes(),
                        "data": data.astype(np.int16).tobytes() if small else data.tobytes(),
                    }], schema=pa.schema([("block", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())]))

    return vectors.mapInArrow(pack, BLOCK_SCHEMA)


def unpack(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of one block."""
    ids = np.frombuffer(row["ids"], np.int64)
    kind = np.int16 if len(row["data"]) == 2 * len(ids) * row["width"] else np.int64
    return ids, np.frombuffer(row["data"], kind).reshape(len(ids), row["width"]).astype(float)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of every row, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_blocks(
    query_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Top ``k`` scores and ids per query over ``blocks``; rows with fewer hits end in -inf."""
    highs = np.stack([data.max(0) for _, data in blocks])
    lows = np.stack([data.min(0) for _, data in blocks])
    bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for step in range(len(blocks)):
        bound = np.take_along_axis(bounds, order[:, step:step + 1], 1)[:, 0]
        # A bound equal to the k-th score may still hold a tie with a smaller id.
        active = np.flatnonzero(bound >= best[:, -1])
        if not len(active):
            break
        for number in np.unique(order[active, step]):
            rows = active[order[active, step] == number]
            ids, data = blocks[number]
            scores = queries[rows] @ data.T
            scores[query_ids[rows][:, None] == ids[None]] = -np.inf
            every = np.broadcast_to(ids, scores.shape)
            best[rows], found[rows] = best_of(np.hstack([best[rows], scores]), np.hstack([found[rows], every]), k)
    return best, found


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both have ``id`` (long) and ``vector`` (array of longs). A row never matches its
    own id; of queries that share an id, the one with the smallest vector asks. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the
    smaller id. Null vectors take no part, and vectors match only vectors of the
    same length. Scores must stay below 2**53 in size; larger ones raise an error.
    """
    whole = F.col("vector").isNotNull() & F.col("id").isNotNull()
    blocks = materialize(pack_blocks(vectors.where(whole).select("id", "vector"), BLOCK_ROWS), "search-vectors")
    single = queries.where(whole).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = materialize(pack_blocks(single, QUERIES_PER_BLOCK), "search-queries")
    lanes = max(1, -(-blocks.count() // BLOCKS_PER_LANE))
    query_blocks = asked.select("width", F.struct("block", "width").alias("asked"))
    # Each lane of vector blocks meets each block of queries once, in a group of bounded size.
    left = blocks.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes))).join(
        F.broadcast(query_blocks.distinct()), "width"
    )
    right = asked.withColumn("asked", F.struct("block", "width")).withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))
    )

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "id", "score"]
        if found.empty or wanted.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        parts = [unpack(row) for _, row in found.iterrows()]
        tops = []
        for _, row in wanted.iterrows():
            ids, data = unpack(row)
            largest = max(np.abs(m).max(initial=0) for _, m in parts) * np.abs(data).max(initial=0) * max(1, row["width"])
            if largest >= EXACT:
                raise OverflowError("inner products beyond 2**53 are not exact")
            scores, hits = search_blocks(ids, data, parts, k)
            kept = np.isfinite(scores)
            tops.append(pd.DataFrame(dict(zip(columns, (np.repeat(ids, kept.sum(1)), hits[kept], scores[kept].astype(np.int64))))))
        return pd.concat(tops)

    per_lane = left.groupBy("asked", "lane").cogroup(right.groupBy("asked", "lane")).applyInPandas(
        search, "query_id long, id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return per_lane.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
