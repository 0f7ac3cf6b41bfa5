"""Exact k-means over vectors of whole numbers that skips most distances.

Every vector remembers its nearest and second-nearest centroid and bounds on both
distances. While the bounds stay apart, nothing is computed. Otherwise the search
starts from the closer of the two and visits that centroid's neighbours from near to
far. It stops where no centroid can beat the second-best distance so far, which
shrinks as better ones turn up. Distances that decide are compared as integers.

Vectors stay in blocks where they are; only sums per centroid are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchprep.llm.common import delete_stored, store

BLOCK_ROWS = 4096
#: What a vector remembers: its two nearest centroids and bounds on the distance to the first and to all others.
STATE = np.dtype([("near", "i4"), ("second", "i4"), ("upper", "f8"), ("lower", "f8")])
#: Bounds are widened by this share, far more than rounding can add up to.
SLACK = 1e-9
BLOCK_SCHEMA = "ids array<long>, data binary, state binary, cluster int, totals array<long>"


@dataclass
class Clustering:
    """``members`` has ``id``, ``cluster`` and squared ``distance``; ``centroids`` are in cluster order."""

    members: DataFrame
    centroids: list[list[int]]


class Centroids:
    """Centroids with their neighbours from near to far and how far each has moved."""

    def __init__(self, points: list[list[int]], before: list[list[int]] | None = None) -> None:
        self.points = np.array(points, np.int64)
        k = len(points)
        gaps = np.sqrt([((self.points - p) ** 2).sum(1) for p in self.points]).reshape(k, k)
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)
        self.half = self.gaps[:, 1] / 2 if k > 1 else np.zeros(k)
        self.moved = np.zeros(k)
        if before is not None:
            self.moved = np.sqrt(((self.points - np.array(before, np.int64)) ** 2).sum(1)) * (1 + SLACK)

    def distance(self, data: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Squared distance of every row to the centroid named for it."""
        apart = data - self.points[numbers]
        return np.einsum("ij,ij->i", apart, apart)


def assign(data: np.ndarray, state: np.ndarray, centroids: Centroids) -> None:
    """Bring ``state`` up to date, so ``near`` is the nearest centroid, ties to the smaller number."""
    state["upper"] += centroids.moved[state["near"]]
    state["lower"] -= centroids.moved.max()

    def unsure(rows: np.ndarray) -> np.ndarray:
        part = state[rows]
        return rows[part["upper"] >= np.maximum(part["lower"], centroids.half[part["near"]] * (1 - SLACK))]

    rows = unsure(np.arange(len(state)))
    first = centroids.distance(data[rows], state["near"][rows])
    state["upper"][rows] = np.sqrt(first) * (1 + SLACK)
    still = np.isin(rows, unsure(rows), assume_unique=True)
    rows, best = rows[still], first[still]
    if not len(rows):
        return
    near, second = state["near"][rows].astype(np.int64), state["second"][rows].astype(np.int64)
    rest = centroids.distance(data[rows], second)
    old_near, old_second = near.copy(), second.copy()
    swap = (rest < best) | (rest == best) & (second < near)
    near, second = np.where(swap, second, near), np.where(swap, near, second)
    best, rest = np.where(swap, rest, best), np.where(swap, best, rest)
    start, reach = near.copy(), np.sqrt(best)
    active = np.arange(len(rows))
    for step in range(1, len(centroids.points)):
        ball = (reach[active] + np.sqrt(rest[active])) * (1 + SLACK)
        active = active[centroids.gaps[start[active], step] <= ball]
        if not len(active):
            break
        other = centroids.order[start[active], step]
        new = (other != old_near[active]) & (other != old_second[active])
        at, other = active[new], other[new]
        far = centroids.distance(data[rows[at]], other)
        wins = (far < best[at]) | (far == best[at]) & (other < near[at])
        closer = ~wins & (far < rest[at])
        second[at] = np.where(wins, near[at], np.where(closer, other, second[at]))
        rest[at] = np.where(wins, best[at], np.where(closer, far, rest[at]))
        near[at], best[at] = np.where(wins, other, near[at]), np.where(wins, far, best[at])
    state["near"][rows], state["second"][rows] = near, second
    state["upper"][rows], state["lower"][rows] = np.sqrt(best) * (1 + SLACK), np.sqrt(rest) * (1 - SLACK)


def _pack(vectors: DataFrame, width: int, k: int) -> DataFrame:
    """Blocks of vectors that know nothing yet."""
    # Squared distances must fit 64 bits.
    limit = int((2**62 / width) ** 0.5) // 2

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                ids, lists = (column.slice(start, BLOCK_ROWS) for column in batch.columns)
                data = lists.flatten().to_numpy(zero_copy_only=False)
                if max(data.max(), -data.min()) > limit:
                    raise OverflowError(f"components beyond {limit} make distances inexact")
                small = np.abs(data).max() < 2**15
                state = np.zeros(len(ids), STATE)
                state["second"], state["upper"] = min(1, k - 1), np.inf
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([data.astype(np.int16 if small else np.int64).tobytes()]),
                     pa.array([state.tobytes()]), pa.nulls(1, pa.int32()), pa.nulls(1, pa.list_(pa.int64()))],
                    ["ids", "data", "state", "cluster", "totals"],
                )

    return vectors.select("id", "vector").mapInArrow(pack, BLOCK_SCHEMA)


def _blocks(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, bytes, np.ndarray, np.ndarray]]:
    """Ids, stored bytes, matrix and state of every block."""
    for batch in batches:
        for ids, packed, state in zip(*batch.columns[:3]):
            state, packed = np.frombuffer(state.as_py(), STATE).copy(), packed.as_py()
            kind = np.int16 if len(packed) == 2 * len(state) * width else np.int64
            yield ids.values, packed, np.frombuffer(packed, kind).reshape(len(state), width).astype(np.int64), state


def _assigned(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    """Blocks with their new state, and for every task the count and sums of each of its clusters."""
    k, width = centroids.points.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)
        for ids, packed, data, state in _blocks(batches, width):
            assign(data, state, centroids)
            order = np.argsort(state["near"], kind="stable")
            clusters, first = np.unique(state["near"][order], return_index=True)
            totals[clusters, 0] += np.diff(first, append=len(order))
            totals[clusters, 1:] += np.add.reduceat(data[order], first)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([packed]), pa.array([state.tobytes()]),
                 pa.nulls(1, pa.int32()), pa.nulls(1, pa.list_(pa.int64()))],
                ["ids", "data", "state", "cluster", "totals"],
            )
        filled = np.flatnonzero(totals[:, 0])
        nothing = [pa.nulls(len(filled), kind) for kind in (pa.list_(pa.int64()), pa.binary(), pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [*nothing, pa.array(filled, pa.int32()), pa.array(totals[filled].tolist(), pa.list_(pa.int64()))],
            ["ids", "data", "state", "cluster", "totals"],
        )

    return blocks.where("cluster IS NULL").mapInArrow(run, BLOCK_SCHEMA)


def _means(blocks: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The floor of every cluster's componentwise mean; clusters without vectors keep their centroid."""
    sums = (
        blocks.where("cluster IS NOT NULL").select("cluster", F.posexplode("totals").alias("place", "total"))
        .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    )
    totals: dict[int, dict[int, int]] = {}
    for cluster, place, total in sums.collect():
        totals.setdefault(cluster, {})[place] = int(total)
    return [
        [totals[i][j + 1] // totals[i][0] for j in range(len(point))] if i in totals else point
        for i, point in enumerate(centroids)
    ]


def cluster(vectors: DataFrame, k: int, rounds: int = 10, seed: int = 0) -> Clustering:
    """Cluster ``vectors`` (``id`` long, ``vector`` array of longs, all of one length) around ``k`` centroids.

    Centroids start as the ``k`` vectors whose ``seed:id`` has the smallest SHA-256, in
    that order; with fewer vectors there are fewer. In each round every vector goes to
    its nearest centroid, ties to the smaller number, then centroids move to the floor of
    their mean. After the last round vectors are assigned once more. Null vectors take no
    part; repeated rows count as often as they occur; an empty table gives no clusters.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vector IS NOT NULL").select("id", "vector")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    points = [list(r["vector"]) for r in vectors.orderBy(drawn, "vector").limit(k).collect()]
    if not points:
        return Clustering(spark.createDataFrame([], "id long, cluster int, distance long"), [])
    width = len(points[0])
    blocks, path = store(_pack(vectors, width, len(points)), "cluster-blocks")
    before = None
    for _ in range(rounds):
        blocks, next_path = store(_assigned(blocks, Centroids(points, before)), "cluster-blocks")
        delete_stored(spark, path)
        path, before, points = next_path, points, _means(blocks, points)
    last = Centroids(points, before)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, data, state in _blocks(batches, width):
            assign(data, state, last)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(state["near"]), pa.array(last.distance(data, state["near"]))], ["id", "cluster", "distance"]
            )

    members, _ = store(
        blocks.where("cluster IS NULL").mapInArrow(finish, "id long, cluster int, distance long"), "cluster-members"
    )
    delete_stored(spark, path)
    return Clustering(members, points)
