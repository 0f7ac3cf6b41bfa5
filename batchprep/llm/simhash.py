"""Near duplicates by SimHash fingerprints.

Each fingerprint bit is the majority vote of the shingles' hash bits. To find
fingerprints that differ in few bits without comparing all of them, each is
mapped to the bit counts of its two-bit segments: the Manhattan distance of two
such vectors never exceeds the Hamming distance. The segments form three groups
more than the distance allowed, so any close pair agrees in at least three whole
groups. Every choice of three groups makes one grid; pairs that share a cell of a
grid are checked by Manhattan distance, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchprep.llm.common import join_lookup, materialize
from batchprep.llm.components import connected_components

SEED = 42
#: Cells with more fingerprints are compared block by block in several tasks.
CELL_BLOCK = 4096
#: At most this many cells can be larger than a block.
MAX_LARGE_CELLS = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = [b" ".join(g) for g in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64, len(grams))
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[start:start + 4096].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="uint64").astype("int64")

    return compute(F.coalesce(text, F.lit("")))


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Bit counts of the two-bit segments in unary (00, 01, 11), so differing bits add up to the Manhattan distance."""
    first = np.uint64(0x5555555555555555)
    high = prints >> np.uint64(1)
    return ((prints | high) & first) | ((prints & high & first) << np.uint64(1))


def grid_masks(max_bits: int) -> list[np.uint64]:
    """One mask per choice of three groups of segments."""
    n = max_bits + 3
    edges = [2 * round(32 * i / n) for i in range(n + 1)]
    groups = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [np.uint64(sum(three)) for three in combinations(groups, 3)]


def link_group(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links between fingerprints at most ``max_bits`` apart, just enough to connect all that are connected."""
    queue, left, bound = [prints[0]], prints[1:], np.uint64(max_bits)
    counts = segment_counts(left)
    while len(left):
        if not queue:
            queue, left, counts = [left[0]], left[1:], counts[1:]
            continue
        one = queue.pop()
        near = np.flatnonzero(np.bitwise_count(counts ^ segment_counts(one)) <= bound)
        near = near[np.bitwise_count(left[near] ^ one) <= bound]
        if len(near):
            found = left[near]
            yield from ((int(one), int(other)) for other in found)
            queue.extend(found)
            left, counts = np.delete(left, near), np.delete(counts, near)


def find_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints of column ``print`` as all close pairs would."""
    masks = grid_masks(max_bits)

    def to_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            counts = segment_counts(values)
            for grid, mask in enumerate(masks):
                cell = ((counts & mask) + np.uint64(grid)) * np.uint64(0x9E3779B97F4A7C15)
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), batch.column(0)], ["cell", "print"])

    def to_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search the groups of a partition sorted by group; one may continue in the next batch."""
        rest_group, rest = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def search(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(groups, prepend=~groups[:1], append=~groups[-1:]))
            sizes = np.diff(edges)
            first = edges[:-1][sizes == 2]
            close = first[np.bitwise_count(values[first] ^ values[first + 1]) <= max_bits]
            links = list(zip(values[close].tolist(), values[close + 1].tolist()))
            for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
                links.extend(link_group(values[start:start + size], max_bits))
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            groups = np.concatenate([rest_group, batch.column(0).to_numpy()])
            values = np.concatenate([rest, batch.column(1).to_numpy().view(np.uint64)])
            if len(groups):
                cut = np.searchsorted(groups, groups[-1])
                rest_group, rest = groups[cut:], values[cut:]
                if cut:
                    yield search(groups[:cut], values[:cut])
        if len(rest):
            yield search(rest_group, rest)

    cells = materialize(prints.select("print").mapInArrow(to_cells, "cell long, print long"), "simhash-cells")
    limit = max(CELL_BLOCK, cells.count() // MAX_LARGE_CELLS)
    large = cells.groupBy("cell").count().where(F.col("count") > limit)
    blocks = F.coalesce(F.ceil(F.col("count") / limit), F.lit(1)).cast("long")
    # A large cell is cut into blocks, and every pair of blocks becomes a group of its own.
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    pair = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    groups = (
        cells.join(F.broadcast(large), "cell", "left").withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.when(F.col("blocks") == 1, F.col("cell")).otherwise(pair).alias("group"), "print")
    )
    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(to_links, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links. Null and empty texts
    have fingerprint zero and are linked like others. A text with fewer words than
    a shingle is one shingle. Repeated rows are in one component; a null id gets its
    component's id but never names one.
    """
    stored = materialize(
        docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle).alias("print")), "simhash-prints"
    )
    groups = materialize(
        stored.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_docs")), "simhash-groups"
    )
    members = connected_components(find_links(groups, max_bits)).withColumnRenamed("node", "print")
    members = materialize(members.join(groups, "print"), "simhash-members")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("n_prints"))
    linked = join_lookup(members.select("print", "component"), materialize(smallest, "simhash-components"), "component", "n_prints")
    lookup = materialize(
        groups.join(linked.drop("component"), "print", "left")
        .select("print", F.coalesce("component_id", "first_id").alias("component_id"), "n_docs"),
        "simhash-lookup",
    )
    return join_lookup(stored, lookup, "print", "n_docs").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
