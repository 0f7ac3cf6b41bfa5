"""Delete passages that an earlier document already holds.

A passage is a run of whole lines that follow each other in both documents, blank
lines aside. Every run of enough words is covered by its smallest windows: those
that start or end at one of its lines and take in just enough words. What such a
window holds depends on its text alone, so equal passages have equal windows. Each
window is looked up in the first document that holds it, whole; no pairs of
documents are compared, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchprep.llm.common import join_lookup, materialize


def text_windows(text: str, min_words: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, hash) of the smallest windows of ``min_words`` words from and up to every line that is not blank.

    The end includes the line break.
    """
    start, starts, ends, sizes, hashes = 0, [], [], [], []
    for line in text.split("\n"):
        core = line.strip()
        if core:
            starts.append(start)
            ends.append(min(start + len(line) + 1, len(text)))
            sizes.append(len(core.split()))
            hashes.append(xxhash.xxh64_digest(core.encode("utf-8", "replace")))
        start += len(line) + 1
    upto = np.cumsum(sizes, dtype=np.int64)
    before = upto - np.array(sizes, np.int64)
    places, joined = range(len(sizes)), b"".join(hashes)
    last = np.searchsorted(upto, before + min_words).tolist()
    first = (np.searchsorted(before, upto - min_words, "right") - 1).tolist()
    for i, j in {*zip(places, last), *zip(first, places)}:
        if i >= 0 and j < len(sizes):
            yield starts[i], ends[j], xxhash.xxh64_intdigest(joined[8 * i:8 * j + 8]) - (1 << 63)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch made one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def dedup_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``, and ``cuts``: their (start, end) in the old text.

    Documents are ordered by id, null first, then by a hash of the text. A passage of
    ``min_words`` or more words in whole lines stays only where it comes first.
    Shorter repetitions stay, also where several from different places meet, and so do
    repetitions within one document. Rows that repeat both id and text are treated
    alike. Null texts stay null. A document may end up with an empty text. An existing column ``cuts`` is replaced.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    base = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *window) for i, text in enumerate(batch.column(2)) for window in text_windows(text.as_py(), min_words)]
            row, *columns = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4))
            ids = [batch.column(0).take(row), batch.column(1).take(row)]
            yield pa.RecordBatch.from_arrays([*ids, *columns], ["doc_id", "version", "start", "end", "key"])

    windows = materialize(
        base.where("text IS NOT NULL").mapInArrow(split, f"doc_id {id_type}, version long, start long, end long, key long"),
        "dedup-windows",
    )
    shared = materialize(
        windows.groupBy("key").agg(F.min(F.struct("doc_id", "version")).alias("owner"), F.count(F.lit(1)).alias("n"))
        .where("n > 1"),
        "dedup-shared",
    )

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def merge(column: pd.Series) -> pd.Series:
        return column.map(lambda spans: [
            {"start": a, "end": b} for a, b in merge_spans((span["start"], span["end"]) for span in spans)
        ])

    cuts = (
        join_lookup(windows, shared, "key", "n").where(F.struct("doc_id", "version") > F.col("owner"))
        .groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        .select(F.col("doc_id").alias("_cut_id"), F.col("version").alias("_cut_version"), merge("spans").alias("cuts"))
    )
    text = F.col(text_col)
    starts = F.concat(F.array(F.lit(0)), F.col("cuts.end"))
    ends = F.concat(F.col("cuts.start"), F.array(F.length(text)))
    kept = F.array_join(F.zip_with(starts, ends, lambda a, b: text.substr(a + 1, b - a)), "")
    # Cuts grow with the corpus, so they are never broadcast.
    stored = materialize(cuts, "dedup-cuts")
    same_row = F.col(id_col).eqNullSafe(F.col("_cut_id")) & (F.xxhash64(text) == F.col("_cut_version"))
    return (
        docs.drop("cuts")
        .join(stored.hint("shuffle_hash"), same_row, "left")
        .withColumn(text_col, F.when(F.col("cuts").isNull(), text).otherwise(kept))
        .withColumn("cuts", F.coalesce("cuts", F.array().cast("array<struct<start:int,end:int>>")))
        .drop("_cut_id", "_cut_version")
    )
