"""Quality classifier by importance resampling.

Two generative models over hashed byte n-grams are counted: one of target text
(documents labelled good), one of all raw text. A document's log weight is the
log ratio of its likelihood under both. Adding Gumbel noise and keeping the k
largest keys draws k documents without replacement in proportion to their
weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchprep.llm.common import materialize

NGRAM = 3
BUCKET_BITS = 16
#: Odd multipliers that spread n-grams over the buckets.
_STEP, _SPREAD = np.uint64(257), np.uint64(0x9E3779B97F4A7C15)
#: Count added to every bucket of both models at equal size, so that rare n-grams weigh little either way.
SMOOTHING = 10.0
#: Independent n-grams that a text counts as. Neighbouring ones depend on each other, so a long text is not surer evidence.
EVIDENCE = 20
#: Buckets per refinement level and levels when locating the k-th largest key.
KEY_BUCKETS, KEY_LEVELS = 4096, 4


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hashed n-grams of the whole text; a word equal to the one before it counts as a repeat mark."""
    words = (text or "").encode("utf-8", "replace").split()
    marked = [b"\x01" if a == b else a for a, b in zip(words, [b"", *words])]
    data = np.frombuffer(b" ".join([b"", *marked, b""]), np.uint8).astype(np.uint64)
    n = len(data) - NGRAM + 1
    if not words or n < 1:
        return np.zeros(0, np.int64)
    h = np.zeros(n, np.uint64)
    for i in range(NGRAM):
        h = h * _STEP + data[i:n + i]
    return ((h * _SPREAD) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of one partition: over all texts and over target texts."""
    size = 1 << BUCKET_BITS
    raw, target = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for batch in batches:
        for text, is_target in zip(batch.column(0), batch.column(1)):
            counts = np.bincount(ngram_buckets(text.as_py()), minlength=size)
            raw += counts
            if is_target.as_py():
                target += counts
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"]
    )


def fit_log_ratios(docs: DataFrame, is_target: Column, text_col: str = "text") -> np.ndarray:
    """Log ratio of target to raw probability for every n-gram bucket, counted over all of ``docs``."""
    counts = (
        docs.select(F.col(text_col).alias("text"), F.coalesce(is_target, F.lit(False)).alias("is_target"))
        .mapInArrow(_count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    size = 1 << BUCKET_BITS
    model = np.full((2, size), SMOOTHING)
    scale = counts["target"].sum() / max(1, counts["raw"].sum())
    model[0, counts["bucket"]] += counts["target"]
    model[1, counts["bucket"]] += counts["raw"] * scale
    logs = np.log(model) - np.log(model.sum(axis=1, keepdims=True))
    return logs[0] - logs[1]


def log_weight(text: Column, log_ratios: np.ndarray) -> Column:
    """Log importance weight of a text: the mean log ratio of its n-grams times ``EVIDENCE``; 0 for an empty one."""

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        ratios = (log_ratios[ngram_buckets(t)] for t in texts)
        return pd.Series([EVIDENCE * float(r.mean()) if len(r) else 0.0 for r in ratios], dtype=float)

    return weigh(F.coalesce(text, F.lit("")))


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise that depends on ``key`` and ``seed`` alone, so reruns agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, col: str, k: int) -> float:
    """A bound with ``k`` values of ``col`` at or above it, found by refining one histogram bucket per pass.

    Values closer together than the last level's bucket width count as tied and
    are all at or above the bound.
    """
    low, high = df.agg(F.min(col), F.max(col)).first()
    if low is None or k <= 0:
        return float("inf")
    for _ in range(KEY_LEVELS):
        width = (high - low) / KEY_BUCKETS
        if width <= 0:
            break
        bucket = F.least(F.floor((F.col(col) - low) / width), F.lit(KEY_BUCKETS - 1))
        inside = df.where(F.col(col).between(low, high)).groupBy(bucket.alias("b")).count().collect()
        k_left = k - df.where(F.col(col) > high).count()
        for row in sorted(inside, reverse=True):
            k_left -= row["count"]
            if k_left <= 0:
                low, high = low + row["b"] * width, min(high, low + (row["b"] + 1) * width)
                break
        else:
            return low
    return low


def importance_resample(
    docs: DataFrame,
    is_target: Column,
    min_log_weight: float = -5.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``log_weight``, ``gumbel_key`` and ``selected``.

    ``is_target`` marks the documents that the target model learns from. The
    number drawn, k, is the number of documents whose log weight is above
    ``min_log_weight``: those with no strong evidence against them. Null texts
    count as empty and weigh 0. Repeated rows share their noise, so they are
    drawn or left together. Existing columns of the three names are replaced.
    """
    weights = fit_log_ratios(docs, is_target, text_col)
    scored = materialize(
        docs.withColumn("log_weight", log_weight(F.col(text_col), weights)).withColumn(
            "gumbel_key", F.col("log_weight") + gumbel(F.col(id_col), seed)
        ),
        "quality-scores",
    )
    k = scored.where(F.col("log_weight") > min_log_weight).count()
    return scored.withColumn("selected", F.col("gumbel_key") >= kth_largest(scored, "gumbel_key", k))
