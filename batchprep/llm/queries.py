"""The operators applied to a folder of tables, with production parameters.

Each function takes ``(spark, path)``, where the folder holds ``documents``,
``labels``, ``benchmark``, ``conversations`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchprep.functions.literals import literal_table
from batchprep.llm import (
    clustering, decontamination, line_dedup, lm_scoring, mixing, pii, quality, sharding, simhash, topk, toxicity,
)
from batchprep.llm.common import is_held_out
from batchprep.session import work_dir
from batchprep.sources.tables import read_table


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data per document: counts by kind, and all spans as text and as a digest of the basic kinds."""
    found = pii.personal_data(read_table(spark, path, "documents").select("doc_id", "text"))
    counts = [
        F.size(_of_kinds(F.col("pii"), kind)).cast("long").alias(f"n_{kind}")
        for kind in pii.BASE_KINDS
    ]
    return found.select(
        "doc_id", *counts,
        F.sha2(_span_text(_of_kinds(F.col("pii"), *pii.BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        _span_text(F.col("pii")).alias("spans"),
    )


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document enter the weighted mix of sources."""
    mix = mixing.mix_sources(read_table(spark, path, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    held_out = is_held_out(F.col("doc_id"), 4, 2)
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, path, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_selection(spark: SparkSession, path: str) -> DataFrame:
    """Which documents the quality classifier keeps, with their weights."""
    docs = read_table(spark, path, "documents").select("doc_id", "text")
    chosen = select_quality(docs, read_table(spark, path, "labels"))
    return chosen.select("doc_id", "log_weight", "gumbel_key", "selected")


def select_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 200_000) -> DataFrame:
    """``docs`` with the classifier's columns; documents labelled good are its target.

    At most about ``max_labelled`` labels are used, drawn by hash, which bounds what is broadcast.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good_id")).distinct()
    share = min(1.0, max_labelled / max(1, good.count()))
    drawn = good.where(F.pmod(F.xxhash64("_good_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    marked = docs.join(F.broadcast(drawn), docs["doc_id"] == F.col("_good_id"), "left")
    return quality.importance_resample(marked, F.col("_good_id").isNotNull()).drop("_good_id")


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, path, "documents"))


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark items that occur in documents, edited copies included."""
    return decontamination.contaminated(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Documents without the passages that earlier ones hold, and where these were cut."""
    cleaned = line_dedup.dedup_lines(read_table(spark, path, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "text", F.size("cuts").cast("long").alias("n_cuts"), "cuts")


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    held_out = is_held_out(F.col("doc_id"), 10, 0)
    scores = lm_scoring.score_texts(read_table(spark, path, "documents"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector against all others."""
    vectors = read_table(spark, path, "embeddings").select(
        F.col("vec_id").alias("id"), F.expr(topk.whole_numbers("embedding")).alias("vector")
    )
    return topk.exact_top_k(vectors.where("id % 50 = 0"), vectors, 5).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )


def clustered_vectors(spark: SparkSession, path: str) -> DataFrame:
    """The vectors in 8 clusters, with each one's distance and the sums of distances."""
    vectors = read_table(spark, path, "embeddings").where("size(embedding) = 64").select(
        F.col("vec_id").alias("id"), F.expr(topk.whole_numbers("embedding", 1024)).alias("vector")
    )
    found = clustering.cluster(vectors, k=8, rounds=10, seed=3)
    sums = {r["cluster"]: int(r["inertia"]) for r in found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    per_cluster = [
        (i, sums[i], sum(sums.values()), hashlib.sha256(",".join(map(str, found.centroids[i])).encode()).hexdigest())
        for i in sorted(sums)
    ]
    about = literal_table(spark, per_cluster, "cluster INT, cluster_inertia BIGINT, inertia BIGINT, centroid_sha256 STRING")
    return found.members.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def sharded_documents(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies once all are stored in 24 shards, read back from the shards."""
    stored = sharding.write_shards(read_table(spark, path, "documents"), work_dir(spark, "document-shards"), shards=24)
    text = F.coalesce("text", F.lit(""))
    return stored.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
