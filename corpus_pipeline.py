"""Turn raw documents into a training mix.

Five stages run in order, each on everything the one before it kept: low-quality
documents go, repeated passages are cut, one document of each near-duplicate
group stays, documents that leak benchmark items go, and sources are mixed to
their target weights. Every stage's result is stored, so a lost executor or a
stopped run repeats one stage at most.

Ids may be null or repeated, so the first stage numbers the rows it keeps in the column
``ROW``, by which later stages tell them apart; the last one drops it. All other
columns of the documents pass through, whatever their names; only those that the last
stage adds replace columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchprep.llm import decontamination, line_dedup, mixing, simhash
from batchprep.llm.common import materialize
from batchprep.llm.queries import select_quality
from batchprep.sources.tables import read_table


ROW = "pipeline_row"


def set_aside(docs: DataFrame) -> DataFrame:
    """Id and text, with all columns but the text put away in ``doc``, where no operator's columns can clash with them."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"), "doc_id", "text")


def taken_back(columns: list[str], **new: Column) -> list[Column]:
    """The ``columns`` that :func:`set_aside` put away, with the present text and ``new`` values."""
    return [{"text": F.col("text"), **new}.get(c, F.col("doc")[c]).alias(c) for c in columns]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier selects, each with its number in ``ROW``."""
    docs = docs.drop(ROW)
    chosen = select_quality(set_aside(docs), read_table(spark, sf_dir, "labels")).where("selected")
    return chosen.select(*taken_back(docs.columns), F.monotonically_increasing_id().alias(ROW))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds; ``n_chars`` follows the new text."""
    cleaned = line_dedup.dedup_lines(set_aside(docs))
    return cleaned.select(*taken_back(docs.columns, n_chars=F.length("text").cast("long")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; one with a null id only if no other is there."""
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    groups = simhash.near_duplicates(docs.select(rank.alias("rank"), "text"), id_col="rank")
    others = groups.where("doc_id <> component_id").select(f"doc_id.{ROW}")
    return docs.join(materialize(others, "pipeline-duplicates"), ROW, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    found = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"), id_col=ROW)
    leaks = found.select(F.col("doc_id").alias(ROW)).distinct()
    return docs.join(materialize(leaks, "pipeline-leaks"), ROW, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with their size, their source's size and target, and the words and copies taken."""
    mix = mixing.mix_sources(docs, keep=(ROW,)).where("copies > 0")
    taken = mix.select(ROW, "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    return docs.drop(*taken.columns[1:]).join(taken, ROW).drop(ROW)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
