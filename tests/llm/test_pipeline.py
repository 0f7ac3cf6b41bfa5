"""The training mix with null and repeated ids. All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_operators import words


def test_stages_tell_rows_apart_without_ids(spark, scratch):
    rng = random.Random(6)
    item, copied, alone = words(rng, 30), words(rng, 120), [words(rng, 120) for _ in range(3)]
    texts = [(1, copied), (1, copied), (None, copied), (None, f"{alone[0]} {item}"), (None, alone[1]), (2, alone[2]), (2, alone[0])]
    rows = [(i, text, "web", key) for key, (i, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pipeline_row long")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert sorted(r.pipeline_row for r in docs.collect()) == [0, 3, 4, 5, 6]
    docs = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert sorted(r.pipeline_row for r in docs.collect()) == [0, 4, 5, 6]
    # One source gets one and a half times its words, so every document is in the mix.
    mixed = corpus_pipeline.mix_to_weights(spark, docs, scratch).collect()
    assert sorted(r.text for r in mixed) == sorted([copied, *alone])


def test_whole_pipeline_with_clashing_columns(spark, scratch):
    rng = random.Random(7)
    item, passage = words(rng, 30), "\n".join(words(rng, 20) for _ in range(4))
    good = [words(rng, 150) for _ in range(30)]
    texts = [*good, good[0], f"{good[1]}\n{passage}", f"{words(rng, 150)}\n{passage}", f"{words(rng, 90)} {item} {words(rng, 90)}", None, ""]
    clash = "row_key long, size string, selected string, cuts string, doc string, slot double, pipeline_row string"
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), i, "mine", "mine", "mine", "mine", 0.5, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {clash}")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(34)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id: r for r in mixed.collect()}
    assert {*range(30)} <= {*kept} and 33 not in kept
    assert [r.text for r in kept.values()].count(good[0]) == 1
    assert all((r.selected, r.cuts, r.doc, r.row_key) == ("mine", "mine", "mine", i) for i, r in kept.items())
    assert len(mixed.columns) == len(set(mixed.columns)) and "pipeline_row" not in mixed.columns
    # The repeated passage stays in the first document that holds it.
    assert sum(passage.split("\n")[1] in (r.text or "") for r in kept.values()) <= 1
