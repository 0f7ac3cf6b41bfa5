"""Spelling variants, clustering and sharding against brute force. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchprep.llm import clustering, sharding, spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_match_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(500)}
    got = spelling.near_words(spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long"))
    pairs = [(r.word, r.near) for r in got.collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_variants_follow_forms_to_the_root(spark):
    counts = {"harbour": 2000, "harbor": 150, "harbr": 12, "harb": 1, "garbour": 2000, "barbour": 300, "lonely": 3}
    got = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: r.form for w, r in got.items()} == {
        "harbour": None, "harbor": "harbour", "harbr": "harbor", "harb": "harbr", "garbour": None, "barbour": None, "lonely": None,
    }
    assert {w: r.root for w, r in got.items() if r.form} == {"harbor": "harbour", "harbr": "harbour", "harb": "harbour"}
    assert (got["harbour"].n_near, got["barbour"].n_near, got["lonely"].n_near, got["harbr"].form_n) == (3, 2, 0, 150)


def test_ties_between_forms_go_to_the_first_word(spark):
    rows = [("aaaab", 50), ("aaaac", 50), ("aaaad", 5)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long"))
    assert got.where("word = 'aaaad'").first().form == "aaaab"


def test_words_are_whole_runs_of_letters(spark):
    texts = [("Überall überall ÜBERALL", 1), ("station-stations STATION", 2), (None, 3), ("", 4), ("x" * 300_000 + " station", 5)]
    got = spelling.count_words(spark.createDataFrame(texts, "text string, word long"), min_count=1)
    assert {r.word[:20]: r.n for r in got.collect()} == {
        "Überall": 2, "überall": 1, "station": 3, "stations": 1, "x" * 20: 1,
    }


def test_spelling_of_an_empty_table(spark):
    nothing = spark.createDataFrame([], "text string")
    assert spelling.group_variants(spelling.count_words(nothing)).count() == 0


def plain_k_means(rows: list[tuple[int, list[int]]], k: int, rounds: int, seed: int):
    """Assign and average without any short cut."""
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    points = [list(v) for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), i) for i, p in enumerate(points))

    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in rows:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, members in groups.items():
            points[i] = [sum(column) // len(members) for column in zip(*members)]
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in rows), points


@pytest.mark.parametrize(("k", "width", "spread"), [(1, 3, 9), (2, 1, 3), (7, 2, 4), (12, 5, 1000), (30, 3, 100_000)])
def test_clusters_match_plain_k_means(spark, k, width, spread):
    rng = np.random.default_rng(k)
    rows = [(i, v) for i, v in enumerate(rng.integers(-spread, spread, (400, width)).tolist())]
    rows += rows[:50] + [(1000 + i, rows[0][1]) for i in range(100)]
    frame = spark.createDataFrame([*rows, (5000, None)], "id long, vector array<long>").repartition(3)
    got = clustering.cluster(frame, k, rounds=6, seed=3)
    members, points = plain_k_means(rows, k, 6, 3)
    assert got.centroids == points
    assert Counter((r.id, r.cluster, r.distance) for r in got.members.collect()) == members


def test_most_distances_are_skipped_once_clusters_settle(monkeypatch):
    rng = np.random.default_rng(1)
    data = np.concatenate([rng.normal(c, 20, (500, 4)) for c in range(0, 4000, 500)]).astype(np.int64)
    points = [[c] * 4 for c in range(0, 4000, 500)]
    state = np.zeros(len(data), clustering.STATE)
    state["second"], state["upper"] = 1, np.inf
    clustering.assign(data, state, clustering.Centroids(points))
    asked = []
    distance = clustering.Centroids.distance
    monkeypatch.setattr(clustering.Centroids, "distance", lambda self, d, n: asked.append(len(d)) or distance(self, d, n))
    clustering.assign(data, state, clustering.Centroids([[x + 1 for x in p] for p in points], points))
    assert sum(asked) == 0


def test_clusters_of_nothing_and_of_few(spark):
    assert clustering.cluster(spark.createDataFrame([], "id long, vector array<long>"), 3).members.count() == 0
    got = clustering.cluster(spark.createDataFrame([(1, [5]), (2, [9])], "id long, vector array<long>"), 3)
    assert sorted(got.centroids) == [[5], [9]]
    with pytest.raises(Exception, match="inexact"):
        clustering.cluster(spark.createDataFrame([(1, [1 << 40])], "id long, vector array<long>"), 1)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 2), (4, 1), (1, 4)])
def test_curve_visits_every_cell_and_moves_to_neighbours(spark, dimensions, bits):
    cells = list(itertools.product(range(1 << bits), repeat=dimensions))
    frame = spark.createDataFrame([(list(c),) for c in cells], "cell array<long>")
    index = sharding.hilbert_index(F.col("cell"), dimensions, bits)
    path = [r.cell for r in frame.withColumn("place", index).orderBy("place").collect()]
    assert sorted(r[0] for r in frame.select(index).collect()) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(one, two)) == 1 for one, two in zip(path, path[1:]))


def test_shards_hold_every_row_once_and_are_even(spark, scratch):
    rng = random.Random(5)
    rows = [(i, f"text {i % 40}", rng.choice(["web", "books", None]), rng.choice(["en", "de"]), rng.randint(1, 999), "old") for i in range(500)]
    rows += [rows[0]] * 200 + [(None, None, None, None, None, None), (7, "", "web", "en", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, slot string").repartition(5)
    got = sharding.write_shards(docs, f"{scratch}/shards", 24).collect()
    assert Counter(r[:5] for r in map(tuple, got)) == Counter(r[:5] for r in rows)
    slots: dict[int, list[int]] = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_filters_on_any_column_skip_most_shards(spark, scratch):
    docs = spark.range(4096).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("text"), *[(F.xxhash64("id", F.lit(i)) % 1000).alias(c) for i, c in enumerate("abc")]
    )
    got = sharding.write_shards(docs, f"{scratch}/shards", 64, dimensions=("a", "b", "c"), bits=4)
    for column in "abc":
        touched = got.groupBy("shard").agg(F.min(column).alias("low"), F.max(column).alias("high")).where("low <= -900 AND high >= -999")
        assert touched.count() <= 24


def test_shards_of_few_rows_and_of_none(spark, scratch):
    kinds = "doc_id long, text string, source string, lang string, n_chars long"
    assert sharding.write_shards(spark.createDataFrame([], kinds), f"{scratch}/none", 4).count() == 0
    few = sharding.write_shards(spark.createDataFrame([(1, "a", "s", "en", 1), (2, "b", "s", "en", 1)], kinds), f"{scratch}/few", 4)
    assert sorted((r.shard, r.slot) for r in few.collect()) == [(0, 0), (2, 0)]
