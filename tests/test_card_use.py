"""Card histories, exposed terminals and quarantined rows against SQL; merchant names against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from batchprep.operators import names
from batchprep.plans import card_use, merchants, quarantine
from batchprep.sources.tables import read_table
from tests.helpers import assert_same, data_dir, duck, plan_text, rows_of_spark
from tests.layout import FEED_SCHEMA, feed_rows


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def close_pairs(texts: list[str]) -> set[tuple[str, str, int]]:
    pairs = set()
    for a in texts:
        for b in texts:
            longest = max(len(a), len(b))
            if a != b and abs(len(a) - len(b)) <= 2 and longest >= 8 and len(set(a) ^ set(b)) <= 4:
                d = distance(a, b)
                if d <= 2 and 8 * d <= longest:
                    pairs.add((a, b, d))
    return pairs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_match_sql(spark, folder):
    d = data_dir(folder)
    assert_same(card_use.card_history(spark, d), duck(d), card_use.CARD_HISTORY_SQL)
    assert_same(card_use.exposed_terminals(spark, d), duck(d), card_use.EXPOSED_TERMINALS_SQL)
    assert_same(quarantine.bank_quarantine(spark, d), duck(d), quarantine.FEED_QUARANTINE_SQL)


def test_card_history_moves_uses_before_they_become_points_in_time(spark, scratch):
    spark.createDataFrame(feed_rows("2024-03-01", range(20)), FEED_SCHEMA).write.parquet(f"{scratch}/transactions.parquet")
    plan = plan_text(card_use.card_history(spark, scratch), "simple")
    # Read from the end: what stands above the split into points moves no row by transaction again.
    assert "hashpartitioning(tx_id" not in plan.split("Generate")[0]


def test_quarantine_keeps_every_row_and_reruns_replace(spark, scratch):
    d = data_dir("odd")
    first = rows_of_spark(quarantine.bank_quarantine(spark, d, scratch))
    assert rows_of_spark(quarantine.bank_quarantine(spark, d, scratch)) == first
    feed = read_table(spark, d, "transactions")
    clean = spark.read.schema(feed.schema).parquet(f"{scratch}/clean").select(feed.columns)
    apart = spark.read.parquet(f"{scratch}/quarantine")
    assert rows_of_spark(clean.unionByName(apart.drop("missing"))) == rows_of_spark(feed)
    assert apart.where(F.size("missing") == 0).isEmpty()


@pytest.mark.parametrize("block_pairs", [10_000, 300])
def test_close_names_match_brute_force(spark, monkeypatch, block_pairs):
    """Names made up for the test: random edits, branch numbers, and letters outside the basic plane."""
    monkeypatch.setattr(names, "BLOCK_PAIRS", block_pairs)
    rng = random.Random(5)
    long = "".join(rng.choices("abcdefgh ", k=3000))
    texts = {"", "a", "short", long, long + "x", *(f"кофейня у моста #{i:03}" for i in range(40))}
    for size in (7, 8, 15, 16, 17, 18):
        for _ in range(2):
            base = rng.choices("abé😀", k=size)
            texts.add("".join(base))
            for _ in range(10):
                word = list(base)
                for _ in range(rng.randint(1, 3)):
                    place = rng.randrange(len(word))
                    word[place:place + rng.randint(0, 1)] = rng.choices("abé😀", k=rng.randint(0, 1))
                texts.add("".join(word))
    table = spark.createDataFrame([(t,) for t in texts] + [(None,)], "name string")
    got = {tuple(r) for r in names.close_names(table).collect()}
    assert got == close_pairs([t for t in texts if len(t) < 3000]) | {(long, long + "x", 1), (long + "x", long, 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merchant_names_match_brute_force(spark, folder):
    d = data_dir(folder)
    used = defaultdict(set)
    for r in read_table(spark, d, "merchant_registrations").collect():
        name = (r.merchant_name or "").strip(" ").lower()
        if name:
            used[name].add(r.terminal_id)
    best = {name: (-len(used[name]), 0, name) for name in used}
    for a, b, n in close_pairs(list(used)):
        best[a] = min(best[a], (-len(used[b]), n, b))
    want = {(name, len(used[name]), main, n) for name, (_, n, main) in best.items()}
    assert {tuple(r) for r in merchants.merchant_names(spark, d).collect()} == want
