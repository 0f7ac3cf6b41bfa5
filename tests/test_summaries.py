"""Totals as of a past hour, folder summaries, balanced samples and card sessions. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from batchprep.plans import folder_summaries
from batchprep.streaming.sessions import USES, card_sessions
from tests.helpers import  plan_text

START = dt.datetime(2024, 3, 1)


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def test_new_folders_are_summarised_without_reading_old_ones(spark, scratch):
    kinds = "batch_date string, customer_id long"
    first = spark.createDataFrame([("2024-03-01", i) for i in range(300)] + [("2024-03-02", None)], kinds)
    stored = folder_summaries.store_holders(first, f"{scratch}/s")
    assert folder_summaries.holders_between(stored, "2024-03-01", "2024-03-02") == pytest.approx(300, rel=0.03)
    # The first folder is gone from the feed: only its summary can answer for it.
    second = spark.createDataFrame([("2024-03-02", 7), ("2024-03-05", 5), ("2024-03-05", 1000)], kinds)
    stored = folder_summaries.store_holders(second, f"{scratch}/s")
    got = {(r.batch_date, r.n_days): r.n_holders for r in folder_summaries.recent_holders(stored, (1, 4, 5)).collect()}
    assert got[("2024-03-02", 1)] == 0 and got[("2024-03-05", 1)] == 2 and got[("2024-03-05", 4)] == 2
    assert got[("2024-03-05", 5)] == pytest.approx(301, rel=0.03) and len(got) == 9
    assert folder_summaries.holders_between(stored, "2025-01-01", "2025-02-01") == 0


def test_drift_tells_a_shifted_folder(spark, scratch):
    rng = random.Random(2)
    rows = [(f"2024-03-{d:02}", rng.gauss(100, 20)) for d in (1, 2, 3) for _ in range(3000)]
    rows += [("2024-03-04", rng.gauss(500, 20)) for _ in range(500)] + [("2024-03-04", None), ("2024-05-30", 1.0)]
    stored = folder_summaries.store_amounts(spark.createDataFrame(rows, "batch_date string, amount double"), f"{scratch}/s")
    got = {r.batch_date: r for r in folder_summaries.amount_drift(stored).collect()}
    assert got["2024-03-03"].drift < 0.05 and got["2024-03-04"].drift > 0.95 and got["2024-03-04"].n_amounts == 500
    assert got["2024-03-04"].median_before == pytest.approx(100, abs=3)
    assert all(got[d].drift is None and got[d].median_before is None for d in ("2024-03-01", "2024-05-30"))


def plain_sessions(uses):
    """Walk through each card's uses in order."""
    cards = defaultdict(list)
    for card, ts, tx, terminal in sorted(set(uses)):
        sessions = cards[card]
        if not sessions or ts - sessions[-1][-1][0] > dt.timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append((ts, tx, terminal))
    return {(c, s[0][0], s[-1][0], len({x[1] for x in s}), len({x[2] for x in s})) for c, all_ in cards.items() for s in all_}


def test_sessions_match_a_plain_walk(spark):
    rng = random.Random(4)
    uses = [(rng.randint(1, 3), START + dt.timedelta(minutes=10 * rng.randint(0, 900)), i // 2, rng.randint(1, 4)) for i in range(700)]
    uses += [(9, hours(23 + i / 2), i, 1) for i in range(150)]
    got = {tuple(r) for r in card_sessions(spark.createDataFrame(uses, USES)).collect()}
    assert got == plain_sessions(uses)


def test_sessions_move_uses_by_day_not_by_time(spark):
    plan = plan_text(card_sessions(spark.createDataFrame([(1, START, 1, 1)], USES)), "simple")
    assert "hashpartitioning(customer_id" in plan
    assert not any("hashpartitioning(customer_id" in line and "tx_ts" in line for line in plan.splitlines())
