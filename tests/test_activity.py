"""Card-holder and terminal summaries against their SQL, and CSV totals by parse mode against the reader."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchprep.plans import activity
from tests.helpers import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_summaries_match_sql(spark, folder):
    d = data_dir(folder)
    assert_same(activity.customer_activity(spark, d), duck(d), activity.CUSTOMER_ACTIVITY_SQL)
    assert_same(activity.terminal_risk_history(spark, d), duck(d), activity.TERMINAL_RISK_SQL)


# Lines made up for the test, most of them malformed on purpose.
LINES = ["10", "-3", "٣", "9,99", "# c", "", " \t ", " 6", "word", "1.5", ",1", '"8"', '"', '""', '"4', "2147483648", "5 "]
