"""Test that downloads are merged without shuffling the stored history."""

from datetime import date, timedelta

import pytest

from barloom.operators.datasets import describe_changes
from tests.metrics import collect_plan_nodes, sum_metric

FIELDS = "symbol string, dt date, price double"
N_DAYS = 2000


def day(days_since_epoch):
    return date(1970, 1, 1) + timedelta(days_since_epoch)


@pytest.fixture
def history(spark):
    days = spark.range(N_DAYS).selectExpr("date_from_unix_date(int(id)) AS dt")
    return days.selectExpr(
        "explode(array('A', 'B', 'C')) AS symbol", "dt", "1D AS price"
    )


def count_shuffled_rows(df):
    return sum_metric(collect_plan_nodes(df, "Exchange"), "shuffleRecordsWritten")


def test_detects_changes_without_shuffling_history(
    spark, history, no_automatic_broadcast
):
    bars = [
        ("A", day(5), 1.0),
        ("B", day(64), 2.0),
        ("C", day(N_DAYS - 1), None),
        ("D", day(7), 3.0),
    ]
    updates = spark.createDataFrame(bars, FIELDS)
    changes = describe_changes(history, updates, updates.dropna())
    assert count_shuffled_rows(changes) < 100
    assert sorted(map(tuple, changes.collect())) == [
        ("A", "kept", N_DAYS, N_DAYS, day(N_DAYS - 1)),
        ("B", "rewritten", N_DAYS, N_DAYS, day(N_DAYS - 1)),
        ("C", "rewritten", N_DAYS, N_DAYS - 1, day(N_DAYS - 2)),
        ("D", "created", 0, 1, day(7)),
    ]
