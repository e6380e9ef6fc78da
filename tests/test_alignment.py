"""Test when observations become effective in as-of joins, using hand-computed cases."""

from datetime import date

import pytest

from barloom.operators.alignment import (
    INDICATOR_TIMELINE,
    align_series,
    with_indicators,
)
from barloom.operators.resampling import resample_to_month_end
from tests.awkward_tables import make_panel
from tests.brute_force import assert_rows


def day(month, day_of_month):
    return date(2024, month, day_of_month)


@pytest.fixture
def observations(spark):
    values = {day(1, 1): 1.0, day(1, 15): 2.0, day(1, 20): None, day(3, 1): 4.0}
    rows = [("the.index", *observation) for observation in values.items()]
    return spark.createDataFrame(rows, "series_name string, dt date, obs_value double")


def assert_as_of_values(observations, expected, **options):
    dates = make_panel(observations.sparkSession, dt=list(expected)).select("dt")
    assert_rows(
        with_indicators(dates, observations, "the.index", **options),
        list(expected.items()),
    )


def test_resampling_emits_null_row_for_empty_month(observations):
    expected = [
        (day(1, 31), day(1, 15), 2),
        (day(2, 29), None, None),
        (day(3, 31), day(3, 1), 4),
    ]
    assert_rows(
        resample_to_month_end(observations, INDICATOR_TIMELINE, "obs_value").drop(
            "series_name"
        ),
        expected,
    )


def test_rate_is_effective_from_observation_date_even_if_null(observations):
    expected = {
        date(2023, 12, 31): None,
        day(1, 14): 1,
        day(1, 15): 2,
        day(1, 25): None,
        day(3, 1): 4,
        date.max: 4,
    }
    assert_as_of_values(observations, expected | {None: None}, rates=["the.index"])


def test_non_rate_indicator_is_effective_from_month_end(observations):
    expected = {
        day(1, 30): None,
        day(1, 31): 2,
        day(2, 15): 2,
        day(2, 29): None,
        day(3, 15): None,
        day(4, 1): 4,
    }
    assert_as_of_values(observations, expected)


def test_rejects_colliding_column_aliases(spark):
    bars = make_panel(spark, adj_close=[1.0])
    with pytest.raises(ValueError, match="used twice"):
        align_series(bars, bars, {"A": "vix", "B": "VIX"})
