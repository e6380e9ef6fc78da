"""Tests for windows and EWM spans of thousands of rows against pandas and the short-window implementations."""

import math
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal

from barloom import INTRADAY, Timeline
from barloom.features import (
    MovingAverages,
    QuartileBands,
    RelativeVolatility,
    Volatility,
    VolatilityRegimes,
    VolumeActivity,
    add_features,
)
from barloom.functions.sliding import sorted_quantiles, wavelet_quantiles
from barloom.functions.weighted import (
    Moments,
    merge_moments,
    exclusive_prefix_moments,
    running_moments,
    weighted_deviation,
    weighted_mean,
)
from barloom.operators.rolling import RollingAggregate, add_blockwise_aggregates
from tests.compare import assert_same
from tests.metrics import collect_plan_nodes
from tests.test_numerics import hypothesis_settings, flatten_series, panels, value
from tests.test_skew import UNCHUNKED, make_intraday_bars


def compute_chunked_moments(
    values: np.ndarray, split_points: list[int], span: int
) -> Moments:
    """Split the values into chunks and merge their moments to get the running moments for each row."""
    boundaries = sorted(
        {0, len(values), *(point for point in split_points if point < len(values))}
    )
    chunk_moments = [
        np.array(running_moments(*flatten_series([values[start:end]]), span))
        for start, end in pairwise(boundaries)
    ]
    prefix_moments = exclusive_prefix_moments(
        Moments(*np.transpose([chunk[:, -1] for chunk in chunk_moments])), span
    )
    return merge_moments(
        Moments(*np.repeat(prefix_moments, np.diff(boundaries), axis=1)),
        Moments(*np.hstack(chunk_moments)),
        span,
    )


@hypothesis_settings
@given(
    st.lists(value, min_size=1, max_size=60).map(np.array),
    st.lists(st.integers(0, 60)),
    st.integers(1, 12),
)
def test_merged_moments_match_unchunked_moments(values, split_points, span):
    moments = compute_chunked_moments(values, split_points, span)
    assert_allclose(
        moments.mean(),
        weighted_mean(*flatten_series([values]), span=span)[0],
        atol=1e-12,
    )
    assert_allclose(
        moments.deviation(span),
        weighted_deviation(*flatten_series([values]), span=span)[0],
        rtol=1e-11,
    )


def test_merged_moments_are_stable_for_long_gaps_large_offsets_and_constant_values():
    values = np.array([1, 4, 2, 8, 5, 7, *[math.nan] * 3000, 3, 6, 2]) / 1024
    expected = weighted_deviation(*flatten_series([values]), span=5)[0]
    assert_allclose(
        compute_chunked_moments(values + 1e9, [3, 100, 2000, 3006, 3007], 5).deviation(
            5
        ),
        expected,
        rtol=1e-12,
    )
    assert (
        np.nanmax(
            compute_chunked_moments(np.full(300, 0.1), [7, 100, 101], 22).deviation(22)
        )
        == 0
    )


def test_long_span_matches_pandas_without_replicating_rows(spark):
    values = np.random.default_rng(0).normal(0, 0.01, 30_000)
    values[::37] = values[14_000:19_000] = math.nan
    chunked_timeline = replace(INTRADAY, chunk_rows=2000)
    result_df = add_features(
        make_intraday_bars(spark, values),
        chunked_timeline,
        Volatility("price", (5, 10_000), periods_per_year=1),
    )
    (udf_node,) = collect_plan_nodes(result_df, "ArrowEvalPython")
    assert udf_node.metrics["pythonNumRowsReceived"] == len(values)
    assert max(
        node.metrics["shuffleRecordsWritten"]
        for node in collect_plan_nodes(result_df, "Exchange")
    ) == len(values)
    actual = result_df.toArrow().sort_by("ts")
    expected = pd.Series(values).ewm(span=10_000, min_periods=10_000).std()
    assert_allclose(actual["price_vol_10000"].to_numpy(), expected, rtol=1e-10)
    # With the short span, the pandas weights underflow across the gap, so compare with weighted_deviation.
    assert_allclose(
        actual["price_vol_5"].to_numpy(),
        weighted_deviation(*flatten_series([values]), span=5)[0],
        rtol=1e-10,
    )


@pytest.mark.parametrize("chunk_rows", [300, 1500], ids=["cut", "whole"])
def test_features_derived_from_ewm_statistics_match_unchunked_results(
    spark, chunk_rows
):
    price, other = np.random.default_rng(1).normal(size=(2, 1400))
    price[500:900] = math.nan
    bars_df = make_intraday_bars(spark, price, other=other)
    bars_df = bars_df.union(
        bars_df.where("minute(ts) = 0").selectExpr("'SHORT'", "* EXCEPT (symbol)")
    )
    volatility = Volatility(["price", "other"], (3, 100))
    families = (
        VolumeActivity("other", (4, 200), 150),
        volatility.only(".*ratio.*"),
        RelativeVolatility(volatility),
        VolatilityRegimes(volatility, 600),
    )
    chunked_timeline = replace(INTRADAY, chunk_rows=chunk_rows)
    assert_same(
        add_features(bars_df, chunked_timeline, *families),
        add_features(bars_df, UNCHUNKED, *families),
        1e-10,
    )


@pytest.mark.parametrize(
    "timeline", [UNCHUNKED, Timeline((), "ts")], ids=["keyed", "unkeyed"]
)
def test_blockwise_aggregates_match_window_functions(spark, timeline):
    values = np.random.default_rng(2).normal(size=400).tolist()
    values[50], values[120], values[200], values[300:360] = (
        None,
        math.inf,
        1e18,
        [98765432.1] * 60,
    )
    aggregates = [
        RollingAggregate(func_name, "price", window_size)
        for func_name in ("sum", "stddev_samp")
        for window_size in (1, 2, 7, 40, 500)
    ]
    window_exprs = [
        f"{agg.expression(timeline)} AS frame{agg.name}"
        for agg in aggregates
        if not agg.is_long
    ]
    actual = (
        add_blockwise_aggregates(
            make_intraday_bars(spark, values), timeline, aggregates
        )
        .selectExpr("*", *window_exprs)
        .toArrow()
        .sort_by("ts")
    )
    for agg in aggregates:
        expected = (
            np.full(400, math.nan)
            if agg.is_long
            else actual[f"frame{agg.name}"].to_numpy()
        )
        assert_allclose(actual[agg.name].to_numpy(), expected, rtol=1e-11)
        assert actual[agg.name].null_count == np.isnan(expected).sum()


def test_long_window_uses_single_shuffle_and_no_sliding_frame(spark, capsys):
    prices = pd.Series(np.round(np.random.default_rng(3).normal(50, 5, 60_000), 1))
    families = MovingAverages("price", 25_000), QuartileBands("price", 25_000)
    add_features(make_intraday_bars(spark, prices), UNCHUNKED, *families).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "-24999, currentrow" not in plan

    actual = (
        add_features(make_intraday_bars(spark, prices), INTRADAY, *families)
        .toArrow()
        .sort_by("ts")
    )
    assert_allclose(
        actual["price_ma_25000"].to_numpy(), prices.rolling(25_000).mean(), rtol=1e-12
    )
    assert_allclose(
        actual["price_q75"].to_numpy(),
        prices.rolling(25_000, 20_000).quantile(0.75),
        rtol=1e-12,
    )


@hypothesis_settings
@given(panels, st.integers(1, 45), st.floats(0.01, 1))
def test_wavelet_quantiles_exactly_match_sorted_quantiles(
    series, window_size, coverage
):
    options = {
        "levels": (0, 0.25, 0.5, 0.9, 1),
        "rows": window_size,
        "min_values": math.ceil(window_size * coverage),
    }
    assert_array_equal(
        wavelet_quantiles(*flatten_series(series), **options),
        sorted_quantiles(*flatten_series(series), **options),
    )


def test_wavelet_windows_span_block_boundaries_with_multiple_series():
    rng = np.random.default_rng(4)
    series = [
        rng.choice([*range(50), math.nan, math.inf], length)
        for length in (5000, 10, 3000)
    ]
    options = {"levels": (0.25, 0.75), "rows": 700, "min_values": 300}
    assert_array_equal(
        wavelet_quantiles(*flatten_series(series), **options),
        sorted_quantiles(*flatten_series(series), **options),
    )
