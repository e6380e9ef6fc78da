"""Tests that chunking long series and salting hot keys distribute work across tasks without changing results."""

import math
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from barloom import INTRADAY
from barloom.features import (
    FeatureRecipe,
    Lags,
    LogReturns,
    MovingAverages,
    Volatility,
    VolatilityRegimes,
    VolumeActivity,
    add_features,
    add_volatility_across_gaps,
    build_feature_matrix,
)
from barloom.operators.chunking import (
    CHUNK_COL,
    IS_OVERLAP_COL,
    SERIES_ROWS_COL,
    split_series,
)
from barloom.operators.lead_lag import autocorrelations
from barloom.operators.runs import summarize_runs
from barloom.operators.stationarity import run_adf_tests, integration_orders
from barloom.partitioning import SALT_COL, salt_hot_keys, skew_join
from barloom.plans import intraday, intraday_sql
from barloom.workspace import materialize
from tests.brute_force import assert_rows, reference_dickey_fuller, query_series
from tests.compare import assert_matches_sql, assert_same

SMALL_CHUNKS = replace(INTRADAY, chunk_rows=150)
UNCHUNKED = replace(INTRADAY, chunk_rows=None)
START = datetime(2023, 3, 10)
NOISY_PRICES = np.exp(np.random.default_rng(0).normal(0, 0.1, 3000))

CHUNKED_JOBS = {
    intraday.build_features_intraday: intraday_sql.FEATURE_MATRIX,
    intraday.intraday_forward_labels: intraday_sql.FORWARD_LABELS,
    intraday.intraday_returns_lags: intraday_sql.LAGGED_RETURNS,
    intraday.intraday_moving_averages: intraday_sql.MOVING_AVERAGES,
    intraday.intraday_volume_features: intraday_sql.VOLUME_FEATURES,
    intraday.intraday_ewm_volatility: intraday_sql.VOLATILITIES,
    intraday.intraday_rolling_quantiles: intraday_sql.QUARTILE_BANDS,
    intraday.intraday_session_volatility: intraday_sql.SESSION_VOLATILITIES,
    intraday.intraday_session_volume: intraday_sql.SESSION_VOLUME_FEATURES,
    intraday.intraday_session_bands: intraday_sql.SESSION_BANDS,
    intraday.intraday_rolling_corr: intraday_sql.BENCHMARK_CORRELATIONS,
}


def make_intraday_bars(spark, prices, **columns):
    """Create a single-symbol series with ten bars per hour."""
    timestamps = [START + timedelta(minutes=6 * i) for i in range(len(prices))]
    values = {
        name: pa.array(column, pa.float64())
        for name, column in {"price": prices, **columns}.items()
    }
    schema = ", ".join(
        ["symbol string, ts timestamp_ntz", *(f"{name} double" for name in values)]
    )
    return spark.createDataFrame(
        pa.table({"symbol": ["HOT"] * len(prices), "ts": timestamps, **values}), schema
    )


@pytest.mark.parametrize("job", CHUNKED_JOBS, ids=lambda job: job.__name__)
def test_chunked_jobs_match_reference_sql(spark, awkward_dir, job):
    assert_matches_sql(
        job(spark, awkward_dir, timeline=SMALL_CHUNKS), CHUNKED_JOBS[job], awkward_dir
    )


def test_chunking_works_without_broadcast(
    spark, awkward_dir, monkeypatch, no_automatic_broadcast
):
    monkeypatch.setattr("barloom.partitioning.MAX_BROADCAST_ROWS", 0)
    result = intraday.intraday_returns_lags(spark, awkward_dir, timeline=SMALL_CHUNKS)
    assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()
    assert_matches_sql(result, intraday_sql.LAGGED_RETURNS, awkward_dir)


def test_chunk_size_stays_bounded_with_many_duplicates(spark):
    series = make_intraday_bars(spark, range(3000))
    duplicates = (
        series.filter("price = 1234")
        .selectExpr("*", "explode(sequence(1, 1500))")
        .drop("col")
    )
    chunked, _ = split_series(series.union(duplicates), SMALL_CHUNKS, lookback=25)
    chunk_sizes = chunked.groupBy(CHUNK_COL, IS_OVERLAP_COL, SERIES_ROWS_COL).count()
    non_overlap_sizes = [(chunk, False, 3000, 150) for chunk in range(20)]
    overlap_sizes = [(chunk, True, 3000, 30) for chunk in range(1, 20)]
    assert_rows(chunk_sizes, non_overlap_sizes + overlap_sizes)


@pytest.fixture(params=["rare", "long"])
def holes(request, monkeypatch):
    """Yield a missing-value mask for 3,000 rows, then check that only long gaps materialized a staging table."""
    materialized_labels, idx = [], np.arange(3000)

    def spy_materialize(df, label):
        materialized_labels.append(label)
        return materialize(df, label)

    monkeypatch.setattr("barloom.operators.chunking.materialize", spy_materialize)
    yield (
        idx % 37 < 2
        if request.param == "rare"
        else (idx > 300) & ((idx < 1500) | (idx % 2 == 0) & (idx < 2900))
    )
    assert ("series-stage" in materialized_labels) == (request.param == "long")


def test_volatility_carries_over_missing_prices(spark, holes):
    series = make_intraday_bars(spark, np.where(holes, math.nan, NOISY_PRICES))
    spans = (3, 5)
    expected = add_features(
        series, UNCHUNKED, LogReturns(target="price"), Volatility("log_return", spans)
    )
    assert_same(
        add_volatility_across_gaps(series, SMALL_CHUNKS, "price", spans),
        expected,
        tolerance=1e-13,
    )


def test_feature_matrix_lookback_spans_zero_volume_rows(spark, holes):
    series = make_intraday_bars(
        spark, NOISY_PRICES, volume=np.where(holes, 0, NOISY_PRICES[::-1] * 1000)
    )
    recipe = FeatureRecipe(volume="volume", windows=(3, 5))
    assert_same(
        build_feature_matrix(series, recipe, SMALL_CHUNKS),
        build_feature_matrix(series, recipe, UNCHUNKED),
        1e-13,
    )


def make_ewm_families(spans):
    volatility = Volatility(["price", "other"], spans)
    return volatility, VolatilityRegimes(volatility, 20), VolumeActivity("other", spans)


def test_ewm_history_survives_long_gaps_at_default_chunk_size(spark):
    values = np.random.default_rng(1).normal(0, 0.01, (2, 50_000))
    idx = np.arange(50_000)
    values[0, (idx >= 36_000) & (idx < 41_000)] = values[
        1, (idx >= 35_000) & (idx < 39_990)
    ] = math.nan
    series = make_intraday_bars(spark, values[0], other=values[1])
    families = make_ewm_families((5, 63))
    assert_same(
        add_features(series, INTRADAY, *families),
        add_features(series, UNCHUNKED, *families),
        1e-13,
    )


def test_ewm_history_survives_variable_length_gaps_per_column(spark):
    rng = np.random.default_rng(2)
    gap_masks = (
        np.repeat(np.arange(80) % 2, rng.choice([1, 1, 2, 3, 40, 170, 500], 80))[:3000]
        for _ in range(2)
    )
    price, other = (
        np.where(is_missing, math.nan, rng.normal(size=3000))
        for is_missing in gap_masks
    )
    series = make_intraday_bars(spark, price, other=other)
    families = make_ewm_families((3, 5))
    assert_same(
        add_features(series, SMALL_CHUNKS, *families),
        add_features(series, UNCHUNKED, *families),
        1e-12,
    )


def test_chunking_supports_lookahead(spark):
    series = make_intraday_bars(spark, NOISY_PRICES)
    families = (Lags("price", (-200, -1, 3)), Lags("price_lag_-1", -10))
    assert_same(
        add_features(series, SMALL_CHUNKS, *families),
        add_features(series, UNCHUNKED, *families),
    )


def test_chunked_adf_does_not_treat_leading_nulls_as_gap(spark, monkeypatch):
    monkeypatch.setattr("barloom.operators.stationarity.CHUNKS_PER_FOLD", 4)
    series = make_intraday_bars(
        spark,
        [None, *NOISY_PRICES[1:]],
        late=[math.nan] * 400 + [*NOISY_PRICES[400:]],
        never=[None] * 3000,
    )
    unchunked, chunked = (
        run_adf_tests(series, timeline, series.columns[2:])
        for timeline in (UNCHUNKED, SMALL_CHUNKS)
    )
    assert unchunked.filter("status = 'ok'").count() == 2
    assert_same(chunked, unchunked)


@pytest.mark.parametrize("timeline", [UNCHUNKED, SMALL_CHUNKS])
def test_constant_high_prices_are_not_flagged_above_moving_average(spark, timeline):
    series = make_intraday_bars(spark, [98765432.1] * 200 + [7654321.1] * 200)
    averages = add_features(series, timeline, MovingAverages("price", (5, 22, 63)))
    assert averages.filter(
        "price_above_ma_5 + price_above_ma_22 + price_above_ma_63 > 0"
    ).isEmpty()
    assert averages.filter(
        "price_ma_63 = price AND price_spread_ma_5_63 = 0"
    ).count() == 2 * (200 - 62)


@pytest.mark.parametrize(
    "operator", [autocorrelations, integration_orders, summarize_runs]
)
def test_whole_series_operators_reject_chunked_timeline(spark, operator):
    with pytest.raises(ValueError, match="one task"):
        operator(make_intraday_bars(spark, [1]), INTRADAY, "price")


def test_only_hot_keys_are_salted(spark):
    fact_df = spark.range(3000).selectExpr("id", "IF(id < 1000, -1, id) AS key")
    dim_df = spark.range(-1, 3000).selectExpr("id AS key", "id * 2 AS value")
    salted_df, replicated_df = salt_hot_keys(fact_df, dim_df, ["key"], lane_rows=100)
    assert (
        salted_df.groupBy("key", SALT_COL).count().agg({"count": "max"}).first()[0]
        < 150
    )
    assert replicated_df.count() == dim_df.count() + 9
    assert_same(
        skew_join(fact_df, dim_df, ["key"], lane_rows=100), fact_df.join(dim_df, "key")
    )


@pytest.mark.parametrize("timeline", [INTRADAY, SMALL_CHUNKS], ids=["whole", "chunked"])
def test_intraday_stationarity_report_matches_reference_regressions(
    spark, awkward_dir, timeline
):
    expected = [
        (*key, name, *reference_dickey_fuller(values))
        for name in ("log_return", "log_volume")
        for key, values in query_series(
            intraday_sql.FEATURE_MATRIX, awkward_dir, "symbol", "ts", name
        )
    ]
    assert_rows(
        intraday.intraday_stationarity_report(spark, awkward_dir, timeline=timeline),
        expected,
    )
