"""Tests for feature families: worked examples, argument validation and invariants."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from barloom import DAILY, INTRADAY, Timeline
from barloom.features import (
    Calendar,
    ChangeEvents,
    Differences,
    FeatureRecipe,
    Lags,
    LogReturns,
    MarketRegimes,
    MovingAverages,
    QuartileBands,
    RelativeVolatility,
    RollingCorrelations,
    Volatility,
    VolumeActivity,
    add_features,
    build_feature_matrix,
)
from barloom.operators.cleaning import drop_incomplete_rows
from barloom.operators.per_series import POSITION_COL, Scan, scan_series
from barloom.operators.price_checks import filter_valid_series
from tests.awkward_tables import ALL_DAYS, make_panel, generate_random_walk
from tests.compare import assert_same

EXOGENOUS = ["home", "world", "oil", "fx"]
RECIPE = FeatureRecipe(
    "price", EXOGENOUS, volume="volume", vix="vix", indicators="policy_rate"
)


def compute_features(spark, *families, **columns):
    return (
        add_features(make_panel(spark, **columns), DAILY, *families)
        .toArrow()
        .sort_by("dt")
        .to_pydict()
    )


def dataset(spark, symbol="A", seed=0):
    rng = np.random.default_rng(seed)
    prices = {
        name: generate_random_walk(rng, 400) for name in ["price", *EXOGENOUS, "vix"]
    }
    return make_panel(
        spark,
        symbol,
        **prices,
        volume=rng.integers(1, 999, 400),
        policy_rate=np.arange(400) // 50 / 4,
    )


def approx_values(*values):
    return pytest.approx(list(values), abs=1e-6)


def test_lags_log_returns_and_moving_averages(spark):
    result = compute_features(
        spark,
        Lags("x", [1, 0, -2]),
        LogReturns("x"),
        MovingAverages("x", 2),
        x=[100, 110, 99, 99],
    )
    assert result["x_lag_1"] == [None, 100, 110, 99]
    assert result["x_lag_0"] == result["x"]
    assert result["x_lag_-2"] == [99, 99, None, None]
    assert result["x_logreturns"] == approx_values(None, 0.095310, -0.105361, 0)
    assert result["x_ma_2"] == [None, 105, 104.5, 99]
    assert result["x_above_ma_2"] == [0, 1, 0, 0]
    assert not [name for name in result if "spread" in name]


def test_constant_series_is_not_above_moving_average(spark):
    assert set(
        compute_features(spark, MovingAverages("x", 63), x=[0.1] * 100)["x_above_ma_63"]
    ) == {0}


def test_log_return_is_null_on_sign_change(spark):
    result = compute_features(
        spark, LogReturns("x", strict=True), x=[10.0, -5, -10, 20]
    )
    assert result["x_logreturns"] == approx_values(None, None, 0.693147, None)


@pytest.mark.parametrize("bad", [0.0, None, math.nan])
def test_strict_log_returns_error_identifies_invalid_row(spark, bad):
    with pytest.raises(
        SparkRuntimeException, match="missing or zero price.*2022-01-02"
    ):
        add_features(
            make_panel(spark, x=[10.0, bad, 5.0]), DAILY, LogReturns("x", strict=True)
        ).collect()


def test_correlation_is_null_for_constant_window(spark):
    result = compute_features(
        spark, RollingCorrelations("x", "y", 3), x=[1, 2, 3, 3, 3], y=[2, 4, 6, 5, 7]
    )
    assert result["corr_x_y_3"] == approx_values(None, None, 1, 0.866025, None)


def test_ewm_weights_decay_across_missing_values(spark):
    result = compute_features(
        spark,
        VolumeActivity("x", 3),
        Volatility("x", 3, periods_per_year=1),
        x=[1, 2, math.nan, 4],
    )
    assert result["x_ewm_3"] == approx_values(1, 1.666667, 1.666667, 3.363636)
    assert result["x_vol_3"] == approx_values(None, None, None, 1.629063)


def test_quartiles_require_80_percent_window_coverage(spark):
    result = compute_features(spark, QuartileBands("x"), x=list(range(1, 202)))
    assert result["x_q25"] == [None] * 200 + [51]
    assert result["x_q75"] == [None] * 200 + [151]
    assert result["x_above_q75"] == [0] * 200 + [1]


def test_null_difference_counts_as_change_event(spark):
    rates = [13.75, 13.75, 13.25, 13.25, None, 13.25]
    result = compute_features(
        spark, Differences("x", [0, 1]), ChangeEvents("x", 1), x=rates
    )
    assert result["diff_1_x"] == [None, 0, -0.5, 0, None, None]
    assert result["diff_1_x_lag_1"] == [None, None, 0, -0.5, 0, None]
    assert result["x_event"] == [1, 0, 1, 0, 1, 1]
    assert result["x_event_lag_1"] == [None, 1, 0, 1, 0, 1]


def test_market_regimes_use_strict_thresholds_and_ignore_nan(spark):
    result = compute_features(
        spark, MarketRegimes(), vix=[15, 14, 25, 30, 40, 26, math.nan]
    )
    assert result["vix_regime_low"] == [0, 1, 0, 0, 0, 0, 0]
    assert result["vix_regime_high"] == [0, 0, 0, 1, 1, 1, 0]
    assert result["vix_spike"] == [0, 0, 1, 0, 1, 0, 0]
    assert result["vix_calm_down"] == [0, 0, 0, 0, 0, 1, 0]


def test_market_regimes_use_precomputed_returns(spark):
    assert compute_features(
        spark, MarketRegimes("vix", "r"), vix=[20, 20], r=[-0.2, -0.15]
    )["vix_calm_down"] == [1, 0]


def test_month_end_is_last_calendar_day(spark):
    result = compute_features(
        spark, Calendar(), dt=[date(2024, 2, 29), date(2024, 3, 29), date(2024, 3, 31)]
    )
    assert result["weekday"] == [3, 4, 6]
    assert result["is_month_end"] == [1, 0, 1]


def test_supports_special_characters_in_column_names_and_unkeyed_timeline(spark):
    prices_df = (
        make_panel(spark, a=[1.0, 2, 4, 3], b=[2.0, 1, 5, 9])
        .drop("symbol")
        .toDF("the.day", "ABC4.ZZ", "^O`IL=F")
    )
    recipe = FeatureRecipe("ABC4.ZZ", "^O`IL=F", windows=2, lags=1)
    matrix = build_feature_matrix(prices_df, recipe, Timeline((), "the.day")).toArrow()
    assert matrix["corr_log_return_^O`IL=F_logreturns_2"].to_pylist() == approx_values(
        1
    )


def test_add_features_is_idempotent(spark):
    families = (
        Lags("price", 1),
        Volatility("price", 5),
        MovingAverages("price", 5),
        VolumeActivity("vix"),
    )
    features_df = add_features(dataset(spark), DAILY, *families)
    assert_same(add_features(features_df, DAILY, *families), features_df)


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Lags("x", []),
        lambda: Lags("x", [1.5]),
        lambda: LogReturns([]),
        lambda: Differences([]),
        lambda: MovingAverages(""),
        lambda: MovingAverages("x", 0),
        lambda: MovingAverages("unknown"),
        lambda: RollingCorrelations("x", []),
        lambda: RollingCorrelations("", "x"),
        lambda: RollingCorrelations("x", "unknown"),
        lambda: RelativeVolatility(Volatility("x")),
        lambda: Volatility(["x", "unknown"]),
        lambda: VolumeActivity("unknown"),
        lambda: MarketRegimes("unknown"),
        Calendar,
    ],
)
def test_invalid_arguments_are_rejected_before_reading_data(spark, declare):
    unreadable_df = (
        spark.range(1)
        .selectExpr(*["raise_error('read')"] * 4)
        .toDF("symbol", "ts", "x", "Month")
    )
    with pytest.raises(ValueError):
        add_features(unreadable_df, INTRADAY, declare())


def test_recipe_rejects_volume_as_price_column():
    with pytest.raises(ValueError, match="volume"):
        FeatureRecipe("price", ["home", "volume"], volume="volume")


@pytest.mark.parametrize(
    ("recipe", "shape"),
    [
        (RECIPE, (275, 168)),
        (
            FeatureRecipe(
                "price",
                EXOGENOUS,
                volume="volume",
                indicators={"policy_rate": 1},
                lags=[],
            ),
            (275, 164),
        ),
        (FeatureRecipe("price"), (337, 30)),
    ],
)
def test_feature_matrix_shape(spark, recipe, shape):
    assert build_feature_matrix(dataset(spark), recipe).toArrow().shape == shape


def test_return_of_zero_volume_row_is_not_carried_forward(spark):
    prices = generate_random_walk(np.random.default_rng(1), 30)
    df = make_panel(spark, price=prices, volume=[*range(1, 29), 0, 5])
    matrix_df = build_feature_matrix(
        df, FeatureRecipe(volume="volume", windows=2, lags=1)
    )
    assert matrix_df.orderBy(matrix_df.dt.desc()).first().log_return == pytest.approx(
        math.log(prices[-1] / prices[-2])
    )


def test_features_have_no_lookahead_or_cross_series_leakage(spark, small_arrow_batches):
    date_filter = f"dt < DATE '{ALL_DAYS[330]}'"
    expected_df = build_feature_matrix(dataset(spark).filter(date_filter), RECIPE)
    multi_symbol_df = (
        dataset(spark, "B", 1)
        .union(dataset(spark))
        .union(dataset(spark, "C", 2))
        .orderBy("vix")
        .coalesce(1)
    )
    assert_same(
        build_feature_matrix(multi_symbol_df, RECIPE).filter(
            f"symbol = 'A' AND {date_filter}"
        ),
        expected_df,
    )


def test_downstream_filter_does_not_truncate_history(spark):
    volatility_df = add_features(dataset(spark), DAILY, Volatility("price"))
    assert_same(
        volatility_df.filter(f"dt >= DATE '{ALL_DAYS[390]}'"),
        volatility_df.toArrow().sort_by("dt")[390:],
    )


def test_scan_series_rejects_out_of_order_rows(spark):
    df = make_panel(spark, x=[1.0, 2, 3], **{POSITION_COL: [1, 3, 2]}).coalesce(1)
    with pytest.raises(PythonException, match="out of order"):
        scan_series(df, [Scan(lambda position, x: [x], ("x",), ("copy",))]).collect()


def test_feature_matrix_columns_can_be_renamed_and_filtered(spark):
    matrix_df = build_feature_matrix(dataset(spark), RECIPE)
    renamed_df = matrix_df.toDF(*(f"new_{name}" for name in matrix_df.columns))
    assert renamed_df.distinct().filter("new_month = 12").count() == 31


def test_drop_incomplete_rows_keeps_infinities(spark):
    assert [
        row.x
        for row in drop_incomplete_rows(
            make_panel(spark, x=[math.inf, math.nan, None])
        ).collect()
    ] == [math.inf]


@pytest.mark.parametrize("timeline", [DAILY, Timeline(chunk_rows=2)])
def test_invalid_price_drops_only_affected_series(spark, timeline):
    df = make_panel(spark, "GOOD", x=[1.0, -1, 2]).union(
        make_panel(spark, "BAD", x=[1.0, 0, 2])
    )
    assert [row.symbol for row in filter_valid_series(df, timeline, "x").collect()] == [
        "GOOD"
    ] * 3
