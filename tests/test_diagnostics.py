"""Check unit-root tests, autocorrelations and Granger tests against per-series reference regressions."""

import math
from dataclasses import replace

import numpy as np
import pytest

from barloom import DAILY, INTRADAY
from barloom.operators.stationarity import run_adf_tests, pivot_adf_report
from barloom.plain_sql import DEDUPLICATED_FEED, HAS_VALID_PRICE, MARKETS, daily_returns
from barloom.plans import diagnostics, intraday
from tests.awkward_tables import make_panel
from tests.brute_force import (
    assert_rows,
    reference_dickey_fuller,
    f_upper_tail,
    has_full_rank,
    build_lags,
    fit_least_squares,
    query_series,
)

PRICED_BARS = f"SELECT * FROM daily_bars WHERE {HAS_VALID_PRICE}"


def non_null_returns_sql(*markets):
    return f"SELECT * FROM ({daily_returns(*markets)}) WHERE log_return IS NOT NULL"


def test_adf_on_prices_and_returns(spark, data_dir):
    expected = [
        (*key, name, *reference_dickey_fuller(values))
        for key, prices in query_series(
            PRICED_BARS, data_dir, "symbol", "dt", "adj_close"
        )
        for name, values in [
            ("adj_close", prices),
            ("log_return", np.log(prices[1:] / prices[:-1])),
        ]
    ]
    assert_rows(diagnostics.adf_test(spark, data_dir), expected)


def test_adf_on_log_volume_by_year(spark, data_dir):
    series = query_series(
        "SELECT * FROM daily_bars WHERE volume > 0",
        data_dir,
        "symbol, year(dt)",
        "dt",
        "ln(volume)",
    )
    assert_rows(
        diagnostics.adf_by_year(spark, data_dir),
        [(*key, *reference_dickey_fuller(x)) for key, x in series],
    )


@pytest.mark.parametrize("chunk_rows", [20, 700, INTRADAY.chunk_rows])
def test_intraday_adf_matches_reference_regardless_of_chunk_size(
    spark, data_dir, chunk_rows
):
    series = query_series(
        f"SELECT * FROM {DEDUPLICATED_FEED} WHERE {HAS_VALID_PRICE}",
        data_dir,
        "symbol",
        "ts",
        "ln(adj_close)",
    )
    result = intraday.intraday_adf(
        spark, data_dir, timeline=replace(INTRADAY, chunk_rows=chunk_rows)
    )
    assert_rows(
        result, [(*key, *reference_dickey_fuller(values)) for key, values in series]
    )


def test_integration_orders(spark, data_dir):
    series_sql = f"""
        SELECT 'price' AS kind, symbol, dt, ln(adj_close) AS x FROM ({PRICED_BARS})
        UNION ALL SELECT 'indicator', * FROM indicator_obs WHERE isfinite(obs_value)"""
    expected = []
    for key, values in query_series(series_sql, data_dir, "kind, symbol", "dt", "x"):
        for n_diffs in range(3):
            statistic, _, _, _, stationarity, _ = reference_dickey_fuller(
                np.diff(values, n_diffs)
            )
            if stationarity != "non-stationary":
                break
        expected.append((*key, n_diffs, statistic, stationarity or "untestable"))
    assert_rows(diagnostics.integration_order(spark, data_dir), expected)


@pytest.mark.parametrize(
    "timeline", [DAILY, replace(DAILY, chunk_rows=90)], ids=["whole", "chunked"]
)
def test_adf_classifies_synthetic_series(spark, timeline):
    noise = np.random.default_rng(5).normal(size=400)
    columns = {
        "noise": noise,
        "walk": noise.cumsum(),
        "constant": np.full(400, 0.1),
        "straight": 10 + np.arange(400) / 100,
        "late_step": np.r_[np.zeros(397), np.ones(3)],
        "gap": np.where(np.arange(400) == 200, math.nan, noise),
    }
    report = run_adf_tests(make_panel(spark, **columns), timeline, columns)
    stationarity_row = (
        pivot_adf_report(report, timeline, columns)
        .filter("info = 'stationarity'")
        .first()
    )
    assert stationarity_row[2:] == (
        "stationary",
        "non-stationary",
        None,
        None,
        None,
        None,
    )


@pytest.mark.parametrize("lags", [0, 3])
def test_adf_with_fixed_lag_order(spark, lags):
    random_walk = np.random.default_rng(6).normal(size=60).cumsum()
    report = run_adf_tests(make_panel(spark, x=random_walk), DAILY, "x", lags=lags)
    assert_rows(report, [("A", "x", *reference_dickey_fuller(random_walk, lags))])


def test_adf_requires_at_least_four_observations(spark):
    panel = make_panel(spark, "THREE", x=[1, 3, 2]).union(
        make_panel(spark, "FOUR", x=[1, 3, 2, 7])
    )
    assert_rows(
        run_adf_tests(panel, DAILY, "x").select("symbol", "status"),
        [("THREE", "untestable"), ("FOUR", "ok")],
    )


def test_autocorrelations(spark, data_dir):
    expected = []
    for key, returns in query_series(
        non_null_returns_sql(), data_dir, "symbol", "dt", "log_return"
    ):
        n = len(returns)
        centred = returns - returns.mean()
        products = np.correlate(centred, centred, "full")[n - 1 :]
        for lag in range(1, min(23, n)):
            acf = pacf = None
            if np.ptp(returns) > 0:
                distances = np.abs(np.subtract.outer(range(lag), range(lag)))
                acf = products[lag] / products[0]
                pacf = np.linalg.solve(products[distances], products[1 : lag + 1])[-1]
            expected.append((*key, lag, n, acf, pacf))
    assert_rows(diagnostics.return_autocorrelation(spark, data_dir), expected)


def reference_granger(effect, cause, order):
    n_obs = len(effect) - order
    residual_dof = len(effect) - 3 * order - 1
    x_restricted = np.column_stack([np.ones(n_obs), *build_lags(effect, order, n_obs)])
    x_full = np.column_stack([x_restricted, *build_lags(cause, order, n_obs)])
    if not has_full_rank(x_full, effect[order:]):
        return order, n_obs, None, None, None
    rss_restricted, rss_full = (
        fit_least_squares(x, effect[order:])[1] for x in (x_restricted, x_full)
    )
    statistic = (rss_restricted - rss_full) / order / (rss_full / residual_dof)
    p_value = f_upper_tail(statistic, order, residual_dof)
    return order, n_obs, statistic, p_value, bool(p_value <= 0.05)


def test_granger_causality(spark, data_dir):
    expected = [
        (*key, MARKETS[name], *reference_granger(effect, cause, order))
        for name in ("home", "world", "oil", "fx")
        for key, effect, cause in query_series(
            non_null_returns_sql(name),
            data_dir,
            "symbol",
            "dt",
            "log_return",
            f"{name}_logreturns",
        )
        for order in (1, 5, 22)
        if len(effect) - 3 * order - 1 >= 1
    ]
    assert_rows(diagnostics.granger_causality(spark, data_dir), expected)
