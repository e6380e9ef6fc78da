"""Autocorrelation, cross-correlation and Granger causality tests for daily series.

Each function expects non-null columns and preserves the input partitioning.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from barloom import defaults
from barloom.arguments import RowCounts, normalize_windows, require_columns
from barloom.functions.distributions import f_upper_tail
from barloom.functions.expressions import (
    to_aliased_columns,
    null_unless,
    quote,
    is_non_constant,
)
from barloom.functions.least_squares import compute_r_factor, is_degenerate, lag_matrix
from barloom.operators.per_series import summarize_series
from barloom.timeline import Timeline

# Durbin-Levinson recursion over the `acf` array: each order's last coefficient is derived from the previous order.
# The single-element transform only binds that coefficient to a variable.
_PARTIAL_AUTOCORRELATIONS_SQL = """
    aggregate(
        sequence(0, size(acf) - 1),
        named_struct('phi', CAST(array() AS ARRAY<DOUBLE>), 'error', 1D, 'pacf', CAST(array() AS ARRAY<DOUBLE>)),
        (fit, k) -> transform(
            array(try_divide(
                aggregate(transform(fit.phi, (phi, j) -> phi * acf[k - 1 - j]), acf[k], (rest, term) -> rest - term),
                fit.error)),
            newest -> named_struct(
                'phi', array_append(zip_with(fit.phi, reverse(fit.phi), (a, b) -> a - newest * b), newest),
                'error', fit.error * (1 - newest * newest),
                'pacf', array_append(fit.pacf, newest)))[0],
        fit -> fit.pacf)"""


def autocorrelations(
    df: DataFrame, timeline: Timeline, column: str, max_lag: int = 22
) -> DataFrame:
    """Compute `acf` and the Yule-Walker `pacf` for each `lag_rows` from 1. Both are null for a constant series."""
    return (
        _sum_lagged_products(df, timeline, column, column, max_lag)
        .selectExpr(
            "*",
            f"transform(slice(products, 2, {max_lag}), total -> try_divide(total, scale)) AS acf",
        )
        .selectExpr("*", f"{_PARTIAL_AUTOCORRELATIONS_SQL} AS pacf")
        .selectExpr(
            *timeline.quoted_keys,
            "n_obs",
            "posexplode(arrays_zip(acf, pacf)) AS (place, at_lag)",
        )
        .selectExpr(*timeline.quoted_keys, "place + 1 AS lag_rows", "n_obs", "at_lag.*")
        .filter("lag_rows < n_obs")
    )


def compute_cross_correlations(
    df: DataFrame, timeline: Timeline, follower: str, leader: str, max_lag: int = 22
) -> DataFrame:
    """Compute `ccf` between `follower` and `leader` lagged by `lag_rows`, from lag 0; null if either is constant.

    Each lag averages over its available pairs, using the means and standard deviations of the full series.
    """
    return (
        _sum_lagged_products(df, timeline, follower, leader, max_lag)
        .selectExpr("*", "posexplode(products) AS (lag_rows, total)")
        .filter("lag_rows < n_obs")
        .selectExpr(
            *timeline.quoted_keys,
            "lag_rows",
            "n_obs",
            "try_divide(total / (n_obs - lag_rows), scale / n_obs) AS ccf",
        )
    )


def run_granger_tests(
    df: DataFrame,
    timeline: Timeline,
    effect: str,
    cause: str,
    orders: RowCounts = defaults.LAGS,
    significance: float = defaults.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run an F-test per `lag_order` of whether lags of `cause` improve an autoregressive model of `effect`.
    Orders too large for a series are skipped. `is_significant` is null for a singular or perfect fit.
    """
    require_columns(df, [*timeline.columns, effect, cause])
    orders = normalize_windows(orders, "orders")

    def run_f_tests(
        effect_values: np.ndarray, cause_values: np.ndarray
    ) -> Iterator[dict]:
        for order in orders:
            residual_dof = len(effect_values) - 3 * order - 1
            if residual_dof < 1:
                continue
            effect_lags = lag_matrix(effect_values, order)
            cause_lags = lag_matrix(cause_values, order)
            r_factor = compute_r_factor(
                np.column_stack(
                    [
                        np.ones(len(effect_lags)),
                        effect_lags[:, 1:],
                        cause_lags[:, 1:],
                        effect_lags[:, 0],
                    ]
                )
            )
            row = {"lag_order": order, "n_obs": len(effect_lags)}
            if not is_degenerate(r_factor):
                sums_of_squares = r_factor[order + 1 :, -1] ** 2
                f_statistic = sums_of_squares[:-1].mean() / (
                    sums_of_squares[-1] / residual_dof
                )
                row |= {
                    "f_statistic": f_statistic,
                    "p_value": f_upper_tail(f_statistic, order, residual_dof),
                }
            yield row

    schema = "lag_order int, n_obs bigint, f_statistic double, p_value double"
    results_df = summarize_series(df, timeline, [effect, cause], run_f_tests, schema)
    return results_df.selectExpr("*", f"p_value <= {significance} AS is_significant")


def _sum_lagged_products(
    df: DataFrame, timeline: Timeline, follower: str, leader: str, max_lag: int
) -> DataFrame:
    """Compute, per series, `n_obs`, the sums of mean-centred `products` for lags 0 to `max_lag`, and the
    `scale` that normalises the lag-0 sum to a correlation (null if either column is constant).
    """
    require_columns(df, [*timeline.columns, follower, leader])
    (max_lag,) = normalize_windows(max_lag, "max_lag")
    y = quote(follower)
    x = quote(leader)
    lags = range(max_lag + 1)
    return (
        df.selectExpr(
            *map(quote, timeline.columns),
            f"{y} - {timeline.overall(f'avg({y})')} AS _y",
            f"{x} - {timeline.overall(f'avg({x})')} AS _x0",
        )
        .selectExpr("*", *(f"{timeline.lag('_x0', k)} AS _x{k}" for k in lags[1:]))
        .groupBy(*timeline.quoted_keys)
        .agg(
            *to_aliased_columns(
                n_obs="count(*)",
                products=f"array({', '.join(f'sum(_y * _x{k})' for k in lags)})",
                scale=null_unless(
                    f"{is_non_constant('_y')} AND {is_non_constant('_x0')}",
                    "sqrt(sum(_y * _y)) * sqrt(sum(_x0 * _x0))",
                ),
            )
        )
    )
