"""Tests for the NumPy helpers against pandas, exact arithmetic and published values."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from barloom.functions.distributions import f_upper_tail, unit_root_p_value
from barloom.functions.sliding import rolling_correlations, rolling_quantiles
from barloom.functions.weighted import horizon, weighted_deviation, weighted_mean
from tests import brute_force

NAN = math.nan

value = st.one_of(
    st.just(NAN),
    st.integers(-3, 3).map(float),
    st.integers(-10_000, 10_000).map(lambda n: n / 100),
)
panels = st.lists(
    st.lists(value, min_size=1, max_size=40).map(np.array), min_size=1, max_size=4
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def flatten_series(series: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(
        [np.arange(1, len(values) + 1) for values in series]
    ), np.concatenate(series)


def exact_deviations(values: np.ndarray, span: int) -> list[float]:
    decay, results = Fraction(span - 1, span + 1), []
    count = sum_w = sum_wx = sum_wx2 = sum_w2 = Fraction(0)
    for x in values:
        sum_w = sum_w * decay
        sum_wx = sum_wx * decay
        sum_wx2 = sum_wx2 * decay
        sum_w2 = sum_w2 * decay**2
        if not math.isnan(x):
            count = count + 1
            sum_w = sum_w + 1
            sum_w2 = sum_w2 + 1
            sum_wx = sum_wx + Fraction(x)
            sum_wx2 = sum_wx2 + Fraction(x) ** 2
        results.append(
            math.sqrt((sum_wx2 * sum_w - sum_wx**2) / (sum_w**2 - sum_w2))
            if count >= span
            else NAN
        )
    return results


@hypothesis_settings
@given(panels, st.integers(1, 9))
def test_weighted_mean_matches_pandas(series, span):
    expected = np.concatenate(
        [pd.Series(values).ewm(span=span).mean() for values in series]
    )
    assert_allclose(
        weighted_mean(*flatten_series(series), span=span)[0], expected, atol=1e-12
    )


@hypothesis_settings
@given(panels, st.integers(2, 9))
def test_weighted_deviation_matches_exact_arithmetic(series, span):
    expected = np.concatenate([exact_deviations(values, span) for values in series])
    assert_allclose(
        weighted_deviation(*flatten_series(series), span=span)[0], expected, rtol=1e-11
    )


@pytest.mark.parametrize("span", [1, 5, 22, 63])
def test_weighted_deviation_matches_pandas_on_long_series(span):
    values = np.random.default_rng(1).normal(0, 0.02, 6000)
    values[::37] = NAN
    expected = pd.Series(values).ewm(span=span, min_periods=span).std()
    assert_allclose(
        weighted_deviation(*flatten_series([values]), span=span)[0],
        expected,
        rtol=1e-11,
    )


def test_weighted_deviation_handles_weight_underflow_across_long_gap():
    values = np.array([1, 4, 2, 8, 5, 7, *[NAN] * 2000, 3, 6], dtype=float)
    assert_allclose(
        weighted_deviation(*flatten_series([values]), span=5)[0],
        exact_deviations(values, 5),
        rtol=1e-12,
    )


def test_weighted_deviation_is_invariant_to_constant_offset():
    values = np.random.default_rng(2).integers(0, 8, 300) / 1024
    shifted, baseline = (
        weighted_deviation(*flatten_series([values + offset]), span=22)[0]
        for offset in (1e9, 0)
    )
    assert_allclose(shifted, baseline, rtol=1e-12)
    assert (
        np.nanmax(weighted_deviation(*flatten_series([np.full(300, 0.1)]), span=22)[0])
        == 0
    )


def test_history_beyond_horizon_has_negligible_effect():
    values = np.concatenate(
        [np.random.default_rng(3).normal(0, 5, 100), np.zeros(horizon(63))]
    )
    assert weighted_deviation(*flatten_series([values]), span=63)[0][-1] < 1e-15


@hypothesis_settings
@given(panels, st.integers(1, 12), st.floats(0.1, 1))
def test_rolling_quantiles_match_pandas(series, window_size, coverage):
    min_values = math.ceil(window_size * coverage)
    levels = (0, 0.25, 0.75, 1)
    results = rolling_quantiles(
        *flatten_series(series), levels=levels, rows=window_size, min_values=min_values
    )
    for level, result in zip(levels, results):
        expected = np.concatenate(
            [
                pd.Series(values).rolling(window_size, min_values).quantile(level)
                for values in series
            ]
        )
        assert_allclose(result, expected, atol=1e-12)


@hypothesis_settings
@given(panels, st.integers(1, 7), st.sampled_from([0, 1e7]))
def test_rolling_correlation_matches_per_window_corrcoef(series, window_size, offset):
    position, x = flatten_series(series)
    x, y = x + offset, np.random.default_rng(4).integers(0, 3, len(x)) / 10
    expected = np.full(len(x), NAN)
    for end in np.flatnonzero(position >= window_size):
        xs = x[end + 1 - window_size : end + 1]
        ys = y[end + 1 - window_size : end + 1]
        if np.ptp(xs) > 0 and np.ptp(ys) > 0:
            expected[end] = np.corrcoef(xs - xs[0], ys)[0, 1]
    assert_allclose(
        rolling_correlations(position, x, y, pairs=[(0, 1)], rows=window_size)[0],
        expected,
        atol=1e-12,
    )


@pytest.mark.parametrize(
    ("t_ratio", "expected"),
    [(-19, 0), (-3.43, 0.0100), (-2.861593, 0.05), (-2.57, 0.0994), (2.75, 1)],
)
def test_unit_root_p_values_at_textbook_critical_values(t_ratio, expected):
    assert unit_root_p_value(t_ratio) == pytest.approx(expected, abs=5e-5)


@pytest.mark.parametrize("numerator_df", [1, 5, 22])
@pytest.mark.parametrize("denominator_df", [1, 2, 17, 2800])
def test_f_upper_tail_matches_quadrature(numerator_df, denominator_df):
    for statistic in (0, 1e-12, 0.3, 1, 1.2, 3.9, 40, 1e6):
        args = statistic, numerator_df, denominator_df
        assert f_upper_tail(*args) == pytest.approx(
            brute_force.f_upper_tail(*args), abs=1e-10
        )
