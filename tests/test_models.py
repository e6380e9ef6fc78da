"""Tests for return models against reference fits and on out-of-sample dates."""

import math

import numpy as np
import pyarrow as pa
import pytest

from barloom import DAILY
from barloom.models.arimax import fit_arimax
from barloom.models.design import ReturnModel
from barloom.plain_sql import BY_DAY, daily_returns
from tests.awkward_tables import make_panel
from tests.brute_force import query_series


def build_design_matrices(data_dir, ar_order=2):
    """Return the dates, regressors (intercept, AR lags, lagged home and oil returns) and log returns per symbol."""
    terms = ["1", *(BY_DAY.lag("log_return", lag + 1) for lag in range(ar_order))]
    terms += [BY_DAY.lag("home_logreturns"), BY_DAY.lag("oil_logreturns")]
    query = f"SELECT *, [{', '.join(terms)}] AS x FROM ({daily_returns('home', 'oil')}) QUALIFY list_count(x) = len(x)"
    return query_series(query, data_dir, "symbol", "dt", "dt", "x", "log_return")


def rms(errors):
    return math.sqrt(np.mean(np.square(errors)))


def compute_innovations(values, *ma_coefficients):
    result = np.array(values, dtype=float)
    for t in range(len(result)):
        result[t] -= sum(
            coefficient * result[t - lag]
            for lag, coefficient in enumerate(ma_coefficients, 1)
            if lag <= t
        )
    return result


def test_arimax_order_search_recovers_ma_process_without_lookahead(spark):
    shocks = np.random.default_rng(3).normal(size=800)
    returns = np.convolve(shocks, [1, 0.3, 0.7])[:800]
    zero_tail_returns = np.r_[returns[:700], np.zeros(100)]
    df = make_panel(spark, "A", r=returns).union(
        make_panel(spark, "B", r=zero_tail_returns)
    )
    first_fit, second_fit = fit_arimax(
        df, DAILY, ReturnModel("r", 1, {}), range(3), search_ar_order=True
    ).collect()
    assert [first_fit.ma1, first_fit.ma2] == pytest.approx([0.3, 0.7], abs=0.08)
    assert (first_fit.intercept, first_fit.ma1, first_fit.ma2, first_fit.aic) == (
        second_fit.intercept,
        second_fit.ma1,
        second_fit.ma2,
        second_fit.aic,
    )
