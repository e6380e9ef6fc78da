"""The augmented Dickey-Fuller (ADF) regression (Said and Dickey, 1984), with a constant.

The first difference of a series is regressed on a constant, the lagged level and lagged differences.
"""

import math
from typing import NamedTuple

import numpy as np

from barloom.functions.least_squares import (
    compute_r_factor,
    is_degenerate,
    lag_matrix,
    residual_sums_of_squares,
)

BLOCK_ROWS = 2048


class UnitRootFit(NamedTuple):
    statistic: float
    used_lag: int
    n_obs: int


def max_lag(n_values: int) -> int:
    """Return the maximum lag order by Schwert's rule, capped by sample size; negative if the series is too short."""
    return min(math.ceil(12 * (n_values / 100) ** 0.25), n_values // 2 - 2)


def factorize_stretch(values: np.ndarray, lags: int) -> np.ndarray:
    """Compute the R factor of the design matrix for a contiguous segment of a series."""
    r_factor = np.empty((0, lags + 3))
    for start in range(0, len(values) - lags - 1, BLOCK_ROWS):
        r_factor = compute_r_factor(
            r_factor,
            _build_design_matrix(values[start : start + BLOCK_ROWS + lags + 1], lags),
        )
    return r_factor


def fit_from_factor(
    r_factor: np.ndarray, head: np.ndarray, n_values: int, *, search: bool = True
) -> UnitRootFit | None:
    """Run the ADF test from a full series' R factor and leading values. Return None if the fit is degenerate.

    Every lower lag order is a leading submatrix of the factor, so one factor ranks them all by AIC.
    The selected order is then refitted with the initial rows that only higher orders had to exclude.
    """
    if is_degenerate(r_factor):
        return None
    lags = r_factor.shape[1] - 3
    used_lag = lags
    if search:
        aic = (n_values - 1 - lags) * np.log(
            residual_sums_of_squares(r_factor)[2:]
        ) + 2 * np.arange(lags + 1)
        used_lag = int(np.argmin(aic))
    column_order = [0, *range(2, used_lag + 2), 1, -1]
    refit = compute_r_factor(
        r_factor[:, column_order],
        _build_design_matrix(head[: lags + 1], used_lag)[:, column_order],
    )
    n_obs = n_values - 1 - used_lag
    residual_std = abs(refit[-1, -1]) / math.sqrt(n_obs - used_lag - 2)
    return UnitRootFit(
        float(np.sign(refit[-2, -2]) * refit[-2, -1] / residual_std), used_lag, n_obs
    )


def fit_series(values: np.ndarray, lags: int | None = None) -> UnitRootFit | None:
    """Run the ADF test on one series, selecting the lag order by AIC unless `lags` is given."""
    lag_limit = max_lag(len(values)) if lags is None else lags
    if lag_limit < 0 or not np.isfinite(values).all():
        return None
    return fit_from_factor(
        factorize_stretch(values, lag_limit), values, len(values), search=lags is None
    )


def _build_design_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build the design matrix: constant, lagged level, `lags` lagged differences and the current difference."""
    diffs = lag_matrix(np.diff(values), lags)
    return np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )
