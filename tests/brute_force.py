"""Brute-force reference implementations of statistics that cannot be expressed in SQL."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.compare import assert_same, run_sql


def query_series(
    query: str, data_dir: str, keys: str, time_col: str, *columns: str
) -> list[tuple]:
    """Run `query` and return one tuple per series: its key tuple, then a time-ordered array for each column."""
    list_aggs = ", ".join(f"list({column} ORDER BY {time_col})" for column in columns)
    table = run_sql(f"SELECT {keys}, {list_aggs} FROM ({query}) GROUP BY ALL", data_dir)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        (row[: -len(columns)], *map(np.array, row[-len(columns) :])) for row in rows
    ]


def assert_rows(result_df: DataFrame, rows: list[tuple]) -> None:
    """Assert that `result_df` matches the expected `rows`, given as tuples in its column order."""
    actual = result_df.toArrow()
    assert rows, "nothing is expected"
    records = [dict(zip(actual.column_names, row, strict=True)) for row in rows]
    assert_same(actual, pa.Table.from_pylist(records, actual.schema))


def fit_least_squares(
    regressors: np.ndarray, response: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the OLS coefficients and residual sum of squares."""
    coefficients = np.linalg.lstsq(regressors, response)[0]
    return coefficients, float(np.sum((response - regressors @ coefficients) ** 2))


def has_full_rank(*columns: np.ndarray) -> bool:
    matrix = np.column_stack(columns)
    return np.linalg.matrix_rank(matrix) == matrix.shape[1]


def build_lags(values: np.ndarray, n_lags: int, rows: int) -> list[np.ndarray]:
    """Return lags 1 through `n_lags` of the last `rows` values."""
    return [
        values[len(values) - rows - lag : len(values) - lag]
        for lag in range(1, n_lags + 1)
    ]


def reference_dickey_fuller(values: np.ndarray, fixed_lag: int | None = None) -> tuple:
    """Run the augmented Dickey-Fuller test, fitting each candidate lag order separately.

    Return the statistic, p-value, lag order, observation count, verdict and status.
    """
    n, diffs = len(values), np.diff(values)

    def build_regression(n_lags: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
        level = values[-rows - 1 : -1]
        return (
            np.column_stack(
                [level - level.mean(), np.ones(rows), *build_lags(diffs, n_lags, rows)]
            ),
            diffs[-rows:],
        )

    max_lag = (
        min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
        if fixed_lag is None
        else fixed_lag
    )
    n_common = n - 1 - max_lag
    if n < 4 or not has_full_rank(*build_regression(max_lag, n_common)):
        return None, None, None, None, None, "untestable"
    aic = [
        n_common
        * math.log(fit_least_squares(*build_regression(n_lags, n_common))[1] / n_common)
        + 2 * n_lags
        for n_lags in range(max_lag + 1)
    ]
    n_lags = aic.index(min(aic)) if fixed_lag is None else fixed_lag
    n_obs = n - 1 - n_lags
    regressors, response = build_regression(n_lags, n_obs)
    coefficients, rss = fit_least_squares(regressors, response)
    t = coefficients[0] / math.sqrt(
        rss / (n_obs - n_lags - 2) * np.sum(np.linalg.pinv(regressors)[0] ** 2)
    )

    z = (
        2.1659 + 1.4412 * t + 0.038269 * t**2
        if t <= -1.61
        else 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
    )
    p = 0.0 if t < -18.83 else 1.0 if t > 2.74 else (1 + math.erf(z / math.sqrt(2))) / 2
    return t, p, n_lags, n_obs, "stationary" if p <= 0.05 else "non-stationary", "ok"


def f_upper_tail(statistic: float, numerator_df: int, denominator_df: int) -> float:
    """Compute the F survival function by quadrature, using a trigonometric substitution for a smooth integrand."""
    nodes, weights = _QUADRATURE

    def integrate(start: float, end: float) -> float:
        angle = start + (nodes + 1) / 2 * (end - start)
        return (
            (end - start)
            * weights
            @ (
                np.sin(angle) ** (numerator_df - 1)
                * np.cos(angle) ** (denominator_df - 1)
            )
        )

    lower_limit = math.atan(math.sqrt(numerator_df * statistic / denominator_df))
    return integrate(lower_limit, math.pi / 2) / integrate(0, math.pi / 2)


_QUADRATURE = np.polynomial.legendre.leggauss(400)
