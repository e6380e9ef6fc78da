"""ARIMAX models of daily returns, one per series, fitted by conditional least squares.

Returns are already differenced, so the integration order is 0. For fixed moving-average (MA)
coefficients, the residuals are linear in all the others. Only those one or two coefficients need to
be searched, using a coarse-to-fine grid search over the invertible region.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from barloom import defaults
from barloom.functions.expressions import quote
from barloom.functions.least_squares import compute_r_factor, is_degenerate
from barloom.models.design import ReturnModel
from barloom.models.splits import split_each_series
from barloom.operators.per_series import summarize_series
from barloom.timeline import Timeline

MIN_TRAINING_ROWS = 100
MA_BOUND = 0.95

# Grid points per coefficient: for the coarse pass (keyed by MA order), and for each refinement.
COARSE_POINTS = {0: 1, 1: 81, 2: 11}
FINE_POINTS = 9
REFINEMENTS = 2


class _Candidate(NamedTuple):
    aic: float
    ar_order: int
    ma_order: int
    ma: tuple[float, float]


def fit_arimax(
    returns: DataFrame,
    timeline: Timeline,
    model: ReturnModel,
    ma_orders: Iterable[int] = (1,),
    *,
    search_ar_order: bool = False,
    train_percent: int = defaults.TRAIN_PERCENT,
) -> DataFrame:
    """Fit each series on its earliest `train_percent` of rows and forecast the rest one step ahead.

    Selects the model with the lowest training AIC across `ma_orders` (each at most 2) and, with
    `search_ar_order`, all autoregressive orders up to the model's. Returns one row per series with
    the orders, the coefficients (null beyond the selected orders), the error metrics and a
    `forecasts` array. Series with too few training rows or linearly dependent terms are skipped.
    """
    ma_orders = sorted(set(ma_orders))
    if not ma_orders or not set(ma_orders) <= set(COARSE_POINTS):
        raise ValueError(
            f"moving-average orders must be among {list(COARSE_POINTS)}, got {ma_orders}"
        )
    max_ar_order = model.ar_order
    ar_orders = list(range(max_ar_order + 1)) if search_ar_order else [max_ar_order]
    # Put the AR terms last so that every lower order is a leading block of the same regression.
    terms = [*model.exogenous, *model.ar_terms]

    def fit_series(
        day: np.ndarray, is_training: np.ndarray, *columns: np.ndarray
    ) -> Iterator[dict]:
        design = np.column_stack([np.ones(len(day)), *columns])
        n_train = int(is_training.sum())
        if n_train < MIN_TRAINING_ROWS or is_degenerate(
            compute_r_factor(design[:n_train, :-1])
        ):
            return
        best = min(
            _grid_search(design[:n_train], max_ar_order, ar_orders, order)
            for order in ma_orders
        )
        n_regressors = design.shape[1] - 1 - max_ar_order + best.ar_order
        filtered = _apply_inverse_ma_filter(design, np.array([best.ma]))[0]
        coefficients = np.linalg.lstsq(
            filtered[:n_train, :n_regressors], filtered[:n_train, -1]
        )[0]
        residuals = filtered[:, -1] - filtered[:, :n_regressors] @ coefficients
        actual = design[:, -1]
        yield {
            **best._asdict(),
            **dict(zip(["intercept", *terms], coefficients)),
            **dict(zip(["ma1", "ma2"], best.ma[: best.ma_order])),
            "n_train": n_train,
            "n_test": len(day) - n_train,
            "train_rmse": _rms(residuals[:n_train]),
            "test_rmse": _rms(residuals[n_train:]),
            "baseline_rmse": _rms(actual[n_train:] - actual[:n_train].mean()),
            "day": day[n_train:].astype(np.int32),
            "actual": actual[n_train:],
            "forecast": (actual - residuals)[n_train:],
        }

    rows = split_each_series(
        model.rows(returns, timeline), timeline, train_percent
    ).selectExpr(
        "*",
        f"unix_date({quote(timeline.time)}) AS _day",
        "split = 'train' AS _is_training",
    )
    double_columns = [
        "aic",
        "intercept",
        *model.ar_terms,
        "ma1",
        "ma2",
        *model.exogenous,
    ]
    double_columns += ["train_rmse", "test_rmse", "baseline_rmse"]
    schema = (
        "n_train bigint, n_test bigint, ar_order int, ma_order int, "
        + "".join(f"{quote(name)} double, " for name in double_columns)
        + "day array<int>, actual array<double>, forecast array<double>"
    )
    fits = summarize_series(
        rows,
        timeline,
        ["_day", "_is_training", *terms, model.response],
        fit_series,
        schema,
    )
    return fits.selectExpr(
        "* EXCEPT (day, actual, forecast)",
        "arrays_zip(day, actual, forecast) AS forecasts",
    )


def forecast_rows(fits: DataFrame, timeline: Timeline) -> DataFrame:
    """Explode the `forecasts` from `fit_arimax` into one row per series and test date."""
    return fits.selectExpr(*timeline.quoted_keys, "inline(forecasts)").selectExpr(
        *timeline.quoted_keys,
        f"date_from_unix_date(day) AS {quote(timeline.time)}",
        "actual",
        "forecast",
    )


def _grid_search(
    design: np.ndarray, max_ar_order: int, ar_orders: list[int], ma_order: int
) -> _Candidate:
    """Find the AR order and MA coefficients with the lowest AIC for one MA order."""
    n_rows = len(design)
    regressor_counts = design.shape[1] - 1 - max_ar_order + np.array(ar_orders)
    # The grid is uniform in atanh space because the sum of squares has the most curvature near the bound.
    limit = math.atanh(MA_BOUND)
    centre = np.zeros(ma_order)
    radius = limit
    n_points = COARSE_POINTS[ma_order]
    for _ in range(1 + REFINEMENTS * (ma_order > 0)):
        offsets = np.array(
            list(product(np.linspace(-radius, radius, n_points), repeat=ma_order))
        )
        grid = np.clip(centre + offsets, -limit, limit)
        coefficients = _to_invertible_ma_coefficients(grid)
        projected_responses = np.linalg.qr(
            _apply_inverse_ma_filter(design, coefficients), mode="r"
        )[:, :, -1]
        rss = np.cumsum(projected_responses[:, ::-1] ** 2, axis=1)[:, ::-1][
            :, regressor_counts
        ]
        aic = n_rows * np.log(rss / n_rows + np.finfo(float).tiny) + 2 * (
            regressor_counts + ma_order
        )
        point_index, order_index = np.unravel_index(np.argmin(aic), aic.shape)
        centre = grid[point_index]
        radius = 2 * radius / max(n_points - 1, 1)
        n_points = FINE_POINTS
    return _Candidate(
        float(aic[point_index, order_index]),
        ar_orders[order_index],
        ma_order,
        tuple(coefficients[point_index]),
    )


def _to_invertible_ma_coefficients(grid: np.ndarray) -> np.ndarray:
    """Map each grid point to (ma1, ma2) via partial autocorrelations bounded by `MA_BOUND`."""
    pacf = np.clip(np.tanh(grid), -MA_BOUND, MA_BOUND)
    pacf1, pacf2 = np.pad(pacf, ((0, 0), (0, 2 - grid.shape[1]))).T
    return np.column_stack([pacf1 * (1 + pacf2), pacf2])


def _apply_inverse_ma_filter(
    design: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """For each (ma1, ma2), filter every design matrix column x into z[t] = x[t] - ma1 z[t-1] - ma2 z[t-2]."""
    n_rows, n_columns = design.shape
    result = np.tile(design, len(coefficients))
    ma1, ma2 = np.repeat(coefficients, n_columns, axis=0).T.copy()
    has_ma2, lag1, lag2 = ma2.any(), 0.0, 0.0
    for row in result:
        row -= ma1 * lag1
        if has_ma2:
            row -= ma2 * lag2
        lag1, lag2 = row, lag1
    return result.reshape(n_rows, -1, n_columns).transpose(1, 0, 2)


def _rms(errors: np.ndarray) -> float:
    return math.sqrt(np.mean(errors**2))
