"""Least-squares return models, one per series, fitted and scored from Gram matrices.

Spark sums the pairwise products of all terms per period, and a cumulative sum gives each period the
totals of all earlier ones. However often a model is refitted, the rows are read once, and only a
small matrix per fit is sent to Python.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom import defaults
from barloom.functions.expressions import to_aliased_columns, quote
from barloom.models.design import ReturnModel
from barloom.models.splits import split_each_series
from barloom.timeline import Timeline

MIN_TRAINING_ROWS = 30
ERROR_METRICS = ("train_rmse", "test_rmse", "baseline_rmse")

# Terms are treated as linearly dependent if their normalized Gram matrix has an eigenvalue below this.
SINGULARITY_TOLERANCE = 1e-12


def fit_holdout(
    returns: DataFrame,
    timeline: Timeline,
    model: ReturnModel,
    train_percent: int = defaults.TRAIN_PERCENT,
) -> DataFrame:
    """Fit on the earliest `train_percent` of each series and score on the rest; see `score_periods`."""
    rows = split_each_series(model.rows(returns, timeline), timeline, train_percent)
    periods = Timeline(timeline.keys, "is_test")
    return score_periods(
        rows.selectExpr("*", "split = 'test' AS is_test"), periods, model
    ).drop("is_test")


def walk_forward(
    returns: DataFrame, timeline: Timeline, model: ReturnModel
) -> DataFrame:
    """Refit before every calendar month (`month_start`) and score on that month; see `score_periods`."""
    rows = model.rows(returns, timeline).selectExpr(
        "*", f"trunc({quote(timeline.time)}, 'MONTH') AS month_start"
    )
    return score_periods(rows, Timeline(timeline.keys, "month_start"), model)


def score_periods(rows: DataFrame, periods: Timeline, model: ReturnModel) -> DataFrame:
    """Score each period of `model.rows` using a model fitted on all earlier periods of its series.

    Returns the keys, the period, `n_train`, `n_test`, `intercept`, one coefficient per term and the
    root mean squared errors; the baseline always predicts the training mean. Periods with too few
    training rows or no unique solution are skipped.
    """
    factors = ["1D", *map(quote, (*model.terms, model.response))]
    sums = {
        f"_sum_{i}": f"sum({a} * {b})"
        for i, (a, b) in enumerate(combinations_with_replacement(factors, 2))
    }
    prior_sums = ", ".join(periods.earlier(f"sum({name})") for name in sums)
    moments = (
        rows.groupBy(*map(quote, periods.columns))
        .agg(*to_aliased_columns(**sums))
        .selectExpr(
            *map(quote, periods.columns),
            f"array({prior_sums}) AS train",
            f"array({', '.join(sums)}) AS test",
        )
        .selectExpr("*", "bigint(train[0]) AS n_train", "bigint(test[0]) AS n_test")
        .filter(f"n_train >= {MIN_TRAINING_ROWS}")
    )
    passthrough_columns = [*periods.columns, "n_train", "n_test"]
    result_columns = ["intercept", *model.terms, *ERROR_METRICS]
    size = len(factors)

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train_gram = _build_symmetric_matrices(batch["train"], size)
            test_gram = _build_symmetric_matrices(batch["test"], size)
            is_solvable = _is_nonsingular(train_gram[:, :-1, :-1])
            results = _solve_and_score(train_gram[is_solvable], test_gram[is_solvable])
            yield pa.record_batch(
                [
                    *batch.select(passthrough_columns).filter(is_solvable).columns,
                    *results.T,
                ],
                [*passthrough_columns, *result_columns],
            )

    fields = [
        *(moments.schema[name] for name in passthrough_columns),
        *(StructField(name, DoubleType()) for name in result_columns),
    ]
    return moments.mapInArrow(solve_batches, StructType(fields))


def _build_symmetric_matrices(upper_triangles: pa.ListArray, size: int) -> np.ndarray:
    matrices = np.empty((len(upper_triangles), size, size))
    row, column = np.triu_indices(size)
    matrices[:, row, column] = matrices[:, column, row] = (
        upper_triangles.flatten().to_numpy().reshape(-1, len(row))
    )
    return matrices


def _is_nonsingular(gram: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("nii->ni", gram))
    norms[norms == 0] = 1
    return (
        np.linalg.eigvalsh(gram / norms[:, :, None] / norms[:, None, :])[:, 0]
        > SINGULARITY_TOLERANCE
    )


def _solve_and_score(train_gram: np.ndarray, test_gram: np.ndarray) -> np.ndarray:
    """Return the coefficients followed by the `ERROR_METRICS` for each pair of train and test Gram matrices."""
    coefficients = np.linalg.solve(train_gram[:, :-1, :-1], train_gram[:, :-1, -1:])[
        :, :, 0
    ]
    baseline = np.zeros_like(coefficients)
    baseline[:, 0] = train_gram[:, 0, -1] / train_gram[:, 0, 0]

    def rmse(gram: np.ndarray, weights: np.ndarray) -> np.ndarray:
        residual_weights = np.column_stack([-weights, np.ones(len(weights))])
        return np.sqrt(
            np.einsum("ni,nij,nj->n", residual_weights, gram, residual_weights).clip(
                min=0
            )
            / gram[:, 0, 0]
        )

    return np.column_stack(
        [
            coefficients,
            rmse(train_gram, coefficients),
            rmse(test_gram, coefficients),
            rmse(test_gram, baseline),
        ]
    )
