"""Distributed unit-root tests for many series of arbitrary length."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom import defaults
from barloom.arguments import ColumnNames, normalize_names, require_columns
from barloom.functions.distributions import unit_root_p_value
from barloom.functions.expressions import is_missing, quote
from barloom.functions.least_squares import compute_r_factor
from barloom.functions.unit_root import (
    UnitRootFit,
    factorize_stretch,
    fit_from_factor,
    fit_series,
    max_lag,
)
from barloom.operators.chunking import (
    CHUNK_COL,
    IS_OVERLAP_COL,
    SERIES_ROWS_COL,
    split_series,
)
from barloom.operators.per_series import (
    build_keyed_schema,
    summarize_series,
    with_group_keys,
)
from barloom.timeline import Timeline

FIT_FIELDS = (
    "series string, statistic double, p_value double, used_lag int, n_obs bigint"
)

# About 3,000 years of one-second bars. Used to size the chunk overlap before series lengths are known.
MAX_SERIES_ROWS = 10**11

FACTOR_FIELDS = "n_values bigint, width int, factor array<double>, head array<double>"
CHUNKS_PER_FOLD = 1024


def run_adf_tests(
    df: DataFrame,
    timeline: Timeline,
    columns: ColumnNames,
    *,
    lags: int | None = None,
    significance: float = defaults.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test, with a constant term, on each column of each series.

    The lag order is selected by AIC unless `lags` is set. Returns the keys, `series`, `statistic`,
    `p_value`, `used_lag`, `n_obs`, the `stationarity` label and `status`. A series that is too
    short, has a gap, or gives a singular or perfect fit is marked 'untestable' with null results.
    Leading nulls do not count as a gap.
    """
    columns = normalize_names(columns, "columns")
    require_columns(df, [*timeline.columns, *columns])
    if lags is not None and lags < 0:
        raise ValueError(f"lags must not be negative, got {lags}")

    def fit_columns(*series: np.ndarray) -> Iterator[dict]:
        for name, values in zip(columns, series):
            yield _fit_to_row(name, fit_series(_trim_leading_nans(values), lags))

    if timeline.chunk_rows is None:
        fits = summarize_series(df, timeline, columns, fit_columns, FIT_FIELDS)
    else:
        fits = reduce(
            DataFrame.union,
            (_fit_in_chunks(df, timeline, column, lags) for column in columns),
        )
    return fits.selectExpr(
        "*",
        f"{_classify_stationarity(significance)} AS stationarity",
        "IF(p_value IS NULL, 'untestable', 'ok') AS status",
    )


def pivot_adf_report(
    report: DataFrame, timeline: Timeline, columns: ColumnNames
) -> DataFrame:
    """Pivot a `run_adf_tests` report for display, with three `info` rows per key and a string column per series.

    Numbers are formatted to exactly four decimal places. An untestable series is null in all three rows.
    """
    statistic, p_value = (
        f"string(try_cast({name} AS decimal(38, 4)))"
        for name in ("statistic", "p_value")
    )
    measures = (
        f"'statistics', {statistic}, 'p-value', {p_value}, 'stationarity', stationarity"
    )
    return (
        report.selectExpr(
            *timeline.quoted_keys, "series", f"stack(3, {measures}) AS (info, shown)"
        )
        .groupBy(*timeline.quoted_keys, "info")
        .pivot("series", list(normalize_names(columns, "columns")))
        .agg(F.max("shown"))
    )


def integration_orders(
    df: DataFrame,
    timeline: Timeline,
    column: str,
    *,
    max_diffs: int = 2,
    significance: float = defaults.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Difference each series until it is stationary or untestable, at most `max_diffs` times.

    Returns the keys along with `n_diffs`, `statistic` and `status` from the last test.
    """
    require_columns(df, [*timeline.columns, column])

    def difference_and_fit(values: np.ndarray) -> Iterator[dict]:
        for n_diffs in range(max_diffs + 1):
            row = _fit_to_row(column, fit_series(np.diff(values, n_diffs)))
            if row.get("p_value", 0) <= significance:
                break
        yield row | {"n_diffs": n_diffs}

    fits = summarize_series(
        df,
        timeline,
        [column],
        difference_and_fit,
        "n_diffs int, statistic double, p_value double",
    )
    return fits.selectExpr(
        "* EXCEPT (p_value)",
        f"coalesce({_classify_stationarity(significance)}, 'untestable') AS status",
    )


def _classify_stationarity(significance: float) -> str:
    return f"CASE WHEN p_value <= {significance} THEN 'stationary' WHEN p_value IS NOT NULL THEN 'non-stationary' END"


def _fit_to_row(series_name: str, fit: UnitRootFit | None) -> dict:
    if fit is None:
        return {"series": series_name}
    return {
        "series": series_name,
        "p_value": unit_root_p_value(fit.statistic),
        **fit._asdict(),
    }


def _fit_in_chunks(
    df: DataFrame, timeline: Timeline, column: str, lags: int | None
) -> DataFrame:
    """Fit each series by computing a triangular R factor per chunk and merging them in a two-level tree reduction."""
    keys = timeline.keys
    fit_schema = StructType.fromDDL(FIT_FIELDS)
    factor_schema = StructType.fromDDL(FACTOR_FIELDS)
    arrow_fit_schema = to_arrow_schema(fit_schema)
    arrow_factor_schema = to_arrow_schema(factor_schema)

    def factorize_chunk(
        values: np.ndarray, is_overlap: np.ndarray, series_rows: np.ndarray
    ) -> Iterator[dict]:
        if is_full_series := np.isnan(series_rows[0]):
            values = _trim_leading_nans(values)
        n_values = len(values) if is_full_series else int(series_rows[0])
        max_lag_order = max(max_lag(n_values), 0) if lags is None else lags
        excess_overlap = int(is_overlap.sum()) - max_lag_order - 1
        yield {
            "n_values": n_values,
            "width": max_lag_order + 3,
            "factor": factorize_stretch(
                values[max(excess_overlap, 0) :], max_lag_order
            ).ravel(),
            # The overlap can only be too short when it reaches the start of the series.
            "head": values[: max_lag_order + 1 if excess_overlap < 0 else 0],
        }

    def merge_chunk_group(factors: pa.Table) -> pa.Table:
        return with_group_keys(
            pa.Table.from_pylist([_merge_factors(factors)], arrow_factor_schema),
            factors,
            keys,
        )

    def merge_and_fit(factors: pa.Table) -> pa.Table:
        n_values, width, factor, head = _merge_factors(factors).values()
        fit = fit_from_factor(
            factor.reshape(-1, width), head, n_values, search=lags is None
        )
        return with_group_keys(
            pa.Table.from_pylist([_fit_to_row(column, fit)], arrow_fit_schema),
            factors,
            keys,
        )

    lookback = 1 + (max_lag(MAX_SERIES_ROWS) if lags is None else lags)
    projected_df = df.selectExpr(*map(quote, (*timeline.columns, column)))
    chunked_df, chunk_timeline = split_series(
        projected_df, timeline, lookback, starts_at=f"NOT {is_missing(quote(column))}"
    )
    return (
        summarize_series(
            chunked_df,
            chunk_timeline,
            [column, IS_OVERLAP_COL, SERIES_ROWS_COL],
            factorize_chunk,
            FACTOR_FIELDS,
        )
        .selectExpr("*", f"{CHUNK_COL} DIV {CHUNKS_PER_FOLD} AS _stretch")
        .groupBy(*timeline.quoted_keys, "_stretch")
        .applyInArrow(merge_chunk_group, build_keyed_schema(df, keys, factor_schema))
        .groupBy(*timeline.quoted_keys)
        .applyInArrow(merge_and_fit, build_keyed_schema(df, keys, fit_schema))
    )


def _merge_factors(factors: pa.Table) -> dict:
    """Merge multiple `FACTOR_FIELDS` rows from the same series into one."""
    width = factors["width"][0].as_py()
    return {
        "n_values": factors["n_values"][0].as_py(),
        "width": width,
        "factor": compute_r_factor(
            factors["factor"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        ).ravel(),
        "head": max((head.values.to_numpy() for head in factors["head"]), key=len),
    }


def _trim_leading_nans(values: np.ndarray) -> np.ndarray:
    return values[np.argmax(~np.isnan(values)) :]
