"""Projections and filters for missing values, invalid prices, trading volume and date ranges."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from barloom import defaults
from barloom.functions.expressions import (
    to_select_exprs,
    day,
    is_finite,
    is_valid_price,
    null_unless,
    quote,
    without_nan,
)

# Date bounds of a request or spec, using the defaults when `start_date` or `end_date` is null.
START_OR_DEFAULT = f"coalesce(start_date, {day(defaults.START_DATE)})"
END_OR_DEFAULT = f"coalesce(end_date, {day(defaults.END_DATE)})"


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like `withColumns`, using SQL expressions. Replaced columns keep their position."""
    if not expressions:
        return df
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *to_select_exprs(expressions))
    select_exprs = {name: quote(name) for name in df.columns} | dict(
        zip(expressions, to_select_exprs(expressions))
    )
    return df.selectExpr(*select_exprs.values())


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null in the floating-point columns among `columns` (default: all)."""
    selected_cols = set(df.columns if columns is None else columns)
    return with_expressions(
        df,
        {
            name: without_nan(quote(name))
            for name in _get_float_columns(df)
            if name in selected_cols
        },
    )


def nullify_non_finite(df: DataFrame, column: str = "adj_close") -> DataFrame:
    """Replace NaN and infinite values in `column` with null, keeping all rows."""
    return with_expressions(
        df, {column: null_unless(is_finite(quote(column)), quote(column))}
    )


def nullify_invalid_prices(df: DataFrame, price: str = "adj_close") -> DataFrame:
    """Replace non-finite or non-positive prices with null, keeping all rows."""
    return with_expressions(
        df, {price: null_unless(is_valid_price(quote(price)), quote(price))}
    )


def filter_valid_prices(df: DataFrame, price: str = "adj_close") -> DataFrame:
    """Return rows with a finite, positive price."""
    return df.filter(is_valid_price(quote(price)))


def filter_positive_volume(df: DataFrame, volume: str = "volume") -> DataFrame:
    """Return rows with a positive volume, excluding null and NaN."""
    return nan_to_null(df, [volume]).filter(f"{quote(volume)} > 0")


def to_log_volume(df: DataFrame, volume: str = "volume") -> DataFrame:
    """Filter to rows with positive volume, drop the volume column and append `log_volume`."""
    other_cols = [quote(name) for name in df.columns if name != volume]
    return filter_positive_volume(df, volume).selectExpr(
        *other_cols, f"ln({quote(volume)}) AS log_volume"
    )


def in_date_range(
    start: date | None = None, end: date | None = None, time: str = "dt"
) -> str:
    """Build the SQL predicate `start <= time < end`, using the default date for an omitted bound."""
    start = start or defaults.START_DATE
    end = end or defaults.END_DATE
    return f"({quote(time)} >= {day(start)} AND {quote(time)} < {day(end)})"


def is_complete(df: DataFrame) -> str:
    """Build a SQL predicate that checks no column of `df` is null or NaN. Infinite values are allowed."""
    float_cols = _get_float_columns(df)
    value_exprs = [
        without_nan(quote(name)) if name in float_cols else quote(name)
        for name in df.columns
    ]
    return " AND ".join(f"{expr} IS NOT NULL" for expr in value_exprs)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    # Use one predicate per column instead of `dropna`: the optimiser duplicates a multi-column constraint
    # for every combination of column aliases, which runs out of memory on a wide feature matrix.
    return df.filter(is_complete(df))


def _get_float_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
