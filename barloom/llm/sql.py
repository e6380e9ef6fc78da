"""Spark SQL helpers that stay fast on skewed keys and on very long texts and arrays."""

from pyspark.sql import DataFrame

from barloom.functions.expressions import to_aliased_columns


def aggregate_by_key(rows: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    """Aggregate by `keys` so that the result can be joined back to skewed input efficiently.

    Adaptive query execution handles join skew only when both sides are plain shuffles. The keys are
    therefore emitted as aggregates, which forces Spark to reshuffle the result for the join.
    """
    grouped = rows.groupBy(*to_aliased_columns(**{f"_{key}": key for key in keys}))
    return grouped.agg(
        *to_aliased_columns(**{key: f"first({key})" for key in keys}, **aggregates)
    ).select(*keys, *aggregates)


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in the SQL expression `body`. The value is evaluated once, even if used in a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running(array_expr: str, combine_expr: str) -> str:
    """Build a SQL expression for the inclusive prefix scan of an array of non-negative integers.

    `combine_expr` is an expression in `x` and `y`. Each pass doubles the window that a total covers;
    appending totals one at a time would be quadratic.
    """
    stride = "shiftleft(1, pass)"
    shifted_totals = (
        f"concat(array_repeat(0, {stride}), slice(totals, 1, size(totals) - {stride}))"
    )
    step = f"IF(size(totals) <= {stride}, totals, zip_with(totals, {shifted_totals}, (x, y) -> {combine_expr}))"
    return f"aggregate(sequence(0, 30), CAST({array_expr} AS array<int>), (totals, pass) -> {step})"
