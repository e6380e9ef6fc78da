"""Spark SQL expressions shared by the operators.

Expressions are SQL strings rather than `Column` objects. Each `Column` operation is a call into the
JVM, and for a feature matrix those calls alone take seconds.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Treat values closer than this as equal: the mean of a constant window can differ from its values by rounding error.
COMPARISON_TOLERANCE = 1e-9


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, carets or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """Return a SQL double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def day(value: date | str) -> str:
    """Return a SQL date literal for a date or an ISO date string."""
    return f"DATE {text(str(value))}"


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Build `selectExpr` arguments from a mapping of column names to expressions."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `agg` or `groupBy` from named expressions."""
    return [expr(expression) for expression in to_select_exprs(expressions)]


def without_nan(value: str) -> str:
    """Replace NaN with null. Spark orders NaN above every number, so it is unsafe in comparisons."""
    return f"nanvl({value}, NULL)"


def is_missing(value: str) -> str:
    return f"({value} IS NULL OR isnan({value}))"


def is_finite(value: str) -> str:
    return f"(abs({value}) < double('inf'))"


def is_valid_price(value: str) -> str:
    """Build a predicate for finite, positive prices that can be pushed down to the Parquet scan."""
    return f"({value} > 0 AND {value} < double('inf'))"


def null_unless(condition: str, value: str) -> str:
    return f"IF({condition}, {value}, NULL)"


def to_indicator(condition: str) -> str:
    """Convert a condition to 1 when true and 0 when false or null."""
    return f"IF({condition}, 1, 0)"


def exceeds(value: str, threshold: str) -> str:
    """Build a predicate for `value` exceeding `threshold` by at least `COMPARISON_TOLERANCE`."""
    return f"({value} - {threshold} >= {number(COMPARISON_TOLERANCE)})"


def log_ratio(value: str, base: str) -> str:
    """Return ln(value / base), or null where the ratio is undefined or not positive."""
    return f"ln(try_divide({value}, {base}))"


def is_non_constant(value: str) -> str:
    """Build an aggregate that checks for multiple distinct values. Unlike a variance check, this is exact."""
    return f"(min({value}) < max({value}))"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate for two columns without nulls. It is null if either is constant."""
    correlation = (
        f"try_divide(covar_samp({x}, {y}), stddev_samp({x}) * stddev_samp({y}))"
    )
    return null_unless(f"{is_non_constant(x)} AND {is_non_constant(y)}", correlation)


def hour_number(time: str) -> str:
    """Convert a date or timestamp to wall-clock hours since the Unix epoch."""
    return f"(unix_date(CAST({time} AS DATE)) * 24L + hour({time}))"


def hour_start(time: str) -> str:
    """Truncate to the hour. Unlike `date_trunc`, this ignores the session time zone."""
    return (
        f"timestampadd(HOUR, hour({time}), CAST(CAST({time} AS DATE) AS TIMESTAMP_NTZ))"
    )
