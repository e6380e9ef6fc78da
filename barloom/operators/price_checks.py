"""Data quality checks for prices that are invalid for log returns, such as missing values and zeros."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Row

from barloom.arguments import ColumnNames, normalize_names, require_columns
from barloom.functions.expressions import (
    to_select_exprs,
    is_finite,
    is_missing,
    to_aliased_columns,
    null_unless,
    quote,
)
from barloom.timeline import Timeline
from barloom.workspace import write_table


class PriceAudit(NamedTuple):
    """Data quality metrics for one price column. `first_bad` holds the time and keys of the earliest invalid row."""

    price: str
    n_rows: int
    n_missing: int
    n_zero: int
    n_infinite: int
    n_negative: int
    first_bad: Row | None


def classify_bad_price(price: str) -> str:
    """Build a SQL expression that labels a price 'missing' or 'zero', else null. Negative prices are not flagged."""
    return (
        f"CASE WHEN {is_missing(price)} THEN 'missing' WHEN {price} = 0 THEN 'zero' END"
    )


def is_invalid_for_returns(price: str) -> str:
    """Build a SQL predicate that checks whether a price is null, zero or non-finite."""
    return f"({price} IS NULL OR {price} = 0 OR NOT {is_finite(price)})"


def audit_prices(
    df: DataFrame, group_cols: Sequence[str], time: str, price: str = "adj_close"
) -> DataFrame:
    """Compute `n_rows`, `n_missing`, `n_zero`, `n_negative` and `first_bad_{time}` for each group."""
    require_columns(df, [*group_cols, time, price])
    price = quote(price)
    first_bad_expr = (
        f"min({null_unless(f'{classify_bad_price(price)} IS NOT NULL', quote(time))})"
    )
    return df.groupBy(*map(quote, group_cols)).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_missing=f"count_if({is_missing(price)})",
            n_zero=f"count_if({price} = 0)",
            n_negative=f"count_if({price} < 0)",
            **{f"first_bad_{time}": first_bad_expr},
        )
    )


def build_price_metrics(timeline: Timeline, prices: ColumnNames) -> list[Column]:
    """Build one struct of `PriceAudit` metrics per price column, for batch or streaming `DataFrame.observe`."""
    row_key_expr = f"struct({', '.join(map(quote, (timeline.time, *timeline.keys)))})"

    def build_metrics_struct(price: str) -> str:
        fields = {
            "n_rows": "count(*)",
            "n_missing": f"count_if({is_missing(price)})",
            "n_zero": f"count_if({price} = 0)",
            "n_infinite": f"count_if(abs({price}) = double('inf'))",
            "n_negative": f"count_if({price} < 0)",
            "first_bad": f"min({null_unless(is_invalid_for_returns(price), row_key_expr)})",
        }
        return f"struct({', '.join(to_select_exprs(fields))})"

    return to_aliased_columns(
        **{
            price: build_metrics_struct(quote(price))
            for price in normalize_names(prices, "prices")
        }
    )


def write_audited(
    df: DataFrame,
    timeline: Timeline,
    prices: ColumnNames,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
) -> list[PriceAudit]:
    """Write `transform(df)` as a table and audit the input prices in the same pass.

    A check inside an expression is pruned if its column is unused, and skips rows dropped by a
    downstream filter. These metrics are observed right after the scan, so they cover all input rows
    whatever `transform` keeps, unless it simply applies a `limit`. A stage retried after executor
    loss may double-count rows, which affects neither the validation result nor `first_bad`.
    """
    require_columns(df, [*timeline.columns, *normalize_names(prices, "prices")])
    observation = Observation()
    metrics = build_price_metrics(timeline, prices)
    write_table(transform(df.observe(observation, *metrics)), path)
    try:
        metric_values = observation.get
    except Py4JJavaError:
        # Spark optimises away a plan it knows is empty, so no observed metrics are available.
        metric_values = df.agg(*metrics).first().asDict()
    return [
        PriceAudit(price, *metric_values[price])
        for price in normalize_names(prices, "prices")
    ]


def require_valid_prices(audits: Iterable[PriceAudit]) -> None:
    """Raise `ValueError` if any audit found a missing, zero or infinite price."""
    if errors := [
        f"{audit.price} at {audit.first_bad.asDict()}"
        for audit in audits
        if audit.first_bad
    ]:
        raise ValueError(f"missing, zero or infinite prices, first {', '.join(errors)}")


def find_invalid_series(
    df: DataFrame, timeline: Timeline, prices: ColumnNames
) -> DataFrame:
    """Return the keys, `n_bad` and `first_bad` of each series with a missing, zero or infinite price."""
    invalid_df = df.filter(_any_price_invalid(df, prices))
    return invalid_df.groupBy(*timeline.quoted_keys).agg(
        *to_aliased_columns(n_bad="count(*)", first_bad=f"min({quote(timeline.time)})")
    )


def filter_valid_series(
    df: DataFrame, timeline: Timeline, prices: ColumnNames
) -> DataFrame:
    """Return all rows of the series not flagged by `find_invalid_series`."""
    if timeline.chunk_rows is not None:
        return df.join(
            find_invalid_series(df, timeline, prices), list(timeline.keys), "left_anti"
        )
    has_invalid_price = timeline.overall(f"max({_any_price_invalid(df, prices)})")
    return (
        df.selectExpr("*", f"{has_invalid_price} AS _rejected")
        .filter("NOT _rejected")
        .drop("_rejected")
    )


def _any_price_invalid(df: DataFrame, prices: ColumnNames) -> str:
    prices = normalize_names(prices, "prices")
    require_columns(df, prices)
    return " OR ".join(is_invalid_for_returns(quote(price)) for price in prices)
