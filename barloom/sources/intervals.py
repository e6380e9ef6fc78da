"""Resample daily bars to each request's interval, using raw or dividend-adjusted prices."""

from pyspark.sql import DataFrame

from barloom.functions.expressions import is_finite, to_aliased_columns, null_unless
from barloom.operators.cleaning import (
    END_OR_DEFAULT,
    START_OR_DEFAULT,
    with_expressions,
)
from barloom.partitioning import SALT_COL, skew_join_with_salt
from barloom.sources.requests import IN_RANGE, filter_requested_bars
from barloom.sources.tables import BAR_VALUES
from barloom.workspace import save_table, write_table

# Start of the period containing `dt`: the day itself, Monday of its week, or the first of its month or quarter.
PERIOD_STARTS = {
    "1d": "dt",
    "1wk": "trunc(dt, 'WEEK')",
    "1mo": "trunc(dt, 'MONTH')",
    "3mo": "trunc(dt, 'QUARTER')",
}

_REJECTION_REASON = f"""
    CASE WHEN symbol IS NULL THEN 'no_symbol'
         WHEN bar_interval NOT IN {tuple(PERIOD_STARTS)} THEN 'unknown_interval'
         WHEN start_date >= end_date THEN 'empty_range'
    END"""


def serve_at_intervals(requests: DataFrame, bars: DataFrame, out_dir: str) -> DataFrame:
    """Save the resampled bars to `served/` and return them. Unserved requests are written to `unserved/`."""
    served = save_table(resample_requested_bars(requests, bars), f"{out_dir}/served")
    write_table(find_unserved_requests(requests, served), f"{out_dir}/unserved")
    return served


def resample_requested_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate the daily `bars` in each request's range into one bar per request and non-empty period.

    A request has a unique `request_id`, a `symbol`, `start_date` and `end_date` (exclusive), a
    `bar_interval` from `PERIOD_STARTS` and `auto_adjust`. Nulls fall back to the default range, daily bars
    and raw prices. Adjustment scales a day's prices by `adj_close / close_px` and sets `adj_close` to null.

    Each aggregate ignores nulls and is null if the period has no values; non-finite prices are treated
    as null. `n_days` is the number of daily bars. The stored bars are shuffled once and the join output
    needs no further shuffle, because all of a request's days are joined in one task. Salting spreads
    the requests for a hot symbol across tasks.
    """
    requests = _with_defaults(requests).filter(f"{_REJECTION_REASON} IS NULL")
    finite_prices = {
        name: null_unless(is_finite(name), name)
        for name in BAR_VALUES
        if name != "volume"
    }
    cleaned_bars = with_expressions(
        filter_requested_bars(requests, bars.select("symbol", "dt", *BAR_VALUES)),
        finite_prices,
    )

    adjusted_prices = {
        name: f"{name} * try_divide(adj_close, close_px)"
        for name in ("open_px", "high_px", "low_px")
    }
    adjusted_prices |= {"close_px": "adj_close", "adj_close": "NULL"}
    price_exprs = {
        name: f"IF(auto_adjust, {expr}, {name})"
        for name, expr in adjusted_prices.items()
    }
    daily_bars = with_expressions(
        skew_join_with_salt(requests, cleaned_bars, ["symbol"]).filter(IN_RANGE),
        price_exprs,
    )

    period_cases = " ".join(
        f"WHEN '{interval}' THEN {start}" for interval, start in PERIOD_STARTS.items()
    )
    aggregations = to_aliased_columns(
        open_px=_boundary_price_expr("min", "open_px"),
        high_px="max(high_px)",
        low_px="min(low_px)",
        close_px=_boundary_price_expr("max", "close_px"),
        adj_close=_boundary_price_expr("max", "adj_close"),
        volume="try_sum(volume)",
        n_days="count(*)",
    )
    request_columns = "request_id", "symbol", "bar_interval", "auto_adjust"
    return (
        daily_bars.groupBy(
            *request_columns,
            *to_aliased_columns(period_start=f"CASE bar_interval {period_cases} END"),
            SALT_COL,
        )
        .agg(*aggregations)
        .drop(SALT_COL)
    )


def find_unserved_requests(requests: DataFrame, served: DataFrame) -> DataFrame:
    """Return `request_id`, `symbol` and `reason` for requests missing from the `resample_requested_bars` output."""
    unserved = _with_defaults(requests).join(
        served.select("request_id").distinct(), "request_id", "left_anti"
    )
    return unserved.selectExpr(
        "request_id", "symbol", f"coalesce({_REJECTION_REASON}, 'no_bars') AS reason"
    )


def _with_defaults(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "request_id",
        "symbol",
        f"{START_OR_DEFAULT} AS start_date",
        f"{END_OR_DEFAULT} AS end_date",
        "coalesce(bar_interval, '1d') AS bar_interval",
        "coalesce(auto_adjust, false) AS auto_adjust",
    )


def _boundary_price_expr(agg_func: str, price: str) -> str:
    return f"{agg_func}_by({price}, {null_unless(f'{price} IS NOT NULL', 'dt')})"
