"""Resample series to coarser intervals and adjust prices for dividends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.arguments import require_columns
from barloom.functions.expressions import (
    is_missing,
    to_aliased_columns,
    null_unless,
    quote,
)
from barloom.operators.cleaning import nan_to_null, with_expressions
from barloom.timeline import Timeline

# Prices taken from the earliest (min) or latest (max) bar of a period in which they are non-null.
OPEN_CLOSE_AGGREGATES = {"open_px": "min", "close_px": "max", "adj_close": "max"}
HIGH_LOW_VOLUME_AGGREGATES = {
    "high_px": "max(high_px)",
    "low_px": "min(low_px)",
    "volume": "coalesce(sum(volume), 0)",
}


def resample_to_month_end(df: DataFrame, timeline: Timeline, value: str) -> DataFrame:
    """Return the last non-missing value for every month from each series' first row to its last.

    The result has the keys, `month_end`, `obs_dt` (when the value was observed) and `value`. A month
    without a value gets a row with nulls; values are not forward-filled.
    """
    require_columns(df, [*timeline.columns, value])
    keys = timeline.quoted_keys
    time_col = quote(timeline.time)
    value = quote(value)
    observed_at = null_unless(f"NOT {is_missing(value)}", time_col)
    next_month = Timeline(timeline.keys, "_month").lag("_month", -1)
    return (
        df.groupBy(*keys, *to_aliased_columns(_month=f"last_day({time_col})"))
        .agg(
            *to_aliased_columns(
                _at=f"max({observed_at})", _last=f"max_by({value}, {observed_at})"
            )
        )
        .selectExpr(
            "*", f"coalesce(int(months_between({next_month}, _month)), 1) AS _months"
        )
        .selectExpr("*", "explode(sequence(0, _months - 1)) AS _ahead")
        .selectExpr(
            *keys,
            "last_day(add_months(_month, _ahead)) AS month_end",
            "IF(_ahead = 0, _at, NULL) AS obs_dt",
            f"IF(_ahead = 0, _last, NULL) AS {value}",
        )
    )


def roll_up_bars(
    bars: DataFrame, period_cols: Sequence[str], time: str = "ts"
) -> DataFrame:
    """Aggregate already deduplicated bars into one bar per `period_cols` group, with an `n_bars` count.

    Aggregates whichever of the six bar columns are present, ignoring missing values. Open and close
    prices include their timestamps (`open_px_at`, ...), so `merge_bars` can merge late-arriving bars.
    """
    timestamp_exprs = [
        f"IF({price} IS NULL, NULL, {quote(time)}) AS {price}_at"
        for price in OPEN_CLOSE_AGGREGATES
        if price in bars.columns
    ]
    return merge_bars(
        nan_to_null(bars).selectExpr("*", *timestamp_exprs, "1L AS n_bars"), period_cols
    )


def merge_bars(partial_bars: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    """Merge partial aggregates from `roll_up_bars` that cover disjoint bars of the same period."""
    agg_exprs = dict(HIGH_LOW_VOLUME_AGGREGATES, n_bars="sum(n_bars)")
    for price, agg_func in OPEN_CLOSE_AGGREGATES.items():
        agg_exprs[price] = f"{agg_func}_by({price}, {price}_at)"
        agg_exprs[f"{price}_at"] = f"{agg_func}({price}_at)"
    selected_exprs = {
        name: agg_exprs[name] for name in partial_bars.columns if name in agg_exprs
    }
    return partial_bars.groupBy(*map(quote, period_cols)).agg(
        *to_aliased_columns(**selected_exprs)
    )


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Scale each bar by `adj_close / close_px`, so that its close becomes the adjusted close."""
    adjusted_exprs = {
        name: f"{name} * try_divide(adj_close, close_px)"
        for name in ("open_px", "high_px", "low_px")
    }
    return nan_to_null(
        with_expressions(bars, adjusted_exprs | {"close_px": "adj_close"}).drop(
            "adj_close"
        )
    )
