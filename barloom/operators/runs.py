"""Detection of consecutive runs and gaps in daily series (gaps and islands)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest, least

from barloom.functions.expressions import is_missing, to_aliased_columns, quote
from barloom.timeline import DAILY, Timeline


def summarize_runs(
    df: DataFrame, timeline: Timeline, state: str, **totals: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null `state`.

    The result contains the keys, the state and the aggregate expressions passed as `totals`.
    """
    state = quote(state)
    return (
        df.selectExpr("*", f"NOT ({timeline.lag(state)} <=> {state}) AS _opens")
        .selectExpr("*", f"{timeline.running('count_if(_opens)')} AS _run")
        .filter(f"{state} IS NOT NULL")
        .groupBy(*timeline.quoted_keys, "_run", state)
        .agg(*to_aliased_columns(**totals))
        .drop("_run")
    )


def find_gaps(bars: DataFrame, market_bars: DataFrame, market_symbol: str) -> DataFrame:
    """Find each symbol's runs of market days with no price, between its first and last bar.

    Market days are the dates of `market_symbol`; a price on any other day does not end a gap. Gaps
    are derived from the dates of adjacent bars, so rows for the missing days are never generated.
    Every broadcast table has at most one row per calendar day.
    """
    market_days = market_bars.filter(col("symbol") == market_symbol).select(
        "symbol", "dt"
    )
    first_day, last_day = (
        market_days.selectExpr(f"{function}(dt)").scalar()
        for function in ("min", "max")
    )
    has_price = f"(is_market_day IS NOT NULL AND NOT {is_missing('adj_close')})"
    last_price_date = DAILY.earlier(f"max(IF({has_price}, dt, NULL))")
    missing_ranges = (
        bars.join(
            broadcast(market_days.selectExpr("dt", "true AS is_market_day")),
            "dt",
            "left",
        )
        .selectExpr(
            "symbol",
            f"coalesce(date_add({last_price_date}, 1), {DAILY.running('min(dt)')}) AS since",
            f"IF({has_price}, date_sub(dt, 1), dt) AS until",
            f"{has_price} OR {DAILY.lag('dt', -1)} IS NULL AS closes",
        )
        .filter("closes AND since <= until")
        .withColumns(
            {"since": greatest("since", first_day), "until": least("until", last_day)}
        )
    )

    # One row per calendar day in the market's date range, with the nearest market day on either side.
    calendar = (
        market_days.selectExpr(
            "dt", f"{DAILY.position()} AS number", f"{DAILY.lag('dt', -1)} AS next_dt"
        )
        .selectExpr(
            "*", "explode(sequence(0, coalesce(datediff(next_dt, dt), 1) - 1)) AS ahead"
        )
        .selectExpr("*", "date_add(dt, ahead) AS day")
    )
    start_lookup = calendar.selectExpr(
        "day AS since",
        "IF(ahead = 0, dt, next_dt) AS gap_start",
        "IF(ahead = 0, number, number + 1) AS first",
    )
    end_lookup = calendar.selectExpr("day AS until", "dt AS gap_end", "number AS last")
    return (
        missing_ranges.join(broadcast(start_lookup), "since")
        .join(broadcast(end_lookup), "until")
        .filter("first <= last")
        .selectExpr(
            "symbol", "gap_start", "gap_end", "bigint(last - first + 1) AS n_days"
        )
    )
