"""Join shared market series and economic indicators to any number of target series.

The shared series are first aggregated to a table with one row per calendar day. Its size does not
grow with the number of targets or bars, so it is broadcast to avoid shuffling the targets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, unix_date, when

from barloom import defaults
from barloom.arguments import (
    ColumnNames,
    normalize_aliases,
    normalize_names,
    require_columns,
    require_distinct_names,
)
from barloom.functions.expressions import quote, without_nan
from barloom.operators.cleaning import nan_to_null, filter_valid_prices
from barloom.operators.resampling import resample_to_month_end
from barloom.timeline import DAILY, Timeline

INDICATOR_TIMELINE = Timeline("series_name", "dt")
MARKET_PAIR_TIMELINE = Timeline(("symbol", "market_symbol"), "dt")


def build_shared_calendar(bars: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Return the dates on which all symbols in `aliases` have a bar, with one price column per alias.

    A bar with a missing price still counts as present; its price is returned as null.
    """
    symbols = normalize_names(aliases, "auxiliary symbols")
    symbol = col("symbol")
    price = expr(without_nan("adj_close"))
    columns = [
        F.max(when(symbol == name, price)).alias(alias)
        for name, alias in aliases.items()
    ]
    return (
        bars.filter(symbol.isin(*symbols))
        .groupBy("dt")
        .agg(*columns, expr("count(*) AS _present"))
        .filter(f"_present = {len(symbols)}")
        .drop("_present")
    )


def align_series(
    targets: DataFrame, bars: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Inner-join the targets to the shared calendar of `aliases`, adding each day's prices."""
    if not aliases:
        return targets
    columns = [*targets.columns, *aliases.values()]
    require_distinct_names(columns)
    return targets.join(
        broadcast(build_shared_calendar(bars, aliases)), "dt"
    ).selectExpr(*map(quote, columns))


def align_prices(
    targets: DataFrame, market_bars: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Return `symbol`, `dt`, `price` and the aliased prices for dates where all prices are finite and positive.

    The result is partitioned by symbol; the shuffle runs before the join, while the rows are narrow.
    """
    prices = DAILY.gather(
        filter_valid_prices(targets).selectExpr("symbol", "dt", "adj_close AS price")
    )
    return align_series(prices, filter_valid_prices(market_bars), aliases)


def pair_with_markets(
    targets: DataFrame, market_bars: DataFrame, symbols: ColumnNames
) -> DataFrame:
    """Build one series per target and market symbol (`MARKET_PAIR_TIMELINE`) on dates where both have a valid price."""
    markets = filter_valid_prices(market_bars).filter(
        col("symbol").isin(*normalize_names(symbols, "market symbols"))
    )
    markets = markets.selectExpr(
        "symbol AS market_symbol", "dt", "adj_close AS market_price"
    )
    prices = DAILY.gather(
        filter_valid_prices(targets).selectExpr("symbol", "dt", "adj_close AS price")
    )
    return prices.join(broadcast(markets), "dt")


def with_indicators(
    df: DataFrame,
    observations: DataFrame,
    names: Mapping[str, str] | ColumnNames,
    *,
    time: str = "dt",
    rates: Sequence[str] = defaults.RATES,
    dated: bool = False,
) -> DataFrame:
    """Add one column per indicator with the value in effect on each row's date (an as-of join).

    A series in `rates` takes effect on its observation date. Any other takes effect at month end,
    with that month's last known value. The latest entry is used even if it is null, and the final
    entry is forward-filled indefinitely. With `dated`, `{name}_since` holds the effective date.
    Pass a mapping as `names` to alias the output columns.
    """
    aliases = normalize_aliases(names, "indicators")
    names = normalize_names(aliases, "indicators")
    require_columns(df, [time])
    fields = {"": "obs_value", "_since": "dt"} if dated else {"": "obs_value"}
    new_columns = {
        aliases[name] + suffix: (name, field)
        for name in names
        for suffix, field in fields.items()
    }
    require_distinct_names([*df.columns, *new_columns])

    series = col("series_name")
    observations = nan_to_null(
        observations.filter(series.isin(*names)).select(
            "series_name", "dt", "obs_value"
        )
    )
    # No value changes after this day, so the calendar ends here and later dates use it as their join key.
    final_day = observations.selectExpr("last_day(max(dt))").scalar()
    calendar = (
        _entries(observations, names, rates)
        .withColumn("_final_day", final_day)
        .selectExpr(
            "*",
            f"coalesce(date_sub({INDICATOR_TIMELINE.lag('dt', -1)}, 1), _final_day) AS _until",
        )
        .selectExpr("*", "explode(sequence(unix_date(dt), unix_date(_until))) AS _day")
        .groupBy("_day")
        .agg(
            *(
                F.max(when(series == name, expr(field))).alias(column)
                for column, (name, field) in new_columns.items()
            )
        )
    )
    day = expr(f"CAST({quote(time)} AS DATE)")
    return (
        df.withColumn(
            "_day", unix_date(when(day > final_day, final_day).otherwise(day))
        )
        .join(broadcast(calendar), "_day", "left")
        .drop("_day")
    )


def _entries(
    observations: DataFrame, names: Sequence[str], rates: Sequence[str]
) -> DataFrame:
    """Return the observations with `dt` set to their effective date."""
    monthly_names = [name for name in names if name not in rates]
    if not monthly_names:
        return observations
    is_monthly = col("series_name").isin(*monthly_names)
    month_ends = resample_to_month_end(
        observations.filter(is_monthly), INDICATOR_TIMELINE, "obs_value"
    )
    entries = month_ends.selectExpr("series_name", "month_end AS dt", "obs_value")
    return (
        entries
        if len(monthly_names) == len(names)
        else entries.unionByName(observations.filter(~is_monthly))
    )
