"""Market series and standard dataset definitions shared by the jobs."""

from datetime import date

from pyspark.sql import DataFrame

from barloom.defaults import POLICY_RATE
from barloom.features import LogReturns, add_features
from barloom.operators.alignment import align_prices
from barloom.operators.datasets import DatasetRecipe
from barloom.sources.tables import Tables
from barloom.timeline import DAILY, Timeline

# Maps the column name of each shared market series to its symbol.
MARKET_SYMBOLS = {
    "home": "^HOME",
    "world": "^WORLD",
    "oil": "OIL=F",
    "fx": "FX=X",
    "vix": "^FEAR",
    "crude": "CRUDE=F",
}
EXOGENOUS = ("home", "world", "oil", "fx")

# The futures contract on the home index, which trades 24 hours a day.
BENCHMARK = "HOME=F"

ALL_SERIES_TIMELINE = Timeline(("series_kind", "series"), "dt")


def get_market_aliases(*names: str) -> dict[str, str]:
    """Return a symbol-to-alias mapping for the named market series."""
    return {MARKET_SYMBOLS[name]: name for name in names}


FULL_DATASET = DatasetRecipe(
    get_market_aliases(*EXOGENOUS, "vix"), POLICY_RATE, start=date(2016, 1, 1)
)
PRICE_DATASET = DatasetRecipe(get_market_aliases("home", "oil", "vix"))
ONE_YEAR_DATASET = DatasetRecipe(
    get_market_aliases("home"), start=date(2023, 1, 1), end=date(2023, 12, 31)
)
WHOLE_HISTORY_DATASET = DatasetRecipe(
    get_market_aliases("home"), start=date.min, end=date.max, target_name="adj_close"
)
LIVE_DATASET = DatasetRecipe(
    get_market_aliases("home", "vix"), POLICY_RATE, start=date.min, end=date.max
)


def get_auxiliary_bars(tables: Tables, recipe: DatasetRecipe) -> DataFrame:
    """Return the source table for a recipe's auxiliary symbols, avoiding the large table if all are market symbols."""
    return (
        tables.market_bars
        if set(recipe.auxiliaries) <= set(MARKET_SYMBOLS.values())
        else tables.stored_bars
    )


def compute_daily_returns(tables: Tables, *names: str) -> DataFrame:
    """Return each target's `price` and `log_return` with the named market series and their returns.

    Only dates on which the target and all named series have a finite, positive price are included.
    """
    prices = align_prices(
        tables.daily_bars, tables.market_bars, get_market_aliases(*names)
    )
    return add_features(prices, DAILY, LogReturns(names, target="price"))


def union_prices_and_indicators(
    bars: DataFrame, observations: DataFrame, price_expr: str = "adj_close"
) -> DataFrame:
    """Union prices and indicators on `ALL_SERIES_TIMELINE`, using `price_expr` as each bar's `obs_value`."""
    prices = bars.selectExpr(
        "'price' AS series_kind", "symbol AS series", "dt", f"{price_expr} AS obs_value"
    )
    return prices.union(
        observations.selectExpr("'indicator'", "series_name", "dt", "obs_value")
    )
