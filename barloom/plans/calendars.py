"""Jobs that align series with different calendars."""

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import POLICY_RATE
from barloom.operators.alignment import align_series, with_indicators
from barloom.operators.cleaning import filter_positive_volume
from barloom.operators.datasets import DatasetRecipe
from barloom.operators.resampling import (
    adjust_prices,
    resample_to_month_end,
    roll_up_bars,
)
from barloom.operators.runs import find_gaps
from barloom.plans.market import (
    ALL_SERIES_TIMELINE,
    MARKET_SYMBOLS,
    get_market_aliases,
    union_prices_and_indicators,
)
from barloom.sources.tables import Tables

MONTHLY_INDICATORS = ("inflation", "activity", "jobless", "output_gap")


def align_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each target's positive-volume bars to three market series on the dates common to all of them."""
    tables = Tables(spark, data_dir)
    targets = filter_positive_volume(DatasetRecipe().target_bars(tables.daily_bars))
    return align_series(
        targets, tables.market_bars, get_market_aliases("home", "crude", "vix")
    )


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy rate as of each bar's date, with the observation's date and age in days."""
    tables = Tables(spark, data_dir)
    bars_with_rate = with_indicators(
        tables.daily_bars.select("symbol", "dt"),
        tables.indicator_obs,
        POLICY_RATE,
        dated=True,
    )
    obs_date_col = f"{POLICY_RATE}_since"
    return bars_with_rate.selectExpr(
        "symbol",
        "dt",
        f"{obs_date_col} AS obs_dt",
        POLICY_RATE,
        f"datediff(dt, {obs_date_col}) AS age_days",
    )


def attach_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the policy rate as of its date and to four indicators as of the latest month end."""
    tables = Tables(spark, data_dir)
    bars = tables.daily_bars.select("symbol", "dt")
    return with_indicators(
        bars, tables.indicator_obs, (POLICY_RATE, *MONTHLY_INDICATORS)
    )


def resample_month_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every price and indicator series to its last non-missing value in each calendar month."""
    tables = Tables(spark, data_dir)
    return resample_to_month_end(
        union_prices_and_indicators(tables.daily_bars, tables.indicator_obs),
        ALL_SERIES_TIMELINE,
        "obs_value",
    )


def weekly_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into dividend-adjusted weekly bars to reduce noise. Weeks start on Monday."""
    adjusted_bars = adjust_prices(Tables(spark, data_dir).daily_bars).selectExpr(
        "*", "trunc(dt, 'WEEK') AS week_start"
    )
    return roll_up_bars(adjusted_bars, ["symbol", "week_start"], "dt").drop(
        "open_px_at", "close_px_at"
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of home market days on which a symbol has no price, for backfilling."""
    tables = Tables(spark, data_dir)
    return find_gaps(tables.daily_bars, tables.market_bars, MARKET_SYMBOLS["home"])
