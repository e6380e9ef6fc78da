"""Jobs that run a single dataset step or feature, for inspection or downstream use."""

from pyspark.sql import DataFrame, SparkSession

from barloom import defaults
from barloom.defaults import POLICY_RATE
from barloom.features import Differences, add_features
from barloom.functions.expressions import text
from barloom.operators.alignment import with_indicators
from barloom.operators.cleaning import (
    drop_incomplete_rows,
    nan_to_null,
    to_log_volume,
    filter_positive_volume,
)
from barloom.operators.profiling import compute_series_extents
from barloom.plans import daily_features
from barloom.plans.market import FULL_DATASET
from barloom.sources.tables import BAR_VALUES, Tables
from barloom.timeline import DAILY


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a dataset's input series with their aliases: price and volume for targets, price for market series."""
    tables = Tables(spark, data_dir)
    aliases = FULL_DATASET.auxiliaries
    alias_expr = f"CASE symbol {' '.join(f'WHEN {text(symbol)} THEN {text(name)}' for symbol, name in aliases.items())} END"
    targets = FULL_DATASET.target_bars(tables.daily_bars).selectExpr(
        f"{text(FULL_DATASET.target_name)} AS alias", "*"
    )
    markets = FULL_DATASET.target_bars(tables.market_bars).selectExpr(
        f"{alias_expr} AS alias", "* EXCEPT (volume)"
    )
    return targets.unionByName(
        markets.filter(markets.symbol.isin(*aliases)), allowMissingColumns=True
    )


def filter_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars with non-null, positive volume."""
    return filter_positive_volume(nan_to_null(Tables(spark, data_dir).daily_bars))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop daily bars that are missing any of their six values."""
    return drop_incomplete_rows(Tables(spark, data_dir).daily_bars)


def asof_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to the latest month-end reserves value and its month-end date."""
    tables = Tables(spark, data_dir)
    return with_indicators(
        tables.daily_bars.select("symbol", "dt"),
        tables.indicator_obs,
        "reserves",
        dated=True,
    )


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date range, minimum and maximum of each of the six bar values per symbol."""
    return compute_series_extents(
        nan_to_null(Tables(spark, data_dir).daily_bars), DAILY, BAR_VALUES
    )


def log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log volume for each day with positive volume."""
    return to_log_volume(
        Tables(spark, data_dir).daily_bars.select("symbol", "dt", "volume")
    )


def first_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first difference of log volume between each symbol's consecutive trading days."""
    return daily_features.volume_features(spark, data_dir, only="log_volume_diff_1")


def diff_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the policy rate change since each target's previous trading day, and its lags."""
    tables = Tables(spark, data_dir)
    rates = with_indicators(
        filter_positive_volume(tables.daily_bars).select("symbol", "dt"),
        tables.indicator_obs,
        POLICY_RATE,
    )
    return add_features(rates, DAILY, Differences(POLICY_RATE, (0, *defaults.LAGS)))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month, weekday and quarter of each bar."""
    return _select_matching_columns(
        daily_features.calendar_features(spark, data_dir), "month|weekday|quarter"
    )


def month_end_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars that fall on the last calendar day of the month."""
    return _select_matching_columns(
        daily_features.calendar_features(spark, data_dir), "is_month_end"
    )


def month_cyclic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each bar's month cyclically as sine and cosine, so that December is adjacent to January."""
    return _select_matching_columns(
        daily_features.calendar_features(spark, data_dir), "month_(sin|cos)"
    )


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly, monthly and quarterly moving averages of the price."""
    return _select_matching_columns(
        daily_features.moving_averages(spark, data_dir), "adj_close_ma_.*"
    )


def above_ma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the price is above each of its moving averages."""
    return _select_matching_columns(
        daily_features.moving_averages(spark, data_dir), "adj_close_above_ma_.*"
    )


def ma_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly minus the quarterly moving average of the price."""
    return _select_matching_columns(
        daily_features.moving_averages(spark, data_dir), "adj_close_spread_ma_.*"
    )


def rolling_corr_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling correlations between each target's returns and those of four market series."""
    return daily_features.dynamic_correlations(
        spark, data_dir, only="corr_log_return_.*"
    )


def rolling_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rolling correlations of four market series on each target's calendar."""
    return daily_features.dynamic_correlations(
        spark, data_dir, only="corr_[a-z]+_logreturns_.*"
    )


def volume_ewm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted means of log volume."""
    return daily_features.volume_features(
        spark, data_dir, only="log_volume_ewm_.*"
    ).drop("log_volume")


def volume_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of log volume from its exponentially weighted means."""
    return daily_features.volume_features(
        spark, data_dir, only="log_volume_buzz_.*"
    ).drop("log_volume")


def volume_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in log volume over each symbol's last three and five trading days."""
    return daily_features.volume_features(
        spark, data_dir, only="log_volume_momentum_.*"
    ).drop("log_volume")


def volume_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of daily changes in log volume."""
    return daily_features.volume_features(
        spark, data_dir, only="log_volume_volatility_.*"
    ).drop("log_volume")


def volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when volume is more than twice its recent weighted average."""
    return daily_features.volume_features(spark, data_dir, only="volume_spike").drop(
        "log_volume"
    )


def ewm_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised exponentially weighted volatility at three spans for each target, the home index and oil."""
    return daily_features.volatility_features(spark, data_dir, only=".*_vol_[0-9]+")


def vol_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of short-term to long-term volatility for each target, the home index and oil."""
    return daily_features.volatility_features(spark, data_dir, only=".*_vol_ratio_.*")


def vol_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's volatility spread over the home index and over oil."""
    return daily_features.volatility_features(spark, data_dir, only="vol_spread_.*")


def vol_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each target's long-term volatility with that of the home index and of oil."""
    return daily_features.volatility_features(spark, data_dir, only="vol_corr_.*")


def rolling_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling one-year quartiles of each symbol's long-term volatility."""
    return _select_matching_columns(
        daily_features.volatility_regimes(spark, data_dir), "vol_q.*"
    )


def vol_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each symbol's volatility is high or low relative to its trailing year."""
    return _select_matching_columns(
        daily_features.volatility_regimes(spark, data_dir), ".*_vol_regime"
    )


def vix_level_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the VIX is below 15 or above 25 on each target's trading days."""
    return _select_matching_columns(
        daily_features.market_regimes(spark, data_dir), "vix_regime_.*"
    )


def vix_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the VIX rose by more than 20% since the target's previous trading day."""
    return _select_matching_columns(
        daily_features.market_regimes(spark, data_dir), "vix_spike"
    )


def vix_calm_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the VIX fell sharply since the target's previous trading day."""
    return _select_matching_columns(
        daily_features.market_regimes(spark, data_dir), "vix_calm_down"
    )


def _select_matching_columns(features: DataFrame, pattern: str) -> DataFrame:
    """Select the key columns and the columns matching `pattern`.

    Use this when Spark's column pruning skips the unused features, or when the selected columns depend on all of them.
    """
    return features.select(*DAILY.columns, features.colRegex(f"`{pattern}`"))
