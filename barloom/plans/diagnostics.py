"""Jobs that run statistical diagnostics on daily series before model selection."""

from pyspark.sql import DataFrame, SparkSession

from barloom.features import (
    LogReturns,
    RollingCorrelations,
    add_features,
    only_features,
    returns_of,
)
from barloom.functions.expressions import is_finite
from barloom.operators.alignment import MARKET_PAIR_TIMELINE, pair_with_markets
from barloom.operators.cleaning import filter_valid_prices, to_log_volume
from barloom.operators.lead_lag import (
    autocorrelations,
    compute_cross_correlations,
    run_granger_tests,
)
from barloom.operators.similarity import find_correlated_pairs
from barloom.operators.specs import PEERS, peer_prices
from barloom.operators.stationarity import run_adf_tests, integration_orders
from barloom.plans.market import (
    ALL_SERIES_TIMELINE,
    EXOGENOUS,
    compute_daily_returns,
    get_market_aliases,
    union_prices_and_indicators,
)
from barloom.sources.tables import Tables
from barloom.timeline import DAILY, Timeline

MARKET_RETURN = returns_of("market_price")


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every symbol's price and log return for a unit root, with the lag order chosen by AIC."""
    returns = compute_daily_returns(Tables(spark, data_dir)).withColumnRenamed(
        "price", "adj_close"
    )
    return run_adf_tests(returns, DAILY, ["adj_close", "log_return"])


def adf_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ADF test on log volume per symbol and year, to check whether the result is stable over time."""
    yearly_timeline = Timeline(("symbol", "yr"), "dt")
    volumes = to_log_volume(
        Tables(spark, data_dir).daily_bars.selectExpr(
            "symbol", "year(dt) AS yr", "dt", "volume"
        )
    )
    return run_adf_tests(
        yearly_timeline.gather(volumes), yearly_timeline, "log_volume"
    ).drop("series")


def integration_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many times each log price and indicator must be differenced to become stationary."""
    tables = Tables(spark, data_dir)
    observations = tables.indicator_obs.filter(is_finite("obs_value"))
    series = union_prices_and_indicators(
        filter_valid_prices(tables.daily_bars), observations, "ln(adj_close)"
    )
    return integration_orders(
        ALL_SERIES_TIMELINE.gather(series), ALL_SERIES_TIMELINE, "obs_value"
    )


def return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of each symbol's returns, up to lag 22."""
    return autocorrelations(
        _drop_null_returns(compute_daily_returns(Tables(spark, data_dir))),
        DAILY,
        "log_return",
    )


def cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-correlations between each target's returns and the lagged returns of four market series."""
    return compute_cross_correlations(
        _compute_paired_returns(Tables(spark, data_dir)),
        MARKET_PAIR_TIMELINE,
        "log_return",
        MARKET_RETURN,
    )


def granger_causality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether lagged market returns help predict each target's return beyond its own lags."""
    return run_granger_tests(
        _compute_paired_returns(Tables(spark, data_dir)),
        MARKET_PAIR_TIMELINE,
        "log_return",
        MARKET_RETURN,
    )


def peer_rolling_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling return correlations for every (target, auxiliary symbol) pair in the dataset specs."""
    tables = Tables(spark, data_dir)
    prices = peer_prices(tables.dataset_specs, tables.stored_bars)
    returns = add_features(prices, PEERS, LogReturns("aux", target="price"))
    correlations = only_features(
        returns, PEERS, RollingCorrelations("log_return", returns_of("aux"), (22, 63))
    )
    return correlations.toDF(*PEERS.columns, "corr_22", "corr_63")


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, find symbol pairs with a return correlation of at least 0.9, as candidate auxiliary series."""
    return find_correlated_pairs(
        _drop_null_returns(compute_daily_returns(Tables(spark, data_dir))), "log_return"
    )


def _compute_paired_returns(tables: Tables) -> DataFrame:
    pairs = pair_with_markets(
        tables.daily_bars, tables.market_bars, get_market_aliases(*EXOGENOUS)
    )
    return _drop_null_returns(
        add_features(
            pairs, MARKET_PAIR_TIMELINE, LogReturns("market_price", target="price")
        )
    )


def _drop_null_returns(returns: DataFrame) -> DataFrame:
    return returns.filter("log_return IS NOT NULL")
