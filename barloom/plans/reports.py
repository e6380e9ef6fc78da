"""Reporting jobs that summarise daily features."""

from pyspark.sql import DataFrame, SparkSession

from barloom import defaults
from barloom.defaults import POLICY_RATE
from barloom.features import (
    Calendar,
    LogReturns,
    MovingAverages,
    Volatility,
    VolatilityRegimes,
    VolumeActivity,
    add_features,
    latest_features,
    returns_of,
)
from barloom.functions.expressions import to_aliased_columns, pearson, text
from barloom.operators.alignment import with_indicators
from barloom.operators.cleaning import filter_valid_prices, to_log_volume
from barloom.operators.profiling import approximate_quantiles
from barloom.operators.runs import summarize_runs
from barloom.plans.market import compute_daily_returns
from barloom.sources.tables import Tables
from barloom.timeline import DAILY

EVENT_OFFSETS = range(-5, 6)
SEASONALITY_COLUMNS = ("month", "weekday", "quarter", "is_month_end")
RETURN_MOMENTS = {
    "mean_return": "avg(log_return)",
    "std_return": "stddev_samp(log_return)",
}


def returns_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's mean return, volatility and market correlation by VIX regime (low, normal, high)."""
    regime_expr = f"""
        CASE WHEN vix < {defaults.LOW_VOLATILITY_THRESHOLD} THEN 'low'
             WHEN vix > {defaults.HIGH_VOLATILITY_THRESHOLD} THEN 'high'
             ELSE 'normal'
        END"""
    return (
        compute_daily_returns(Tables(spark, data_dir), "home", "vix")
        .filter("log_return IS NOT NULL")
        .groupBy("symbol", *to_aliased_columns(regime=regime_expr))
        .agg(
            *to_aliased_columns(
                n_days="count(*)",
                mean_return="avg(log_return)",
                volatility=f"stddev_samp(log_return) * sqrt({defaults.TRADING_DAYS_PER_YEAR})",
                corr_home=pearson("log_return", returns_of("home")),
            )
        )
    )


def rate_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return across instruments at each row offset from -5 to +5 around a rate hike or cut."""
    tables = Tables(spark, data_dir)
    previous_rate = DAILY.lag(POLICY_RATE)
    direction_expr = f"CASE WHEN {POLICY_RATE} > {previous_rate} THEN 'hike' WHEN {POLICY_RATE} < {previous_rate} THEN 'cut' END"
    event_window_returns = ", ".join(
        DAILY.lag("log_return", -offset) for offset in EVENT_OFFSETS
    )
    return (
        with_indicators(
            compute_daily_returns(tables), tables.indicator_obs, POLICY_RATE
        )
        .selectExpr(
            f"{direction_expr} AS direction", f"array({event_window_returns}) AS nearby"
        )
        .filter("direction IS NOT NULL")
        .selectExpr("direction", "posexplode(nearby) AS (place, log_return)")
        .filter("log_return IS NOT NULL")
        .groupBy(
            "direction",
            *to_aliased_columns(offset_rows=f"place + {EVENT_OFFSETS.start}"),
        )
        .agg(*to_aliased_columns(n_returns="count(*)", **RETURN_MOMENTS))
    )


def calendar_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's returns by month, weekday, quarter and month end to evaluate the calendar features."""
    returns = compute_daily_returns(Tables(spark, data_dir)).filter(
        "log_return IS NOT NULL"
    )
    stack_args = ", ".join(f"{text(name)}, {name}" for name in SEASONALITY_COLUMNS)
    return (
        add_features(returns, DAILY, Calendar())
        .selectExpr(
            "symbol",
            "log_return",
            f"stack({len(SEASONALITY_COLUMNS)}, {stack_args}) AS (feature, feature_value)",
        )
        .groupBy("symbol", "feature", "feature_value")
        .agg(
            *to_aliased_columns(
                n_days="count(*)", n_up="count_if(log_return > 0)", **RETURN_MOMENTS
            )
        )
    )


def volatility_regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's runs of consecutive days in a high or low volatility regime."""
    volatility = Volatility("log_return", 63)
    regime_flags = add_features(
        compute_daily_returns(Tables(spark, data_dir)),
        DAILY,
        volatility,
        VolatilityRegimes(volatility),
    )
    regime_expr = "CASE 1 WHEN log_return_high_vol_regime THEN 'high' WHEN log_return_low_vol_regime THEN 'low' END"
    regime_runs = summarize_runs(
        regime_flags.selectExpr("*", f"{regime_expr} AS regime"),
        DAILY,
        "regime",
        start_dt="min(dt)",
        end_dt="max(dt)",
        n_days="count(*)",
        mean_vol="avg(log_return_vol_63)",
    )
    return regime_runs.select(
        "symbol", "start_dt", "end_dt", "regime", "n_days", "mean_vol"
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instruments per day that rose, closed above their monthly moving average or had a volume spike."""
    bars = add_features(
        _get_active_bars(Tables(spark, data_dir)),
        DAILY,
        LogReturns(target="adj_close"),
        MovingAverages("adj_close", 22),
        VolumeActivity(spans=21),
    )
    return bars.groupBy("dt").agg(
        *to_aliased_columns(
            n_symbols="count(*)",
            n_up="count_if(log_return > 0)",
            mean_return="avg(log_return)",
            n_with_ma="count(adj_close_ma_22)",
            n_above_ma="sum(adj_close_above_ma_22)",
            n_volume_spikes="sum(volume_spike)",
        )
    )


def latest_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature values for each instrument, as input for next-day scoring."""
    bars = latest_features(
        _get_active_bars(Tables(spark, data_dir)),
        DAILY,
        LogReturns(target="adj_close"),
        MovingAverages("log_return", 22),
        Volatility("log_return", 63),
        VolumeActivity(spans=21),
    )
    feature_columns = [
        "adj_close",
        "log_return",
        "log_return_ma_22",
        "log_return_vol_63",
        "log_volume_buzz_21",
    ]
    return bars.select("symbol", "dt", "n_rows", *feature_columns)


def approx_volatility_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily volatility quartiles across all instruments, as market-wide regime thresholds."""
    volatilities = add_features(
        compute_daily_returns(Tables(spark, data_dir)),
        DAILY,
        Volatility("log_return", 63),
    )
    probabilities = {"vol_q25": 0.25, "vol_q50": 0.5, "vol_q75": 0.75}
    return (
        volatilities.filter("log_return_vol_63 IS NOT NULL")
        .groupBy("dt")
        .agg(
            *to_aliased_columns(
                n_symbols="count(*)",
                **approximate_quantiles(
                    "log_return_vol_63", probabilities, rank_error=0.001
                ),
            )
        )
    )


def _get_active_bars(tables: Tables) -> DataFrame:
    """Return the price and log volume of daily bars with a valid price and positive volume."""
    return DAILY.gather(
        to_log_volume(
            filter_valid_prices(tables.daily_bars).select(
                "symbol", "dt", "adj_close", "volume"
            )
        )
    )
