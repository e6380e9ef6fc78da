"""Jobs that each compute one feature family for every daily series.

The `only` parameter, where supported, is a regex that selects the features to compute; see `FeatureFamily.only`.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import POLICY_RATE
from barloom.features import (
    Calendar,
    ChangeEvents,
    Differences,
    Lags,
    LogReturns,
    MarketRegimes,
    MovingAverages,
    RelativeVolatility,
    RollingCorrelations,
    Volatility,
    VolatilityRegimes,
    VolumeActivity,
    add_features,
    only_features,
    returns_of,
)
from barloom.operators.alignment import align_series, with_indicators
from barloom.operators.cleaning import (
    nullify_non_finite,
    nullify_invalid_prices,
    filter_valid_prices,
    to_log_volume,
    filter_positive_volume,
)
from barloom.operators.price_checks import (
    filter_valid_series,
    audit_prices,
    find_invalid_series,
    write_audited,
)
from barloom.plans.market import EXOGENOUS, compute_daily_returns, get_market_aliases
from barloom.sources.tables import BAR_VALUES, Tables
from barloom.timeline import DAILY
from barloom.workspace import resolve_output_folder, write_table


def check_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each symbol for missing and zero prices, which make log returns undefined."""
    audit = audit_prices(Tables(spark, data_dir).daily_bars, ["symbol"], "dt")
    return audit.selectExpr(
        "* EXCEPT (first_bad_dt)", "first_bad_dt IS NULL AS passes", "first_bad_dt"
    )


def export_audited_volume_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write volume features to `features/` and return an audit of all five price columns from the same pass.

    The audit covers every bar, even though the export uses no price columns and drops days without volume.
    """
    price_columns = [name for name in BAR_VALUES if name != "volume"]

    def compute_features(bars: DataFrame) -> DataFrame:
        return add_features(
            to_log_volume(bars.drop(*price_columns)), DAILY, VolumeActivity()
        )

    features_dir = (
        f"{resolve_output_folder(spark, out_dir, 'audited-features')}/features"
    )
    audits = write_audited(
        Tables(spark, data_dir).daily_bars,
        DAILY,
        price_columns,
        compute_features,
        features_dir,
    )
    count_fields = ", ".join(
        f"{name} bigint"
        for name in ("n_rows", "n_missing", "n_zero", "n_infinite", "n_negative")
    )
    rows = [
        (*audit[:-1], *(audit.first_bad or (None, None)))
        for audit in audits
        if audit.n_rows
    ]
    return spark.createDataFrame(
        rows,
        f"price string, {count_fields}, first_bad_dt date, first_bad_symbol string",
    )


def log_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute log returns per symbol. Symbols with a missing or zero price are excluded and listed in `rejected/`."""
    prices = Tables(spark, data_dir).daily_bars.select("symbol", "dt", "adj_close")
    out_dir = resolve_output_folder(spark, out_dir, "returns")
    write_table(find_invalid_series(prices, DAILY, "adj_close"), f"{out_dir}/rejected")
    return add_features(
        filter_valid_series(prices, DAILY, "adj_close"), DAILY, LogReturns("adj_close")
    )


def lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lagged price and volume columns to each bar, plus the next price as a look-ahead column."""
    bars = Tables(spark, data_dir).daily_bars.select(
        "symbol", "dt", "adj_close", "volume"
    )
    lagged = add_features(
        bars, DAILY, Lags(["adj_close", "volume"]), Lags("adj_close", -1)
    )
    return lagged.withColumnRenamed("adj_close_lag_-1", "adj_close_lead_1")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month, weekday, quarter, month-end flag and cyclical month encoding for each bar."""
    return only_features(Tables(spark, data_dir).daily_bars, DAILY, Calendar())


def volume_features(
    spark: SparkSession, data_dir: str, *, only: str = ".*"
) -> DataFrame:
    """Compute log volume and its change, weighted means, buzz, momentum, volatility and spikes on trading days."""
    volumes = to_log_volume(
        Tables(spark, data_dir).daily_bars.select("symbol", "dt", "volume")
    )
    return add_features(DAILY.gather(volumes), DAILY, VolumeActivity().only(only))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute simple moving averages, position flags and the short-long spread for each price series."""
    prices = nullify_non_finite(
        Tables(spark, data_dir).daily_bars.select("symbol", "dt", "adj_close")
    )
    return add_features(DAILY.gather(prices), DAILY, MovingAverages("adj_close"))


def dynamic_correlations(
    spark: SparkSession, data_dir: str, *, only: str = ".*"
) -> DataFrame:
    """Compute rolling return correlations among each target and four market series, on the target's calendar."""
    returns = compute_daily_returns(Tables(spark, data_dir), *EXOGENOUS)
    return only_features(
        returns,
        DAILY,
        RollingCorrelations("log_return", map(returns_of, EXOGENOUS)).only(only),
    )


def volatility_features(
    spark: SparkSession, data_dir: str, *, only: str = ".*"
) -> DataFrame:
    """Compute the volatility of each target, the home index and oil, with ratios, spreads and correlations."""
    returns = compute_daily_returns(Tables(spark, data_dir), "home", "oil")
    volatility = Volatility(["log_return", returns_of("home"), returns_of("oil")])
    return only_features(
        returns, DAILY, volatility.only(only), RelativeVolatility(volatility).only(only)
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bars whose volatility is outside the symbol's trailing one-year interquartile range."""
    prices = nullify_invalid_prices(
        Tables(spark, data_dir).daily_bars.select("symbol", "dt", "adj_close")
    )
    volatility = Volatility("log_return", 63)
    regimes = VolatilityRegimes(volatility, with_quartiles=True)
    flagged = only_features(
        DAILY.gather(prices), DAILY, LogReturns(target="adj_close"), volatility, regimes
    )
    column_aliases = {
        "log_return_vol_63_q25": "vol_q25",
        "log_return_vol_63_q75": "vol_q75",
    }
    return flagged.drop("log_return").withColumnsRenamed(column_aliases)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag VIX regimes (calm, stressed, spiking, calming) on each target's trading days."""
    tables = Tables(spark, data_dir)
    aligned_vix = align_series(
        filter_positive_volume(tables.daily_bars).select("symbol", "dt"),
        filter_valid_prices(tables.market_bars),
        get_market_aliases("vix"),
    )
    return add_features(aligned_vix, DAILY, MarketRegimes("vix"))


def indicator_diff_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged differences of the inflation and activity indicators on each target's trading days."""
    tables = Tables(spark, data_dir)
    indicators = ["inflation", "activity"]
    return add_features(
        with_indicators(_get_traded_days(tables), tables.indicator_obs, indicators),
        DAILY,
        Differences(indicators),
    )


def rate_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trading days on which the policy rate changed, and add lagged flags and lagged differences."""
    tables = Tables(spark, data_dir)
    rates = with_indicators(_get_traded_days(tables), tables.indicator_obs, POLICY_RATE)
    return add_features(
        rates, DAILY, ChangeEvents(POLICY_RATE), Differences(POLICY_RATE)
    )


def _get_traded_days(tables: Tables) -> DataFrame:
    return DAILY.gather(
        filter_positive_volume(tables.daily_bars).select("symbol", "dt")
    )
