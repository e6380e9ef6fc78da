"""DuckDB reference queries for the `single_steps` jobs."""

from barloom.plain_sql import (
    BY_DAY,
    MARKETS,
    PRICES,
    clean,
    extend,
    select_matching_columns,
    with_indicator,
)
from barloom.plans.daily_features_sql import (
    CALENDAR_FEATURES,
    MARKET_REGIMES,
    MOVING_AVERAGES,
    ROLLING_CORRELATIONS,
    TRADED_DAYS,
    VOLATILITY_FEATURES,
    VOLATILITY_REGIMES,
    VOLUME_FEATURES,
)
from barloom.plans.ingest_sql import CLEAN_DAILY_BARS

_TARGET_SERIES = f"SELECT 'price' AS alias, symbol, dt, {clean('adj_close')} AS price, volume FROM daily_bars"
_MARKET_SERIES = [
    f"SELECT '{name}', symbol, dt, {clean('adj_close')}, NULL FROM market_bars WHERE symbol = '{MARKETS[name]}'"
    for name in ("home", "world", "oil", "fx", "vix")
]

ALIASED_SERIES = " UNION ALL ".join([_TARGET_SERIES, *_MARKET_SERIES])

TRADED_BARS = f"SELECT * FROM ({CLEAN_DAILY_BARS}) WHERE volume > 0"

COMPLETE_BARS = f"SELECT * FROM ({CLEAN_DAILY_BARS}) WHERE COLUMNS(*) IS NOT NULL"

MONTH_END_RESERVES = with_indicator(
    "SELECT symbol, dt FROM daily_bars", "reserves", dated=True
)

BAR_EXTENTS = " UNION ALL ".join(
    f"""SELECT symbol, '{column}' AS series, count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt,
               min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value
        FROM ({CLEAN_DAILY_BARS}) GROUP BY symbol"""
    for column in (*PRICES, "volume")
)

RATE_CHANGES = extend(
    with_indicator(TRADED_DAYS, "policy_rate"),
    f"policy_rate - {BY_DAY.lag('policy_rate')} AS diff_1_policy_rate",
    BY_DAY.diff_lags(["policy_rate"]),
)

CALENDAR_PARTS = select_matching_columns(CALENDAR_FEATURES, "month|weekday|quarter")
MONTH_END_FLAGS = select_matching_columns(CALENDAR_FEATURES, "is_month_end")
CYCLIC_MONTHS = select_matching_columns(CALENDAR_FEATURES, "month_sin|month_cos")

MEAN_PRICES = select_matching_columns(MOVING_AVERAGES, "adj_close_ma_(5|22|63)")
ABOVE_AVERAGE_FLAGS = select_matching_columns(
    MOVING_AVERAGES, "adj_close_above_ma_(5|22|63)"
)
AVERAGE_SPREADS = select_matching_columns(MOVING_AVERAGES, "adj_close_spread_ma_5_63")

TARGET_CORRELATIONS = select_matching_columns(
    ROLLING_CORRELATIONS, "corr_log_return_.*"
)
MARKET_CORRELATIONS = select_matching_columns(
    ROLLING_CORRELATIONS, "corr_(home|world|oil)_.*"
)

LOG_VOLUMES = select_matching_columns(VOLUME_FEATURES, "log_volume")
VOLUME_CHANGES = select_matching_columns(
    VOLUME_FEATURES, "log_volume|log_volume_diff_1"
)
VOLUME_LEVELS = select_matching_columns(VOLUME_FEATURES, "log_volume_ewm_(5|21)")
VOLUME_SURPRISES = select_matching_columns(VOLUME_FEATURES, "log_volume_buzz_(5|21)")
VOLUME_MOMENTUM = select_matching_columns(VOLUME_FEATURES, "log_volume_momentum_(3|5)")
VOLUME_VOLATILITY = select_matching_columns(
    VOLUME_FEATURES, "log_volume_volatility_(5|21)"
)
VOLUME_SPIKES = select_matching_columns(VOLUME_FEATURES, "volume_spike")

VOLATILITIES = select_matching_columns(VOLATILITY_FEATURES, ".*_vol_(5|22|63)")
VOLATILITY_RATIOS = select_matching_columns(VOLATILITY_FEATURES, ".*_vol_ratio_5_63")
VOLATILITY_SPREADS = select_matching_columns(VOLATILITY_FEATURES, "vol_spread_.*")
VOLATILITY_CORRELATIONS = select_matching_columns(VOLATILITY_FEATURES, "vol_corr_.*")
VOLATILITY_QUARTILES = select_matching_columns(VOLATILITY_REGIMES, "vol_q25|vol_q75")
VOLATILITY_FLAGS = select_matching_columns(
    VOLATILITY_REGIMES, "log_return_(high|low)_vol_regime"
)

VIX_REGIMES = select_matching_columns(MARKET_REGIMES, "vix_regime_(low|high)")
VIX_SPIKES = select_matching_columns(MARKET_REGIMES, "vix_spike")
VIX_DROPS = select_matching_columns(MARKET_REGIMES, "vix_calm_down")
