"""DuckDB reference queries for the `daily_features` jobs."""

from barloom.plain_sql import (
    BY_DAY,
    HAS_VALID_PRICE,
    clean,
    count_where,
    daily_returns,
    extend,
    select_matching_columns,
    with_indicator,
    with_markets,
)

TRADED_DAYS = "SELECT symbol, dt FROM daily_bars WHERE volume > 0"

PRICE_AUDIT = f"""
    SELECT symbol, count(*) AS n_rows, {count_where('price IS NULL')} AS n_missing,
           {count_where('price = 0')} AS n_zero, {count_where('price < 0')} AS n_negative,
           n_missing + n_zero = 0 AS passes, min(dt) FILTER (coalesce(price, 0) = 0) AS first_bad_dt
    FROM (SELECT symbol, dt, {clean('adj_close')} AS price FROM daily_bars) GROUP BY symbol"""

GUARDED_LOG_RETURNS = f"""
    SELECT symbol, dt, adj_close, CASE WHEN ratio > 0 THEN ln(ratio) END AS adj_close_logreturns
    FROM (SELECT *, adj_close / {BY_DAY.lag('adj_close')} AS ratio FROM daily_bars)
    WHERE symbol NOT IN (
        SELECT symbol FROM daily_bars WHERE adj_close IS NULL OR adj_close = 0 OR NOT isfinite(adj_close))"""

LAGGED_BARS = extend(
    f"SELECT symbol, dt, {clean('adj_close')} AS adj_close, volume FROM daily_bars",
    BY_DAY.lags(["adj_close", "volume"]),
    f"lead(adj_close) {BY_DAY.over()} AS adj_close_lead_1",
)

CALENDAR_FEATURES = extend("SELECT symbol, dt FROM daily_bars", BY_DAY.calendar())

VOLUME_FEATURES = BY_DAY.with_volume_features(
    "SELECT symbol, dt, ln(volume) AS log_volume FROM daily_bars WHERE volume > 0"
)

MOVING_AVERAGES = BY_DAY.with_moving_averages(
    "SELECT symbol, dt, CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close FROM daily_bars",
    ["adj_close"],
)

_CORRELATION_MARKETS = ("home", "world", "oil", "fx")
_RETURN_COLUMNS = [
    "log_return",
    *(f"{name}_logreturns" for name in _CORRELATION_MARKETS),
]

ROLLING_CORRELATIONS = select_matching_columns(
    extend(daily_returns(*_CORRELATION_MARKETS), BY_DAY.correlations(_RETURN_COLUMNS)),
    "corr_.*",
)

VOLATILITY_FEATURES = select_matching_columns(
    BY_DAY.with_volatility(
        daily_returns("home", "oil"),
        ["log_return", "home_logreturns", "oil_logreturns"],
    ),
    ".*vol_.*",
)

_RETURNS_WITH_GAPS = extend(
    f"SELECT symbol, dt, CASE WHEN {HAS_VALID_PRICE} THEN adj_close END AS price FROM daily_bars",
    BY_DAY.returns("price"),
)

VOLATILITY_REGIMES = extend(
    select_matching_columns(
        BY_DAY.with_volatility(_RETURNS_WITH_GAPS, ["log_return"]), "log_return_vol_63"
    ),
    f"{BY_DAY.quartile('log_return_vol_63', 0.25)} AS vol_q25",
    f"{BY_DAY.quartile('log_return_vol_63', 0.75)} AS vol_q75",
    BY_DAY.volatility_regimes(["log_return"]),
)

MARKET_REGIMES = extend(
    with_markets(TRADED_DAYS, ["vix"], HAS_VALID_PRICE), BY_DAY.market_regimes()
)

INDICATOR_CHANGES = extend(
    with_indicator(with_indicator(TRADED_DAYS, "inflation"), "activity"),
    BY_DAY.diff_lags(["inflation", "activity"]),
)

RATE_EVENTS = extend(
    BY_DAY.with_rate_events(with_indicator(TRADED_DAYS, "policy_rate")),
    BY_DAY.diff_lags(["policy_rate"]),
)

_IS_INVALID_FOR_RETURNS = "coalesce(value = 0 OR NOT isfinite(value), true)"

PRICE_COLUMN_AUDIT = f"""
    SELECT price, count(*) AS n_rows, {count_where('coalesce(isnan(value), true)')} AS n_missing,
           {count_where('value = 0')} AS n_zero, {count_where('isinf(value)')} AS n_infinite,
           {count_where('value < 0')} AS n_negative, min(dt) FILTER ({_IS_INVALID_FOR_RETURNS}) AS first_bad_dt,
           first(symbol ORDER BY dt, symbol) FILTER ({_IS_INVALID_FOR_RETURNS}) AS first_bad_symbol
    FROM daily_bars UNPIVOT INCLUDE NULLS (value FOR price IN (open_px, high_px, low_px, close_px, adj_close))
    GROUP BY price"""
