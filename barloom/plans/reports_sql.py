"""DuckDB reference queries for the `reports` jobs."""

from barloom.plain_sql import (
    BY_DAY,
    HAS_VALID_PRICE,
    count_where,
    daily_returns,
    extend,
    with_indicator,
)

RETURNS_BY_REGIME = f"""
    SELECT symbol, CASE WHEN vix < 15 THEN 'low' WHEN vix > 25 THEN 'high' ELSE 'normal' END AS regime,
           count(*) AS n_days, avg(log_return) AS mean_return, stddev_samp(log_return) * sqrt(252) AS volatility,
           CASE WHEN min(log_return) < max(log_return) AND min(home_logreturns) < max(home_logreturns)
                THEN corr(log_return, home_logreturns) END AS corr_home
    FROM ({daily_returns('home', 'vix')}) WHERE log_return IS NOT NULL GROUP BY ALL"""

RETURNS_AROUND_RATE_CHANGES = f"""
    WITH days AS (
        SELECT *, row_number() {BY_DAY.over()} AS i, {BY_DAY.lag('policy_rate')} AS previous_rate
        FROM ({with_indicator(daily_returns(), 'policy_rate')}))
    SELECT CASE WHEN event.policy_rate > event.previous_rate THEN 'hike' ELSE 'cut' END AS direction,
           (near.i - event.i)::INT AS offset_rows, count(*) AS n_returns,
           avg(near.log_return) AS mean_return, stddev_samp(near.log_return) AS std_return
    FROM days event JOIN days near ON near.symbol = event.symbol AND abs(near.i - event.i) <= 5
    WHERE event.policy_rate <> event.previous_rate AND near.log_return IS NOT NULL GROUP BY ALL"""

SEASONAL_RETURNS = f"""
    SELECT symbol, feature, feature_value, count(*) AS n_days, {count_where('log_return > 0')} AS n_up,
           avg(log_return) AS mean_return, stddev_samp(log_return) AS std_return
    FROM (UNPIVOT ({extend(daily_returns(), BY_DAY.calendar())})
          ON month, weekday, quarter, is_month_end INTO NAME feature VALUE feature_value)
    WHERE log_return IS NOT NULL GROUP BY ALL"""

VOLATILITIES = BY_DAY.with_volatility(daily_returns(), ["log_return"])

REGIME_SPELLS = f"""
    SELECT symbol, min(dt) AS start_dt, max(dt) AS end_dt, regime, count(*) AS n_days,
           avg(log_return_vol_63) AS mean_vol
    FROM (SELECT *, row_number() {BY_DAY.over()} - row_number() OVER (PARTITION BY symbol, regime ORDER BY dt) AS spell
          FROM (SELECT *, CASE WHEN log_return_high_vol_regime = 1 THEN 'high'
                               WHEN log_return_low_vol_regime = 1 THEN 'low' END AS regime
                FROM ({extend(VOLATILITIES, BY_DAY.volatility_regimes(['log_return']))})))
    WHERE regime IS NOT NULL GROUP BY symbol, regime, spell"""

_ACTIVE_BARS = BY_DAY.with_volume_features(
    extend(
        f"SELECT symbol, dt, adj_close, ln(volume) AS log_volume FROM daily_bars WHERE volume > 0 AND {HAS_VALID_PRICE}",
        BY_DAY.returns("adj_close"),
    )
)

MARKET_BREADTH = f"""
    SELECT dt, count(*) AS n_symbols, {count_where('log_return > 0')} AS n_up, avg(log_return) AS mean_return,
           count(average) AS n_with_ma, {count_where('adj_close - average >= 1e-9')} AS n_above_ma,
           {count_where('volume_spike = 1')} AS n_volume_spikes
    FROM (SELECT *, {BY_DAY.rolling('avg', 'adj_close', 22)} AS average FROM ({_ACTIVE_BARS})) GROUP BY dt"""

LATEST_FEATURES = f"""
    SELECT symbol, dt, row_number() {BY_DAY.over()} AS n_rows, adj_close, log_return,
           {BY_DAY.rolling('avg', 'log_return', 22)} AS log_return_ma_22, log_return_vol_63, log_volume_buzz_21
    FROM ({BY_DAY.with_volatility(_ACTIVE_BARS, ['log_return'])})
    QUALIFY dt = max(dt) OVER (PARTITION BY symbol)"""
