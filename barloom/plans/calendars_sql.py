"""DuckDB reference queries for the `calendars` jobs."""

from functools import reduce

from barloom.plain_sql import clean, month_ends, with_indicator, with_markets

_ALL_DAYS = "SELECT symbol, dt FROM daily_bars"

ALIGNED_BARS = with_markets(
    f"SELECT symbol, dt, {clean('adj_close')} AS price, volume FROM daily_bars WHERE volume > 0",
    ("home", "crude", "vix"),
)

ASOF_POLICY_RATE = f"""
    SELECT symbol, dt, policy_rate_since AS obs_dt, policy_rate, (dt - policy_rate_since)::INT AS age_days
    FROM ({with_indicator(_ALL_DAYS, 'policy_rate', dated=True)})"""

ASOF_INDICATORS = reduce(
    with_indicator,
    ("policy_rate", "inflation", "activity", "jobless", "output_gap"),
    _ALL_DAYS,
)

MONTH_END_VALUES = month_ends(
    """SELECT 'price' AS series_kind, symbol AS series, dt, adj_close AS obs_value FROM daily_bars
       UNION ALL SELECT 'indicator', series_name, dt, obs_value FROM indicator_obs""",
    "series_kind, series",
)

_ADJUSTED = {
    name: clean(f"{name}_px * (adj_close / nullif(close_px, 0))")
    for name in ("open", "high", "low")
}

ADJUSTED_WEEKLY_BARS = f"""
    SELECT symbol, date_trunc('week', dt)::DATE AS week_start, arg_min({_ADJUSTED['open']}, dt) AS open_px,
           max({_ADJUSTED['high']}) AS high_px, min({_ADJUSTED['low']}) AS low_px,
           arg_max({clean('adj_close')}, dt) AS close_px, coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS n_bars
    FROM daily_bars GROUP BY ALL"""

PRICE_GAPS = """
    SELECT symbol, min(dt) AS gap_start, max(dt) AS gap_end, count(*) AS n_days
    FROM (SELECT symbol, dt, coalesce(isnan(adj_close), true) AS is_missing,
                 count(*) FILTER (NOT isnan(adj_close)) OVER (PARTITION BY symbol ORDER BY dt) AS prices_so_far
          FROM (SELECT symbol, min(dt) AS first_dt, max(dt) AS last_dt FROM daily_bars GROUP BY symbol)
          JOIN (SELECT dt FROM market_bars WHERE symbol = '^HOME') ON dt BETWEEN first_dt AND last_dt
          LEFT JOIN daily_bars USING (symbol, dt))
    WHERE is_missing GROUP BY symbol, prices_so_far"""
