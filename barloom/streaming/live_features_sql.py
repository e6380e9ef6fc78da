"""DuckDB reference queries for the final output of the `live_features` jobs."""

from barloom.plain_sql import BY_SECOND, DEDUPLICATED_FEED, extend
from barloom.plans.intraday_sql import RETURNS

ROLLING_FEATURES = extend(
    RETURNS,
    BY_SECOND.lags(["log_return"], (1, 5)),
    f"{BY_SECOND.rolling('avg', 'log_return', 22)} AS log_return_ma_22",
)

LATE_BARS = f"""
    SELECT symbol, ts, volume, received_at FROM {DEDUPLICATED_FEED} bar
    WHERE volume > 0 AND EXISTS (
        SELECT 1 FROM intraday_bars other
        WHERE other.symbol = bar.symbol AND other.volume > 0
          AND other.ts > bar.ts AND other.received_at < bar.received_at)"""

_ON_TIME_BARS = f"""
    SELECT symbol, ts, volume, ln(volume) AS log_volume
    FROM {DEDUPLICATED_FEED} ANTI JOIN ({LATE_BARS}) USING (symbol, ts) WHERE volume > 0"""

VOLUME_ALERTS = f"""
    SELECT symbol, ts, volume, log_volume_buzz_21 FROM ({BY_SECOND.with_volume_features(_ON_TIME_BARS)})
    WHERE volume_spike = 1"""
