"""DuckDB reference queries for the final output of the `feed` jobs."""

from barloom.plain_sql import DEDUPLICATED_FEED, HAS_VALID_PRICE, clean, count_where
from barloom.plans.intraday_sql import build_rollup_query

_HOUR = "date_trunc('hour', ts) AS hour_start"

DAILY_PRICE_ERROR_COUNTS = f"""
    SELECT symbol, ts::DATE AS dt, count(*) AS n_bars, {count_where('price IS NULL')} AS n_missing,
           {count_where('price = 0')} AS n_zero, {count_where('price < 0')} AS n_negative,
           min(ts) FILTER (coalesce(price, 0) = 0) AS first_bad_ts
    FROM (SELECT symbol, ts, {clean('adj_close')} AS price FROM {DEDUPLICATED_FEED}) GROUP BY ALL"""

HOURLY_BARS = f"SELECT * EXCLUDE (adj_close) FROM ({build_rollup_query(_HOUR)})"

ALIGNED_HOURS = f"""
    WITH closes AS (
        SELECT symbol, {_HOUR}, arg_max(adj_close, ts) AS price, count(*) AS n_bars
        FROM {DEDUPLICATED_FEED} WHERE {HAS_VALID_PRICE} GROUP BY ALL)
    SELECT own.symbol, hour_start, own.price, future.price AS benchmark, own.n_bars, future.n_bars AS n_benchmark_bars
    FROM closes own JOIN closes future USING (hour_start)
    WHERE own.symbol <> 'HOME=F' AND future.symbol = 'HOME=F'"""
