"""DuckDB reference queries for the `intraday` jobs."""

from barloom.plain_sql import (
    BY_SECOND,
    CLEAN_BAR,
    DEDUPLICATED_FEED,
    HAS_VALID_PRICE,
    SeriesWindow,
    clean,
    extend,
    flag,
    select_matching_columns,
)
from barloom.plans.feature_matrix_sql import build_feature_matrix_query

_KEYS = "symbol, ts"
_FINITE_PRICES = f"SELECT symbol, ts, CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close FROM {DEDUPLICATED_FEED}"

FEATURE_MATRIX = build_feature_matrix_query(
    f"SELECT symbol, ts, adj_close AS price, volume FROM {DEDUPLICATED_FEED} WHERE {HAS_VALID_PRICE}",
    BY_SECOND,
)

FORWARD_LABELS = f"""
    SELECT symbol, ts, log_return, lead(ts) OVER series AS label_ts,
           {', '.join(f'lead(log_return, {k}) OVER series AS log_return_lead_{k}' for k in (1, 5, 22))}
    FROM ({FEATURE_MATRIX}) WINDOW series AS (PARTITION BY symbol ORDER BY ts)"""

_HOURLY_DATASET = f"""
    WITH hours AS (
        SELECT symbol, date_trunc('hour', ts) AS hour_start, arg_max(adj_close, ts) AS price, sum(volume) AS volume
        FROM {DEDUPLICATED_FEED} WHERE {HAS_VALID_PRICE} GROUP BY ALL)
    SELECT own.*, future.price AS benchmark FROM hours own JOIN hours future USING (hour_start)
    WHERE own.symbol <> 'HOME=F' AND future.symbol = 'HOME=F' AND own.volume > 0"""

HOURLY_FEATURE_MATRIX = build_feature_matrix_query(
    _HOURLY_DATASET, SeriesWindow("symbol", "hour_start"), ["benchmark"]
)

RETURNS = select_matching_columns(
    extend(
        f"SELECT * FROM {DEDUPLICATED_FEED} WHERE {HAS_VALID_PRICE}",
        BY_SECOND.returns("adj_close"),
    ),
    "log_return",
    _KEYS,
)

LAGGED_RETURNS = extend(RETURNS, BY_SECOND.lags(["log_return"]))

MOVING_AVERAGES = BY_SECOND.with_moving_averages(_FINITE_PRICES, ["adj_close"])

_LOG_VOLUMES = f"SELECT symbol, ts, ln(volume) AS log_volume FROM {DEDUPLICATED_FEED} WHERE volume > 0"

VOLUME_FEATURES = BY_SECOND.with_volume_features(_LOG_VOLUMES)

_RETURNS_WITH_GAPS = extend(
    f"SELECT symbol, ts, CASE WHEN {HAS_VALID_PRICE} THEN adj_close END AS price FROM {DEDUPLICATED_FEED}",
    BY_SECOND.returns("price"),
)

VOLATILITIES = select_matching_columns(
    BY_SECOND.with_volatility(_RETURNS_WITH_GAPS, ["log_return"]),
    "log_return_vol_.*",
    _KEYS,
)

QUARTILE_BANDS = extend(
    extend(
        _FINITE_PRICES,
        (
            f"{BY_SECOND.quartile('adj_close', percentile / 100)} AS q{percentile}"
            for percentile in (25, 75)
        ),
    ),
    f"{flag('adj_close - q75 >= 1e-9')} AS above_q75",
    f"{flag('q25 - adj_close >= 1e-9')} AS below_q25",
)

_LONG_WINDOWS = (600, 3600, 25200)

SESSION_VOLATILITIES = select_matching_columns(
    BY_SECOND.with_volatility(_RETURNS_WITH_GAPS, ["log_return"], _LONG_WINDOWS),
    "log_return_vol_.*",
    _KEYS,
)

SESSION_VOLUME_FEATURES = BY_SECOND.with_volume_features(
    _LOG_VOLUMES, spans=(600, 25200), sums=(600, 25200)
)

SESSION_BANDS = extend(
    extend(
        BY_SECOND.with_moving_averages(
            f"{_FINITE_PRICES} WHERE {HAS_VALID_PRICE}", ["adj_close"], _LONG_WINDOWS
        ),
        (
            f"{BY_SECOND.quartile('adj_close', percentile / 100, 25200, 600)} AS adj_close_q{percentile}"
            for percentile in (25, 75)
        ),
    ),
    f"{flag('adj_close - adj_close_q75 >= 1e-9')} AS adj_close_above_q75",
    f"{flag('adj_close_q25 - adj_close >= 1e-9')} AS adj_close_below_q25",
)


def build_rollup_query(period_expr: str) -> str:
    """Build a query that aggregates the feed to one bar per symbol and value of the aliased `period_expr`."""
    return f"""
        SELECT symbol, {period_expr}, arg_min(open_px, ts) AS open_px, max(high_px) AS high_px, min(low_px) AS low_px,
               arg_max(close_px, ts) AS close_px, arg_max(adj_close, ts) AS adj_close,
               coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS n_bars
        FROM (SELECT symbol, ts, {CLEAN_BAR} FROM {DEDUPLICATED_FEED}) GROUP BY ALL"""


DAILY_BARS = build_rollup_query("ts::DATE AS dt")


def _join_benchmark_asof(condition: str) -> str:
    return f"""
        SELECT bar.symbol, bar.ts, {clean('bar.adj_close')} AS adj_close,
               future.ts AS benchmark_ts, {clean('future.adj_close')} AS benchmark
        FROM (SELECT * FROM {DEDUPLICATED_FEED} WHERE symbol <> 'HOME=F' AND {condition}) bar
        ASOF LEFT JOIN (SELECT * FROM {DEDUPLICATED_FEED} WHERE symbol = 'HOME=F' AND {condition}) future ON bar.ts >= future.ts"""


BARS_WITH_BENCHMARK = _join_benchmark_asof("true")

_PAIRED_RETURNS = extend(
    f"SELECT * FROM ({_join_benchmark_asof(HAS_VALID_PRICE)}) WHERE benchmark IS NOT NULL",
    BY_SECOND.returns("adj_close", ["benchmark"]),
)

BENCHMARK_CORRELATIONS = extend(
    select_matching_columns(_PAIRED_RETURNS, "log_return|benchmark_logreturns", _KEYS),
    (
        f"{BY_SECOND.corr('log_return', 'benchmark_logreturns', window_size)} AS corr_{window_size}"
        for window_size in (22, 63)
    ),
)

PRIOR_DAY_CONTEXT = f"""
    SELECT bar.symbol, bar.ts, own.dt AS prior_dt, {clean('own.close_px')} AS prior_close,
           {clean('fear.adj_close')} AS vix, {clean('rate.obs_value')} AS policy_rate
    FROM (SELECT symbol, ts, ts::DATE AS dt FROM {DEDUPLICATED_FEED}) bar
    ASOF LEFT JOIN daily_bars own ON bar.symbol = own.symbol AND bar.dt > own.dt
    ASOF LEFT JOIN (SELECT * FROM market_bars WHERE symbol = '^FEAR') fear ON bar.dt > fear.dt
    ASOF LEFT JOIN (SELECT * FROM indicator_obs WHERE series_name = 'policy_rate') rate ON bar.dt >= rate.dt"""
