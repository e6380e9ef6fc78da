"""DuckDB reference queries for the `datasets` jobs."""

from barloom.plain_sql import (
    MERGED_BARS,
    STORED_BARS,
    clean,
    count_where,
    month_ends,
    with_indicator,
    with_markets,
)
from barloom.plans.cache_upkeep_sql import LAST_CACHED_BARS

_FULL_DATASET_MARKETS = ("home", "world", "oil", "fx", "vix")


def _build_dataset_query(
    markets: tuple[str, ...],
    start: str,
    end: str,
    bars: str = "daily_bars",
    rate: bool = False,
) -> str:
    targets_query = f"""
        SELECT symbol, dt, {clean('adj_close')} AS price, volume FROM {bars}
        WHERE volume > 0 AND dt >= DATE '{start}' AND dt < DATE '{end}'"""
    query = with_markets(targets_query, markets)
    if rate:
        query = with_indicator(query, "policy_rate", start)
    return f"SELECT * FROM ({query}) WHERE COLUMNS(*) IS NOT NULL"


FULL_DATASET_ROWS = _build_dataset_query(
    _FULL_DATASET_MARKETS, "2016-01-01", "2025-11-13", rate=True
)

STORED_DATASET_ROWS = _build_dataset_query(
    _FULL_DATASET_MARKETS, "2016-01-01", "9999-12-31", rate=True
)

MERGED_DATASET_ROWS = _build_dataset_query(
    _FULL_DATASET_MARKETS, "2016-01-01", "9999-12-31", f"({MERGED_BARS})", rate=True
)

ONE_YEAR_DATASET_ROWS = _build_dataset_query(("home",), "2023-01-01", "2023-12-31")

PRICE_DATASET_ROWS = _build_dataset_query(
    ("home", "oil", "vix"), "2015-01-01", "2025-11-13"
)

_ROW_OUTCOMES = (
    "out_of_range",
    "not_traded",
    "off_calendar",
    "missing_price",
    "missing_rate",
    "kept",
)

DROPPED_ROW_COUNTS = f"""
    SELECT symbol, count(*) AS n_bars, {', '.join(f"{count_where(f'fate = {outcome!r}')} AS n_{outcome}" for outcome in _ROW_OUTCOMES)}
    FROM (SELECT symbol,
                 CASE WHEN dt < DATE '2016-01-01' OR dt >= DATE '2025-11-13' THEN 'out_of_range'
                      WHEN coalesce(volume, 0) <= 0 THEN 'not_traded'
                      WHEN is_shared IS NULL THEN 'off_calendar'
                      WHEN {clean('adj_close')} + {' + '.join(_FULL_DATASET_MARKETS)} IS NULL THEN 'missing_price'
                      WHEN policy_rate IS NULL THEN 'missing_rate'
                      ELSE 'kept' END AS fate
          FROM ({with_indicator('SELECT * FROM daily_bars', 'policy_rate', '2016-01-01')})
          LEFT JOIN ({with_markets('SELECT DISTINCT dt, true AS is_shared FROM daily_bars', _FULL_DATASET_MARKETS)}) USING (dt))
    GROUP BY symbol"""

REFRESH_OUTCOMES = f"""
    SELECT symbol,
           CASE WHEN count(earlier.price) = 0 THEN 'created' WHEN count(later.price) = 0 THEN 'removed'
                WHEN bool_and(coalesce(earlier.price = later.price AND earlier.volume = later.volume, false))
                THEN 'kept' ELSE 'rewritten' END AS outcome,
           count(earlier.price) AS n_before, count(later.price) AS n_after, max(later.dt) AS last_dt
    FROM ({_build_dataset_query(('home',), '0001-01-01', '9999-12-31')}) earlier
    FULL JOIN ({_build_dataset_query(('home',), '0001-01-01', '9999-12-31', f'({MERGED_BARS})')}) later USING (symbol, dt)
    GROUP BY symbol"""

_SPEC_MONTHS = month_ends(
    "SELECT * FROM observed WHERE series <> 'policy_rate'", "spec_id, series"
)

SPEC_DATASET_CELLS = f"""
    WITH specs AS (
        SELECT *, coalesce(start_date, DATE '2015-01-01') AS since, coalesce(end_date, DATE '2025-11-13') AS until
        FROM dataset_specs),
    days AS (
        SELECT spec_id, dt, target_name, adj_close, volume FROM specs JOIN daily_bars ON symbol = target_symbol
        WHERE volume > 0 AND dt >= since AND dt < until),
    auxiliary AS (
        SELECT spec_id, symbol AS series, dt, adj_close
        FROM (SELECT DISTINCT spec_id, since, until, unnest(aux_symbols) AS symbol FROM specs)
        JOIN ({STORED_BARS}) USING (symbol) WHERE dt >= since AND dt < until),
    observed AS (
        SELECT spec_id, series_name AS series, dt, obs_value
        FROM (SELECT DISTINCT spec_id, start_date, end_date, unnest(indicator_names) AS series_name FROM specs)
        JOIN indicator_obs USING (series_name) WHERE dt BETWEEN coalesce(start_date, dt) AND coalesce(end_date, dt)),
    entries AS (
        SELECT * FROM observed WHERE series = 'policy_rate'
        UNION ALL SELECT spec_id, series, month_end, obs_value FROM ({_SPEC_MONTHS})),
    cells AS (
        SELECT spec_id, dt, 'target' AS series_role, target_name AS series, adj_close AS obs_value FROM days
        UNION ALL SELECT spec_id, dt, 'volume', 'Volume', volume FROM days
        UNION ALL SELECT spec_id, dt, 'aux', series, auxiliary.adj_close
        FROM days JOIN (SELECT DISTINCT spec_id, series FROM auxiliary) USING (spec_id)
        LEFT JOIN auxiliary USING (spec_id, series, dt)
        UNION ALL SELECT spec_id, dt, 'indicator', series, obs_value
        FROM (SELECT spec_id, series, dt FROM days JOIN (SELECT DISTINCT spec_id, series FROM observed) USING (spec_id))
        ASOF LEFT JOIN entries USING (spec_id, series, dt))
    SELECT * FROM cells QUALIFY bool_and({clean('obs_value')} IS NOT NULL) OVER (PARTITION BY spec_id, dt)"""

_REQUEST_MONTHS = month_ends(
    "SELECT * FROM observed WHERE series = 'cpi'", "request_id, series"
)
_REQUEST_SERIES = ("home", "oil", "vix", "policy_rate", "cpi")

REQUESTED_DATASET_ROWS = f"""
    WITH loads AS (
        SELECT *, replace(replace(symbol || '_' || since || '_' || until || '.csv', '^', ''), '=', '_') AS file_name
        FROM (SELECT request_id, coalesce(start_date, DATE '2015-01-01') AS since,
                     coalesce(end_date, DATE '2025-11-13') AS until,
                     unnest([symbol, '^HOME', 'OIL=F', '^FEAR']) AS symbol,
                     unnest(['target', 'home', 'oil', 'vix']) AS series
              FROM download_requests request WHERE request.symbol IS NOT NULL)),
    loaded AS (
        SELECT request_id, series, symbol, 'cache' AS target_source, dt, adj_close, volume
        FROM loads JOIN ({LAST_CACHED_BARS}) USING (file_name)
        UNION ALL SELECT request_id, series, symbol, 'store', dt, {clean('adj_close')}, volume
        FROM loads ANTI JOIN cache_files USING (file_name) JOIN ({STORED_BARS}) USING (symbol)
        WHERE dt >= since AND dt < until),
    days AS (
        SELECT request_id, symbol, target_source, dt, adj_close AS price, volume FROM loaded
        WHERE series = 'target' AND volume > 0 AND adj_close IS NOT NULL),
    auxiliary AS (SELECT request_id, series, dt, adj_close FROM loaded WHERE series <> 'target'),
    observed AS (
        SELECT request_id, IF(series_name = 'inflation', 'cpi', series_name) AS series, dt, obs_value
        FROM download_requests JOIN indicator_obs ON dt BETWEEN coalesce(start_date, dt) AND coalesce(end_date, dt)
        WHERE series_name IN ('policy_rate', 'inflation')),
    entries AS (
        SELECT * FROM observed WHERE series = 'policy_rate'
        UNION ALL SELECT request_id, series, month_end, obs_value FROM ({_REQUEST_MONTHS})),
    cells AS (
        SELECT *, 'target' AS series, price AS reading FROM days
        UNION ALL SELECT days.*, series, adj_close
        FROM days JOIN (SELECT DISTINCT request_id, series FROM auxiliary) USING (request_id)
        LEFT JOIN auxiliary USING (request_id, series, dt)
        UNION ALL SELECT wanted.*, {clean('obs_value')}
        FROM (SELECT * FROM days JOIN (SELECT DISTINCT request_id, series FROM observed) USING (request_id)) wanted
        ASOF LEFT JOIN entries USING (request_id, series, dt))
    SELECT * EXCLUDE (series, reading),
           {', '.join(f"max(reading) FILTER (series = '{name}') AS {name}" for name in _REQUEST_SERIES)}
    FROM cells GROUP BY ALL HAVING count(reading) = count(*)"""
