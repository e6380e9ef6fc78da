"""DuckDB reference queries for the `ingest` jobs."""

from barloom.plain_sql import (
    CLEAN_BAR,
    CURRENT_DOWNLOADS,
    MERGED_BARS,
    PRICES,
    STORED_BARS,
    clean,
    count_where,
)
from barloom.plans.cache_upkeep_sql import DATED_BARS, FILE_LINES, VALID_BARS

REQUESTS = """
    SELECT *, replace(replace(symbol || '_' || start_date || '_' || end_date || '.csv', '^', ''), '=', '_') AS file_name
    FROM (SELECT request_id, symbol, coalesce(start_date, DATE '2015-01-01') AS start_date,
                 coalesce(end_date, DATE '2025-11-13') AS end_date
          FROM download_requests)"""

REQUEST_OUTCOMES = f"""
    SELECT request_id, symbol, file_name,
           CASE WHEN symbol IS NULL THEN 'failed' WHEN list_contains(header, 'Date') THEN 'cached'
                WHEN lines IS NOT NULL THEN 'failed' WHEN n_fetched > 0 THEN 'fetched' ELSE 'empty' END AS status,
           CASE status WHEN 'cached' THEN len(lines) - 1 WHEN 'fetched' THEN n_fetched ELSE 0 END AS n_rows
    FROM (SELECT *, (SELECT count(DISTINCT dt) FROM bar_downloads bar
                     WHERE bar.symbol = request.symbol AND dt >= start_date AND dt < end_date) AS n_fetched
          FROM ({REQUESTS}) request)
    LEFT JOIN ({FILE_LINES}) USING (file_name)"""

CACHED_REQUEST_BARS = f"""
    SELECT request_id, symbol, bars.* EXCLUDE (file_name) FROM ({REQUESTS}) JOIN ({DATED_BARS}) bars USING (file_name)
    UNION ALL
    SELECT request_id, bars.* EXCLUDE (download_id, fetched_at)
    FROM ({REQUESTS}) ANTI JOIN cache_files USING (file_name) JOIN ({CURRENT_DOWNLOADS}) bars USING (symbol)
    WHERE dt >= start_date AND dt < end_date"""

SERVED_BARS = f"""
    SELECT request_id, symbol, 'cached' AS status, bars.* EXCLUDE (file_name)
    FROM ({REQUESTS}) JOIN ({VALID_BARS}) bars USING (file_name)
    UNION ALL
    SELECT request_id, symbol, 'fetched', bars.* EXCLUDE (symbol, download_id, fetched_at)
    FROM ({REQUESTS}) ANTI JOIN cache_files USING (file_name) JOIN ({CURRENT_DOWNLOADS}) bars USING (symbol)
    WHERE dt >= start_date AND dt < end_date"""

CALL_FILE_NAMES = f"""
    SELECT symbol, start_date, end_date, file_name, count(*) AS n_requests,
           count(DISTINCT symbol) OVER (PARTITION BY file_name) AS n_symbols,
           file_name IN (SELECT file_name FROM cache_files) AS is_cached
    FROM ({REQUESTS}) WHERE symbol IS NOT NULL GROUP BY symbol, start_date, end_date, file_name"""

COVERED_BARS = f"""
    SELECT symbol, dt, {clean('adj_close')} AS adj_close, volume, count(*) AS n_requests
    FROM ({STORED_BARS}) JOIN ({REQUESTS}) USING (symbol)
    WHERE dt >= start_date AND dt < end_date GROUP BY ALL"""

DOWNLOAD_STATUS = f"""
    SELECT symbol, n_requests, coalesce(downloads, 0) AS n_downloads, coalesce(bars, 0) AS n_rows,
           coalesce(missing, 0) AS n_missing, last_dt,
           CASE WHEN downloads IS NULL THEN 'empty' WHEN bars > missing THEN 'ok' ELSE 'failed' END AS status
    FROM (SELECT symbol, count(*) AS n_requests FROM download_requests WHERE symbol IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT symbol, count(DISTINCT download_id) AS downloads FROM bar_downloads GROUP BY ALL) USING (symbol)
    LEFT JOIN (SELECT symbol, count(*) AS bars, {count_where('adj_close IS NULL')} AS missing, max(dt) AS last_dt
               FROM ({CURRENT_DOWNLOADS}) GROUP BY ALL) USING (symbol)"""

CLEAN_DAILY_BARS = f"SELECT symbol, dt, {CLEAN_BAR} FROM daily_bars"

EXTENDED_STORE = f"""
    SELECT *, 'stored' AS origin FROM ({CLEAN_DAILY_BARS})
    UNION ALL
    SELECT * EXCLUDE (download_id, fetched_at), 'added' FROM ({CURRENT_DOWNLOADS})
    ANTI JOIN daily_bars USING (symbol, dt)"""

_HAS_CHANGED_VALUES = " OR ".join(
    f"merged.{column} IS DISTINCT FROM stored.{column}"
    for column in (*PRICES, "volume")
)

UPSERTED_STORE = f"""
    SELECT merged.*,
           CASE WHEN stored.dt IS NULL THEN 'inserted' WHEN {_HAS_CHANGED_VALUES} THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM ({MERGED_BARS}) merged
    LEFT JOIN ({CLEAN_DAILY_BARS}) stored ON stored.symbol = merged.symbol AND stored.dt = merged.dt"""
