"""DuckDB reference query for the final output of the `cache_folder` job."""

from barloom.plain_sql import count_where
from barloom.plans.cache_upkeep_sql import CACHED_BARS

INGESTED_FILE_KEYS = f"""
    SELECT file_key, count(DISTINCT file_name) AS n_files, count(*) AS n_rows, count(DISTINCT dt) AS n_dates,
           {count_where('adj_close IS NULL')} AS n_missing, min(dt) AS first_dt, max(dt) AS last_dt
    FROM ({CACHED_BARS}) GROUP BY file_key"""
