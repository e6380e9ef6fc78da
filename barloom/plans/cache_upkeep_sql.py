"""DuckDB reference queries for the `cache_upkeep` jobs."""

from barloom.plain_sql import PRICES, count_where
from barloom.sources.symbol_csv import COLUMN_HEADERS

FILE_LINES = r"""
    SELECT file_name, saved_at,
           regexp_extract(file_name, '(?s)^(.+)_\d{4}-\d\d-\d\d_\d{4}-\d\d-\d\d\.csv$', 1) AS file_key,
           list_filter(regexp_split_to_array(coalesce(csv_text, ''), '\r?\n'), lambda line: line <> '') AS lines,
           string_split(lines[1], ',') AS header
    FROM cache_files"""

_HAS_HEADER = "list_has_all(header, ['Date', 'Adj Close', 'Volume'])"

_PARSED_LINES = rf"""
    SELECT *,
           try_cast(date_text AS DATE) AS dt,
           try_cast(price_text AS DOUBLE) AS adj_close,
           try_cast(regexp_replace(volume_text, '\.0$', '') AS BIGINT) AS volume,
           len(fields) = len(header)
           AND regexp_full_match(date_text, '\d{{4}}-\d\d-\d\d') AND dt IS NOT NULL AND year(dt) > 0
           AND regexp_full_match(price_text, '([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?')
           AND (volume_text = '' OR regexp_full_match(volume_text, '[+-]?\d+(\.0)?') AND volume IS NOT NULL) AS is_good
    FROM (SELECT * EXCLUDE (line), string_split(line, ',') AS fields,
                 fields[list_position(header, 'Date')] AS date_text,
                 fields[list_position(header, 'Adj Close')] AS price_text,
                 fields[list_position(header, 'Volume')] AS volume_text
          FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
                FROM ({FILE_LINES}) WHERE file_key <> '' AND {_HAS_HEADER})
          WHERE line_no > 1)"""

CACHED_BARS = f"SELECT file_name, file_key, dt, adj_close, volume FROM ({_PARSED_LINES}) WHERE is_good"

LAST_CACHED_BARS = f"{CACHED_BARS} QUALIFY row_number() OVER (PARTITION BY file_name, dt ORDER BY line_no DESC) = 1"


def _extract_field(header: str, pattern: str) -> str:
    return (
        f"regexp_extract(fields[list_position(header, '{header}')], '^{pattern}$', 1)"
    )


_PRICE_FIELDS = ", ".join(
    f"try_cast({_extract_field(COLUMN_HEADERS[name], '([+-]?[0-9.]+([eE][+-]?[0-9]+)?)')} AS DOUBLE) AS {name}"
    for name in PRICES
)

_DATED_LINES = f"""
    SELECT *, try_cast({_extract_field('Date', '([0-9]{4}-[0-9]{2}-[0-9]{2})')} AS DATE) AS dt, {_PRICE_FIELDS},
           try_cast({_extract_field('Volume', '([+-]?[0-9]+)([.]0)?')} AS BIGINT) AS volume
    FROM (SELECT file_name, header, string_split(unnest(lines), ',') AS fields FROM ({FILE_LINES}))
    WHERE len(fields) = len(header) AND year(dt) > 0"""

DATED_BARS = f"SELECT * EXCLUDE (header, fields) FROM ({_DATED_LINES})"

_IS_VALID = " AND ".join(
    f"({name} IS NULL) = (coalesce(fields[list_position(header, '{header}')], '') = '')"
    for name, header in COLUMN_HEADERS.items()
)

VALID_BARS = f"{DATED_BARS} WHERE {_IS_VALID}"

FILE_AUDIT = f"""
    SELECT file_name,
           CASE WHEN file_key = '' THEN 'bad_name' WHEN len(lines) = 0 THEN 'empty'
                WHEN NOT {_HAS_HEADER} THEN 'bad_header' WHEN len(lines) = 1 THEN 'no_rows'
                WHEN bad > 0 THEN 'damaged' ELSE 'ok' END AS status,
           coalesce(good, 0) AS n_good, coalesce(bad, 0) AS n_bad, coalesce(dates, 0) AS n_dates, first_dt, last_dt
    FROM ({FILE_LINES}) LEFT JOIN (
        SELECT file_name, {count_where('is_good')} AS good, {count_where('NOT is_good')} AS bad,
               count(DISTINCT dt) FILTER (is_good) AS dates,
               min(dt) FILTER (is_good) AS first_dt, max(dt) FILTER (is_good) AS last_dt
        FROM ({_PARSED_LINES}) GROUP BY ALL) USING (file_name)"""

CONSOLIDATED_BARS = f"""
    SELECT file_key, dt, adj_close, volume, file_name,
           count(DISTINCT file_name) OVER (PARTITION BY file_key, dt) AS n_files
    FROM ({_PARSED_LINES}) WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY file_key, dt ORDER BY saved_at DESC, file_name DESC, line_no DESC) = 1"""
