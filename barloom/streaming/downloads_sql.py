"""DuckDB reference queries for the final output of the `downloads` jobs."""

from barloom.plain_sql import (
    BY_DAY,
    CURRENT_DOWNLOADS,
    HAS_VALID_PRICE,
    MERGED_BARS,
    extend,
    with_indicator,
    with_markets,
)

CURRENT_BARS = CURRENT_DOWNLOADS

_TRADED_BARS = f"SELECT symbol, dt, adj_close AS price, volume FROM ({CURRENT_BARS}) WHERE volume > 0"

DOWNLOADED_DATASET_ROWS = f"""
    SELECT * FROM ({with_indicator(with_markets(_TRADED_BARS, ['home', 'vix']), 'policy_rate')})
    WHERE COLUMNS(*) IS NOT NULL"""

_RETURNS = extend(
    f"SELECT symbol, dt, adj_close FROM ({MERGED_BARS}) WHERE {HAS_VALID_PRICE}",
    BY_DAY.returns("adj_close"),
)

LATEST_VOLATILITIES = f"""
    SELECT symbol, dt, row_number() {BY_DAY.over()} AS n_rows, log_return_vol_5, log_return_vol_22, log_return_vol_63
    FROM ({BY_DAY.with_volatility(_RETURNS, ['log_return'])})
    QUALIFY dt = max(dt) OVER (PARTITION BY symbol)"""
