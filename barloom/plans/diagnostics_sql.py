"""DuckDB reference queries for the `diagnostics` jobs that can be expressed in SQL."""

from barloom.plain_sql import (
    HAS_VALID_PRICE,
    STORED_BARS,
    SeriesWindow,
    extend,
    select_matching_columns,
)

_BY_MARKET = SeriesWindow("symbol, market_symbol", "dt")
_BY_PEER = SeriesWindow("target_symbol, aux_symbol", "dt")


def _z_score(column: str) -> str:
    has_variance = f"min({column}) OVER pair < max({column}) OVER pair"
    return f"CASE WHEN {has_variance} THEN ({column} - avg({column}) OVER pair) / stddev_pop({column}) OVER pair END"


CROSS_CORRELATIONS = f"""
    WITH returns AS (
        SELECT symbol, market_symbol, row_number() {_BY_MARKET.over()} AS i,
               ln(price / {_BY_MARKET.lag('price')}) AS y, ln(market / {_BY_MARKET.lag('market')}) AS x
        FROM (SELECT symbol, dt, adj_close AS price FROM daily_bars WHERE {HAS_VALID_PRICE})
        JOIN (SELECT symbol AS market_symbol, dt, adj_close AS market FROM market_bars
              WHERE {HAS_VALID_PRICE} AND symbol IN ('^HOME', '^WORLD', 'OIL=F', 'FX=X')) USING (dt)
        QUALIFY i > 1),
    scores AS (
        SELECT symbol, market_symbol, i, count(*) OVER pair AS n_obs, {_z_score('y')} AS y, {_z_score('x')} AS x
        FROM returns WINDOW pair AS (PARTITION BY symbol, market_symbol))
    SELECT symbol, market_symbol, lag_rows::INT AS lag_rows, n_obs, avg(y * x) AS ccf
    FROM (SELECT symbol, market_symbol, n_obs, y, lag_rows, i - lag_rows AS i FROM scores, range(23) lags(lag_rows))
    JOIN (SELECT symbol, market_symbol, i, x FROM scores) USING (symbol, market_symbol, i)
    GROUP BY ALL"""

_PEER_PRICES = f"""
    WITH prices AS (SELECT symbol, dt, adj_close FROM ({STORED_BARS}) WHERE {HAS_VALID_PRICE})
    SELECT target_symbol, aux_symbol, own.dt, own.adj_close AS price, peer.adj_close AS aux
    FROM (SELECT DISTINCT target_symbol, unnest(aux_symbols) AS aux_symbol FROM dataset_specs)
    JOIN prices own ON own.symbol = target_symbol
    JOIN prices peer ON peer.symbol = aux_symbol AND peer.dt = own.dt"""

PEER_CORRELATIONS = select_matching_columns(
    extend(
        extend(_PEER_PRICES, _BY_PEER.returns("price", ["aux"])),
        (
            f"{_BY_PEER.corr('log_return', 'aux_logreturns', window_size)} AS corr_{window_size}"
            for window_size in (22, 63)
        ),
    ),
    "corr_.*",
    "target_symbol, aux_symbol, dt",
)
