"""DuckDB reference queries for the `feature_matrix` jobs."""

from collections.abc import Sequence

from barloom.plain_sql import BY_DAY, LAGS, SeriesWindow, extend
from barloom.plans.datasets_sql import (
    FULL_DATASET_ROWS,
    MERGED_DATASET_ROWS,
    PRICE_DATASET_ROWS,
    STORED_DATASET_ROWS,
)


def build_feature_matrix_query(
    dataset_query: str,
    window: SeriesWindow,
    exogenous: Sequence[str] = (),
    lags: Sequence[int] = LAGS,
    macro: bool = False,
) -> str:
    """Build a dataset's feature matrix query, dropping rows with nulls. `macro` adds VIX and policy rate features."""
    exogenous_returns = [f"{name}_logreturns" for name in exogenous]
    return_columns = ["log_return", *exogenous_returns]
    is_valid = " AND ".join(
        f"isfinite({column}) AND {column} <> 0" for column in ("price", *exogenous)
    )
    query = f"SELECT * FROM ({dataset_query}) QUALIFY bool_and({is_valid}) OVER (PARTITION BY symbol)"
    query = extend(query, window.returns("price", exogenous))
    query = f"SELECT * EXCLUDE (volume), ln(volume) AS log_volume FROM ({query}) WHERE volume > 0"
    query = window.with_volume_features(
        extend(
            query,
            window.lags([*exogenous_returns, "log_volume"], lags),
            window.calendar(),
        )
    )
    query = extend(
        window.with_volatility(query, return_columns),
        window.volatility_regimes(return_columns),
        window.correlations(return_columns),
    )
    query = window.with_moving_averages(query, return_columns)
    if macro:
        query = extend(
            query, window.market_regimes(), window.diff_lags(["policy_rate"], lags)
        )
        query = window.with_rate_events(query, lags)
    return f"SELECT * FROM ({query}) WHERE COLUMNS(*) IS NOT NULL"


def _build_full_matrix_query(dataset_query: str) -> str:
    return build_feature_matrix_query(
        dataset_query, BY_DAY, ("home", "world", "oil", "fx"), (5, 10, 22), macro=True
    )


FULL_FEATURE_MATRIX = _build_full_matrix_query(FULL_DATASET_ROWS)

MERGED_FEATURE_MATRIX = _build_full_matrix_query(MERGED_DATASET_ROWS)

REFRESHED_FEATURES = f"""
    WITH stored AS ({STORED_DATASET_ROWS}), merged AS ({MERGED_DATASET_ROWS}),
         changes AS (SELECT symbol, min(dt) AS first_change
                     FROM ((FROM stored EXCEPT FROM merged) UNION (FROM merged EXCEPT FROM stored)) GROUP BY symbol)
    SELECT symbol, dt,
           CASE WHEN was_there IS NULL THEN 'added' WHEN price IS NULL THEN 'removed'
                WHEN dt >= first_change THEN 'recomputed' ELSE 'kept' END AS outcome,
           price, log_return, log_volume_lag_22, log_volume_ewm_21, log_return_vol_63,
           vol_corr_log_return_home_logreturns_63, log_return_high_vol_regime, corr_log_return_home_logreturns_63,
           log_return_ma_63, policy_rate_event
    FROM (SELECT symbol, dt, true AS was_there FROM ({_build_full_matrix_query('FROM stored')}))
    FULL JOIN ({_build_full_matrix_query('FROM merged')}) USING (symbol, dt) LEFT JOIN changes USING (symbol)"""

PRICE_FEATURE_MATRIX = build_feature_matrix_query(
    PRICE_DATASET_ROWS, BY_DAY, ("home", "oil")
)

LABELLED_FEATURES = f"""
    SELECT *, lead(log_return) {BY_DAY.over()} AS label, lead(dt) {BY_DAY.over()} AS label_dt
    FROM ({FULL_FEATURE_MATRIX}) QUALIFY label_dt IS NOT NULL"""

EXPLORED_SERIES_EXTENTS = f"""
    SELECT symbol, series, count(*) AS n_rows, min(dt) AS first_dt, max(dt) AS last_dt,
           min(x) AS min_value, max(x) AS max_value
    FROM (UNPIVOT ({FULL_FEATURE_MATRIX})
          ON log_return, home_logreturns, world_logreturns, oil_logreturns, fx_logreturns, vix, log_volume, policy_rate
          INTO NAME series VALUE x)
    GROUP BY symbol, series"""

FEATURE_STATISTICS = f"""
    SELECT feature, count(*) AS n_rows, avg(x) AS mean_value, stddev_samp(x) AS std_value,
           CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END AS corr_label
    FROM (UNPIVOT ({LABELLED_FEATURES}) ON COLUMNS(* EXCLUDE (symbol, dt, label, label_dt)) INTO NAME feature VALUE x)
    GROUP BY feature"""
