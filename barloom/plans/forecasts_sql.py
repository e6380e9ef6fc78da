"""DuckDB reference queries for the `forecasts` jobs that can be expressed in SQL."""

from barloom.plain_sql import BY_DAY
from barloom.plans.feature_matrix_sql import LABELLED_FEATURES

SPLIT_SAMPLES = f"""
    SELECT symbol, dt, log_return, label, label_dt,
           CASE WHEN row_number() {BY_DAY.over()} <= 4 * count(*) OVER (PARTITION BY symbol) // 5
                THEN 'train' ELSE 'test' END AS split
    FROM ({LABELLED_FEATURES})"""
