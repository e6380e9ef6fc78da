"""Test that approximate jobs stay within their stated error bounds relative to exact results."""

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barloom.operators.profiling import estimate_coverage
from barloom.operators.similarity import find_correlated_pairs
from barloom.plain_sql import daily_returns
from barloom.plans import (
    diagnostics,
    ingest,
    intraday,
    intraday_sql,
    reports,
    reports_sql,
)
from tests.awkward_tables import ALL_DAYS
from tests.brute_force import query_series
from tests.compare import assert_same, run_sql

EXACT_PAIRS = f"""
    WITH scores AS (
        SELECT symbol, dt, (log_return - avg(log_return) OVER whole_year)
                           / sqrt(var_pop(log_return) OVER whole_year * count(*) OVER whole_year) AS score
        FROM ({daily_returns()}) WHERE log_return IS NOT NULL
        WINDOW whole_year AS (PARTITION BY symbol, year(dt))
        QUALIFY count(*) OVER whole_year >= 201 AND var_pop(log_return) OVER whole_year > 0)
    SELECT year(dt), a.symbol, b.symbol, sum(a.score * b.score) AS correlation
    FROM scores a JOIN scores b USING (dt) WHERE a.symbol < b.symbol GROUP BY ALL HAVING correlation >= 0.9"""


def assert_near_quantiles(estimates, levels, values, rank_error):
    sorted_values, n = np.sort(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, level in zip(estimates, levels, strict=True):
        allowed = sorted_values[
            max(math.floor((level - rank_error) * n), 1)
            - 1 : math.ceil((level + rank_error) * n)
        ]
        assert np.abs(allowed - estimate).min() < 1e-12


def test_return_quantiles(spark, data_dir):
    non_null_sql = (
        f"SELECT * FROM ({intraday_sql.RETURNS}) WHERE log_return IS NOT NULL"
    )
    results = {
        row.symbol: row
        for row in intraday.approx_return_quantiles(spark, data_dir).collect()
    }
    for (symbol,), returns in query_series(
        non_null_sql, data_dir, "symbol", "ts", "log_return"
    ):
        _, n_returns, minimum, *quantiles, maximum = results.pop(symbol)
        assert [n_returns, minimum, maximum] == pytest.approx(
            [len(returns), returns.min(), returns.max()], abs=1e-12
        )
        assert_near_quantiles(quantiles, (0.01, 0.25, 0.5, 0.75, 0.99), returns, 0.002)
    assert not results


def test_volatility_thresholds(spark, data_dir):
    non_null_sql = f"SELECT * FROM ({reports_sql.VOLATILITIES}) WHERE log_return_vol_63 IS NOT NULL"
    results = {
        row.dt: row
        for row in reports.approx_volatility_thresholds(spark, data_dir).collect()
    }
    for (day,), volatilities in query_series(
        non_null_sql, data_dir, "dt", "symbol", "log_return_vol_63"
    ):
        _, n_symbols, *quartiles = results.pop(day)
        assert n_symbols == len(volatilities)
        assert_near_quantiles(quartiles, (0.25, 0.5, 0.75), volatilities, 0.01)
    assert not results


def test_download_coverage(spark, data_dir):
    exact_sql = """
        SELECT period, count(*) AS n_rows, count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, dt)) AS bars
        FROM (SELECT symbol, dt, unnest([strftime(dt, '%Y-%m'), strftime(dt, '%Y'), 'all']) AS period
              FROM (FROM daily_bars UNION ALL BY NAME FROM bar_downloads) WHERE dt IS NOT NULL)
        GROUP BY period"""
    results = {
        row.period: row
        for row in ingest.approx_download_coverage(spark, data_dir).collect()
    }
    for expected in run_sql(exact_sql, data_dir).to_pylist():
        _, n_rows, *estimates = results.pop(expected["period"])
        assert n_rows == expected["n_rows"]
        assert estimates == pytest.approx(
            [expected["symbols"], expected["bars"]], rel=0.05, abs=2
        )
    assert not results


def test_large_coverage_estimates_are_invariant_to_partitioning_and_duplicates(spark):
    bars = spark.range(300_000).selectExpr(
        "string(id DIV 5) AS symbol", "date_add('2023-12-01', int(id % 83)) AS dt"
    )
    estimates = estimate_coverage(bars).drop("n_rows")
    assert estimates.filter("period = 'all'").first()[1:] == pytest.approx(
        (60_000, 300_000), rel=0.03
    )
    for variant in (
        bars.coalesce(1),
        bars.union(bars.filter("symbol LIKE '%7'")).repartition(7),
    ):
        assert_same(estimate_coverage(variant).drop("n_rows"), estimates)


def assert_finds_pairs(actual, expected):
    actual = [(tuple(row[:3]), row[3]) for row in actual.collect()]
    assert len(dict(actual)) == len(actual) >= 0.97 * len(expected) > 0
    assert dict(actual) == pytest.approx(
        {pair: expected[pair] for pair, _ in actual}, abs=1e-12
    )


def test_correlated_pairs_on_sample_data(spark, sample_dir):
    rows = zip(
        *(column.to_pylist() for column in run_sql(EXACT_PAIRS, sample_dir).columns)
    )
    assert_finds_pairs(
        diagnostics.approx_correlated_pairs(spark, sample_dir),
        {row[:3]: row[3] for row in rows},
    )


def test_correlated_pairs_near_threshold_with_duplicate_series(spark):
    rng = np.random.default_rng(8)
    base_returns = np.repeat(rng.normal(size=(40, 220)), 5, axis=0)
    returns = base_returns + rng.normal(size=base_returns.shape) / 3
    returns = np.vstack([returns, np.repeat(returns[:1], 100, axis=0)])
    symbols = [f"S{i:03}" for i in range(len(returns))]
    corr_matrix = np.corrcoef(returns)
    expected = {
        (2022, symbols[a], symbols[b]): corr_matrix[a, b]
        for a, b in combinations(range(len(symbols)), 2)
        if corr_matrix[a, b] >= 0.9
    }
    table = pa.table(
        {
            "symbol": np.repeat(symbols, 220),
            "dt": ALL_DAYS[:220] * len(symbols),
            "r": returns.ravel(),
        }
    )
    actual = find_correlated_pairs(spark.createDataFrame(table), "r")
    assert_finds_pairs(actual, expected)
    assert_finds_pairs(
        actual.filter("symbol_b < 'S200'"),
        {pair: r for pair, r in expected.items() if pair[2] < "S200"},
    )
