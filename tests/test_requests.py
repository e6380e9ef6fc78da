"""Tests for per-request options and datasets built from requests. The cache files are synthetic."""

import csv
from datetime import date, datetime

import numpy as np
import pytest

from barloom.operators.datasets import DatasetRecipe
from barloom.operators.requested import build_requested_datasets
from barloom.plans import datasets, datasets_sql
from barloom.sources.intervals import resample_requested_bars, serve_at_intervals
from barloom.sources.tables import SCHEMAS, Tables
from tests.awkward_tables import ALL_DAYS, INF, NAN, make_bar, write_tables
from tests.brute_force import assert_rows
from tests.compare import assert_matches_sql, assert_same, run_sql
from tests.metrics import collect_plan_nodes

REQUEST_SCHEMA = "request_id bigint, symbol string, start_date date, end_date date"
NOW = datetime(2024, 5, 1)


def test_applies_interval_and_adjustment_per_request(spark, tmp_path):
    bars = spark.createDataFrame(
        [
            ("A", date(2024, 2, 29), 10.0, 12.0, 8.0, 10.0, 5.0, None),
            ("A", date(2024, 3, 1), NAN, INF, 6.0, 8.0, 4.0, None),
            ("A", date(2024, 3, 4), 7.0, 9.0, 5.0, 0.0, 3.0, 7),
        ],
        SCHEMAS["daily_bars"],
    )
    request_params = [
        ("A", None, None, "1wk", True),
        ("A", date(2024, 3, 1), None, "3mo", False),
        ("A", None, date(2024, 3, 1), None, None),
        ("A", None, None, "1h", False),
        ("A", date(2024, 3, 1), date(2024, 3, 1), "1d", False),
        ("a", None, None, "1d", False),
        (None, None, None, "1d", False),
    ]
    rows = [(request_id, *params) for request_id, params in enumerate(request_params)]
    requests = spark.createDataFrame(
        rows, f"{REQUEST_SCHEMA}, bar_interval string, auto_adjust boolean"
    )
    expected = [
        (0, "A", "1wk", True, date(2024, 2, 26), 5.0, 6.0, 3.0, 4.0, None, None, 2),
        (0, "A", "1wk", True, date(2024, 3, 4), None, None, None, 3.0, None, 7, 1),
        (1, "A", "3mo", False, date(2024, 1, 1), 7.0, 9.0, 5.0, 0.0, 3.0, 7, 2),
        (2, "A", "1d", False, date(2024, 2, 29), 10.0, 12.0, 8.0, 10.0, 5.0, None, 1),
    ]
    assert_rows(serve_at_intervals(requests, bars, str(tmp_path)), expected)
    reasons = [
        (3, "A", "unknown_interval"),
        (4, "A", "empty_range"),
        (5, "a", "no_bars"),
        (6, None, "no_symbol"),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/unserved"), reasons)
    joins = [
        node
        for node in collect_plan_nodes(resample_requested_bars(requests, bars), "")
        if node.name.endswith("Join")
    ]
    assert "Exchange" not in joins[0].above


def test_request_range_filters_indicators_even_when_cached_bars_exceed_it(
    spark, awkward_dir, tmp_path
):
    rng = np.random.default_rng(0)
    csv_text = "Date,Adj Close,Volume\n" + "".join(
        f"{day},1.5,10\n" for day in ALL_DAYS[::3]
    )
    ranges = [sorted(rng.choice(ALL_DAYS, 2)) for _ in range(40)] + [
        [day, day] for day in ALL_DAYS[58:61]
    ]
    ranges += [[None, end] for _, end in ranges[:5]] + [
        [start, None] for start, _ in ranges[:5]
    ]
    file_names = {
        f"ONLY CACHED_{start or '2015-01-01'}_{end or '2025-11-13'}.csv"
        for start, end in ranges
    }
    # Use weekly observations instead of monthly ones so that a range can end between observations in the same month.
    observations_sql = """
        SELECT IF(series_name = 'activity', 'inflation', series_name), dt, obs_value FROM indicator_obs
        WHERE series_name IN ('activity', 'policy_rate') AND dt NOT BETWEEN '2022-09-20' AND '2022-11-10'"""
    data_dir = write_tables(
        tmp_path,
        cache_files=[(name, csv_text, NOW) for name in file_names],
        download_requests=[
            (request_id, "ONLY CACHED", *dates, NOW)
            for request_id, dates in enumerate(ranges)
        ],
        indicator_obs=[
            tuple(row.values())
            for row in run_sql(observations_sql, awkward_dir).to_pylist()
        ],
    )
    result = datasets.build_datasets_from_requests(spark, data_dir)
    assert_matches_sql(result, datasets_sql.REQUESTED_DATASET_ROWS, data_dir)


def test_requests_populate_cache_share_datasets_and_report_missing_data(
    spark, tmp_path
):
    days = ALL_DAYS[2:5]
    suffix = "_2015-01-01_2025-11-13.csv"
    bars = [
        (symbol, day, *make_bar(price))
        for symbol, price in (("A", 1.0), ("^M", 2.0))
        for day in days
    ]
    rates = [("policy_rate", days[1], 9.5)]
    tables = Tables(
        spark, write_tables(tmp_path / "tables", daily_bars=bars, indicator_obs=rates)
    )
    cache_dir = tmp_path / "cache"
    out_dir = tmp_path / "out"
    cache_dir.mkdir()
    cached_csvs = {
        "C": f"Volume,Adj Close,Date\n1,3,{days[2]}\n2,4,{days[2]}\n3,x,{days[2]}\n",
        "BROKEN": "Date\n",
    }
    for symbol, text in cached_csvs.items():
        (cache_dir / f"{symbol}{suffix}").write_text(text)
    symbols = ["A", "A", "^M", "C", "BROKEN", "UNKNOWN", None]
    requests = spark.createDataFrame(
        [(i, symbol, None, None) for i, symbol in enumerate(symbols)], REQUEST_SCHEMA
    )

    def build_datasets(auxiliaries, indicators):
        sources = {"bars": tables.daily_bars, "observations": tables.indicator_obs}
        return build_requested_datasets(
            requests,
            str(cache_dir),
            auxiliaries,
            indicators,
            **sources,
            out_dir=str(out_dir),
        )

    result = build_datasets(
        {"^M": "my.market", "GONE": "gone"}, {"policy_rate": "since"}
    )
    assert result.columns[-3:] == ["my.market", "gone", "since"]
    store_rows = [
        (i, symbols[i], "store", day, price, 100)
        for i, price in enumerate([1.0, 1.0, 2.0])
        for day in days[1:]
    ]
    assert_rows(
        result,
        [
            (*row, 2.0, None, 9.5)
            for row in [*store_rows, (3, "C", "cache", days[2], 4.0, 2)]
        ],
    )
    assert_rows(
        spark.read.parquet(f"{out_dir}/omissions"),
        [(request_id, "aux", "GONE") for request_id in range(6)],
    )
    failures = [
        (4, "BROKEN", "unusable_file"),
        (5, "UNKNOWN", "no_bars"),
        (6, None, "no_symbol"),
    ]
    assert_rows(spark.read.parquet(f"{out_dir}/failures"), failures)
    assert sorted(path.name.removesuffix(suffix) for path in cache_dir.iterdir()) == [
        "A",
        "BROKEN",
        "C",
        "M",
    ]
    assert all(
        (cache_dir / f"{symbol}{suffix}").read_text() == text
        for symbol, text in cached_csvs.items()
    )

    assert_rows(
        build_datasets((), ()).groupBy("target_source").count(), [("cache", 3 * 3 + 1)]
    )
    paths = sorted(out_dir.glob("datasets/*/*.csv"))
    assert [path.parent.name for path in paths] == [
        f"dataset={name}_open_open" for name in ("%5EM", "A", "C")
    ]
    lines = list(csv.reader(paths[2].read_text().splitlines()))
    assert lines == [["Date", "price", "Volume"], [str(days[2]), "4.0", "2"]]
    with pytest.raises(ValueError, match="used twice"):
        build_datasets({"^M": "Price"}, ())


def test_recipe_supports_indicator_aliases_and_market_series_targets(
    spark, awkward_dir
):
    base = DatasetRecipe(
        {"^WORLD": "world"}, ["policy_rate", "inflation"], targets=["^HOME", "PLAIN"]
    )
    aliased = DatasetRecipe(
        base.auxiliaries,
        {"policy_rate": "rate", "inflation": "cpi"},
        targets=base.targets,
    )
    expected, result = (
        datasets.build_dataset(spark, awkward_dir, recipe=recipe)
        for recipe in (base, aliased)
    )
    assert_same(result, expected.withColumnsRenamed(aliased.indicators))
    assert_rows(result.select("symbol").distinct(), [("^HOME",), ("PLAIN",)])
