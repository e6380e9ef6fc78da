"""Tests for the output files and rerun behavior of batch jobs."""

import csv
import math
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from barloom.operators.datasets import DatasetRecipe, check_series
from barloom.plain_sql import MERGED_BARS
from barloom.plans import cache_upkeep, cache_upkeep_sql, datasets, ingest, ingest_sql
from barloom.plans.market import FULL_DATASET, WHOLE_HISTORY_DATASET
from barloom.sources import requests
from barloom.sources.files import write_files
from barloom.sources.lines import TextFolder
from barloom.sources.symbol_csv import read_symbol_csv, write_symbol_csv
from barloom.sources.tables import Tables
from barloom.streaming.cache_folder import stream_cache_files
from barloom.workspace import generate_unique_path, get_shared_root
from tests.awkward_tables import WEEKDAYS, make_bar, make_panel, write_tables
from tests.brute_force import assert_rows
from tests.compare import assert_matches_sql, assert_same, run_sql


def files(directory: Path) -> dict[str, Path]:
    """Return top-level files keyed by name, and each partition's single CSV file keyed by symbol."""
    paths = {path.name: path for path in directory.glob("[!._]*") if path.is_file()}
    for partition in directory.glob("symbol=*"):
        (paths[partition.name.removeprefix("symbol=")],) = partition.glob("*.csv")
    return paths


def texts(directory: Path) -> dict[str, str]:
    return {name: path.read_bytes().decode() for name, path in files(directory).items()}


def get_modification_times(directory: Path) -> dict[str, int]:
    return {name: path.stat().st_mtime_ns for name, path in files(directory).items()}


def test_export_writes_one_sorted_file_per_symbol(spark, awkward_dir, tmp_path):
    ingest.sink_bars_csv(spark, awkward_dir, str(tmp_path))
    rerun_df = ingest.sink_bars_csv(spark, awkward_dir, str(tmp_path))
    assert_same(
        rerun_df, run_sql(ingest_sql.CLEAN_DAILY_BARS, awkward_dir), tolerance=0
    )
    assert len(texts(tmp_path)) == rerun_df.select("symbol").distinct().count()
    header, *lines = texts(tmp_path)["HOLES"].splitlines()
    assert header == "Date,Open,High,Low,Close,Adj Close,Volume"
    assert lines == sorted(lines) and lines[0].startswith("2022-01-03,,,,,,")


def test_csv_round_trip_preserves_extreme_values_and_special_characters(
    spark, tmp_path, small_arrow_batches
):
    values = [5e-324, 1.7976931348623157e308, 0.1 + 0.2, -math.inf, 1e22, None] * 30
    df = make_panel(spark, **{'a,"b".c': values, "volume": [2**63 - 1] * 180})
    out_dir = f"{tmp_path}/with space%20"
    write_symbol_csv(df, out_dir)
    assert_same(read_symbol_csv(spark, out_dir, df.schema), df, tolerance=0)


def test_task_failure_mid_write_preserves_existing_file(
    spark, tmp_path, small_arrow_batches
):
    def make_lines_df(text_expr):
        return spark.range(0, 500, 1, 1).selectExpr(
            "'a.csv' AS file_name", f"{text_expr} AS text"
        )

    write_files(make_lines_df("'old'"), str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="lost"):
        write_files(
            make_lines_df("IF(id < 400, 'new', raise_error('lost'))"), str(tmp_path)
        )
    assert texts(tmp_path) == {"a.csv": "old" * 500}


def test_write_files_requires_shared_storage_on_cluster(spark, tmp_path, monkeypatch):
    df = spark.sql("SELECT 'a.csv' AS file_name, 'x' AS text")
    shared_dir = generate_unique_path(spark, "files")
    monkeypatch.setattr("barloom.sources.files.is_single_machine", lambda _: False)
    write_files(df, shared_dir)
    assert_rows(spark.read.text(shared_dir), [("x",)])
    with pytest.raises(ValueError, match="each executor"):
        write_files(df, f"{tmp_path}/own")
    with pytest.raises(ValueError, match="not to https"):
        write_files(df, "https://example.org/files")
    assert not any(tmp_path.iterdir())


def test_build_dataset_overwrites_only_target_partitions(spark, awkward_dir, tmp_path):
    datasets.build_dataset(spark, awkward_dir, str(tmp_path))
    mtimes_before = get_modification_times(tmp_path)
    recipe = replace(FULL_DATASET, targets=["PLAIN", "ZERO"], start=date(2023, 12, 1))
    result_df = datasets.build_dataset(spark, awkward_dir, str(tmp_path), recipe)
    assert {
        name
        for name, mtime in get_modification_times(tmp_path).items()
        if mtime != mtimes_before[name]
    } == {"PLAIN", "ZERO"}
    assert (
        texts(tmp_path)["ZERO"]
        == "Date,price,Volume,home,world,oil,fx,vix,policy_rate\n"
    )
    assert result_df.filter("symbol = 'PLAIN'").agg({"dt": "min"}).first()[0] == date(
        2023, 12, 1
    )
    assert not [name for name in result_df.inputFiles() if name.endswith(".csv")]


def test_recipes_support_mixed_schemas_in_one_directory_and_stock_auxiliaries(
    spark, tmp_path
):
    days = WEEKDAYS[:3]
    bars = [
        (symbol, day, *make_bar(price))
        for symbol, price in (("A", 1.0), ("B", 2.0), ("007", 3.0))
        for day in days
    ]
    data_dir = write_tables(tmp_path / "in", daily_bars=bars)
    out_dir = tmp_path / "out"
    first_df = datasets.build_dataset(spark, data_dir, str(out_dir), DatasetRecipe())
    assert_rows(
        first_df, [(symbol, day, price, 100) for symbol, day, *_, price, _ in bars]
    )
    second_df = datasets.build_dataset(
        spark, data_dir, str(out_dir), DatasetRecipe({"B": "peer"}, targets="A")
    )
    assert_rows(second_df, [("A", day, 1.0, 100, 2.0) for day in days])
    assert [text.count(",") for _, text in sorted(texts(out_dir).items())] == [8, 12, 8]


def test_missing_series_does_not_truncate_saved_datasets(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", daily_bars=[("A", WEEKDAYS[0], *make_bar(1.0))]
    )
    out_dir = tmp_path / "out"
    build = partial(
        datasets.build_dataset,
        spark,
        data_dir,
        str(out_dir),
        DatasetRecipe({"GONE": "gone"}, "unknown"),
    )
    assert_rows(build(if_absent="skip"), [("A", WEEKDAYS[0], 1.0, 100)])
    mtimes_before = get_modification_times(out_dir)
    assert build(if_absent="warn").isEmpty()
    with pytest.raises(LookupError, match="GONE"):
        build(if_absent="fail")
    assert get_modification_times(out_dir) == mtimes_before


def test_series_without_rows_are_reported(spark, awkward_dir, caplog):
    tables = Tables(spark, awkward_dir)
    auxiliaries = {"^HOME": "home", "^GONE": "gone"}
    indicators = ["jobless", "policy_rate"]
    recipe = DatasetRecipe(
        auxiliaries, indicators, start=date(2023, 6, 1), targets=["PLAIN", "ZERO"]
    )
    sources = tables.daily_bars, tables.market_bars, tables.indicator_obs
    assert check_series(recipe, *sources) is None
    missing_series = "target 'ZERO'", "auxiliary symbol '^GONE'", "indicator 'jobless'"
    assert caplog.messages == [f"no rows for {series}" for series in missing_series]
    expected_recipe = replace(
        recipe, auxiliaries={"^HOME": "home"}, indicators="policy_rate"
    )
    assert check_series(recipe, *sources, "skip") == expected_recipe
    with pytest.raises(LookupError, match="GONE.*jobless"):
        check_series(recipe, *sources, "fail")


def test_incremental_refresh_matches_full_rebuild_and_skips_unchanged_files(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    refreshed_dir = tmp_path / "refreshed"
    rebuilt_dir = tmp_path / "rebuilt"
    datasets.save_datasets(tables, WHOLE_HISTORY_DATASET, str(refreshed_dir))
    mtimes_before = get_modification_times(refreshed_dir)
    outcomes = datasets.rewrite_changed_datasets(
        tables, WHOLE_HISTORY_DATASET, str(refreshed_dir)
    ).collect()
    assert {row.outcome for row in outcomes} == {
        "kept",
        "created",
        "removed",
        "rewritten",
    }
    modified_symbols = {
        name
        for name, mtime in get_modification_times(refreshed_dir).items()
        if mtime != mtimes_before.get(name)
    } - {"NEW IDLE"}
    assert (
        len(modified_symbols) == sum(row.outcome != "kept" for row in outcomes)
        and "HOLES" not in modified_symbols
    )

    def fetch_rows(query):
        return [tuple(row.values()) for row in run_sql(query, awkward_dir).to_pylist()]

    merged_dir = write_tables(
        tmp_path / "merged",
        daily_bars=fetch_rows(MERGED_BARS),
        market_bars=fetch_rows("FROM market_bars"),
    )
    datasets.save_datasets(
        Tables(spark, merged_dir), WHOLE_HISTORY_DATASET, str(rebuilt_dir)
    )
    assert texts(refreshed_dir) == texts(rebuilt_dir)
    datasets.refresh_datasets(spark, awkward_dir, str(refreshed_dir))
    assert texts(refreshed_dir) == texts(rebuilt_dir)


def test_writes_one_file_per_spec_with_its_own_columns(spark, awkward_dir, tmp_path):
    cells_df = datasets.build_datasets_from_specs(spark, awkward_dir, str(tmp_path))
    written_cells = []
    for path in (tmp_path / "datasets").glob("*/part-*"):
        with path.open(newline="") as file:
            (_, *column_names), *rows = csv.reader(file)
        for day, *fields in rows:
            cells = zip(column_names, map(float, fields), strict=True)
            written_cells += [
                (
                    int(path.parent.name.removeprefix("spec_id=")),
                    date.fromisoformat(day),
                    *cell,
                )
                for cell in cells
            ]
    assert_rows(cells_df.drop("series_role"), written_cells)
    omissions = [
        (1, "aux", "UNKNOWN"),
        (1, "indicator", "unknown"),
        (2, "aux", "UNTRADED"),
        (3, "indicator", "jobless"),
        (6, "indicator", "jobless"),
        (8, "aux", "^HOME"),
        (11, "target", "UNKNOWN"),
        (12, "target", "^HOME"),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/omissions"), omissions)


def test_rerun_overwrites_only_requested_spec_partitions(spark, tmp_path):
    prices = [0.1 + 0.2, 1e-7, 98765432.1]
    bars = [("A", WEEKDAYS[i], *make_bar(prices[i])) for i in (2, 0, 1)]

    def build(run_name, targets):
        specs = [
            (spec_id, target, 'a,"b"\nc', None, None, None, None)
            for spec_id, target in targets.items()
        ]
        data_dir = write_tables(
            tmp_path / run_name, daily_bars=bars, dataset_specs=specs
        )
        datasets.build_datasets_from_specs(spark, data_dir, str(tmp_path))

    def read_partition(spec_id):
        (path,) = tmp_path.glob(f"datasets/spec_id={spec_id}/part-*")
        with path.open(newline="") as file:
            header, *rows = csv.reader(file)
        assert header == ["Date", 'a,"b"\nc', "Volume"]
        return [
            (date.fromisoformat(day), float(price), int(volume))
            for day, price, volume in rows
        ]

    build("first", {1: "A", 2: "A"})
    build("second", {2: "UNKNOWN"})
    assert read_partition(1) == [
        (day, price, 100) for day, price in zip(WEEKDAYS, prices)
    ]
    assert read_partition(2) == []


def test_fetched_requests_are_cached_once(spark, awkward_dir, tmp_path):
    outcomes = ingest.download_bars_cached(spark, awkward_dir, str(tmp_path)).collect()
    cache_contents = texts(tmp_path / "cache")
    mtimes_before = get_modification_times(tmp_path / "cache")
    assert len(cache_contents) == len(
        {row.file_name for row in outcomes if row.status in ("fetched", "cached")}
    )
    assert (
        cache_contents["NO_PRICE_2023-01-01_2023-12-31.csv"]
        == "Date,Close,Volume\n2023-01-02,1,1\n"
    )
    served_df = spark.read.parquet(f"{tmp_path}/served").filter(
        "symbol IN ('NO_PRICE', 'SINGLE')"
    )
    cached_row = (date(2023, 1, 2), None, None, None, 1.0, None, 1)
    fetched_row = (WEEKDAYS[300], *make_bar(None))
    assert_rows(served_df.drop(*requests.REQUEST_KEY), [cached_row, fetched_row])
    header, *lines = cache_contents["A_F_2023-01-01_2023-12-31.csv"].splitlines()
    assert header == "Date,Open,High,Low,Close,Adj Close,Volume"
    assert [line[10:] for line in lines] == [
        ",0.75,2,0,1.5,1,100"
    ] * 4, "the first request with bars supplies the file"
    unserved_rows = [row for row in outcomes if row.status in ("failed", "empty")]
    assert_rows(spark.read.parquet(f"{tmp_path}/unserved"), unserved_rows)
    ingest.download_bars_cached(spark, awkward_dir, str(tmp_path))
    assert get_modification_times(tmp_path / "cache") == mtimes_before


def test_download_and_export_support_long_symbols(spark, tmp_path):
    symbols = ["A", "株" * 27, "株" * 90]
    bars = [(symbol, WEEKDAYS[0], *make_bar(1.0)) for symbol in symbols]
    data_dir = write_tables(
        tmp_path / "in",
        daily_bars=bars,
        bar_downloads=[(1, *row, datetime(2024, 1, 1)) for row in bars],
        download_requests=[
            (i, symbol, None, None, datetime(2024, 1, 1))
            for i, symbol in enumerate(symbols)
        ],
    )
    outcomes_df = ingest.download_bars_cached(spark, data_dir, str(tmp_path))
    assert_rows(outcomes_df.select("status", "n_rows"), [("fetched", 1)] * 3)
    file_names = [f"{symbol}_2015-01-01_2025-11-13.csv" for symbol in symbols]
    assert set(files(tmp_path / "cache")) > set(file_names[:2])
    cached_df = TextFolder.scan(spark, f"{tmp_path}/cache").heads.select(
        "file_name", "n_lines"
    )
    assert_rows(cached_df, [(name, 2) for name in file_names])
    assert_rows(ingest.sink_bars_csv(spark, data_dir), bars)


def test_files_with_compression_extensions_are_not_read(spark, tmp_path):
    file_names = [
        f"B_2023-01-01_2023-12-31.csv{suffix}" for suffix in ("", ".gz", ".bz2")
    ]
    cache_files = [
        (name, "Date,Adj Close,Volume\n2023-01-02,1,1", datetime(2024, 1, 1))
        for name in file_names
    ]
    data_dir = write_tables(tmp_path / "in", cache_files=cache_files)
    assert_rows(
        cache_upkeep.scan_bars_csv(spark, data_dir, str(tmp_path)),
        [(file_names[0], "B", date(2023, 1, 2), 1.0, 1)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/unusable"),
        [(name, "bad_name") for name in file_names[1:]],
    )
    assert_rows(
        stream_cache_files(spark, data_dir).select("n_files", "n_rows"), [(1, 1)]
    )


def test_cache_scan_reports_unusable_files_and_quarantines_invalid_lines(
    spark, awkward_dir, tmp_path
):
    cache_upkeep.scan_bars_csv(spark, awkward_dir, str(tmp_path))
    unusable_sql = f"SELECT file_name, status AS problem FROM ({cache_upkeep_sql.FILE_AUDIT}) WHERE n_good + n_bad = 0"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/unusable"), unusable_sql, awkward_dir
    )
    quarantined_rows = sorted(spark.read.parquet(f"{tmp_path}/quarantine").collect())
    assert len(quarantined_rows) == 13
    assert quarantined_rows[1] == (
        "CORRUPT_2023-01-01_2023-12-31.csv",
        4,
        "2023-02-30,1.5,10",
    )


def test_consolidate_cache_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = cache_upkeep.consolidate_cache(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    assert_same(
        cache_upkeep.consolidate_cache(spark, awkward_dir, str(tmp_path)), first_result
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 13


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=cluster_context
    )
    assert generate_unique_path(configured_session, "job").startswith(
        "hdfs:///shared/barloom/job-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_serve_request_bars_reads_cache_files_and_quarantines_invalid_lines(
    spark, tmp_path
):
    # The files and their corrupt lines are synthetic test data.
    file_suffix = "_2015-01-01_2025-11-13.csv"
    long_symbol = "L" * 300
    saved_at = datetime(2024, 1, 1)
    csv_text = "Open,Date,Open\n1e1,2023-01-02,x\nx,2023-01-03,1\n,2023-01-04,\n"
    data_dir = write_tables(
        tmp_path / "tables",
        cache_files=[
            (f"{symbol}{file_suffix}", csv_text, saved_at)
            for symbol in ("A", long_symbol)
        ],
        bar_downloads=[(1, "B", date(2023, 1, 5), *make_bar(5.25), saved_at)],
        download_requests=[
            (i, symbol, None, None, saved_at)
            for i, symbol in enumerate(["A", long_symbol, "B", "C"])
        ],
    )
    out_dir = tmp_path / "out"

    def collect_served_bars():
        bars_df = ingest.serve_request_bars(spark, data_dir, str(out_dir))
        return sorted(
            map(
                tuple,
                bars_df.selectExpr(
                    "request_id", "status", "day(dt)", "open_px"
                ).collect(),
            )
        )

    unchanged_rows = [
        (1, "cached", 2, 10.0),
        (1, "cached", 4, None),
        (2, "fetched", 5, 5.0),
    ]
    assert collect_served_bars() == [
        (0, "cached", 2, 10.0),
        (0, "cached", 4, None),
        *unchanged_rows,
    ]
    invalid_lines = [
        (f"{symbol}{file_suffix}", 3, "x,2023-01-03,1") for symbol in ("A", long_symbol)
    ]
    assert_rows(spark.read.parquet(f"{out_dir}/quarantine"), invalid_lines)
    assert_rows(
        spark.read.parquet(f"{out_dir}/unserved").select("request_id", "status"),
        [(3, "empty")],
    )

    (out_dir / "cache" / f"A{file_suffix}").write_text("Date,Open\n2023-01-09,7\n")
    assert collect_served_bars() == [(0, "cached", 9, 7.0), *unchanged_rows]
