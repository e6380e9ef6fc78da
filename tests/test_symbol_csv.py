"""Tests for per-symbol CSV files that tasks read and write directly, using Spark's partition directory layout."""

import math
from datetime import date

import pytest

from barloom.sources.files import write_subfolders
from barloom.sources.symbol_csv import (
    _parse_csv_batch,
    read_symbol_csv,
    write_symbol_csv,
)
from tests.compare import assert_same

SYMBOLS = ("A", "^B=F", "a/b %20 {c}", "007")


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        (date(2024, 1, 3), 1e-7, 2**40, 'x,"y"'),
        (date(2024, 1, 2), -math.inf, None, None),
    ]
    schema = "symbol string, dt date, price double, volume bigint, note string"
    return spark.createDataFrame(
        [(symbol, *record) for symbol in SYMBOLS for record in records], schema
    )


def read_partition_contents(base_dir):
    return sorted(
        (path.parent.name, path.read_text()) for path in base_dir.glob("*/*.csv")
    )


def test_direct_write_matches_and_overwrites_spark_writer_output(
    spark, rows, tmp_path, monkeypatch
):
    direct_dir = tmp_path / "tasks"
    spark_dir = tmp_path / "spark"
    write_symbol_csv(rows, str(direct_dir))
    assert {path.name for path in direct_dir.glob("*/*")} == {"part-00000.csv"}
    with monkeypatch.context() as patch:
        patch.setattr("barloom.sources.symbol_csv.is_mounted", lambda *_: False)
        write_symbol_csv(rows, str(spark_dir))
    assert read_partition_contents(direct_dir) == read_partition_contents(spark_dir)

    filtered_df = rows.filter("price > 0")
    written_symbols = write_symbol_csv(filtered_df, str(spark_dir))
    assert_same(
        read_symbol_csv(spark, str(spark_dir), rows.schema, written_symbols),
        filtered_df,
        tolerance=0,
    )


def test_reads_selected_symbols_without_file_listing_or_broadcast(
    spark, rows, tmp_path
):
    write_symbol_csv(rows, str(tmp_path))
    symbols_df = spark.createDataFrame(
        [(symbol,) for symbol in (*SYMBOLS[1:], "007", "ABSENT", None)], "symbol string"
    )
    result = read_symbol_csv(spark, str(tmp_path), rows.schema, symbols_df)
    assert_same(result, rows.filter("symbol != 'A'"), tolerance=0)
    assert not [name for name in result.inputFiles() if name.endswith(".csv")]
    assert (
        "Broadcast"
        not in result.join(result, "dt")._jdf.queryExecution().executedPlan().toString()
    )


def test_second_write_overwrites_selected_symbols_in_place(spark, rows, tmp_path):
    write_symbol_csv(rows, str(tmp_path))
    paths = sorted(tmp_path.rglob("*"))
    write_symbol_csv(rows.filter("false"), str(tmp_path), rows.filter("symbol = 'A'"))
    assert sorted(tmp_path.rglob("*")) == paths
    assert_same(
        read_symbol_csv(spark, str(tmp_path), rows.schema),
        rows.filter("symbol != 'A'"),
        tolerance=0,
    )


def test_write_parallelism_scales_with_file_count(spark, tmp_path, monkeypatch):
    task_counts = []

    def spy_write_subfolders(lines, *args):
        task_counts.append(lines.rdd.getNumPartitions())
        return write_subfolders(lines, *args)

    monkeypatch.setattr(
        "barloom.sources.symbol_csv.write_subfolders", spy_write_subfolders
    )
    monkeypatch.setattr("barloom.sources.symbol_csv.FILES_PER_TASK", 3)
    bars = spark.range(30).selectExpr(
        "'S' || id AS symbol", "DATE '2024-01-02' AS dt", "id AS volume"
    )
    written_symbols = write_symbol_csv(bars, str(tmp_path))
    assert task_counts == [10]
    assert_same(
        read_symbol_csv(spark, str(tmp_path), bars.schema, written_symbols), bars
    )


def test_batch_parsing_attributes_rows_to_source_file():
    files = {
        "plain": b"Date,note\n2024-01-02,a\n2024-01-03,\n",
        "empty": b"",
        "header only": b"Date,note\n",
        "no last break": b'Date,"two\nlines"\r\n\r\n,"b\n""c"""',
        "like a header": b"Date,note\nDate,note\n",
    }
    table = _parse_csv_batch([*files.values()], [*files], ["dt", "note"])
    assert [tuple(row.values()) for row in table.to_pylist()] == [
        ("2024-01-02", "a", "plain"),
        ("2024-01-03", None, "plain"),
        (None, 'b\n"c"', "no last break"),
        ("Date", "note", "like a header"),
    ]
    assert not _parse_csv_batch([b"Date\n"], ["A"], ["dt"]).to_pylist()


def test_unclosed_quote_raises_instead_of_misattributing_rows():
    # The first file is synthetic and truncated inside a quoted field.
    files = [b'Date,note\n2024-01-02,"a', b"Date,note\n2024-01-02,b\n"]
    with pytest.raises(ValueError, match="never closed"):
        _parse_csv_batch(files, ["A", "B"], ["dt", "note"])
