"""Tests for line-based file readers against line splitting in Python. All file contents are synthetic."""

import random
import re

import pytest

from barloom.sources import cache
from barloom.sources.lines import TextFolder, TextTable, read_raw_lines
from barloom.streaming.cache_folder import CacheIngestJob
from tests.awkward_tables import ALL_DAYS
from tests.brute_force import assert_rows


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_text_folder_and_text_table_match_across_split_boundaries(
    spark, tmp_path, small_splits
):
    rng = random.Random(0)
    fragments = ["\n", "\n", "\r\n", "\r", "a", "é,", "1234567"]
    texts = [
        "\r",
        "\ufeffh\r\nx\r",
        "\ufeffh\n",
        "\n" * 2500 + "late\nx",
        "h\n" + "long" * 900 + "\nx\n\r",
    ]
    texts += [
        "".join(rng.choices(fragments, k=length))
        for length in [*range(1, 9)] * 12 + [1500] * 5
    ]
    rows = [(f"{i}.csv", text) for i, text in enumerate(texts)]
    expected_headers = []
    expected_lines = []
    for name, text in rows:
        (tmp_path / name).write_bytes(text.encode())
        non_empty_lines = [
            (line_no, line)
            for line_no, line in enumerate(re.split("\r?\n", text), 1)
            if line
        ]
        expected_headers.append(
            (
                name,
                non_empty_lines[0][1] if non_empty_lines else "",
                len(non_empty_lines),
            )
        )
        expected_lines += [
            (*expected_headers[-1][:2], *line) for line in non_empty_lines[1:]
        ]

    table = TextTable(spark.createDataFrame(rows, "file_name string, csv_text string"))
    for source in (table, TextFolder.scan(spark, str(tmp_path))):
        assert_rows(
            source.heads.select("file_name", "header", "n_lines"), expected_headers
        )
        assert_rows(
            source.lines(file_name="file_name", header="header"), expected_lines
        )


def test_large_file_is_split_across_tasks_in_batch_and_streaming(
    spark, tmp_path, small_splits
):
    cache_dir = tmp_path / "cache"
    file_name = "BIG_2022-01-01_2025-01-01.csv"
    data_lines = [
        f"{i},{day},{i / 4}" if i % 300 else "oops" for i, day in enumerate(ALL_DAYS)
    ]
    cache_dir.mkdir()
    (cache_dir / file_name).write_text(
        "\r\n".join(["Volume,Date,Adj Close", *data_lines])
    )
    assert (
        read_raw_lines(spark.read, str(cache_dir))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 10
    )

    expected_bars = [
        (file_name, "BIG", day, i / 4, i) for i, day in enumerate(ALL_DAYS) if i % 300
    ]
    invalid_lines = [(file_name, i + 2, "oops") for i in (0, 300, 600)]
    source = TextFolder.scan(spark, str(cache_dir))
    assert_rows(cache.parse_valid_lines(source).drop("line_no"), expected_bars)
    assert_rows(cache.find_invalid_lines(source), invalid_lines)

    job = CacheIngestJob(spark, f"{tmp_path}/job", str(cache_dir))
    job.catch_up(job.watch())
    assert_rows(job.bars.read(), expected_bars)
    assert_rows(job.quarantine.read(), invalid_lines)


@pytest.mark.parametrize("n_wanted", [0, 2, 300])
def test_scan_returns_only_requested_files(
    spark, tmp_path, n_wanted, no_automatic_broadcast
):
    for name in ("0 a.csv", "1 a.csv", "other.csv"):
        (tmp_path / name).write_text("header\nline")
    source = TextFolder.scan(
        spark,
        str(tmp_path),
        spark.range(n_wanted).selectExpr("id || ' a.csv' AS file_name"),
    )
    expected = [("0 a.csv", 2, "line"), ("1 a.csv", 2, "line")][:n_wanted]
    assert sorted(map(tuple, source.lines(file_name="file_name").collect())) == expected
