"""Tests that edge-case symbols and file names cause no data loss. All names and files are synthetic."""

import hashlib
from datetime import date, datetime

import pytest

from barloom.plans import (
    cache_upkeep,
    cache_upkeep_sql,
    datasets,
    datasets_sql,
    ingest,
    ingest_sql,
)
from barloom.sources.names import NameDictionary
from barloom.sources.symbol_csv import read_symbol_csv, write_symbol_csv
from barloom.streaming import cache_folder, cache_folder_sql
from tests.awkward_tables import make_bar, make_panel, write_tables
from tests.brute_force import assert_rows
from tests.compare import assert_matches_sql, assert_same

LONG_NAME = "L" * 1000
SURROGATE = f"{LONG_NAME[:32]}~{hashlib.sha256(LONG_NAME.encode()).hexdigest()}"
NAME_WITH_SPACES = "a b " * 30
NAMES = [
    "A",
    LONG_NAME,
    f"{LONG_NAME}2",
    SURROGATE,
    NAME_WITH_SPACES,
    *("x" * length for length in (224, 225, 248, 249)),
    "^" * 83,
    "株" * 90,
    "__HIVE_DEFAULT_PARTITION__",
    "../up",
    "100%25 {a,b}*?+#",
    "new\nline\x00",
    "no\u00a0break\u2000",
    "c:\\x",
]
DAYS = [date(2023, 1, 2), date(2023, 1, 3)]
SPAN = "_2023-01-01_2023-12-31.csv"


@pytest.fixture(scope="module")
def names_dir(spark, tmp_path_factory):
    now = datetime(2024, 1, 1)
    file_contents = {
        f"{name}{SPAN}": f"Date,Adj Close,Volume\n2023-01-02,{i},1\nbad"
        for i, name in enumerate(NAMES)
    }
    file_contents |= {f"{LONG_NAME}.tmp": "x", "": "x", f"{LONG_NAME}3{SPAN}": None}
    return write_tables(
        tmp_path_factory.mktemp("names"),
        daily_bars=[
            (name, day, *make_bar(i + 1.0))
            for i, name in enumerate(["", *NAMES])
            for day in DAYS
        ],
        market_bars=[("^HOME", day, *make_bar(9.0)) for day in DAYS],
        bar_downloads=[(1, LONG_NAME, DAYS[0], *make_bar(77.0), now)],
        cache_files=[(name, text, now) for name, text in file_contents.items()],
        download_requests=[
            (i, name, date(2023, 1, 1), date(2023, 12, 31), now)
            for i, name in enumerate(NAMES)
        ],
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ingest.sink_bars_csv, ingest_sql.CLEAN_DAILY_BARS),
        (ingest.serve_request_bars, ingest_sql.SERVED_BARS),
        (datasets.build_dataset_one_year, datasets_sql.ONE_YEAR_DATASET_ROWS),
        (datasets.build_datasets_from_requests, datasets_sql.REQUESTED_DATASET_ROWS),
        (cache_upkeep.scan_bars_csv, cache_upkeep_sql.CACHED_BARS),
        (cache_folder.stream_cache_files, cache_folder_sql.INGESTED_FILE_KEYS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_names_round_trip_on_first_run_and_rerun(
    spark, names_dir, tmp_path, job, statement
):
    for _ in range(2):
        assert_matches_sql(
            job(spark, names_dir, f"{tmp_path}/out"), statement, names_dir
        )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_reports_use_original_file_names(spark, names_dir, tmp_path):
    cache_upkeep.scan_bars_csv(spark, names_dir, str(tmp_path))
    unusable_files = [
        (f"{LONG_NAME}.tmp", "bad_name"),
        ("", "bad_name"),
        (f"{LONG_NAME}3{SPAN}", "empty"),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/unusable"), unusable_files)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(f"{name}{SPAN}", 3, "bad") for name in NAMES],
    )
    assert (tmp_path / "files" / f"{NAME_WITH_SPACES}{SPAN}").is_file()


def test_refresh_rewrites_file_for_long_symbol(spark, names_dir, tmp_path):
    datasets.refresh_datasets(spark, names_dir, str(tmp_path))
    (path,) = (tmp_path / f"symbol={SURROGATE}").glob("*.csv")
    assert path.read_text().splitlines()[1] == "2023-01-02,77.0,100,9.0"


def test_name_dictionary_deduplicates_and_retains_surrogates_across_runs(
    spark, tmp_path
):
    short_name_df, first_long_name_df, second_long_name_df = (
        make_panel(spark, symbol, price=[1.0, 2.0]) for symbol in NAMES[:3]
    )
    write_symbol_csv(short_name_df, str(tmp_path))
    assert not (tmp_path / "_dictionary").exists()
    for df in (first_long_name_df, second_long_name_df, first_long_name_df):
        write_symbol_csv(df, str(tmp_path))
    assert_same(
        read_symbol_csv(spark, str(tmp_path), short_name_df.schema),
        short_name_df.union(first_long_name_df).union(second_long_name_df),
    )
    assert_rows(
        spark.read.parquet(NameDictionary(spark, str(tmp_path)).path).select("name"),
        [(LONG_NAME,), (NAMES[2],)],
    )
