"""Tests for pruning, bucketed joins and crash recovery of stored tables."""

import shutil
from datetime import date, datetime

import pytest

from barloom.plans import ingest, ingest_sql
from barloom.sources.pruning import apply_bloom_filter
from barloom.sources.requests import get_covered_bars
from barloom.sources.store import BarStore
from barloom.sources.tables import SCHEMAS, Tables
from tests.awkward_tables import make_bar
from tests.brute_force import assert_rows
from tests.compare import assert_matches_sql, assert_same
from tests.metrics import collect_plan_nodes, sum_metric


def history(spark, n_symbols, n_days):
    """Generate daily bars starting on 2020-01-01, sorted by symbol and date."""
    key_exprs = (
        f"format_string('S%04d', id DIV {n_days}) AS symbol",
        f"date_add(DATE '2020-01-01', int(id % {n_days})) AS dt",
    )
    price_exprs = (
        f"double(id) AS {name}"
        for name in ("open_px", "high_px", "low_px", "close_px", "adj_close")
    )
    return spark.range(0, n_symbols * n_days, 1, 1).selectExpr(
        *key_exprs, *price_exprs, "id AS volume"
    )


def make_downloads(spark, *bars):
    rows = [
        (1, symbol, day, *make_bar(price), datetime(2024, 1, 1))
        for symbol, day, price in bars
    ]
    return spark.createDataFrame(rows, SCHEMAS["bar_downloads"])


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ingest.ingest_missing, ingest_sql.EXTENDED_STORE),
        (ingest.upsert_restated_bars, ingest_sql.UPSERTED_STORE),
    ],
    ids=["add_missing", "upsert"],
)
def test_ingest_recovers_from_partial_commit_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, statement
):
    completed_dir = tmp_path / "finished"
    interrupted_dir = tmp_path / "stopped"
    BarStore(spark, str(completed_dir)).seed(Tables(spark, awkward_dir).daily_bars)
    seed_files = set(completed_dir.glob("bars/*/*/*.parquet"))
    shutil.copytree(completed_dir, interrupted_dir)
    job(spark, awkward_dir, str(completed_dir))

    # Simulate a run that was interrupted after only some of its tasks' files were committed.
    appended_files = sorted(set(completed_dir.glob("bars/*/*/*.parquet")) - seed_files)
    for i, path in enumerate(appended_files):
        _, layout, year, name = path.relative_to(completed_dir).parts
        staging_dir = (
            "_temporary/0/task_202401010000000000_0001_m_000000" if i % 2 else ""
        )
        (interrupted_dir / "bars" / layout / staging_dir / year).mkdir(
            parents=True, exist_ok=True
        )
        shutil.copy(path, interrupted_dir / "bars" / layout / staging_dir / year / name)

    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, str(interrupted_dir)), statement, awkward_dir
        )
    completed_store, recovered_store = (
        BarStore(spark, str(folder)) for folder in (completed_dir, interrupted_dir)
    )
    assert len(appended_files) > 2
    assert_same(spark.table(recovered_store.table), spark.table(completed_store.table))
    assert_rows(
        recovered_store.quarantined().select("symbol"), [("PLAIN",), ("UNDATED",)]
    )


@pytest.mark.parametrize("buckets", [3, 7])
def test_missing_bars_lookup_prunes_partitions_without_shuffling_store(
    spark, tmp_path, no_automatic_broadcast, buckets
):
    BarStore(spark, f"{tmp_path}/a store%20", buckets).seed(history(spark, 5, 1461))
    store = BarStore(spark.newSession(), f"{tmp_path}/a store%20", buckets=99)
    assert store.buckets == buckets

    store = BarStore(spark, store.folder)
    missing = store.missing(
        make_downloads(
            spark, ("S0001", date(2021, 5, 5), 1.0), ("NEW", date(2021, 5, 5), 1.0)
        )
    )
    assert_rows(missing.select("symbol"), [("NEW",)])
    (scan,) = collect_plan_nodes(missing, "Scan parquet")
    assert "SortMergeJoin" in scan.above and "Exchange" not in scan.above
    assert scan.metrics["numPartitions"] == 1 and scan.metrics["numFiles"] == buckets
    assert not collect_plan_nodes(store.read(), "Exchange")


def test_reads_latest_revision_and_compaction_drops_older_ones(spark, tmp_path):
    store = BarStore(spark, f"{tmp_path}/old")
    day = date(2020, 1, 2)
    store.seed(history(spark, 1, 2))
    for price in (5.0, 6.0, 6.0, 5.0):
        store.upsert(make_downloads(spark, ("S0000", day, price), ("NEW", day, price)))
    expected = [
        ("S0000", 0.0, "stored"),
        ("S0000", 5.0, "restated"),
        ("NEW", 5.0, "added"),
    ]
    assert_rows(store.read().select("symbol", "adj_close", "origin"), expected)
    assert spark.table(store.table).count() == 2 + 3 * 2

    compacted = BarStore(spark, f"{tmp_path}/new", buckets=2)
    compacted.seed(store.read())
    assert_same(spark.table(compacted.table).drop("revision", "year"), store.read())


def make_requests(spark, symbol_ids, start=None, end=None):
    rows = [
        (request_id, f"S{symbol_id:04}", start, end)
        for request_id, symbol_id in enumerate(symbol_ids)
    ]
    return spark.createDataFrame(
        rows, "request_id bigint, symbol string, start_date date, end_date date"
    )


@pytest.fixture(scope="module")
def sorted_store(spark, tmp_path_factory):
    """Return a sorted Parquet table of 2,000 symbols with 100 days each and ten symbols per row group."""
    path = str(tmp_path_factory.mktemp("sorted") / "bars")
    history(spark, 2000, 100).write.option(
        "parquet.block.row.count.limit", 1000
    ).parquet(path)
    return spark.read.parquet(path)


def test_single_symbol_request_limits_scanned_and_shuffled_rows(spark, sorted_store):
    covered = get_covered_bars(
        make_requests(spark, [1234, 1234], end=date(2020, 1, 31)), sorted_store
    )
    assert_rows(covered.groupBy("symbol", "n_requests").count(), [("S1234", 2, 30)])
    assert (
        sum_metric(collect_plan_nodes(covered, "Scan parquet"), "numOutputRows") <= 1000
    )
    assert (
        sum_metric(collect_plan_nodes(covered, "Exchange"), "shuffleRecordsWritten")
        < 40
    )


def test_applies_bloom_filter_before_shuffle_for_many_symbols(
    spark, sorted_store, no_automatic_broadcast
):
    covered = get_covered_bars(make_requests(spark, range(0, 2000, 8)), sorted_store)
    assert covered.count() == 250 * 100
    assert (
        sum_metric(collect_plan_nodes(covered, "Exchange"), "shuffleRecordsWritten")
        < 1.1 * 250 * 100
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(200_000)
    filtered_df = apply_bloom_filter(df, df.filter("id % 100 = 0"), n_words=256)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 100 = 0)", "count_if(id % 100 != 0)"
    ).first()
    assert true_positives == 2000 and 0 < false_positives < 0.05 * 198_000
