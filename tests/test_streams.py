"""Tests that streaming results do not depend on micro-batch boundaries or restarts."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import udf

from barloom import INTRADAY
from barloom.plain_sql import DEDUPLICATED_FEED
from barloom.plans.market import LIVE_DATASET
from barloom.sources.tables import SCHEMAS, Tables
from barloom.streaming import (
    cache_folder,
    cache_folder_sql,
    downloads,
    downloads_sql,
    feed,
    feed_sql,
    live_features,
    live_features_sql,
)
from barloom.streaming.replay import (
    REPLAY_BATCH_COLUMN,
    assign_batches_by_arrival,
    replay,
)
from tests.awkward_tables import make_bar
from tests.brute_force import assert_rows
from tests.compare import assert_matches_sql
from tests.metrics import collect_plan_nodes

# Maps each job to the SQL for its expected result and the last table a micro-batch commits to.
RESTART_CASES = {
    downloads.stream_upsert_bars: (downloads_sql.CURRENT_BARS, "bars"),
    downloads.stream_dataset_rows: (downloads_sql.DOWNLOADED_DATASET_ROWS, "dataset"),
    downloads.stream_latest_volatility: (
        downloads_sql.LATEST_VOLATILITIES,
        "volatility",
    ),
    cache_folder.stream_cache_files: (
        cache_folder_sql.INGESTED_FILE_KEYS,
        "quarantine",
    ),
    feed.stream_price_checks: (feed_sql.DAILY_PRICE_ERROR_COUNTS, "counts"),
    feed.stream_hourly_bars: (feed_sql.HOURLY_BARS, "hours"),
    feed.stream_align_benchmark: (feed_sql.ALIGNED_HOURS, "aligned"),
    live_features.stream_rolling_features: (
        live_features_sql.ROLLING_FEATURES,
        "features",
    ),
    live_features.stream_volume_spikes: (live_features_sql.VOLUME_ALERTS, "levels"),
}


def make_batched_feed(spark, *batches):
    """Create a feed from batches of (symbol, timestamp, price), with arrival time equal to event time."""
    rows = [
        (symbol, ts, *make_bar(price), ts, batch_id)
        for batch_id, batch in enumerate(batches)
        for symbol, ts, price in batch
    ]
    return spark.createDataFrame(
        rows, f"{SCHEMAS['intraday_bars']}, {REPLAY_BATCH_COLUMN} int"
    )


def test_bars_one_day_late_are_retained_and_deduplicated(spark, tmp_path):
    late_bar, *on_time_bars = (
        ("A", datetime(2024, 1, day, hour), 1.0)
        for day, hour in ((1, 10), (2, 10), (2, 11))
    )
    batches = make_batched_feed(
        spark, on_time_bars[:1], on_time_bars, [late_bar, late_bar, *on_time_bars]
    )
    validation_job = feed.PriceValidationJob(spark, f"{tmp_path}/a")
    alerts_job = live_features.VolumeSpikeAlertsJob(spark, f"{tmp_path}/b")
    for job in (validation_job, alerts_job):
        replay(batches, job)
    assert_rows(
        validation_job.clean.read().select("symbol", "ts", "adj_close"),
        [late_bar, *on_time_bars],
    )
    assert_rows(
        validation_job.counts.read().select("dt", "n_bars"),
        [(date(2024, 1, 1), 1), (date(2024, 1, 2), 2)],
    )
    assert_rows(alerts_job.late_bars.read().select("symbol", "ts"), [late_bar[:2]])


def test_feed_deduplication_uses_rocksdb_state_store(spark, tmp_path):
    bars = make_batched_feed(
        spark, [("A", datetime(2024, 1, day), 1.0) for day in (1, 1, 2, 9)]
    ).drop(REPLAY_BATCH_COLUMN)
    bars.write.parquet(f"{tmp_path}/feed")
    stream = spark.readStream.schema(bars.schema).parquet(f"{tmp_path}/feed")
    query = feed.HourlyBarsJob(spark, f"{tmp_path}/job").start(
        stream, availableNow=True
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 3 and any(
        name.startswith("rocksdb") for name in state.customMetrics
    )
    assert spark.conf.get(feed.STATE_STORE_SETTING, None) is None


def test_rolling_features_deduplicate_without_state_store(spark, tmp_path):
    first, second = (("A", datetime(2024, 1, day), float(day)) for day in (1, 2))
    job = live_features.RollingFeaturesJob(spark, str(tmp_path))
    replay(make_batched_feed(spark, [second, second], [first, second]), job)
    assert_rows(job.bars.read(), [first, second])
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_late_bar_reads_only_adjacent_rows(spark, tmp_path):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=30 * step) for step in range(4000)
    ]
    job = live_features.RollingFeaturesJob(spark, str(tmp_path))
    replay(
        make_batched_feed(
            spark, [(symbol, ts, 1.0) for symbol in "ABC" for ts in timestamps]
        ),
        job,
    )
    late_bars = make_batched_feed(
        spark,
        [("B", datetime(2024, 2, 15, 0, 1), 2.0), ("NEW", datetime(2024, 2, 15), 2.0)],
    )
    neighbours = job.neighbours(job.hours_in_reach(late_bars, 1), 1)
    assert_rows(neighbours.groupBy("symbol").count(), [("B", 22 + 2 + 22)])
    assert len(job.bars.read().inputFiles()) == 3
    assert {
        scan.metrics["numFiles"]
        for scan in collect_plan_nodes(neighbours, "Scan parquet")
    } == {1}


@pytest.fixture
def redelivered_feed(spark, awkward_dir):
    """Split the feed into seven micro-batches, each redelivering some bars from the previous two."""
    batches = assign_batches_by_arrival(
        Tables(spark, awkward_dir).intraday_bars, "received_at", 7
    )
    duplicates = batches.filter(f"{REPLAY_BATCH_COLUMN} < 5 AND second(ts) < 30")
    return batches.union(
        duplicates.selectExpr(
            f"* EXCEPT ({REPLAY_BATCH_COLUMN})",
            f"{REPLAY_BATCH_COLUMN} + 1 + second(ts) % 2",
        )
    )


def test_late_bars_update_rolling_features_across_batches(
    spark, awkward_dir, tmp_path, redelivered_feed
):
    job = live_features.RollingFeaturesJob(
        spark, str(tmp_path), replace(INTRADAY, chunk_rows=300)
    )
    replay(redelivered_feed, job)
    assert_matches_sql(
        job.features.read().drop("adj_close"),
        live_features_sql.ROLLING_FEATURES,
        awkward_dir,
    )
    assert job.features.changes(6).count() < job.features.read().count() / 3


def test_volume_state_persists_across_batches(
    spark, awkward_dir, tmp_path, redelivered_feed
):
    job = live_features.VolumeSpikeAlertsJob(
        spark, str(tmp_path), replace(INTRADAY, chunk_rows=300)
    )
    replay(redelivered_feed, job)
    assert_matches_sql(job.alerts.read(), live_features_sql.VOLUME_ALERTS, awkward_dir)
    assert_matches_sql(job.late_bars.read(), live_features_sql.LATE_BARS, awkward_dir)


def make_volume_batch(spark, *bars):
    """Create a batch from (symbol, hour, volume). `received_at` is null, so only the batch determines arrival order."""
    rows = [
        (symbol, hour and datetime(2024, 1, 1, hour), volume, None)
        for symbol, hour, volume in bars
    ]
    return spark.createDataFrame(
        rows,
        "symbol string, ts timestamp_ntz, volume bigint, received_at timestamp_ntz",
    )


def test_batch_reads_volume_state_once_per_symbol(spark, tmp_path, monkeypatch):
    job = live_features.VolumeSpikeAlertsJob(
        spark, str(tmp_path), replace(INTRADAY, chunk_rows=2)
    )
    job.process_bars(make_volume_batch(spark, ("A", 1, 100), ("B", 1, 100)), 0)
    lookup = job.levels.lookup
    read_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_reads(level):
        read_count.add(1)
        return level

    monkeypatch.setattr(
        job.levels,
        "lookup",
        lambda rows, before: lookup(rows, before).filter(count_reads("level") > 0),
    )
    job.process_bars(
        make_volume_batch(spark, ("A", 2, 100), ("A", 3, 100), ("B", 2, 100)), 1
    )
    assert read_count.value == 2


def test_volume_state_ignores_empty_batches_and_null_keys(spark, tmp_path):
    job = live_features.VolumeSpikeAlertsJob(spark, str(tmp_path))
    null_key_bars = (None, 2, 9000), ("A", None, 9000)
    for version, bars in enumerate(
        [
            [("A", 2, 100), *null_key_bars],
            [],
            [("A", 1, 9000), ("A", 3, 900), *null_key_bars],
        ]
    ):
        job.process_bars(make_volume_batch(spark, *bars), version)
    assert_rows(
        job.alerts.read(), [("A", datetime(2024, 1, 1, 3), 900, math.log(9) * 10 / 21)]
    )
    assert_rows(job.late_bars.read(), [("A", datetime(2024, 1, 1, 1), 9000, None)])


def test_each_bar_is_routed_to_clean_or_quarantine_exactly_once(
    spark, awkward_dir, tmp_path, redelivered_feed
):
    job = feed.PriceValidationJob(spark, str(tmp_path))
    replay(redelivered_feed, job)
    reason_expr = "CASE WHEN coalesce(isnan(adj_close), true) THEN 'missing' WHEN adj_close = 0 THEN 'zero' END"
    bars = job.clean.read().unionByName(job.quarantine.read(), allowMissingColumns=True)
    assert_matches_sql(
        bars, f"SELECT *, {reason_expr} AS reason FROM {DEDUPLICATED_FEED}", awkward_dir
    )


@pytest.mark.parametrize(
    "order",
    ["day(fetched_at)", "9 - day(fetched_at)"],
    ids=["oldest_first", "newest_first"],
)
def test_newer_downloads_retract_rows_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path, order
):
    tables = Tables(spark, awkward_dir)
    batches = tables.bar_downloads.selectExpr("*", f"{order} AS {REPLAY_BATCH_COLUMN}")
    job = downloads.DatasetRowsJob(
        spark,
        f"{tmp_path}/rows",
        LIVE_DATASET,
        tables.market_bars,
        tables.indicator_obs,
    )
    replay(batches, job)
    assert_matches_sql(
        job.dataset.read(), downloads_sql.DOWNLOADED_DATASET_ROWS, awkward_dir
    )
    assert_matches_sql(
        job.quarantine.read(), "FROM bar_downloads WHERE dt IS NULL", awkward_dir
    )


def test_volatility_is_deleted_when_only_price_is_retracted(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    job = downloads.LatestVolatilityJob(spark, str(tmp_path), tables.daily_bars)
    job.seed()
    assert job.volatility.read().filter("symbol = 'SINGLE'").count() == 1
    replay(tables.bar_downloads.selectExpr("*", f"0 AS {REPLAY_BATCH_COLUMN}"), job)
    assert job.volatility.read().filter("symbol = 'SINGLE'").isEmpty()
