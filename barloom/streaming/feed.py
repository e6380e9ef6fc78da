"""Validate and aggregate the live feed of one-second bars."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.expressions import hour_start, to_aliased_columns, text
from barloom.operators.cleaning import filter_valid_prices
from barloom.operators.price_checks import audit_prices, classify_bad_price
from barloom.operators.resampling import merge_bars, roll_up_bars
from barloom.plans.market import BENCHMARK
from barloom.sources.tables import BAR_VALUES, SCHEMAS, Tables
from barloom.sources.versioned import VersionedTable
from barloom.streaming.job import StreamJob
from barloom.streaming.replay import assign_batches_by_arrival, replay
from barloom.timeline import HOURLY, INTRADAY
from barloom.workspace import cached, resolve_output_folder, setting

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class FeedJob(StreamJob):
    """Base class for jobs that process each feed bar exactly once, even with late or duplicate deliveries.

    Deduplication keeps all bar keys in Spark's state store, without a watermark. A batch looks up only
    its own keys, so its cost is independent of history size and lateness. Unless the session configures
    another provider, the store is RocksDB, which keeps the keys on disk rather than on the heap.
    """

    def batches_of(self, stream: DataFrame) -> DataFrame:
        return self.prepare(stream).dropDuplicates(list(INTRADAY.columns))

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        with setting(
            self.spark,
            STATE_STORE_SETTING,
            self.spark.conf.get(STATE_STORE_SETTING, None) or ROCKSDB_PROVIDER,
        ):
            return super().start(stream, **trigger)

    def process(self, batch: DataFrame, version: int) -> None:
        # Deduplication state is saved only if the whole batch is consumed, even on a retry with nothing to commit.
        batch.count()
        self.process_bars(batch, version)

    @abstractmethod
    def process_bars(self, bars: DataFrame, version: int) -> None:
        """Commit the inserts and updates produced by the new bars."""


def build_feed_batches(tables: Tables, *value_columns: str) -> DataFrame:
    """Split the stored feed into batches by arrival time, selecting `value_columns` (all by default)."""
    feed = tables.intraday_bars.select(
        "symbol", "ts", *(value_columns or BAR_VALUES), "received_at"
    )
    return assign_batches_by_arrival(feed, "received_at")


class PriceValidationJob(FeedJob):
    """Routes bars to `clean` or `quarantine` (with a reason), and maintains daily `counts` per symbol."""

    COUNTS = ("n_bars", "n_missing", "n_zero", "n_negative")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = self.table("clean", SCHEMAS["intraday_bars"], time="ts")
        quarantine_schema = f"{SCHEMAS['intraday_bars']}, reason string"
        self.quarantine = self.table(
            "quarantine", quarantine_schema, time="ts", period="year"
        )
        count_fields = ", ".join(f"{name} bigint" for name in self.COUNTS)
        counts_schema = (
            f"symbol string, dt date, {count_fields}, first_bad_ts timestamp_ntz"
        )
        self.counts = self.table(
            "counts", counts_schema, ["symbol", "dt"], time="dt", period="year"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "*", "to_date(ts) AS dt", f"{classify_bad_price('adj_close')} AS reason"
        )

    def process_bars(self, bars: DataFrame, version: int) -> None:
        self.clean.commit(bars.filter("reason IS NULL"), version)
        self.quarantine.commit(bars.filter("reason IS NOT NULL"), version)
        batch_counts = audit_prices(bars, self.counts.keys, "ts").withColumnRenamed(
            "n_rows", "n_bars"
        )
        totals = to_aliased_columns(
            **{name: f"sum({name})" for name in self.COUNTS},
            first_bad_ts="min(first_bad_ts)",
        )
        partial_counts = batch_counts.unionByName(
            self.counts.lookup(batch_counts, before=version)
        )
        self.counts.commit(
            partial_counts.groupBy(*self.counts.keys).agg(*totals), version
        )


class HourlyBarsJob(FeedJob):
    """Maintains `hours`, one bar per symbol and clock hour. Late bars update the existing hourly bar."""

    VALUES = ("open_px", "high_px", "low_px", "close_px", "volume")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "symbol string, hour_start timestamp_ntz, open_px double, high_px double, low_px double, close_px double, "
            "volume bigint, n_bars bigint, open_px_at timestamp_ntz, close_px_at timestamp_ntz"
        )
        self.hours = self.table("hours", schema, HOURLY.columns, time="hour_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("symbol", "ts", *self.VALUES)

    def process_bars(self, bars: DataFrame, version: int) -> None:
        _upsert_hourly_bars(bars, self.hours, version)


class BenchmarkAlignmentJob(FeedJob):
    """Maintains `aligned`, the inner join of each symbol's hourly closing price with the benchmark's.

    Either side can be corrected at any time, and a stream-stream join cannot retract its output. Both are
    therefore aggregated into `closes`, and each batch re-joins the hours that changed on either side.
    """

    def __init__(self, spark: SparkSession, folder: str, benchmark: str):
        super().__init__(spark, folder)
        self.is_benchmark = f"symbol = {text(benchmark)}"
        key_fields = "symbol string, hour_start timestamp_ntz"
        closes_schema = (
            f"{key_fields}, adj_close double, adj_close_at timestamp_ntz, n_bars bigint"
        )
        aligned_schema = f"{key_fields}, price double, benchmark double, n_bars bigint, n_benchmark_bars bigint"
        self.closes = self.table(
            "closes", closes_schema, HOURLY.columns, time="hour_start"
        )
        self.aligned = self.table(
            "aligned", aligned_schema, HOURLY.columns, time="hour_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_prices(stream).select("symbol", "ts", "adj_close")

    def process_bars(self, bars: DataFrame, version: int) -> None:
        _upsert_hourly_bars(bars, self.closes, version)
        changed_hours = self.closes.changes(version).select("hour_start").distinct()
        closes = self.closes.lookup(changed_hours, before=version + 1)
        benchmark = closes.filter(self.is_benchmark).selectExpr(
            "hour_start", "adj_close AS benchmark", "n_bars AS n_benchmark_bars"
        )
        instruments = closes.filter(f"NOT {self.is_benchmark}").withColumnRenamed(
            "adj_close", "price"
        )
        self.aligned.commit(instruments.join(benchmark, "hour_start"), version)


def stream_price_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine feed bars with a missing or zero price, and count them per symbol and day."""
    job = PriceValidationJob(
        spark, resolve_output_folder(spark, out_dir, "price-checks")
    )
    replay(build_feed_batches(Tables(spark, data_dir)), job)
    return job.counts.read()


def stream_hourly_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed into hourly bars, updating them as late bars arrive."""
    job = HourlyBarsJob(spark, resolve_output_folder(spark, out_dir, "hourly-bars"))
    replay(build_feed_batches(Tables(spark, data_dir), *job.VALUES), job)
    return job.hours.read().select(*HOURLY.columns, *job.VALUES, "n_bars")


def stream_align_benchmark(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Align the instrument and benchmark streams on the hours in which both have a price."""
    job = BenchmarkAlignmentJob(
        spark, resolve_output_folder(spark, out_dir, "aligned-hours"), BENCHMARK
    )
    replay(
        build_feed_batches(Tables(spark, data_dir), "adj_close"),
        job,
        streams=[job.is_benchmark, f"NOT {job.is_benchmark}"],
    )
    return job.aligned.read()


def _upsert_hourly_bars(bars: DataFrame, hours: VersionedTable, version: int) -> None:
    with cached(
        roll_up_bars(
            bars.selectExpr("*", f"{hour_start('ts')} AS hour_start"), HOURLY.columns
        )
    ) as batch_hours:
        existing_hours = hours.lookup(batch_hours, before=version)
        hours.commit(
            merge_bars(batch_hours.unionByName(existing_hours), HOURLY.columns), version
        )
