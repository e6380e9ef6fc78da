"""Live feed features: rolling features that are updated by late bars, and append-only alerts."""

import math

from pyspark.sql import DataFrame, SparkSession

from barloom.features import Lags, LogReturns, MovingAverages, VolumeActivity
from barloom.features.family import build_overlap_stage
from barloom.features.volume import SPIKE_FACTOR, VOLUME_SPANS
from barloom.functions.expressions import hour_start, to_aliased_columns, number
from barloom.functions.weighted import decay_factor
from barloom.operators.chunking import Stage, transform_series
from barloom.operators.cleaning import filter_valid_prices, filter_positive_volume
from barloom.sources.tables import Tables
from barloom.streaming.feed import FeedJob, build_feed_batches
from barloom.streaming.job import StreamJob
from barloom.streaming.replay import replay
from barloom.timeline import HOURLY, INTRADAY, Timeline
from barloom.workspace import cached, resolve_output_folder


class RollingFeaturesJob(StreamJob):
    """Maintains `features`: the log return, two lags and a moving average for every bar with a valid price.

    A late bar is inserted in event-time order, and rows whose lookback includes it are recomputed. `hours`
    counts bars per symbol and clock hour, so a batch can find the few hours containing neighbouring bars.
    All bars are stored for that lookup and reused for deduplication, so no state store is needed.
    """

    BAR = ("symbol", "ts", "adj_close")
    FAMILIES = (
        LogReturns(target="adj_close"),
        Lags("log_return", (1, 5)),
        MovingAverages("log_return", 22),
    )

    def __init__(self, spark: SparkSession, folder: str, timeline: Timeline = INTRADAY):
        super().__init__(spark, folder)
        self.timeline = timeline
        self.stage = build_overlap_stage(self.FAMILIES)
        bar_fields = "symbol string, ts timestamp_ntz, adj_close double"
        feature_fields = "log_return double, log_return_lag_1 double, log_return_lag_5 double, log_return_ma_22 double"
        self.bars = self.table("bars", bar_fields, time="ts")
        self.features = self.table(
            "features", f"{bar_fields}, {feature_fields}", timeline.columns, time="ts"
        )
        self.hours = self.table(
            "hours",
            "symbol string, hour_start timestamp_ntz, n_bars bigint",
            HOURLY.columns,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_prices(stream).select(*self.BAR)

    def process(self, batch: DataFrame, version: int) -> None:
        self.bars.commit(self.new_bars(batch, version), version)
        self.process_bars(self.bars.changes(version).select(*self.BAR), version)

    def new_bars(self, batch: DataFrame, version: int) -> DataFrame:
        """Deduplicate bars within the batch and against earlier batches."""
        keys = list(self.timeline.columns)
        stored = self.bars.lookup(batch, before=version)
        if not batch.filter("ts IS NULL").isEmpty():
            stored = stored.union(self.bars.read(before=version).filter("ts IS NULL"))
        bars = batch.dropDuplicates(keys)
        existing_keys = stored.select(*keys)
        return bars.join(
            existing_keys,
            [bars[key].eqNullSafe(existing_keys[key]) for key in keys],
            "left_anti",
        )

    def process_bars(self, bars: DataFrame, version: int) -> None:
        with cached(self.hours_in_reach(bars, version)) as hours:
            self.hours.commit(hours.filter("has_new"), version)
            existing_bars = self.neighbours(hours, version).selectExpr(
                "*", "false AS is_new"
            )
            stage = self.stage._replace(transform=self._affected_rows)
            affected = transform_series(
                existing_bars.union(bars.selectExpr(*self.BAR, "true")),
                self.timeline,
                stage,
            )
            self.features.commit(affected, version)

    def hours_in_reach(self, bars: DataFrame, version: int) -> DataFrame:
        """Return the hours with new bars (`has_new`) and those within the feature lookback on either side."""
        new_counts = _with_hour(bars).selectExpr(
            *HOURLY.columns, "1L AS n_bars", "true AS has_new"
        )
        stored_counts = self.hours.lookup(
            bars.select("symbol"), before=version
        ).selectExpr("*", "false")
        hours = (
            new_counts.union(stored_counts)
            .groupBy(*HOURLY.columns)
            .agg(*to_aliased_columns(n_bars="sum(n_bars)", has_new="any(has_new)"))
        )
        reverse_window = "OVER (PARTITION BY symbol ORDER BY hour_start DESC ROWS UNBOUNDED PRECEDING)"
        return (
            hours.selectExpr("*", f"{HOURLY.running('sum(n_bars)')} AS n_through")
            .selectExpr(
                "*",
                f"n_through - n_bars - {HOURLY.running('max(IF(has_new, n_through, NULL))')} AS n_since_new",
                f"min(IF(has_new, n_through - n_bars, NULL)) {reverse_window} - n_through AS n_until_new",
            )
            .filter(f"least(n_since_new, n_until_new) < {self.stage.lookback}")
        )

    def neighbours(self, hours: DataFrame, version: int) -> DataFrame:
        """Return the bars from earlier batches that fall in the given hours."""
        hour_bounds = hours.selectExpr(
            "explode(array(hour_start, hour_start + INTERVAL 3599.999999 SECONDS)) AS ts"
        )
        stored = _with_hour(self.bars.lookup(hour_bounds, before=version))
        return stored.join(hours, list(HOURLY.columns), "left_semi").select(*self.BAR)

    def _affected_rows(self, bars: DataFrame, series: Timeline) -> DataFrame:
        last_new_position = series.running(
            f"max(IF(is_new, {series.position()}, NULL))"
        )
        is_affected = (
            f"{series.position()} - {last_new_position} <= {self.stage.lookback}"
        )
        return (
            self.stage.transform(bars, series)
            .selectExpr("*", f"{is_affected} AS is_affected")
            .filter("is_affected")
        )


class VolumeSpikeAlertsJob(FeedJob):
    """Appends to `alerts` each bar whose volume exceeds twice its symbol's exponentially weighted baseline.

    Alerts cannot be retracted, so a bar that arrives out of order for its symbol is excluded and written
    to `late_bars`. `levels` persists each symbol's latest timestamp, weighted mean and total weight
    across batches. That state is added to a batch as an extra row of the series, so even a single
    symbol's rows can be split across tasks. A later batch counts as a later arrival.
    """

    SPAN = max(VOLUME_SPANS)
    BUZZ = f"log_volume_buzz_{SPAN}"

    def __init__(self, spark: SparkSession, folder: str, timeline: Timeline = INTRADAY):
        super().__init__(spark, folder)
        self.timeline = timeline
        self.stage = build_overlap_stage([VolumeActivity(spans=self.SPAN)])
        key_fields = "symbol string, ts timestamp_ntz"
        self.alerts = self.table(
            "alerts",
            f"{key_fields}, volume bigint, {self.BUZZ} double",
            time="ts",
            period="year",
        )
        late_bars_schema = f"{key_fields}, volume bigint, received_at timestamp_ntz"
        self.late_bars = self.table(
            "late_bars", late_bars_schema, time="ts", period="year"
        )
        self.levels = self.table(
            "levels", f"{key_fields}, level double, weight double", ["symbol"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_positive_volume(stream).select(
            "symbol", "ts", "volume", "received_at"
        )

    def process_bars(self, bars: DataFrame, version: int) -> None:
        # Cache the state; otherwise each use rescans the batch for its symbols and re-ranks their stored levels.
        with cached(self.levels.lookup(bars, before=version)) as state, cached(
            _flag_late_bars(bars, state)
        ) as flagged:
            self.late_bars.commit(flagged.filter("is_late"), version)
            volumes = flagged.filter("NOT is_late").selectExpr(
                "symbol", "ts", "volume", "ln(volume) AS log_volume"
            )
            series = volumes.unionByName(state, allowMissingColumns=True)
            with cached(
                transform_series(
                    series, self.timeline, Stage(self._levels, self.stage.lookback)
                )
            ) as on_time:
                scored = on_time.selectExpr("*", f"ln(volume) - level AS {self.BUZZ}")
                self.alerts.commit(
                    scored.filter(f"{self.BUZZ} > {number(math.log(SPIKE_FACTOR))}"),
                    version,
                )
                state_aggs = to_aliased_columns(
                    ts="max(ts)", level="max_by(level, ts)", weight="max_by(weight, ts)"
                )
                self.levels.commit(on_time.groupBy("symbol").agg(*state_aggs), version)

    def _levels(self, rows: DataFrame, series: Timeline) -> DataFrame:
        """Combine the batch's exponentially weighted mean with the state row's level, in proportion to their weights.

        A chunk whose overlap excludes the state row does not need it, as its decayed weight is negligible.
        """
        input_columns = rows.drop("level", "weight").columns
        rows = rows.selectExpr(
            *input_columns,
            f"pow({number(decay_factor(self.SPAN))}, {series.running('count(volume)')}) AS fade",
            f"coalesce({series.running('max(level)')}, 0) AS old_level",
            f"coalesce({series.running('max(weight)')}, 0) AS old_weight",
        )
        weight = "(1 - fade + fade * old_weight)"
        level = f"((1 - fade) * log_volume_ewm_{self.SPAN} + fade * old_weight * old_level) / {weight}"
        bars = self.stage.transform(rows, series).filter("volume IS NOT NULL")
        return bars.selectExpr(
            *input_columns, f"{level} AS level", f"{weight} AS weight"
        )


def stream_rolling_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the log return, lags and a moving average for every bar; the final result matches a batch run."""
    job = RollingFeaturesJob(
        spark, resolve_output_folder(spark, out_dir, "rolling-features")
    )
    replay(build_feed_batches(Tables(spark, data_dir), "adj_close"), job)
    return job.features.read().drop("adj_close")


def stream_volume_spikes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an append-only alert for each live bar whose volume exceeds twice its exponentially weighted baseline."""
    job = VolumeSpikeAlertsJob(
        spark, resolve_output_folder(spark, out_dir, "volume-spikes")
    )
    replay(build_feed_batches(Tables(spark, data_dir), "volume"), job)
    return job.alerts.read()


def _with_hour(bars: DataFrame) -> DataFrame:
    return bars.selectExpr("*", f"{hour_start('ts')} AS hour_start")


def _flag_late_bars(bars: DataFrame, state: DataFrame) -> DataFrame:
    """Add `is_late`: whether a bar of the same symbol with a later timestamp arrived strictly earlier.

    That bar may be in an earlier batch, a later clock hour, or the same hour. The last two cases are
    checked per hour, so no window partition holds more than one hour of a symbol's bars.
    """

    def min_arrival_of_later_rows(keys: str, time_column: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"min(received_at) OVER (PARTITION BY {keys} ORDER BY {time_column} DESC {frame})"

    hours = (
        _with_hour(bars)
        .groupBy(*HOURLY.columns)
        .agg(*to_aliased_columns(received_at="min(received_at)"))
    )
    hours = hours.selectExpr(
        *HOURLY.columns,
        f"{min_arrival_of_later_rows('symbol', 'hour_start')} AS overtaken_at",
    )
    later_bar_arrival = (
        f"least(overtaken_at, {min_arrival_of_later_rows('symbol, hour_start', 'ts')})"
    )
    return (
        _with_hour(bars)
        .join(
            hours.join(state.selectExpr("symbol", "ts AS last_ts"), "symbol", "left"),
            list(HOURLY.columns),
        )
        .selectExpr(
            *bars.columns,
            f"(ts < last_ts OR {later_bar_arrival} < received_at) IS TRUE AS is_late",
        )
    )
