"""Streaming jobs for daily downloads, which may arrive out of order and restate any date."""

from pyspark.sql import DataFrame, SparkSession

from barloom import defaults
from barloom.features import LogReturns, Volatility, latest_features
from barloom.operators.cleaning import filter_valid_prices
from barloom.operators.datasets import DatasetRecipe, assemble_dataset
from barloom.plans.market import LIVE_DATASET
from barloom.sources.downloads import (
    BAR_KEY,
    RECENCY,
    current_bars,
    overlay,
    undated_rows,
)
from barloom.sources.tables import BAR_FIELDS, SCHEMAS, Tables
from barloom.sources.versioned import REMOVED
from barloom.streaming.job import StreamJob
from barloom.streaming.replay import assign_batches_by_key, replay
from barloom.timeline import DAILY
from barloom.workspace import resolve_output_folder


class CurrentBarsJob(StreamJob):
    """Upserts the latest download of each bar into `bars`. Rows without a date go to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"symbol string, dt date, {BAR_FIELDS}, download_id bigint, fetched_at timestamp_ntz"
        self.bars = self.table("bars", schema, BAR_KEY, time="dt", period="year")
        self.quarantine = self.table("quarantine", SCHEMAS["bar_downloads"])

    def process(self, batch: DataFrame, version: int) -> None:
        self.quarantine.commit(undated_rows(batch), version)
        existing = self.bars.lookup(batch, before=version).selectExpr(
            *BAR_KEY, f"{RECENCY} AS held"
        )
        upserts = (
            current_bars(batch)
            .join(existing, BAR_KEY, "left")
            .filter(f"held IS NULL OR held < {RECENCY}")
        )
        self.bars.commit(upserts, version)


class DatasetRowsJob(CurrentBarsJob):
    """Maintains `dataset` in addition to `bars`. A row is deleted if its updated bar no longer qualifies."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recipe: DatasetRecipe,
        market_bars: DataFrame,
        observations: DataFrame,
    ):
        super().__init__(spark, folder)
        self.recipe = recipe
        self.market_bars = market_bars
        self.observations = observations
        schema = self._assemble(self.bars.read(before=0)).schema.toNullable().toDDL()
        self.dataset = self.table("dataset", schema, BAR_KEY, time="dt", period="year")

    def process(self, batch: DataFrame, version: int) -> None:
        super().process(batch, version)
        changed_bars = self.bars.changes(version)
        updates = changed_bars.select(*BAR_KEY).join(
            self._assemble(changed_bars), BAR_KEY, "left"
        )
        self.dataset.commit(
            updates.selectExpr("*", f"volume IS NULL AS {REMOVED}"), version
        )

    def _assemble(self, bars: DataFrame) -> DataFrame:
        return assemble_dataset(self.recipe, bars, self.market_bars, self.observations)


class LatestVolatilityJob(CurrentBarsJob):
    """Maintains `bars` and each symbol's latest `volatility`, computed from `history` merged with the downloads.

    A restated price changes every later value, so the symbols changed by a batch are fully recomputed
    and the others are left unchanged. The seed is version 0, so batch n commits version n + 1.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self.history = history.select(*BAR_KEY, "adj_close")
        vol_fields = ", ".join(
            f"log_return_vol_{span} double" for span in defaults.WINDOWS
        )
        self.volatility = self.table(
            "volatility",
            f"symbol string, dt date, n_rows bigint, {vol_fields}",
            ["symbol"],
        )

    def seed(self) -> None:
        """Commit the initial volatility from `history` alone. Call this before the stream first starts."""
        self.volatility.commit(_compute_latest_volatility(self.history), 0)

    def process(self, batch: DataFrame, version: int) -> None:
        super().process(batch, version)
        changed_symbols = self.bars.changes(version).select("symbol").distinct()
        downloaded = self.bars.lookup(changed_symbols, before=version + 1)
        latest = _compute_latest_volatility(
            overlay(
                self.history.join(changed_symbols, "symbol", "left_semi"), downloaded
            )
        )
        updates = changed_symbols.join(latest, "symbol", "left")
        self.volatility.commit(
            updates.selectExpr("*", f"dt IS NULL AS {REMOVED}"), version + 1
        )


def stream_upsert_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert daily bars as downloads arrive; an older download never overwrites a newer one."""
    job = CurrentBarsJob(spark, resolve_output_folder(spark, out_dir, "current-bars"))
    _replay_downloads(Tables(spark, data_dir), job)
    return job.bars.read()


def stream_dataset_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an aligned dataset of the downloaded bars, including corrections that delete a row."""
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "live-dataset")
    job = DatasetRowsJob(
        spark, out_dir, LIVE_DATASET, tables.market_bars, tables.indicator_obs
    )
    _replay_downloads(tables, job)
    return job.dataset.read()


def stream_latest_volatility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each symbol's latest volatility as new and restated bars are merged with its stored history."""
    tables = Tables(spark, data_dir)
    job = LatestVolatilityJob(
        spark,
        resolve_output_folder(spark, out_dir, "latest-volatility"),
        tables.daily_bars,
    )
    job.seed()
    _replay_downloads(tables, job)
    return job.volatility.read()


def _replay_downloads(tables: Tables, job: StreamJob) -> None:
    replay(assign_batches_by_key(tables.bar_downloads, "download_id"), job)


def _compute_latest_volatility(prices: DataFrame) -> DataFrame:
    return latest_features(
        filter_valid_prices(prices),
        DAILY,
        LogReturns(target="adj_close"),
        Volatility("log_return"),
    )
