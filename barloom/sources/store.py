"""The daily bar store and its seed, insert and upsert operations."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import text
from barloom.operators.cleaning import nan_to_null
from barloom.partitioning import get_shuffle_partitions
from barloom.sources.downloads import BAR_KEY, current_bars, undated_rows
from barloom.sources.pruning import prune_period_partitions
from barloom.sources.tables import BAR_VALUES, SCHEMAS
from barloom.workspace import make_folder, list_subfolders

BUCKETS_PREFIX = "buckets-"

# Commit output files per task. By default they are staged until job commit, so the next job would
# commit an interrupted job's leftover files along with its own.
COMMIT_BY_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class BarStore:
    """A store of one bar per symbol and date. A bar's `origin` is 'stored' (seeded), 'added' or 'restated'.

    The store is a Parquet table in `bars/`, partitioned by year, bucketed by symbol and date, and
    registered in the session catalog as the external table `table`. Incoming bars are shuffled to match
    its buckets and joined only to the partitions for their years; the store itself is never shuffled.

    The table is append-only: a restated bar is written with the next `revision`. Each append writes only
    the missing rows, so it is idempotent and safe to retry after a partial failure. The store supports
    any number of readers but only one writer.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        """Open or create a store. `buckets` applies only to new stores and defaults to the shuffle partition count."""
        self.spark, self.folder = spark, folder
        layout_folders = [
            name
            for name in list_subfolders(spark, f"{folder}/bars")
            if name.startswith(BUCKETS_PREFIX)
        ]
        self.buckets = (
            int(layout_folders[0].removeprefix(BUCKETS_PREFIX))
            if layout_folders
            else buckets or get_shuffle_partitions(spark)
        )

        location = make_folder(spark, f"{folder}/bars/{BUCKETS_PREFIX}{self.buckets}")
        self.table = (
            f"barloom_bars_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
        )
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} ({SCHEMAS["daily_bars"]}, origin string, revision int, year int)
            USING parquet OPTIONS ({", ".join(f"{text(key)} {text(value)}" for key, value in COMMIT_BY_TASK.items())})
            PARTITIONED BY (year) CLUSTERED BY (symbol, dt) SORTED BY (symbol, dt) INTO {self.buckets} BUCKETS
            LOCATION {text(location)}""")

    def read(self) -> DataFrame:
        """Return the latest revision of each bar with its `origin`."""
        return _get_latest_revisions(self._revisions()).drop("revision", "year")

    def quarantined(self) -> DataFrame:
        """Return the distinct downloaded rows that were quarantined because they have no date."""
        folder = make_folder(self.spark, f"{self.folder}/quarantine")
        return self.spark.read.schema(SCHEMAS["bar_downloads"]).parquet(folder)

    def missing(self, bars: DataFrame) -> DataFrame:
        """Return the `bars` whose (symbol, date) key is not in the store."""
        return self._dealt(bars).join(self._revisions_near(bars), BAR_KEY, "left_anti")

    def seed(self, bars: DataFrame) -> None:
        """Insert the `bars` not yet stored, preserving `origin` if present. They must be unique by symbol and date.

        To compact a store or change its bucket count, seed a new store with its `read` output.
        """
        origin = "origin" if "origin" in bars.columns else "'stored'"
        self._append(self.missing(nan_to_null(bars)), origin, revision="0")

    def add_missing(self, downloads: DataFrame) -> None:
        """Insert the downloaded bars that are not yet stored, leaving existing bars unchanged."""
        self._quarantine(downloads)
        self._append(self.missing(current_bars(downloads)), "'added'", revision="0")

    def upsert(self, downloads: DataFrame) -> None:
        """Insert new bars and update existing bars where any downloaded value differs."""
        self._quarantine(downloads)
        values_struct = f"struct({', '.join(BAR_VALUES)})"
        stored_bars = _get_latest_revisions(self._revisions_near(downloads)).selectExpr(
            *BAR_KEY, f"{values_struct} AS old", "origin", "revision"
        )
        changed_bars = (
            self._dealt(current_bars(downloads))
            .join(stored_bars, BAR_KEY, "left")
            .filter(f"NOT (old <=> {values_struct})")
        )
        self._append(
            changed_bars,
            "IF(origin != 'added', 'restated', 'added')",
            revision="coalesce(revision + 1, 0)",
        )

    def _revisions(self) -> DataFrame:
        # Another session or an interrupted job may have written year partitions that are not in the catalog.
        self.spark.catalog.recoverPartitions(self.table)
        return self.spark.table(self.table)

    def _revisions_near(self, bars: DataFrame) -> DataFrame:
        return prune_period_partitions(self._revisions(), "year", bars, "year(dt)")

    def _dealt(self, bars: DataFrame) -> DataFrame:
        """Repartition to match the store's buckets, so each task joins one bucket and writes one file per year."""
        return bars.repartition(self.buckets, *BAR_KEY)

    def _append(self, bars: DataFrame, origin: str, revision: str) -> None:
        bars.selectExpr(
            *BAR_KEY, *BAR_VALUES, origin, revision, "year(dt)"
        ).write.insertInto(self.table)

    def _quarantine(self, downloads: DataFrame) -> None:
        existing_rows = self.quarantined()
        new_rows = (
            undated_rows(downloads)
            .select(existing_rows.columns)
            .subtract(existing_rows)
        )
        new_rows.write.options(**COMMIT_BY_TASK).parquet(
            f"{self.folder}/quarantine", mode="append"
        )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    is_latest = "revision = max(revision) OVER (PARTITION BY symbol, dt)"
    return (
        revisions.selectExpr("*", f"{is_latest} AS _is_latest")
        .filter("_is_latest")
        .drop("_is_latest")
    )
