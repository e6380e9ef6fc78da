"""Ingest cached CSV files as they arrive in a watched folder."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import to_aliased_columns
from barloom.sources import cache
from barloom.sources.lines import TextFolder, read_raw_lines
from barloom.sources.tables import Tables
from barloom.streaming.job import StreamJob
from barloom.streaming.replay import (
    MIN_REPLAY_BATCHES,
    REPLAY_BATCH_COLUMN,
    assign_batches_by_key,
)
from barloom.workspace import make_folder, resolve_output_folder


class CacheIngestJob(StreamJob):
    """Ingests each file in `watched` exactly once, appending valid lines to `bars` and invalid ones to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str, watched: str):
        super().__init__(spark, folder)
        self.watched = watched
        self.bars = self.table(
            "bars",
            "file_name string, file_key string, dt date, adj_close double, volume bigint",
        )
        self.quarantine = self.table(
            "quarantine", "file_name string, line_no bigint, line string"
        )

    def watch(self) -> DataFrame:
        """Return the job's input stream. Files copied in with an old modification time are still ingested.

        Spark reads a batch twice if one of its file names looks like a glob, which fails the job;
        `cache.write_cache_files` stores such files under surrogate names.
        """
        make_folder(self.spark, self.watched)
        return read_raw_lines(
            self.spark.readStream.option("maxFileAge", "36500d"), self.watched
        )

    def process(self, batch: DataFrame, version: int) -> None:
        files = TextFolder(batch, self.watched)
        self.bars.commit(cache.parse_valid_lines(files), version)
        self.quarantine.commit(cache.find_invalid_lines(files), version)


def stream_cache_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the cache files in several batches, then summarise the ingested bars per file key."""
    out_dir = resolve_output_folder(spark, out_dir, "cache-ingest")
    job = CacheIngestJob(spark, out_dir, f"{out_dir}/watched")
    files = assign_batches_by_key(
        Tables(spark, data_dir).cache_files, "file_name", MIN_REPLAY_BATCHES
    )
    for batch_index in range(MIN_REPLAY_BATCHES):
        cache.write_cache_files(
            files.filter(f"{REPLAY_BATCH_COLUMN} = {batch_index}"), job.watched
        )
        job.catch_up(job.watch())
    aggregations = to_aliased_columns(
        n_files="count(DISTINCT file_name)",
        n_rows="count(*)",
        n_dates="count(DISTINCT dt)",
        n_missing="count_if(adj_close IS NULL)",
        first_dt="min(dt)",
        last_dt="max(dt)",
    )
    return job.bars.read().groupBy("file_key").agg(*aggregations)
