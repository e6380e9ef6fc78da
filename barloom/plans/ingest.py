"""Jobs that serve download requests and maintain the bar store."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.cleaning import nan_to_null
from barloom.operators.profiling import estimate_coverage
from barloom.sources import cache, requests
from barloom.sources.downloads import BAR_KEY, current_bars, delivery_status
from barloom.sources.lines import TextFolder, TextTable
from barloom.sources.store import BarStore
from barloom.sources.symbol_csv import read_symbol_csv, write_symbol_csv
from barloom.sources.tables import Tables
from barloom.workspace import (
    materialize,
    resolve_output_folder,
    save_table,
    write_table,
)

IS_FAILED_OR_EMPTY = "status IN ('failed', 'empty')"


def download_bars_cached(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve each request from the CSV cache, fetching its bars into a new file in `cache/` on a cache miss.

    Returns each request's status and row count. After the run, `cache/` contains the file for every served
    request, and `served/` contains the bars for each distinct symbol and date range. Failed or empty requests are
    listed in `unserved/` and do not block the others.
    """
    out_dir = resolve_output_folder(spark, out_dir, "downloads")
    results = _resolve_requests(Tables(spark, data_dir))
    _fill_cache(results, f"{out_dir}/cache")
    write_table(results.bars_by_call(), f"{out_dir}/served")
    outcomes = save_table(results.outcomes(), f"{out_dir}/outcomes")
    write_table(outcomes.filter(IS_FAILED_OR_EMPTY), f"{out_dir}/unserved")
    return outcomes


def cached_request_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cached or fetched bars for each request, with its request ID and requested symbol."""
    return _resolve_requests(Tables(spark, data_dir)).bars_by_request()


def serve_request_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the full bars for each request, read from its file in `cache/` or fetched into a new one.

    Cached lines with any invalid value are written to `quarantine/`. Failed or empty requests are
    listed in `unserved/`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "served-bars")
    results = _resolve_requests(Tables(spark, data_dir))
    _fill_cache(results, f"{out_dir}/cache")
    file_names = materialize(
        results.readable_files().select("file_name"), "cached-names"
    )
    cache_files = TextFolder.scan(spark, f"{out_dir}/cache", file_names)
    write_table(
        cache.find_rejected_lines(cache_files).hint("rebalance"),
        f"{out_dir}/quarantine",
    )
    write_table(results.outcomes().filter(IS_FAILED_OR_EMPTY), f"{out_dir}/unserved")
    return results.valid_bars_by_request(cache_files)


def symbol_file_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the cache file for each distinct symbol and date range, reporting name collisions between symbols."""
    tables = Tables(spark, data_dir)
    return requests.resolve_cache_files(tables.download_requests, tables.cache_files)


def scan_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars covered by at least one request, with the number of matching requests."""
    tables = Tables(spark, data_dir)
    bars = nan_to_null(tables.stored_bars.select("symbol", "dt", "adj_close", "volume"))
    return requests.get_covered_bars(tables.download_requests, bars)


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the downloads for each requested symbol returned usable bars."""
    tables = Tables(spark, data_dir)
    return delivery_status(tables.download_requests, tables.bar_downloads)


def ingest_missing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert newly downloaded bars into the store, leaving existing bars unchanged, and return its contents."""
    tables = Tables(spark, data_dir)
    store = _create_seeded_store(tables, out_dir)
    store.add_missing(tables.bar_downloads)
    return store.read()


def upsert_restated_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded bars into the store; `outcome` marks each bar as inserted, updated (restated) or unchanged."""
    tables = Tables(spark, data_dir)
    store = _create_seeded_store(tables, out_dir)
    store.upsert(tables.bar_downloads)
    outcome_expr = "CASE origin WHEN 'added' THEN 'inserted' WHEN 'restated' THEN 'updated' ELSE 'unchanged' END"
    return store.read().selectExpr("* EXCEPT (origin)", f"{outcome_expr} AS outcome")


def sink_bars_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the daily bars as CSV partitioned by symbol, and return the data read back."""
    bars = Tables(spark, data_dir).daily_bars
    out_dir = resolve_output_folder(spark, out_dir, "bars-csv")
    write_symbol_csv(bars, out_dir)
    return read_symbol_csv(spark, out_dir, bars.schema)


def approx_download_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars across the store and the downloads."""
    tables = Tables(spark, data_dir)
    downloaded_bars = tables.bar_downloads.filter("dt IS NOT NULL")
    return estimate_coverage(
        tables.daily_bars.select(*BAR_KEY).union(downloaded_bars.select(*BAR_KEY))
    )


def _resolve_requests(tables: Tables) -> requests.RequestResults:
    return requests.RequestResults(
        tables.download_requests,
        TextTable(tables.cache_files),
        current_bars(tables.bar_downloads),
    )


def _fill_cache(results: requests.RequestResults, cache_dir: str) -> None:
    cache.write_cache_files(results.readable_files(), cache_dir)
    results.fill_cache(cache_dir)


def _create_seeded_store(tables: Tables, out_dir: str | None) -> BarStore:
    store = BarStore(
        tables.spark, resolve_output_folder(tables.spark, out_dir, "bar-store")
    )
    store.seed(tables.daily_bars)
    return store
