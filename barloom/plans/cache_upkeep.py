"""Jobs that read, audit and consolidate the cache of downloaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from barloom.sources import cache
from barloom.sources.files import list_non_csv_files
from barloom.sources.lines import TextFolder, TextTable
from barloom.sources.tables import Tables
from barloom.workspace import resolve_output_folder, save_table, write_table


def scan_bars_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cached files to `files/`, then parse that directory into one typed bar per valid line.

    Invalid lines are written to `quarantine/`, and files that yield no data are listed in `unusable/`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "cache-scan")
    cache.write_cache_files(Tables(spark, data_dir).cache_files, f"{out_dir}/files")
    files = TextFolder.scan(spark, f"{out_dir}/files")
    # Many tasks produce only a few rows each, so rebalance to avoid writing many small files.
    write_table(
        cache.find_invalid_lines(files).hint("rebalance"), f"{out_dir}/quarantine"
    )
    non_csv_files = list_non_csv_files(spark, f"{out_dir}/files").selectExpr(
        "file_name", "'bad_name' AS problem"
    )
    write_table(
        cache.find_invalid_files(files).union(non_csv_files).hint("rebalance"),
        f"{out_dir}/unusable",
    )
    return cache.parse_valid_lines(files).select(
        "file_name", "file_key", *cache.READ_COLUMNS
    )


def audit_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cached files are unusable or corrupt and should be downloaded again."""
    return cache.audit(TextTable(Tables(spark, data_dir).cache_files))


def consolidate_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge overlapping files into the deduplicated `bars/` table and write invalid lines to `quarantine/`."""
    files = TextTable(Tables(spark, data_dir).cache_files)
    out_dir = resolve_output_folder(spark, out_dir, "cache-table")
    write_table(cache.find_invalid_lines(files), f"{out_dir}/quarantine")
    return save_table(cache.consolidate_bars(files), f"{out_dir}/bars")
