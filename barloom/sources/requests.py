"""Serve requests for a symbol's bars from `start_date` (inclusive) to `end_date` (exclusive)."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barloom.arguments import ColumnNames, normalize_names
from barloom.functions.expressions import to_aliased_columns
from barloom.operators.cleaning import END_OR_DEFAULT, START_OR_DEFAULT, in_date_range
from barloom.partitioning import broadcast_if_small, skew_join
from barloom.sources import cache
from barloom.sources.lines import TextFiles
from barloom.sources.pruning import filter_by_range, filter_by_keys
from barloom.sources.symbol_csv import write_dated_csv
from barloom.sources.tables import BAR_VALUES
from barloom.workspace import materialize

REQUEST_KEY = ["symbol", "start_date", "end_date"]
IN_RANGE = "start_date <= dt AND dt < end_date"


def select_bars(
    bars: DataFrame,
    symbols: ColumnNames,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter bars to a few symbols and a date range. Both predicates are pushed down to the scan."""
    return bars.filter(col("symbol").isin(*normalize_names(symbols, "symbols"))).filter(
        in_date_range(start, end)
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Fill in the default dates and add the `file_name` under which each request is cached."""
    with_default_dates = requests.selectExpr(
        "request_id",
        "symbol",
        f"{START_OR_DEFAULT} AS start_date",
        f"{END_OR_DEFAULT} AS end_date",
    )
    return with_default_dates.selectExpr(
        "*", f"{cache.cache_file_name(*REQUEST_KEY)} AS file_name"
    )


def resolve_cache_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return each distinct request key's cache file name, how many symbols share it and whether the file exists."""
    distinct_requests = (
        resolve_requests(requests)
        .filter("symbol IS NOT NULL")
        .groupBy(*REQUEST_KEY, "file_name")
        .agg(*to_aliased_columns(n_requests="count(*)"))
    )
    symbol_counts = distinct_requests.groupBy("file_name").agg(
        *to_aliased_columns(n_symbols="count(*)")
    )
    return (
        distinct_requests.join(symbol_counts, "file_name")
        .join(files.selectExpr("file_name", "true AS is_cached"), "file_name", "left")
        .selectExpr(
            *REQUEST_KEY,
            "file_name",
            "n_requests",
            "n_symbols",
            "is_cached IS NOT NULL AS is_cached",
        )
    )


def filter_requested_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Prune the scan of `bars` to the symbols and overall date range in the `REQUEST_KEY` columns of `requests`."""
    return filter_by_keys(
        filter_by_range(bars, "dt", requests, "start_date", "date_sub(end_date, 1)"),
        requests.select("symbol"),
    )


def get_covered_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each requested bar once, with the number of requests that cover it as `n_requests`.

    Only bars that pass `filter_requested_bars` are shuffled. A join would duplicate a hot symbol's bars
    for every request. Instead, each range emits +1 at its start and -1 at its end, and a running sum
    counts the active ranges.
    """
    valid_requests = resolve_requests(requests).filter(
        "symbol IS NOT NULL AND start_date < end_date"
    )
    range_deltas = (
        valid_requests.selectExpr(
            "symbol", "stack(2, start_date, 1, end_date, -1) AS (dt, _step)"
        )
        .groupBy("symbol", "dt")
        .agg(*to_aliased_columns(_step="sum(_step)"))
    )
    active_range_count = (
        "sum(_step) OVER (PARTITION BY symbol ORDER BY dt RANGE UNBOUNDED PRECEDING)"
    )
    return (
        filter_requested_bars(valid_requests, bars)
        .unionByName(range_deltas, allowMissingColumns=True)
        .selectExpr("*", f"{active_range_count} AS n_requests")
        .filter("_step IS NULL AND n_requests > 0")
        .drop("_step")
    )


class RequestResults:
    """Results for a table of requests, served from the cached `files` or fetched from `bars` on a cache miss.

    `bars` must be unique by symbol and date.
    """

    def __init__(self, requests: DataFrame, files: TextFiles, bars: DataFrame):
        self.requests = resolve_requests(requests)
        self.files = files.only(self.requests)
        grouped_requests = self.requests.filter("symbol IS NOT NULL").groupBy(
            *REQUEST_KEY, "file_name"
        )
        cache_misses = grouped_requests.agg(
            *to_aliased_columns(first_request="min(request_id)")
        ).join(files.heads, "file_name", "left_anti")
        candidate_bars = bars.join(
            cache_misses.select("symbol").distinct(), "symbol", "left_semi"
        )
        matched_bars = skew_join(
            cache_misses, candidate_bars.select("symbol", "dt", *BAR_VALUES), ["symbol"]
        ).filter(IN_RANGE)
        self.fetched = materialize(matched_bars, "fetched-bars")

    def outcomes(self) -> DataFrame:
        """Return the `file_name`, `n_rows` and `status` of each request.

        The status is 'cached', 'fetched', 'empty' (nothing to fetch) or 'failed' (no symbol, or a cached
        file without a Date column).
        """
        status = """
            CASE WHEN symbol IS NULL OR NOT is_readable THEN 'failed'
                 WHEN is_readable THEN 'cached'
                 WHEN n_fetched > 0 THEN 'fetched'
                 ELSE 'empty'
            END"""
        cached_files = self.files.heads.selectExpr(
            "file_name", f"{cache.HAS_DATE_COLUMN} AS is_readable", "n_lines"
        )
        return (
            self.requests.join(cached_files, "file_name", "left")
            .join(
                self.fetched.groupBy(*REQUEST_KEY).agg(
                    *to_aliased_columns(n_fetched="count(*)")
                ),
                REQUEST_KEY,
                "left",
            )
            .selectExpr(
                "request_id",
                "symbol",
                "file_name",
                f"{status} AS status",
                "IF(is_readable, n_lines - 1, coalesce(n_fetched, 0)) AS n_rows",
            )
        )

    def bars_by_call(self) -> DataFrame:
        """Return the cached or fetched bars for each distinct `REQUEST_KEY`, with all six values."""
        return self._bars(self.files, cache.dated_bars).drop("status")

    def bars_by_request(self) -> DataFrame:
        """Return `bars_by_call` joined to the `request_id` and symbol of each request."""
        return skew_join(self.requests, self.bars_by_call(), REQUEST_KEY).select(
            "request_id", "symbol", "dt", *BAR_VALUES
        )

    def valid_bars_by_request(self, files: TextFiles) -> DataFrame:
        """Like `bars_by_request`, but use only fully valid lines of `files` and add `status` ('cached' or 'fetched')."""
        bars = skew_join(self.requests, self._bars(files, cache.full_bars), REQUEST_KEY)
        return bars.select("request_id", "symbol", "status", "dt", *BAR_VALUES)

    def readable_files(self) -> DataFrame:
        """Return the `TextFiles.heads` of the requested files that have a Date column."""
        return self.files.heads.filter(cache.HAS_DATE_COLUMN)

    def fill_cache(self, folder: str) -> None:
        """Write a cache file to `folder` for each fetched request.

        Existing files are skipped. If fetched symbols collide on a file name, only the first request's
        symbol is written. Collisions are rare, so the other symbols are removed without shuffling the bars.
        """
        fetched_requests = self.fetched.select(
            "file_name", "symbol", "first_request"
        ).distinct()
        first_symbol = "first(symbol) OVER (PARTITION BY file_name ORDER BY first_request, symbol) AS supplier"
        excluded_symbols = (
            fetched_requests.selectExpr("file_name", "symbol", first_symbol)
            .filter("symbol != supplier")
            .drop("supplier")
        )
        excluded_symbols = materialize(excluded_symbols, "outranked-calls")
        bars_to_cache = self.fetched.join(
            broadcast_if_small(excluded_symbols, excluded_symbols.count()),
            excluded_symbols.columns,
            "left_anti",
        )
        write_dated_csv(
            bars_to_cache.select("file_name", "dt", *BAR_VALUES), folder, replace=False
        )

    def _bars(
        self, files: TextFiles, parse: Callable[[TextFiles], DataFrame]
    ) -> DataFrame:
        cached = (
            self.requests.select(*REQUEST_KEY, "file_name")
            .distinct()
            .join(parse(files), "file_name")
        )
        fetched = self.fetched.selectExpr(*REQUEST_KEY, "'fetched'", "dt", *BAR_VALUES)
        return cached.selectExpr(
            *REQUEST_KEY, "'cached' AS status", "dt", *BAR_VALUES
        ).union(fetched)
