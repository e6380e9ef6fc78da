"""Build and save the datasets for a batch of requests, using the download cache.

Each request specifies a target and a date range, and all share the same auxiliary symbols and indicators.
Requests are deduplicated, and each symbol's date range is loaded once, however many datasets use it.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from barloom import defaults
from barloom.arguments import ColumnNames, normalize_aliases, require_distinct_names
from barloom.functions.expressions import (
    to_select_exprs,
    day,
    to_aliased_columns,
    null_unless,
    quote,
    text,
    without_nan,
)
from barloom.operators.alignment import with_indicators
from barloom.operators.cleaning import (
    END_OR_DEFAULT,
    START_OR_DEFAULT,
    filter_positive_volume,
    with_expressions,
)
from barloom.partitioning import skew_join
from barloom.sources import cache
from barloom.sources.lines import TextFolder
from barloom.sources.requests import REQUEST_KEY, RequestResults, resolve_requests
from barloom.sources.symbol_csv import read_symbol_csv, write_symbol_csv
from barloom.workspace import make_folder, materialize, write_table

DATE_RANGE_COLUMNS = ["start_date", "end_date"]

# A null date bound does not filter indicators, so it identifies a different dataset than the default date.
DATASET_NAME = "symbol || '_' || coalesce(string(start_date), 'open') || '_' || coalesce(string(end_date), 'open')"


def build_requested_datasets(
    requests: DataFrame,
    cache_folder: str,
    auxiliaries: Mapping[str, str] | ColumnNames,
    indicators: Mapping[str, str] | ColumnNames,
    *,
    bars: DataFrame,
    observations: DataFrame,
    out_dir: str,
    rates: Sequence[str] = defaults.RATES,
    cached_names: DataFrame | None = None,
) -> DataFrame:
    """Build and save the dataset for each request (`request_id`, `symbol`, `start_date`, `end_date`).

    `auxiliaries` and `indicators` map symbols and series to column aliases. On a cache hit, a symbol's
    date range is read from its file in `cache_folder`, keeping the last valid line per date, including
    dates outside the range. On a miss, it is read from the stored `bars` and written to the cache.
    If `cached_names` is given, only files listed in its `file_name` column count as cached. Indicators
    are filtered only by the date bounds that a request provides, both inclusive.

    A series with no rows is omitted from its dataset: its column is null, and it is recorded in
    `omissions/`. Dates with any other missing value are dropped. Requests whose target cannot be
    loaded are recorded in `failures/`. Each non-empty dataset overwrites its CSV file in `datasets/`.

    Returns the rows read back from those files, with each request's `request_id`, `symbol` and `target_source`.
    """
    spark = requests.sparkSession
    datasets_dir = f"{out_dir}/datasets"
    exogenous = _ExogenousSeries(
        normalize_aliases(auxiliaries, "auxiliaries"),
        normalize_aliases(indicators, "indicators"),
        rates,
    )
    requests = requests.selectExpr(
        "request_id", *REQUEST_KEY, f"{DATASET_NAME} AS dataset"
    )

    prices_df, load_status_df = _load_requested_bars(
        requests,
        [*exogenous.symbols],
        make_folder(spark, cache_folder),
        bars,
        cached_names,
    )
    unique_requests_df = materialize(
        exogenous.describe(_get_distinct_calls(requests), load_status_df, observations),
        "dataset-calls",
    )
    request_status_df = requests.select("request_id", "symbol", "dataset").join(
        unique_requests_df.drop("symbol"), "dataset", "left"
    )
    write_table(exogenous.omissions(request_status_df), f"{out_dir}/omissions")
    write_table(_get_failed_requests(request_status_df), f"{out_dir}/failures")

    datasets_df = materialize(
        exogenous.assemble(unique_requests_df, prices_df, observations),
        "requested-rows",
    )
    written_datasets = write_symbol_csv(datasets_df, datasets_dir, key="dataset")
    saved_df = read_symbol_csv(
        spark, datasets_dir, datasets_df.schema, written_datasets, key="dataset"
    )
    loaded_requests_df = request_status_df.filter("has_bars").select(
        "dataset", "request_id", "symbol", "target_source"
    )
    return skew_join(loaded_requests_df, saved_df, ["dataset"]).drop("dataset")


class _ExogenousSeries:
    """A dataset's auxiliary and indicator series. Columns are numbered until the final select to avoid alias collisions."""

    def __init__(
        self,
        auxiliaries: Mapping[str, str],
        indicators: Mapping[str, str],
        rates: Sequence[str],
    ):
        self.symbols = {name: f"_aux_{index}" for index, name in enumerate(auxiliaries)}
        self.indicators = {
            name: f"_indicator_{index}" for index, name in enumerate(indicators)
        }
        aliases = [*auxiliaries.values(), *indicators.values()]
        require_distinct_names(
            [
                "request_id",
                "symbol",
                "target_source",
                "dataset",
                "dt",
                "price",
                "volume",
                *aliases,
            ]
        )
        self.columns = dict(
            zip(aliases, (*self.symbols.values(), *self.indicators.values()))
        )
        self.rates = rates

    def describe(
        self, requests: DataFrame, load_status_df: DataFrame, observations: DataFrame
    ) -> DataFrame:
        """Add the target's load status, a `_has_rows` flag per series and each indicator's last observation date."""
        requests = requests.join(load_status_df, REQUEST_KEY)
        if self.symbols:
            requests = requests.join(
                self._side_by_side(
                    load_status_df, DATE_RANGE_COLUMNS, "has_bars", "_has_rows"
                ),
                DATE_RANGE_COLUMNS,
            )
        if self.indicators:
            requests = requests.selectExpr(
                "*", f"coalesce(until, {day(date.max)}) AS last_day"
            )
            requests = with_indicators(
                requests,
                observations,
                self.indicators,
                time="last_day",
                rates=[*self.indicators],
                dated=True,
            )
        for column in self.indicators.values():
            has_rows = (
                f"{column}_since IS NOT NULL AND ({column}_since < since) IS NOT TRUE"
            )
            requests = requests.selectExpr(
                "*",
                f"{column}_since AS {column}_last",
                f"{has_rows} AS {column}_has_rows",
            )
            requests = requests.drop(column, f"{column}_since")
        return requests

    def omissions(self, request_status_df: DataFrame) -> DataFrame:
        omission_structs = ", ".join(
            null_unless(f"NOT {column}_has_rows", f"struct('{role}', {text(name)})")
            for role, columns in (("aux", self.symbols), ("indicator", self.indicators))
            for name, column in columns.items()
        )
        omissions_expr = f"CAST(array({omission_structs}) AS array<struct<series_role: string, series: string>>)"
        return request_status_df.selectExpr(
            "request_id", f"inline(array_compact({omissions_expr}))"
        )

    def assemble(
        self, requests: DataFrame, prices_df: DataFrame, observations: DataFrame
    ) -> DataFrame:
        """Build the complete rows of each `dataset`. Widely shared ranges are partitioned by date to avoid skew."""
        df = requests.join(
            filter_positive_volume(prices_df).filter("adj_close IS NOT NULL"),
            REQUEST_KEY,
        )
        if self.symbols:
            df = df.join(
                self._side_by_side(prices_df, [*DATE_RANGE_COLUMNS, "dt"], "adj_close"),
                [*DATE_RANGE_COLUMNS, "dt"],
                "left",
            )
        for name, column in self.indicators.items():
            df = _with_range_limited_indicator(
                df, observations, name, column, is_rate=name in self.rates
            )
        for column in self.columns.values():
            df = df.filter(f"{column} IS NOT NULL OR NOT {column}_has_rows")
        return df.selectExpr(
            "dataset",
            "dt",
            "adj_close AS price",
            "volume",
            *to_select_exprs(self.columns),
        )

    def _side_by_side(
        self, rows: DataFrame, keys: Sequence[str], value: str, suffix: str = ""
    ) -> DataFrame:
        pivot_exprs = {
            column + suffix: f"max({null_unless(f'symbol = {text(name)}', value)})"
            for name, column in self.symbols.items()
        }
        return (
            rows.filter(rows["symbol"].isin(*self.symbols))
            .groupBy(*keys)
            .agg(*to_aliased_columns(**pivot_exprs))
        )


def _get_distinct_calls(requests: DataFrame) -> DataFrame:
    """Return one row per `dataset`: its `REQUEST_KEY` with default dates applied, and the original bounds `since` and `until`."""
    date_exprs = {
        "start_date": START_OR_DEFAULT,
        "end_date": END_OR_DEFAULT,
        "since": "start_date",
        "until": "end_date",
    }
    return (
        requests.filter("symbol IS NOT NULL")
        .selectExpr("dataset", "symbol", *to_select_exprs(date_exprs))
        .distinct()
    )


def _load_requested_bars(
    requests: DataFrame,
    auxiliaries: Sequence[str],
    cache_folder: str,
    bars: DataFrame,
    cached_names: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return prices and volumes for each required `REQUEST_KEY`, and its load status (`target_source`, `has_bars`)."""
    symbols_expr = (
        f"explode(array({', '.join(['symbol', *map(text, auxiliaries)])})) AS symbol"
    )
    bar_requests_df = requests.filter("symbol IS NOT NULL").selectExpr(
        "request_id", symbols_expr, *DATE_RANGE_COLUMNS
    )
    bar_requests_df = materialize(
        resolve_requests(bar_requests_df)
        .groupBy(*REQUEST_KEY, "file_name")
        .agg(*to_aliased_columns(request_id="min(request_id)")),
        "needs",
    )

    cache_lookups_df = (
        bar_requests_df
        if cached_names is None
        else bar_requests_df.join(cached_names, "file_name", "left_semi")
    )
    cache_files = TextFolder.scan(requests.sparkSession, cache_folder, cache_lookups_df)
    results = RequestResults(bar_requests_df, cache_files, bars)
    results.fill_cache(cache_folder)

    select_exprs = (
        *REQUEST_KEY,
        "dt",
        f"{without_nan('adj_close')} AS adj_close",
        "volume",
    )
    cached_df = bar_requests_df.join(
        cache.deduplicate_lines_by_date(cache_files), "file_name"
    )
    prices_df = materialize(cached_df.selectExpr(*select_exprs), "cached-prices").union(
        results.fetched.selectExpr(*select_exprs)
    )
    load_status_df = (
        bar_requests_df.join(
            cache_files.heads.selectExpr("file_name", "'cache' AS source"),
            "file_name",
            "left",
        )
        .join(
            prices_df.groupBy(*REQUEST_KEY).agg(*to_aliased_columns(n_bars="count(*)")),
            REQUEST_KEY,
            "left",
        )
        .selectExpr(
            *REQUEST_KEY,
            "coalesce(source, 'store') AS target_source",
            "n_bars IS NOT NULL AS has_bars",
        )
    )
    return prices_df, materialize(load_status_df, "loads")


def _with_range_limited_indicator(
    rows: DataFrame, observations: DataFrame, name: str, column: str, is_rate: bool
) -> DataFrame:
    """Add an indicator like `with_indicators`, using only observations from `since` to `{column}_last`.

    The lookup date is clamped and joined against the full series, which avoids copying it for each range.
    """
    if is_rate:
        as_of_expr, is_current = "dt", "true"
    else:
        observations = observations.filter(f"{without_nan('obs_value')} IS NOT NULL")
        as_of_expr = "date_sub(trunc(date_add(dt, 1), 'MONTH'), 1)"
        is_current = f"last_day({column}_since) = last_day(lookup_day)"
    rows = with_expressions(rows, {"lookup_day": f"least({as_of_expr}, {column}_last)"})
    rows = with_indicators(
        rows, observations, {name: column}, time="lookup_day", rates=[name], dated=True
    )
    is_valid = (
        f"{column}_has_rows AND ({column}_since < since) IS NOT TRUE AND {is_current}"
    )
    return with_expressions(rows, {column: null_unless(is_valid, quote(column))})


def _get_failed_requests(request_status_df: DataFrame) -> DataFrame:
    reason_expr = "CASE target_source WHEN 'cache' THEN 'unusable_file' WHEN 'store' THEN 'no_bars' ELSE 'no_symbol' END"
    return request_status_df.filter("has_bars IS NOT TRUE").selectExpr(
        "request_id", "symbol", f"{reason_expr} AS reason"
    )
