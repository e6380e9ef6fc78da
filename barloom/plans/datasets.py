"""Jobs that build, save and refresh aligned datasets."""

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import POLICY_RATE
from barloom.operators import specs
from barloom.operators.datasets import (
    DatasetRecipe,
    IfAbsent,
    assemble_dataset,
    check_series,
    count_dropped_rows,
    describe_changes,
)
from barloom.operators.requested import build_requested_datasets
from barloom.partitioning import broadcast_if_small
from barloom.plans.market import (
    FULL_DATASET,
    ONE_YEAR_DATASET,
    PRICE_DATASET,
    WHOLE_HISTORY_DATASET,
    get_auxiliary_bars,
    get_market_aliases,
)
from barloom.sources import cache
from barloom.sources.downloads import current_bars, overlay
from barloom.sources.symbol_csv import (
    read_symbol_csv,
    write_keyed_csv,
    write_symbol_csv,
)
from barloom.sources.tables import Tables
from barloom.workspace import materialize, resolve_output_folder, write_table


def build_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recipe: DatasetRecipe = FULL_DATASET,
    if_absent: IfAbsent = "warn",
) -> DataFrame:
    """Write each target's aligned dataset as CSV to `symbol={symbol}` and return the data read back.

    The default recipe joins every symbol's trading days since 2016 with five market series and the
    policy rate. Any stored symbol or market series can be an auxiliary or an explicit target. A run overwrites
    and reads only its own targets' partitions, so recipes with different schemas can share a folder.

    A required series with no rows is reported before anything is written. `if_absent` sets the behavior: 'warn'
    returns an empty DataFrame and leaves all files unchanged, 'skip' omits the series, and 'fail' raises.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "datasets")
    sources = get_dataset_sources(tables, recipe)
    validated_recipe = check_series(recipe, *sources, if_absent)
    dataset = assemble_dataset(validated_recipe or recipe, *sources)
    if validated_recipe is None:
        return dataset
    written = write_symbol_csv(dataset, out_dir, recipe.target_bars(sources[0]))
    return recipe.of_targets(read_symbol_csv(spark, out_dir, dataset.schema, written))


def build_dataset_one_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `build_dataset` as a quick preview: 2023 only, joined with the home index and no indicators."""
    return build_dataset(spark, data_dir, out_dir, ONE_YEAR_DATASET)


def sink_dataset_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `build_dataset` with prices only: the default date range, joined with the home index, oil and VIX."""
    return build_dataset(spark, data_dir, out_dir, PRICE_DATASET)


def dataset_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars dropped by each `build_dataset` filter, per target."""
    tables = Tables(spark, data_dir)
    return count_dropped_rows(
        FULL_DATASET, tables.daily_bars, tables.market_bars, tables.indicator_obs
    )


def refresh_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write datasets from the stored bars, then rewrite only those changed by the downloads."""
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "refreshed-datasets")
    save_datasets(tables, WHOLE_HISTORY_DATASET, out_dir)
    return rewrite_changed_datasets(tables, WHOLE_HISTORY_DATASET, out_dir)


def build_datasets_from_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each requested dataset as CSV in `datasets/spec_id={spec_id}`; returns one row per spec, date and series.

    A listed series without rows in range is left out of its dataset, and a spec whose target has no
    bars yields only a header. Both are reported in `omissions/`.
    """
    out_dir = resolve_output_folder(spark, out_dir, "spec-datasets")
    layouts, rows = requested_datasets(Tables(spark, data_dir), out_dir)
    _write_spec_files(layouts, rows, f"{out_dir}/datasets")
    return specs.one_row_per_series(layouts, rows)


def build_datasets_from_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each request's symbol via the CSV cache, join three market series and two indicators, and save the dataset.

    The cache is written to `cache/`, and a file is added for each date range loaded from the store. A
    rerun loads those ranges from the store again, so it returns the same rows. See `build_requested_datasets`.
    """
    tables = Tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "requested-datasets")
    cache.write_cache_files(tables.cache_files, f"{out_dir}/cache")
    return build_requested_datasets(
        tables.download_requests,
        f"{out_dir}/cache",
        get_market_aliases("home", "oil", "vix"),
        {POLICY_RATE: POLICY_RATE, "inflation": "cpi"},
        bars=tables.stored_bars,
        observations=tables.indicator_obs,
        out_dir=out_dir,
        cached_names=tables.cache_files,
    )


def get_dataset_sources(
    tables: Tables, recipe: DatasetRecipe
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the bars, auxiliary bars and indicator observations used to build a recipe's dataset."""
    target_bars = tables.stored_bars if recipe.targets else tables.daily_bars
    return target_bars, get_auxiliary_bars(tables, recipe), tables.indicator_obs


def requested_datasets(tables: Tables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the `spec_layouts` and `spec_rows` of all specs, and report omitted series in `omissions/`."""
    dataset_specs = tables.dataset_specs
    bars = tables.daily_bars
    observations = tables.indicator_obs
    stored_bars = tables.stored_bars
    listed_series = materialize(
        specs.listed_series(dataset_specs, stored_bars, observations), "listed-series"
    )
    write_table(
        specs.omissions(dataset_specs, listed_series, bars), f"{out_dir}/omissions"
    )
    layouts = specs.spec_layouts(dataset_specs, listed_series)
    return layouts, materialize(
        specs.spec_rows(layouts, bars, stored_bars, observations), "spec-rows"
    )


def save_datasets(
    tables: Tables, recipe: DatasetRecipe, folder: str, dataset: DataFrame | None = None
) -> None:
    """Write one file per target, reusing the prebuilt `dataset` if provided.

    A required series with no rows would leave every file empty, so it is reported and nothing is written.
    """
    sources = get_dataset_sources(tables, recipe)
    if check_series(recipe, *sources):
        output_df = assemble_dataset(recipe, *sources) if dataset is None else dataset
        write_symbol_csv(output_df, folder, recipe.target_bars(sources[0]))


def rewrite_changed_datasets(
    tables: Tables, recipe: DatasetRecipe, folder: str
) -> DataFrame:
    """Incrementally update a folder written by `save_datasets` with the downloaded bars.

    The result matches a full rebuild from the merged bars; a target with no remaining rows
    gets a header-only file. The writes depend only on the input tables, so an interrupted run
    is safe to retry. Returns the outcome per symbol.
    """
    stored_bars, market_bars, observations = get_dataset_sources(tables, recipe)
    stored_bars = stored_bars.select("symbol", "dt", "adj_close", "volume")
    downloads = tables.bar_downloads.select(
        *stored_bars.columns, "download_id", "fetched_at"
    )
    downloaded_bars = materialize(
        current_bars(downloads).select(*stored_bars.columns), "downloaded-bars"
    )

    def assemble(bars: DataFrame) -> DataFrame:
        return assemble_dataset(recipe, bars, market_bars, observations)

    outcomes = materialize(
        describe_changes(
            assemble(stored_bars), downloaded_bars, assemble(downloaded_bars)
        ),
        "refresh-outcomes",
    )
    changed_symbols = outcomes.filter("outcome != 'kept'").select("symbol")
    new_symbols = (
        recipe.target_bars(downloaded_bars)
        .select("symbol")
        .subtract(stored_bars.select("symbol").distinct())
    )
    merged_bars = overlay(stored_bars, downloaded_bars).join(
        broadcast_if_small(changed_symbols, changed_symbols.count()),
        "symbol",
        "left_semi",
    )
    write_symbol_csv(assemble(merged_bars), folder, changed_symbols.union(new_symbols))
    return outcomes


def _write_spec_files(layouts: DataFrame, rows: DataFrame, folder: str) -> None:
    header_expr = (
        "concat(array('Date', target_name, 'Volume'), extras.series) AS fields"
    )
    values_expr = "concat(array(string(dt), string(price), string(volume)), CAST(readings AS array<string>)) AS fields"
    write_keyed_csv(
        rows.selectExpr("spec_id", "dt", values_expr),
        layouts.selectExpr("spec_id", header_expr),
        folder,
        "spec_id",
    )
