"""Jobs on the one-second feed, where a single series can be too large for one task.

Rows are deduplicated, series continue across day boundaries, and results do not depend on input order.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.defaults import POLICY_RATE
from barloom.features import (
    FeatureRecipe,
    Lags,
    Leads,
    LogReturns,
    MovingAverages,
    QuartileBands,
    RollingCorrelations,
    VolumeActivity,
    add_features,
    add_volatility_across_gaps,
    build_feature_matrix,
    only_features,
    returns_of,
)
from barloom.features.labels import build_labelled_matrix
from barloom.functions.expressions import hour_start, to_aliased_columns, text
from barloom.operators.alignment import with_indicators
from barloom.operators.asof import join_asof
from barloom.operators.cleaning import (
    nullify_non_finite,
    nullify_invalid_prices,
    nan_to_null,
    filter_valid_prices,
    to_log_volume,
    filter_positive_volume,
)
from barloom.operators.profiling import approximate_quantiles
from barloom.operators.resampling import roll_up_bars
from barloom.operators.stationarity import run_adf_tests
from barloom.plans.market import BENCHMARK, MARKET_SYMBOLS
from barloom.sources.tables import BAR_VALUES, Tables
from barloom.timeline import HOURLY, INTRADAY, Timeline
from barloom.workspace import materialize, resolve_output_folder, save_table

IS_BENCHMARK = f"symbol = {text(BENCHMARK)}"
PRICE_VOLUME_RECIPE = FeatureRecipe("price", volume="volume")

# Window sizes in bars for ten minutes, an hour and a seven-hour session, assuming one bar per second.
TEN_MINUTES, HOUR, SESSION = LONG_WINDOWS = (600, 3_600, 25_200)


def build_features_intraday(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Build the feature matrix for each intraday series using only its own prices and volumes."""
    return build_feature_matrix(
        _select_price_volume_bars(Tables(spark, data_dir)),
        PRICE_VOLUME_RECIPE,
        timeline,
    )


def intraday_stationarity_report(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Run exploratory ADF unit root tests on the returns and log volume of each intraday feature matrix."""
    matrix = build_features_intraday(spark, data_dir, timeline=timeline)
    base_series = materialize(
        matrix.select(*timeline.columns, *PRICE_VOLUME_RECIPE.base_series),
        "explored-series",
    )
    return run_adf_tests(base_series, timeline, PRICE_VOLUME_RECIPE.base_series)


def intraday_forward_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    timeline: Timeline = INTRADAY,
) -> DataFrame:
    """Write the labelled intraday feature matrix to `labelled/` and return its labels.

    The labels are the returns 1, 5 and 22 rows ahead. Rows near the end of a series are kept with null labels.
    """
    labels = Leads("log_return", next_time="label_ts")
    matrix = build_labelled_matrix(
        _select_price_volume_bars(Tables(spark, data_dir)),
        PRICE_VOLUME_RECIPE,
        timeline,
        labels,
    )
    output_folder = resolve_output_folder(spark, out_dir, "intraday-labels")
    labelled = save_table(matrix, f"{output_folder}/labelled", wide=True)
    return labelled.select(*timeline.columns, "log_return", *labels.column_names)


def build_features_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly feature matrix against the benchmark, for hours where both symbol and benchmark have a price.

    An hourly series has at most one row per calendar hour, so it needs no chunking.
    """
    bars = (
        filter_valid_prices(Tables(spark, data_dir).intraday_bars)
        .select("symbol", "ts", "adj_close", "volume")
        .distinct()
    )
    hourly_bars = roll_up_bars(
        bars.selectExpr("*", f"{hour_start('ts')} AS hour_start"), HOURLY.columns
    )
    benchmark = hourly_bars.filter(IS_BENCHMARK).selectExpr(
        "hour_start", "adj_close AS benchmark"
    )
    dataset = (
        filter_positive_volume(hourly_bars.filter(f"NOT {IS_BENCHMARK}"))
        .join(benchmark, "hour_start")
        .selectExpr(*HOURLY.columns, "adj_close AS price", "volume", "benchmark")
    )
    return build_feature_matrix(
        HOURLY.gather(dataset),
        FeatureRecipe("price", "benchmark", volume="volume"),
        HOURLY,
    )


def intraday_returns_lags(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Compute log returns between consecutive bars with valid prices, and their lags."""
    return only_features(
        filter_valid_prices(_load_prices(spark, data_dir)),
        timeline,
        LogReturns(target="adj_close"),
        Lags("log_return"),
    )


def intraday_moving_averages(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Compute price moving averages, above-average flags and the spread between the short and long averages."""
    return add_features(
        nullify_non_finite(_load_prices(spark, data_dir)),
        timeline,
        MovingAverages("adj_close"),
    )


def intraday_volume_features(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Compute all volume features for bars with positive volume."""
    volumes = Tables(spark, data_dir).intraday_bars.select("symbol", "ts", "volume")
    return add_features(to_log_volume(volumes), timeline, VolumeActivity())


def intraday_ewm_volatility(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Compute exponentially weighted volatility at three spans, forward-filling bars that have no return."""
    prices = nullify_invalid_prices(_load_prices(spark, data_dir))
    return add_volatility_across_gaps(prices, timeline, "adj_close").drop(
        "adj_close", "log_return"
    )


def intraday_rolling_quantiles(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Compute exact rolling quartiles of the last 252 prices and flag prices outside the interquartile range."""
    bands = add_features(
        nullify_non_finite(_load_prices(spark, data_dir)),
        timeline,
        QuartileBands("adj_close"),
    )
    return bands.toDF(*(name.removeprefix("adj_close_") for name in bands.columns))


def intraday_session_volatility(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Compute exponentially weighted volatility at spans of up to one session, carrying state across chunks."""
    prices = nullify_invalid_prices(_load_prices(spark, data_dir))
    return add_volatility_across_gaps(prices, timeline, "adj_close", LONG_WINDOWS).drop(
        "adj_close", "log_return"
    )


def intraday_session_volume(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Compute ten-minute and session volume features. The spike threshold is twice the session's weighted average."""
    volumes = Tables(spark, data_dir).intraday_bars.select("symbol", "ts", "volume")
    windows = (TEN_MINUTES, SESSION)
    return add_features(
        to_log_volume(volumes),
        timeline,
        VolumeActivity(spans=windows, momentum_windows=windows),
    )


def intraday_session_bands(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Compare each valid price with its moving averages of up to one session and its session-length rolling quartiles.

    The quartiles require at least ten minutes of bars.
    """
    feature_families = MovingAverages("adj_close", LONG_WINDOWS), QuartileBands(
        "adj_close", SESSION, TEN_MINUTES / SESSION
    )
    return add_features(
        filter_valid_prices(_load_prices(spark, data_dir)), timeline, *feature_families
    )


def intraday_adf(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Run an ADF unit root test on each symbol's full log price series."""
    log_prices = filter_valid_prices(_load_prices(spark, data_dir)).selectExpr(
        "symbol", "ts", "ln(adj_close) AS log_price"
    )
    return run_adf_tests(log_prices, timeline, "log_price").drop("series")


def approx_return_quantiles(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Compute approximate return percentiles (1, 25, 50, 75, 99) and the exact minimum and maximum per symbol."""
    returns = only_features(
        filter_valid_prices(_load_prices(spark, data_dir)),
        timeline,
        LogReturns(target="adj_close"),
    )
    probabilities = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    quantiles = approximate_quantiles("log_return", probabilities, rank_error=0.0002)
    return (
        returns.filter("log_return IS NOT NULL")
        .groupBy("symbol")
        .agg(
            *to_aliased_columns(
                n_returns="count(*)",
                min_return="min(log_return)",
                **quantiles,
                max_return="max(log_return)",
            )
        )
    )


def intraday_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the intraday feed to the daily bars that the dataset and feature jobs expect."""
    bars = (
        Tables(spark, data_dir)
        .intraday_bars.select("symbol", "ts", *BAR_VALUES)
        .distinct()
    )
    daily_bars = roll_up_bars(
        bars.selectExpr("*", "to_date(ts) AS dt"), ["symbol", "dt"]
    )
    return daily_bars.select("symbol", "dt", *BAR_VALUES, "n_bars")


def intraday_asof_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each non-benchmark bar to the latest benchmark timestamp and price."""
    return _join_benchmark_asof(nan_to_null(_load_prices(spark, data_dir)))


def intraday_rolling_corr(
    spark: SparkSession, data_dir: str, *, timeline: Timeline = INTRADAY
) -> DataFrame:
    """Compute rolling correlations between symbol and benchmark returns over the same intervals."""
    aligned_prices = (
        _join_benchmark_asof(filter_valid_prices(_load_prices(spark, data_dir)))
        .filter("benchmark IS NOT NULL")
        .drop("benchmark_ts")
    )
    correlations = only_features(
        materialize(aligned_prices, "benchmark-prices"),
        timeline,
        LogReturns("benchmark", target="adj_close"),
        RollingCorrelations("log_return", returns_of("benchmark"), (22, 63)),
    )
    return correlations.toDF(
        "symbol", "ts", "log_return", returns_of("benchmark"), "corr_22", "corr_63"
    )


def intraday_prior_day_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol's prior close, the VIX and the policy rate as of the start of each bar's day."""
    tables = Tables(spark, data_dir)
    bars = (
        tables.intraday_bars.select("symbol", "ts")
        .distinct()
        .selectExpr("*", "to_date(ts) AS day")
    )
    closes = nan_to_null(
        tables.daily_bars.selectExpr(
            "symbol", "dt AS prior_dt", "close_px AS prior_close"
        )
    )
    bars = join_asof(bars, closes, "day", "prior_dt", "symbol", strictly_before=True)

    # Treat each VIX close as a rate published on the following day.
    vix_bars = tables.market_bars.filter(f"symbol = {text(MARKET_SYMBOLS['vix'])}")
    rates = tables.indicator_obs.filter(f"series_name = {text(POLICY_RATE)}")
    observations = rates.union(
        vix_bars.selectExpr("'vix'", "date_add(dt, 1)", "adj_close")
    )
    indicator_names = ("vix", POLICY_RATE)
    return with_indicators(
        bars, observations, indicator_names, time="day", rates=indicator_names
    ).drop("day")


def _load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).intraday_bars.select("symbol", "ts", "adj_close")


def _join_benchmark_asof(prices: DataFrame) -> DataFrame:
    benchmark = (
        prices.filter(IS_BENCHMARK)
        .selectExpr("ts AS benchmark_ts", "adj_close AS benchmark")
        .distinct()
    )
    return join_asof(
        prices.filter(f"NOT {IS_BENCHMARK}").distinct(), benchmark, "ts", "benchmark_ts"
    )


def _select_price_volume_bars(tables: Tables) -> DataFrame:
    return filter_valid_prices(tables.intraday_bars).selectExpr(
        "symbol", "ts", "adj_close AS price", "volume"
    )
