"""Profile multiple columns in a single pass, with one result row per column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from barloom.arguments import ColumnNames, normalize_names, require_columns
from barloom.functions.expressions import to_aliased_columns, pearson, quote, text
from barloom.timeline import Timeline

# Theta sketches with 2**14 entries are exact up to that many distinct values, and within about 1% above it.
SKETCH_BITS = 14


def compute_series_extents(
    df: DataFrame, timeline: Timeline, columns: ColumnNames
) -> DataFrame:
    """Compute `n_rows`, the first and last time, `min_value` and `max_value` per series and column."""
    columns = normalize_names(columns, "columns")
    require_columns(df, [*timeline.columns, *columns])
    time_col = quote(timeline.time)
    agg_exprs = {
        "n_rows": "count(*)",
        f"first_{timeline.time}": f"min({time_col})",
        f"last_{timeline.time}": f"max({time_col})",
    }
    range_structs = ", ".join(
        f"struct({text(name)} AS series, double(min({quote(name)})) AS min_value, "
        f"double(max({quote(name)})) AS max_value)"
        for name in columns
    )
    return (
        df.groupBy(*timeline.quoted_keys)
        .agg(*to_aliased_columns(**agg_exprs, _ranges=f"array({range_structs})"))
        .selectExpr("*", "inline(_ranges)")
        .selectExpr(
            *timeline.quoted_keys,
            "series",
            *map(quote, agg_exprs),
            "min_value",
            "max_value",
        )
    )


def screen_features(df: DataFrame, features: ColumnNames, label: str) -> DataFrame:
    """Compute `n_rows`, `mean_value`, `std_value` and `corr_label` per feature. Expects complete rows.

    Features are unpivoted before aggregation, so codegen produces one small loop for any number
    of features. Hundreds of separate aggregates would be too wide to compile.
    """
    features = normalize_names(features, "features")
    require_columns(df, [*features, label])
    feature_exprs = ", ".join(f"double({quote(name)})" for name in features)
    stats_df = (
        df.selectExpr(f"{quote(label)} AS y", f"array({feature_exprs}) AS xs")
        .selectExpr("y", "posexplode(xs) AS (place, x)")
        .groupBy("place")
        .agg(
            *to_aliased_columns(
                n_rows="count(*)",
                mean_value="avg(x)",
                std_value="stddev_samp(x)",
                corr_label=pearson("x", "y"),
            )
        )
    )
    names_df = df.sparkSession.sql(
        f"SELECT posexplode(array({', '.join(map(text, features))})) AS (place, feature)"
    )
    return names_df.join(stats_df, "place", "left").drop("place").fillna(0, "n_rows")


def approximate_quantiles(
    value_expr: str, levels: dict[str, float], rank_error: float
) -> dict[str, str]:
    """Build aggregate expressions for the named quantiles. Spark computes them from one mergeable sketch per group."""
    percentiles_expr = f"percentile_approx({value_expr}, array({', '.join(map(str, levels.values()))}), {round(1 / rank_error)})"
    return {name: f"{percentiles_expr}[{index}]" for index, name in enumerate(levels)}


def estimate_coverage(bars: DataFrame) -> DataFrame:
    """Compute exact `n_rows` and approximate distinct symbol and bar counts per month, per year and for 'all'.

    Theta sketches are built once per month and then rolled up. They retain the smallest
    hashes, so the estimates are unaffected by row order or duplicates.
    """
    monthly_df = bars.groupBy(trunc("dt", "month").alias("month")).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            symbols=f"theta_sketch_agg(xxhash64(symbol), {SKETCH_BITS})",
            bars=f"theta_sketch_agg(xxhash64(symbol, dt), {SKETCH_BITS})",
        )
    )
    periods_expr = (
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    return (
        monthly_df.selectExpr("*", f"explode({periods_expr}) AS period")
        .groupBy("period")
        .agg(
            *to_aliased_columns(
                n_rows="sum(n_rows)",
                approx_symbols=f"theta_sketch_estimate(theta_union_agg(symbols, {SKETCH_BITS}))",
                approx_bars=f"theta_sketch_estimate(theta_union_agg(bars, {SKETCH_BITS}))",
            )
        )
    )
