"""Partitioning helpers for balanced shuffles, size-checked broadcasts and hot key salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from barloom.functions.expressions import to_aliased_columns, quote

SALT_COL = "_lane"
MAX_BROADCAST_ROWS = 1_000_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Repartition by `keys`, using the larger of the session's shuffle partition count and `min_partitions`.

    The count is explicit because adaptive query execution sizes partitions by input bytes. That gives too
    little parallelism to stages that read a few narrow columns but fan out or compute many features.
    """
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), min_partitions), *map(quote, keys)
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow table if its row count is within the limit; otherwise fall back to a shuffle join."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def salt_hot_keys(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], lane_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COL` to both sides of a join on `keys`.

    Each hot key's rows in `skewed_df` are spread over salt buckets of about `lane_rows` rows, and its
    rows in `lookup_df` are replicated to every bucket. Other keys get salt 0 and are not replicated.
    The salt is derived from a hash of the row, so it is deterministic across task retries.
    """
    key_aliases = {f"_hot_{i}": quote(key) for i, key in enumerate(keys)}
    key_counts = skewed_df.groupBy(*to_aliased_columns(**key_aliases)).agg(
        *to_aliased_columns(_size="count(*)")
    )
    # Fewer than N keys can each hold more than 1/N of the rows, which bounds the broadcast size.
    count_threshold = key_counts.selectExpr(
        f"sum(_size) / {MAX_BROADCAST_ROWS}"
    ).scalar()
    hot_keys = broadcast(
        key_counts.filter(f"_size > {lane_rows}")
        .filter(col("_size") > count_threshold)
        .selectExpr(*key_aliases, f"ceil(_size / {lane_rows}) AS _lanes")
    )
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for alias, key in key_aliases.items())
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hot_keys, join_condition, "left").selectExpr(
            *map(quote, df.columns), f"{salt_expr} AS {SALT_COL}"
        )

    row_hash = f"xxhash64({', '.join(map(quote, skewed_df.columns))})"
    return (
        add_salt(skewed_df, f"coalesce(pmod({row_hash}, _lanes), 0)"),
        add_salt(lookup_df, "explode(sequence(0L, coalesce(_lanes, 1) - 1))"),
    )


def skew_join(
    skewed_df: DataFrame, rows: DataFrame, keys: Sequence[str], lane_rows: int = 32
) -> DataFrame:
    """Inner join `skewed_df` with `rows` on `keys`, salting hot keys to mitigate skew."""
    return skew_join_with_salt(skewed_df, rows, keys, lane_rows).drop(SALT_COL)


def skew_join_with_salt(
    skewed_df: DataFrame, rows: DataFrame, keys: Sequence[str], lane_rows: int = 32
) -> DataFrame:
    """Like `skew_join`, but keep `SALT_COL`. Grouping by it, the keys and any other columns needs no extra shuffle."""
    join_keys = [*keys, SALT_COL]
    skewed_df, rows = salt_hot_keys(skewed_df, rows, keys, lane_rows)
    return repartition_by_keys(skewed_df, join_keys).join(
        repartition_by_keys(rows, join_keys), join_keys
    )
