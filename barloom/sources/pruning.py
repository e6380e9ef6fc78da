"""Prune the scan of a large table using another table's values, before any shuffle.

Each filter keeps all matching rows but may return false positives, so follow it with an exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, broadcast, col

from barloom.functions.expressions import to_aliased_columns, quote

MAX_LITERAL_KEYS = 200

# 32 million bits, giving a false positive rate of about 3% with four million keys.
BLOOM_WORDS = 1 << 19


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` by the non-null values in the single column of `keys`, which must also exist in `rows`.

    Small key sets use a literal filter, which lets Spark skip partitions, files, row groups and pages.
    Larger sets use a Bloom filter directly after the scan. Choosing one triggers a job while the plan is built.
    """
    (column,) = map(quote, keys.columns)
    keys = keys.filter(f"{column} IS NOT NULL")
    literal_keys = [key for (key,) in keys.distinct().take(MAX_LITERAL_KEYS + 1)]
    if len(literal_keys) <= MAX_LITERAL_KEYS:
        return rows.filter(col(column).isin(literal_keys))
    return apply_bloom_filter(rows, keys)


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_words: int = BLOOM_WORDS
) -> DataFrame:
    """Filter `rows` to those that may match a row of `keys` on all key columns.

    Each key sets three bits in one 64-bit word. The non-zero words are broadcast as a table of at
    most `n_words` rows, regardless of the number of keys.
    """
    key_hash = f"xxhash64({', '.join(map(quote, keys.columns))})"
    word_index = f"pmod({key_hash}, {n_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_words = keys.groupBy(*to_aliased_columns(_word=word_index)).agg(
        *to_aliased_columns(_bits=f"bit_or({mask})")
    )
    return rows.join(
        broadcast(bloom_words),
        F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0"),
        "left_semi",
    )


def filter_by_range(
    rows: DataFrame, column: str, ranges: DataFrame, lower_expr: str, upper_expr: str
) -> DataFrame:
    """Keep `rows` with `column` between the minimum `lower_expr` and maximum `upper_expr` of `ranges`, inclusive.

    Both SQL expressions run as scalar subqueries, whose values Spark pushes down to the Parquet reader at scan time.
    """

    # Avoid min/max aggregates: Spark would merge the subqueries into one struct, whose fields are not pushed down.
    def build_bound_subquery(expr: str, ascending: bool) -> Column:
        return (
            ranges.selectExpr(f"{expr} AS bound")
            .dropna()
            .orderBy("bound", ascending=ascending)
            .limit(1)
            .scalar()
        )

    return rows.filter(
        col(quote(column)).between(
            build_bound_subquery(lower_expr, True),
            build_bound_subquery(upper_expr, False),
        )
    )


def prune_period_partitions(
    rows: DataFrame, column: str, reference_rows: DataFrame, period_expr: str
) -> DataFrame:
    """Filter a table partitioned by `column` to the values of `period_expr` in `reference_rows`.

    The set of periods is bounded by the calendar. It is a subquery that Spark uses to prune partitions at run time.
    """
    periods = reference_rows.selectExpr(f"collect_set({period_expr})").scalar()
    return rows.filter(array_contains(periods, col(quote(column))))
