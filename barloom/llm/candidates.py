"""Candidate generation: group locality-sensitive hash (LSH) buckets into bounded comparison tiles.

Similar rows share many buckets, so buckets with the same minimum id (the *leader*) are merged into
one group with deduplicated members. Large groups are split into *chunks*, and a *tile* is a pair
of chunks. Row pairs are never shuffled.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from barloom.functions.expressions import to_aliased_columns
from barloom.llm.sql import aggregate_by_key
from barloom.partitioning import repartition_by_keys


def assign_group_leaders(buckets: DataFrame) -> DataFrame:
    """Replace `bucket` with its `leader` and deduplicate the rows. Buckets with only one id are dropped."""
    leaders = aggregate_by_key(buckets, "bucket", leader="min(id)", last="max(id)")
    return (
        buckets.join(leaders.filter("leader < last"), "bucket")
        .drop("bucket", "last")
        .distinct()
    )


def prefix_filter_buckets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (`id`, `bucket`) rows for each set's rarest elements, given (`id`, `size`, `element`) rows.

    Any two sets with a Jaccard similarity of at least `threshold` (t) share a bucket (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008): in both sets, the rarest common
    element sorts before the rest of the intersection, which covers at least a fraction t of each set
    and 2t / (1 + t) of the smaller one. Frequent elements sort last, so they are pruned as long as
    the sets differ enough.
    """
    num = threshold.numerator
    denom = threshold.denominator
    shared = elements.join(
        aggregate_by_key(elements, "element", n_sets="count(*)").filter("n_sets > 1"),
        "element",
    )
    prefixes = (
        shared.selectExpr(
            "*",
            "bigint(row_number() OVER (PARTITION BY id ORDER BY n_sets DESC, element)) AS n_left",
        )
        .filter(f"n_left * {denom} >= size * {num}")
        .selectExpr(
            "id",
            "element AS bucket",
            f"n_left * {denom + num} >= size * {2 * num} AS suits_smaller",
        )
    )
    candidate_buckets = aggregate_by_key(
        prefixes, "bucket", has_smaller="any(suits_smaller)"
    ).filter("has_smaller")
    return prefixes.join(candidate_buckets, "bucket").select("id", "bucket")


def replicate_to_tiles(members: DataFrame, chunk: str, partners: str) -> DataFrame:
    """Replicate each member to one `tile` per partner chunk. `chunk` and `partners` are SQL expressions."""
    return (
        members.selectExpr("*", f"{chunk} AS chunk")
        .selectExpr("*", f"explode({partners}) AS partner")
        .selectExpr(
            "*",
            "concat_ws(' ', leader, least(chunk, partner), greatest(chunk, partner)) AS tile",
        )
    )


def build_residual_tiles(
    members: DataFrame, cluster_col: str, chunk_weight: int
) -> DataFrame:
    """Build tiles that cover all pairs in each group, except pairs within its main cluster.

    `cluster_col` is a nullable column identifying clusters whose members need not be compared with
    each other. The main cluster has the largest total `weight`. A group with no members outside
    its main cluster produces no tiles.
    """
    return replicate_to_tiles(
        members.join(
            compute_chunk_layouts(members, cluster_col, chunk_weight).filter(
                "n_stray > 0"
            ),
            "leader",
        ),
        chunk=f"IF({cluster_col} = main, n_stray + pmod(xxhash64(id), n_main), pmod(xxhash64(id), n_stray))",
        partners=f"sequence(0, n_stray - 1 + IF({cluster_col} = main, 0, n_main))",
    ).drop("weight", "main", "n_main", "n_stray")


def compute_chunk_layouts(
    members: DataFrame, cluster_col: str, chunk_weight: int
) -> DataFrame:
    """Return the `main` cluster and chunk counts (`n_main`, `n_stray`) per `leader`, for `build_residual_tiles`."""
    weight_expr = f"IF({cluster_col} IS NULL, 0, weight)"
    return aggregate_by_key(
        members.groupBy("leader", cluster_col).agg(
            *to_aliased_columns(weight="sum(weight)")
        ),
        "leader",
        main=f"max_by({cluster_col}, struct({weight_expr}, {cluster_col}))",
        n_main=f"ceil(max({weight_expr}) / {chunk_weight})",
        n_stray=f"ceil((sum(weight) - max({weight_expr})) / {chunk_weight})",
    )


def gather_tiles(rows: DataFrame) -> DataFrame:
    """Repartition and sort so that the rows of each `tile` are contiguous within one partition."""
    return repartition_by_keys(rows, ["tile"]).sortWithinPartitions("tile", "id")


def merge_labels(labels: np.ndarray, member: int, is_linked: np.ndarray) -> np.ndarray:
    """Merge the linked members' clusters into the cluster of `member` in place, and return the replaced labels."""
    old_labels = labels[is_linked & (labels != labels[member])]
    if len(old_labels):
        old_labels = np.unique(old_labels)
        labels[np.isin(labels, old_labels)] = labels[member]
    return old_labels
