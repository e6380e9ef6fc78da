"""Pack document pieces into training sequences using the minimum bin slack heuristic.

Based on Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem" (1999),
with each bin seeded by the longest remaining piece, as in Fleszar and Hindi (2002). Pieces of equal
length are interchangeable, so the whole corpus is planned from a length histogram whose size is
bounded by the capacity. Spark then ranks the pieces of each length and joins them to their slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.expressions import to_aliased_columns
from barloom.partitioning import broadcast_if_small, get_shuffle_partitions
from barloom.workspace import materialize

# Pieces of a given `length` with rank in [`first`, `end`) are assigned to consecutive sequences
# starting at `first_sequence`, with `width` adjacent pieces per sequence starting at `first_offset`.
SLOTS_SCHEMA = pa.schema(
    [
        (name, "int64")
        for name in (
            "length",
            "first",
            "end",
            "width",
            "first_sequence",
            "first_offset",
        )
    ]
)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence, based on its `length`.

    Sequences are numbered from 0, hold at most `capacity` and have no gaps. Every row, including
    duplicates, is assigned once; ties on length are broken by a row hash. Existing `sequence_id` and
    `offset` columns are replaced. Raises ValueError if a length is not between 1 and `capacity`.
    """
    hashed_pieces = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS piece", "bigint(length) AS length", "xxhash64(*) AS draw"
    )
    # Lengths can be heavily skewed, so salt the window key and number the rows within each salt bucket.
    salt_expr = f"pmod(draw, {get_shuffle_partitions(pieces.sparkSession)}) AS lane"
    salted_pieces = materialize(hashed_pieces, "pieces").selectExpr("*", salt_expr)
    salt_buckets = materialize(
        salted_pieces.groupBy("length", "lane").count(), "lengths"
    )

    grouped_by_length = salt_buckets.groupBy(
        *to_aliased_columns(length=f"IF(length BETWEEN 1 AND {capacity}, length, NULL)")
    )
    histogram = dict(grouped_by_length.sum("count").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = pa.Table.from_pylist(
        list(_generate_slots(histogram, capacity)), SLOTS_SCHEMA
    )

    salt_buckets = salt_buckets.selectExpr(
        "length",
        "lane",
        "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS before",
    )
    return (
        salted_pieces.join(salt_buckets, ["length", "lane"])
        .selectExpr(
            "*",
            "before + row_number() OVER (PARTITION BY length, lane ORDER BY draw) - 1 AS rank",
        )
        .join(
            broadcast_if_small(pieces.sparkSession.createDataFrame(slots), len(slots)),
            "length",
        )
        .filter("first <= rank AND rank < end")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first) DIV width AS sequence_id",
            "first_offset + (rank - first) % width * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per sequence, with `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = packed.groupBy("sequence_id").agg(
        *to_aliased_columns(
            parts="sort_array(collect_list(struct(offset, doc_id, ids)))"
        )
    )
    return sorted_pieces.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length), each with the number of bins it fills.

    A pattern remains the best fit while enough of its pieces remain, so all its bins are filled in
    one step. This leaves one of its lengths with fewer pieces than fit in a bin, and at most half as
    many as before; the plan therefore has O(capacity * log(capacity)) steps for any corpus.
    """
    available = Counter(dict(sorted(histogram.items(), reverse=True)))
    while available:
        max_length = next(iter(available))
        available[max_length] -= 1
        pattern = solve_subset_sum(available, capacity - max_length) + Counter(
            [max_length]
        )
        available[max_length] += 1
        n_bins = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= n_bins * count
            if not available[length]:
                del available[length]
        yield pattern, n_bins


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding `capacity`.

    Bit s of `reachable` is set if some of the batches considered so far sum to s. Lengths are tried in
    the given order until an exact fit is found, so descending order saves short pieces for last.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        if reachable >> capacity:
            break
        remaining = min(count, capacity // length)
        batch_size = 1
        while remaining:
            history.append((length, batch_size, reachable))
            reachable |= reachable << length * batch_size & capacity_mask
            remaining, batch_size = remaining - batch_size, min(
                2 * batch_size, remaining - batch_size
            )

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, batch_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    assigned_counts, first_sequence = Counter(), 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, width in sorted(pattern.items(), reverse=True):
            first_rank = assigned_counts[length]
            assigned_counts[length] += n_bins * width
            yield dict(
                zip(
                    SLOTS_SCHEMA.names,
                    (
                        length,
                        first_rank,
                        assigned_counts[length],
                        width,
                        first_sequence,
                        offset,
                    ),
                )
            )
            offset += length * width
        first_sequence += n_bins
