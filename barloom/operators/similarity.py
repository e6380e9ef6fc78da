"""Find highly correlated instrument pairs with locality-sensitive hashing (LSH) instead of a cross join.

Each symbol's returns for a year are centred and normalized to a unit vector, so the correlation of
two symbols is their cosine similarity. Random hyperplanes (Charikar, 2002) hash similar vectors
to the same bucket. Pairs that share a bucket and have similar bit sketches are then compared
exactly, so false negatives are possible but false positives are not.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barloom.functions.expressions import (
    to_aliased_columns,
    number,
    quote,
    is_non_constant,
)
from barloom.partitioning import skew_join, repartition_by_keys
from barloom.workspace import materialize

MAX_DAYS_PER_YEAR = 366
SKETCH_WORDS = 4


def find_correlated_pairs(
    returns: DataFrame,
    column: str,
    *,
    threshold: float = 0.9,
    min_returns: int = 201,
    miss_rate: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Return `yr`, `symbol_a` < `symbol_b` and `correlation` for pairs with a yearly correlation >= `threshold`.

    `returns` must contain `symbol`, `dt` and the non-null `column`. The false negative rate is about
    `miss_rate` at the threshold and much lower for more strongly correlated pairs.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie strictly between 0 and 1")
    symbol_vectors = materialize(
        _build_yearly_vectors(returns, quote(column), min_returns), "return-vectors"
    )
    # Deduplicate by fingerprint so that identical vectors are searched only once.
    unique_vectors = symbol_vectors.select("shape", "yr", "vector").dropDuplicates(
        ["shape"]
    )
    (max_vectors_per_year,) = (
        symbol_vectors.groupBy("yr")
        .count()
        .selectExpr("coalesce(max(count), 1)")
        .first()
    )

    cosine = "aggregate(zip_with(vector, other_vector, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    similar_pairs = (
        _find_candidate_pairs(
            unique_vectors, max_vectors_per_year, threshold, miss_rate, seed
        )
        .join(unique_vectors.select("shape", "vector"), "shape")
        .join(
            unique_vectors.selectExpr("shape AS other", "vector AS other_vector"),
            "other",
        )
        .selectExpr("shape", "other", f"least({cosine}, 1D) AS correlation")
        .filter(f"correlation >= {number(threshold)}")
    )
    identical_pairs = (
        symbol_vectors.groupBy("shape")
        .count()
        .filter("count > 1")
        .selectExpr("shape", "shape AS other", "1D")
    )
    matches = materialize(similar_pairs.union(identical_pairs), "close-shapes")

    matches_with_symbol = skew_join(
        matches, symbol_vectors.select("shape", "yr", "symbol"), ["shape"]
    )
    return (
        skew_join(
            matches_with_symbol,
            symbol_vectors.selectExpr("shape AS other", "symbol AS other_symbol"),
            ["other"],
        )
        .filter("shape != other OR symbol < other_symbol")
        .selectExpr(
            "yr",
            "least(symbol, other_symbol) AS symbol_a",
            "greatest(symbol, other_symbol) AS symbol_b",
            "correlation",
        )
    )


def _build_yearly_vectors(
    returns: DataFrame, return_col: str, min_returns: int
) -> DataFrame:
    """Return `symbol`, `yr`, a unit `vector` indexed by day of year, and `shape`, a hash of the year and vector."""

    @arrow_udf("array<double>")
    def to_unit_vector(yearly_returns: pa.Array) -> pa.Array:
        day_of_year, values = (
            field.to_numpy() for field in yearly_returns.flatten().flatten()
        )
        dense = np.full((len(yearly_returns), MAX_DAYS_PER_YEAR), np.nan)
        dense[yearly_returns.value_parent_indices().to_numpy(), day_of_year - 1] = (
            values
        )
        dense = np.nan_to_num(dense - np.nanmean(dense, axis=1, keepdims=True))
        dense /= np.linalg.norm(dense, axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(len(yearly_returns) + 1) * MAX_DAYS_PER_YEAR, dense.ravel()
        )

    is_eligible = f"count(*) >= {min_returns} AND {is_non_constant(return_col)}"
    return (
        returns.groupBy("symbol", *to_aliased_columns(yr="year(dt)"))
        .agg(
            *to_aliased_columns(
                days=f"collect_list(struct(dayofyear(dt), {return_col}))",
                qualifies=is_eligible,
            )
        )
        .filter("qualifies")
        .select("symbol", "yr", to_unit_vector("days").alias("vector"))
        .selectExpr(
            "*",
            "hex(xxhash64(yr, vector)) || ':' || hex(xxhash64(vector, yr)) AS shape",
        )
    )


def _find_candidate_pairs(
    unique_vectors: DataFrame,
    n_vectors: int,
    threshold: float,
    miss_rate: float,
    seed: int,
) -> DataFrame:
    """Return distinct pairs `shape` < `other` that share a bucket and have sketches close in Hamming distance."""
    bit_mismatch_prob = math.acos(threshold) / math.pi
    # Use more bits per band as the vector count grows, to keep random collisions roughly linear.
    band_bits = math.ceil(1.4 * math.log2(n_vectors)) + 4
    n_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-((1 - bit_mismatch_prob) ** band_bits))
    )
    sketch_bits = 64 * SKETCH_WORDS
    max_distance = math.ceil(
        sketch_bits * bit_mismatch_prob
        + 4 * math.sqrt(sketch_bits * bit_mismatch_prob * (1 - bit_mismatch_prob))
    )
    sketch_cols = [f"word_{index}" for index in range(SKETCH_WORDS)]

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        sketch_planes = rng.standard_normal((MAX_DAYS_PER_YEAR, sketch_bits))
        band_planes = rng.standard_normal((n_bands, MAX_DAYS_PER_YEAR, band_bits))
        for batch in batches:
            vectors = (
                batch["vector"].flatten().to_numpy().reshape(-1, MAX_DAYS_PER_YEAR)
            )
            sketch = dict(
                zip(
                    sketch_cols,
                    np.packbits(vectors @ sketch_planes > 0, axis=1).view(np.int64).T,
                )
            )
            for band, planes in enumerate(band_planes):
                bucket = (band << band_bits) + (vectors @ planes > 0) @ (
                    1 << np.arange(band_bits)
                )
                yield pa.record_batch(
                    {
                        "yr": batch["yr"],
                        "bucket": bucket,
                        "shape": batch["shape"],
                        **sketch,
                    }
                )

    schema = ", ".join(
        [
            "yr int, bucket bigint, shape string",
            *(f"{col} bigint" for col in sketch_cols),
        ]
    )
    buckets = materialize(
        repartition_by_keys(unique_vectors, ["shape"]).mapInArrow(hash_vectors, schema),
        "return-buckets",
    )
    other_buckets = buckets.selectExpr(
        "yr",
        "bucket",
        "shape AS other",
        *(f"{col} AS other_{col}" for col in sketch_cols),
    )
    hamming_distance = " + ".join(
        f"bit_count({col} ^ other_{col})" for col in sketch_cols
    )
    return (
        skew_join(buckets, other_buckets, ["bucket", "yr"], lane_rows=1_000)
        .filter(f"shape < other AND {hamming_distance} <= {max_distance}")
        .select("shape", "other")
        .distinct()
    )
