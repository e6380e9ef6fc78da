"""Near-duplicate vector detection using spherical-cap filters from a random product code.

Based on Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching with
Applications to Lattice Sieving" (2016).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from barloom.functions.expressions import to_aliased_columns
from barloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from barloom.llm.batches import flatten_lists, iter_sorted_groups
from barloom.llm.candidates import (
    gather_tiles,
    assign_group_leaders,
    merge_labels,
    build_residual_tiles,
)
from barloom.llm.components import connected_components, with_component_id
from barloom.llm.documents import deduplicate_by_key
from barloom.llm.sql import aggregate_by_key
from barloom.partitioning import broadcast_if_small, repartition_by_keys
from barloom.workspace import materialize

IS_VALID_VECTOR = (
    "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
)
ROUNDING_TOLERANCE = 1e-9

# Vectors share a common direction if their median cosine similarity to it is at least this value.
COMMON_COSINE = 0.3
# Cosine similarities of linked pairs, after centring, at which repeat counts are calibrated, and the target recall.
CENTRED_COSINES = (0.7, 0.75, 0.8, 0.85, 0.9, 0.95)
CENTRED_RECALL = 0.98


@dataclass(frozen=True)
class ProductCode:
    """A set of `size ** factors` filter directions, each the sum of one random direction per factor.

    A vector passes a filter if its projection onto that direction exceeds the cap height, which is
    set so that vectors pass `mean_passed` filters on average. If a vector would pass fewer than
    `min_passed`, its cap height is lowered until it passes that many. Filters within one code are
    correlated and tend to miss the same pairs, so `repeats` independent codes are generated.
    """

    size: int
    factors: int = 4
    mean_passed: int = 24
    min_passed: int = 16
    repeats: int = 4
    seed: int = 0

    @classmethod
    def for_rows(cls, n_rows: int) -> "ProductCode":
        """Create a code with thousands of filters per row, so that unrelated rows rarely collide.

        At a cosine similarity of exactly 0.95, it misses about one pair in 10,000 for 50,000 rows and
        one in 300 for a billion rows. The false negative rate is much lower for more similar pairs.
        """
        return cls(size=math.ceil((20_000 * max(n_rows, 100)) ** (1 / cls.factors)))

    @property
    def height(self) -> float:
        return -NormalDist(sigma=math.sqrt(self.factors)).inv_cdf(
            self.mean_passed / self.size**self.factors
        )

    def directions(self, dimension: int) -> np.ndarray:
        """Return one matrix per repeat and factor, with the random directions as columns."""
        shape = self.repeats, self.factors, dimension, self.size
        return np.random.default_rng([self.seed, dimension]).standard_normal(shape)

    def decode(self, projections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and id of each passed filter, given `unit vectors @ directions` for one repeat.

        Factors are expanded one at a time, each in descending order of projection. A partial sum is
        pruned once the best directions of the remaining factors cannot bring it above the cap height,
        so the cost is proportional to the output size rather than the code size.
        """
        order = np.argsort(-projections, axis=2)
        descending = np.take_along_axis(projections, order, axis=2)
        rows = np.arange(projections.shape[1])
        filters = np.zeros(len(rows), np.int64)
        slack = descending[:, :, 0].sum(axis=0) - np.minimum(
            self.height, self._lowered_heights(descending)
        )
        for indices, values in zip(order, descending):
            losses = values[:, :1] - values
            stride = losses.max() + slack.max() + 1
            flat_losses = (losses + stride * np.arange(len(losses))[:, None]).ravel()
            counts = (
                np.searchsorted(flat_losses, rows * stride + slack, side="right")
                - rows * self.size
            )
            parents = parent_indices(counts)
            ranks = concat_ranges(0, counts)
            rows = rows[parents]
            filters = filters[parents] * self.size + indices[rows, ranks]
            slack = slack[parents] - losses[rows, ranks]
        return rows, filters

    def repeats_for(self, cosine: float, recall: float, n_pairs: int = 1000) -> int:
        """Simulate one code to estimate how many (at least `repeats`) are needed to reach `recall` at `cosine`."""
        first, noise = np.random.default_rng(self.seed).standard_normal(
            (2, self.factors, n_pairs, self.size)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * noise
        collisions = set(zip(*self.decode(first))).intersection(
            zip(*self.decode(second))
        )
        miss_rate = 1 - (len({row for row, _ in collisions}) + 1) / (n_pairs + 2)
        return max(math.ceil(math.log(1 - recall, miss_rate)), self.repeats)

    def _lowered_heights(self, descending: np.ndarray) -> np.ndarray:
        """Return a cap height per row, just below its projection onto its `min_passed`-th best filter."""
        best = np.zeros((descending.shape[1], 1))
        for values in descending[:, :, : self.min_passed]:
            ranks = np.outer(
                np.arange(best.shape[1]) + 1, np.arange(values.shape[1]) + 1
            )
            left, right = np.nonzero(ranks <= self.min_passed)
            best = -np.sort(-best[:, left] - values[:, right], axis=1)[
                :, : self.min_passed
            ]
        return best[:, -1] - 1e-9


@dataclass(frozen=True)
class Centre:
    """The `point` around which the unit vectors of a given dimension cluster.

    Vectors with a common direction all pass the same few filters. Centring spreads them out, but also
    widens the angle between linked pairs, especially near the centre. The number of codes applied to
    a vector therefore depends on its distance from the centre; `repeats` holds that number for each
    of the `CENTRED_COSINES`.
    """

    point: np.ndarray
    threshold: float
    repeats: tuple[int, ...] = ()

    @classmethod
    def of(
        cls, unit_vectors: np.ndarray, threshold: float, code: ProductCode
    ) -> "Centre | None":
        """Estimate a sample's centre, or return None if it is too small, dispersed or concentrated to benefit."""
        total = unit_vectors.sum(axis=0, keepdims=True)
        if len(unit_vectors) < 100 or not total.any():
            return None
        (direction,) = _normalize_rows(total)
        cosine = np.median(unit_vectors @ direction)
        centre = cls(cosine * direction, threshold)
        if (
            cosine < COMMON_COSINE
            or np.median(centre.least_cosines(unit_vectors)) < CENTRED_COSINES[0]
        ):
            return None
        return replace(
            centre,
            repeats=tuple(
                code.repeats_for(target, CENTRED_RECALL) for target in CENTRED_COSINES
            ),
        )

    def least_cosines(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's minimum cosine similarity, after centring, to any vector it could be linked to."""
        sq_radius = 2 * (1 - self.threshold) + ROUNDING_TOLERANCE
        sq_distances = np.square(unit_vectors - self.point).sum(axis=1)
        return np.sqrt(1 - sq_radius / np.maximum(sq_distances, sq_radius))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    code: ProductCode | None = None,
    chunk_rows: int = 1024,
    sample_rows: int = 2048,
) -> DataFrame:
    """Link rows whose `embedding`s share a filter and have a cosine similarity of at least `threshold`.

    Returns one row per vector with `vec_id`, `n_links` (the number of directly linked vectors),
    `component_id` (the minimum reachable id) and `kept`. Similarities are computed in double precision.
    The default code suits thresholds of about 0.9 and above; lower thresholds need a code that passes
    more filters. If a sample of up to `sample_rows` vectors has a common direction, all vectors are
    centred on its `Centre` before filtering.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor
    are pairs with different dimensions. Rows with a null `vec_id` are dropped, and duplicate ids are
    resolved by keeping the maximum vector. Empty input returns no rows.
    `chunk_rows` only affects task size.
    """
    rows = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
    rows = deduplicate_by_key(rows, "vec_id", "vector")
    vector_counts = (
        rows.filter(IS_VALID_VECTOR)
        .groupBy("vector")
        .agg(*to_aliased_columns(id="min(vec_id)", copies="count(*)"))
    )
    distinct = materialize(repartition_by_keys(vector_counts, ["id"]), "vectors")
    code = code or ProductCode.for_rows(distinct.count())

    sample = (
        distinct.orderBy(*to_aliased_columns(draw="xxhash64(id)"))
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    centres = {
        unit_vectors.shape[1]: Centre.of(unit_vectors, threshold, code)
        for _, unit_vectors in _group_by_dimension(sample)
    }
    filters = distinct.mapInArrow(
        partial(_assign_filters, code, centres), "id bigint, bucket bigint"
    )
    filters = materialize(filters, "filters")
    groups = materialize(assign_group_leaders(filters), "groups")
    cliques = materialize(
        _find_cliques(groups, distinct, threshold, chunk_rows), "cliques"
    )
    with_cliques = groups.join(
        broadcast_if_small(cliques.drop("copies"), cliques.count()), "id", "left"
    )
    # The collected list is bounded: a vector has at most one leader per filter it passes.
    with_leaders = distinct.join(
        groups.groupBy("id").agg(*to_aliased_columns(leaders="collect_list(leader)")),
        "id",
    )
    members = build_residual_tiles(
        with_cliques.selectExpr("*", "1 AS weight"), "clique", chunk_rows
    ).join(with_leaders, "id")
    schema = "id bigint, n_found bigint, linked_to bigint"
    matches = materialize(
        gather_tiles(members).mapInArrow(partial(_verify_tiles, threshold), schema),
        "close-vectors",
    )
    clique_sizes = aggregate_by_key(cliques, "clique", total="sum(copies)")
    matches = matches.union(
        cliques.join(clique_sizes, "clique").selectExpr(
            "id", "total - copies", "clique"
        )
    )

    with_counts = distinct.join(
        matches.groupBy("id").agg(*to_aliased_columns(n_found="sum(n_found)")),
        "id",
        "left",
    )
    with_components = with_component_id(
        with_counts, connected_components(matches.select("id", "linked_to"))
    )
    return (
        rows.join(with_components, "vector", "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(n_found, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id = component_id AS kept")
    )


def _find_cliques(
    groups: DataFrame, vectors: DataFrame, threshold: float, chunk_rows: int
) -> DataFrame:
    """Return `id`, `copies` and `clique` for vectors within half the threshold angle of a large group's leader.

    By the triangle inequality, all pairs in a clique are linked, so they are counted without being compared.
    A group is large if it exceeds one chunk. Each vector is tested only against its largest group.
    """
    large_groups = aggregate_by_key(groups, "leader", size="count(*)").filter(
        f"size > {chunk_rows}"
    )
    assignments = (
        groups.join(large_groups, "leader")
        .groupBy("id")
        .agg(*to_aliased_columns(clique="min_by(leader, struct(-size, leader))"))
    )
    assignments = materialize(assignments, "crowds")
    n_members = assignments.count()
    leaders = broadcast_if_small(assignments.select("clique").distinct(), n_members)
    centres = vectors.selectExpr("id AS clique", "vector AS centre").join(
        leaders, "clique", "left_semi"
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE

    def filter_clique_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = flatten_lists(batch["vector"])[1]
            for dimension in np.unique(dimensions):
                subset = batch.filter(dimensions == dimension)
                vector, centre = (
                    flatten_lists(subset[name])[0].reshape(-1, dimension)
                    for name in ("vector", "centre")
                )
                cosines = (_normalize_rows(vector) * _normalize_rows(centre)).sum(
                    axis=1
                )
                yield subset.select(["id", "copies", "clique"]).filter(
                    cosines >= min_cosine
                )

    with_centres = vectors.join(broadcast_if_small(assignments, n_members), "id").join(
        centres, "clique"
    )
    return with_centres.mapInArrow(
        filter_clique_members, "id bigint, copies bigint, clique bigint"
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow and underflow when squaring."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and normalized vectors for each distinct dimension."""
    values, dimensions = flatten_lists(vectors)
    offsets = lengths_to_offsets(dimensions)
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, _normalize_rows(
            sliding_window_view(values, dimension)[offsets[row_indices]]
        )


def _assign_filters(
    code: ProductCode,
    centres: dict[int, Centre | None],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices, unit_vectors in _group_by_dimension(batch["vector"]):
            ids = batch["id"].to_numpy()[row_indices]
            dimension = unit_vectors.shape[1]
            views = _build_filter_views(unit_vectors, code, centres.get(dimension))
            directions = replace(code, repeats=len(views)).directions(dimension)
            for code_id, ((selected, vectors), factors) in enumerate(
                zip(views, directions), start=dimension << 16
            ):
                for offset in range(0, len(selected), 256):
                    rows, filters = code.decode(
                        vectors[selected[offset : offset + 256]] @ factors
                    )
                    buckets = splitmix64(filters) + np.uint64(code_id)
                    yield pa.record_batch(
                        {
                            "id": ids[selected[offset + rows]],
                            "bucket": buckets.view(np.int64),
                        }
                    )


def _build_filter_views(
    unit_vectors: np.ndarray, code: ProductCode, centre: Centre | None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each code, the row indices to filter and the original or centred unit vectors of all rows.

    Linked vectors near the centre can be at any angle after centring, so they also use the uncentred codes.
    """
    if centre is None:
        return [(np.arange(len(unit_vectors)), unit_vectors)] * code.repeats
    cosines = centre.least_cosines(unit_vectors)
    centred_vectors = _normalize_rows(unit_vectors - centre.point)
    repeats = np.interp(cosines, CENTRED_COSINES, centre.repeats)
    centred_views = [
        (np.flatnonzero(repeats > repeat), centred_vectors)
        for repeat in range(max(centre.repeats))
    ]
    return [
        (np.flatnonzero(cosines < CENTRED_COSINES[0]), unit_vectors)
    ] * code.repeats + centred_views


def _verify_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked member of a tile, yield its count of links owned by that tile and an id from its cluster."""
    for tile in iter_sorted_groups(batches, "tile"):
        vectors = _rescale_rows(
            tile["vector"].flatten().to_numpy().reshape(len(tile), -1)
        )
        dot_products = vectors @ vectors.T
        norms = np.sqrt(dot_products.diagonal())
        is_similar = dot_products / (norms[:, None] * norms) >= threshold
        np.fill_diagonal(is_similar, False)
        linked = np.flatnonzero(is_similar.any(axis=1))
        if not len(linked):
            continue
        tile = tile.take(linked)
        is_similar = is_similar[np.ix_(linked, linked)]
        labels = tile["id"].to_numpy().copy()
        for member, row in enumerate(is_similar):
            merge_labels(labels, member, row)
        n_found = (is_similar & _pair_ownership_mask(tile)) @ tile["copies"].to_numpy()
        yield pa.record_batch(
            {"id": tile["id"], "n_found": n_found, "linked_to": labels}
        )


def _pair_ownership_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs this tile owns, so that each pair is counted exactly once.

    Pairs within a clique are counted by that clique. Any other pair is counted in the tile for its
    two chunks, in the shared group with the smallest leader.
    """
    cliques = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    no_shared_clique = (cliques[:, None] != cliques) | (cliques < 0)
    leaders, counts = flatten_lists(tile["leaders"])
    is_smaller = leaders < tile["leader"][0].as_py()
    smaller_leaders, columns = np.unique(leaders[is_smaller], return_inverse=True)
    membership = np.zeros((len(tile), len(smaller_leaders)), bool)
    membership[parent_indices(counts)[is_smaller], columns] = True
    membership = membership[:, np.bincount(columns) > 1].astype(np.float32)
    return (
        no_shared_clique
        & (membership @ membership.T == 0)
        & (tile["partner"].to_numpy()[:, None] == tile["chunk"].to_numpy())
    )
