"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

Based on Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from barloom.functions.expressions import to_aliased_columns
from barloom.llm.arrays import (
    changes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from barloom.llm.batches import (
    MEGABYTE,
    flatten_strings,
    flatten_lists,
    to_list_array,
    iter_sorted_groups,
    split_text_batches,
)
from barloom.llm.candidates import (
    compute_chunk_layouts,
    gather_tiles,
    assign_group_leaders,
    merge_labels,
    prefix_filter_buckets,
    build_residual_tiles,
    replicate_to_tiles,
)
from barloom.llm.components import connected_components, with_component_id
from barloom.llm.documents import deduplicate_by_key, select_texts
from barloom.llm.sql import aggregate_by_key
from barloom.llm.words import hash_strings, split_words
from barloom.partitioning import broadcast_if_small
from barloom.workspace import materialize

SLICE_BYTES = 2 * MEGABYTE
# Per-document overhead added to the text size, which bounds the number of documents in a chunk.
MEMBER_BYTES = 1024
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Documents match if the Jaccard similarity of their word shingles is at least `threshold`.

    A pair with similarity s collides in none of the `bands` with probability (1 - s**band_rows)**bands:
    1e-7 at 0.8 and 6e-11 at 0.85 with the defaults. Use fewer `band_rows` for lower thresholds.
    `chunk_bytes` controls the size of verification tasks and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5
    universe: int = 1 << 20
    seed: int = 0
    chunk_bytes: int = MEGABYTE // 2

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all counts must be positive"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. Short texts are padded to one shingle."""
        words = split_words(texts)
        padding = self.shingle_words - 1
        offsets = lengths_to_offsets(words.lengths + padding)
        padded = np.zeros(offsets[-1] + padding, np.uint64)
        padded[concat_ranges(offsets[:-1], words.lengths)] = hash_strings(
            words.distinct, self.seed
        ).take(words.codes)
        shingles = np.zeros(offsets[-1], np.uint64)
        for i in range(self.shingle_words):
            shingles *= HASH_MULTIPLIER
            shingles += padded[i : i + len(shingles)]
        counts = np.maximum(words.lengths - padding, words.lengths > 0)
        sorted_hashes = (
            np.sort(shingles[start : start + count])
            for start, count in zip(offsets, counts)
        )
        return [hashes[changes(hashes)] for hashes in sorted_hashes]


class CirculantSigner:
    """Computes MinHash signatures with two permutations of the universe instead of one per coordinate.

    The first permutes the set; coordinate k is its minimum under the second, circularly shifted by
    k positions. All shifts of an element are contiguous in memory, so they are read as one row.
    """

    def __init__(self, coordinates: int, universe: int, seed: int):
        rng = np.random.default_rng(seed)
        self.scatter, circulant_perm = (
            rng.permutation(universe).astype(np.uint32) for _ in range(2)
        )
        self.shifts = sliding_window_view(
            np.resize(circulant_perm, universe + coordinates - 1), coordinates
        )
        self.place_of = np.empty(universe, np.int32)
        self.occupants = np.zeros(universe, np.uint32)
        self.place_of[circulant_perm] = np.arange(universe)

    def sign(self, elements: np.ndarray) -> np.ndarray:
        return self._minima(self._places(elements))

    def sign_finely(self, elements: np.ndarray) -> np.ndarray:
        """Like `sign`, but extend each minimum with the high 32 bits of the element that produced it.

        The universe is small, so distinct elements can collide. In a large corpus, this would
        otherwise make coordinates match by chance.
        """
        positions = self._places(elements)
        self.occupants[positions], minima = elements >> np.uint64(32), self._minima(
            positions
        )
        if not len(elements):
            return minima.astype(np.uint64)
        high_bits = self.occupants.take(
            self.place_of[minima] - np.arange(len(minima)), mode="wrap"
        )
        return high_bits.astype(np.uint64) << np.uint64(32) | minima

    def _places(self, elements: np.ndarray) -> np.ndarray:
        return self.scatter[elements % np.uint64(len(self.scatter))]

    def _minima(self, positions: np.ndarray) -> np.ndarray:
        signature = np.full(self.shifts.shape[1], len(self.scatter), np.uint32)
        for start in range(0, len(positions), 1024):
            np.minimum(
                signature,
                self.shifts[positions[start : start + 1024]].min(axis=0),
                out=signature,
            )
        return signature


class SetIntersections:
    """Computes exact intersection sizes for flattened sets, at a cost that scales with their differences.

    The consensus contains the elements present in a majority of the sets. Each set is indexed by its
    deviations (missing or extra elements), and two sets differ exactly in the deviations they do not
    share. This avoids comparing the text common to a large group of similar documents.
    """

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        _, columns, counts = np.unique(
            elements, return_inverse=True, return_counts=True
        )
        rows = parent_indices(sizes)
        is_common = 2 * counts > len(sizes)
        consensus = np.flatnonzero(is_common)
        in_consensus = is_common.take(columns)
        # More than half of these cells correspond to input elements, which bounds the matrix size.
        is_missing = np.ones((len(sizes), len(consensus)), bool)
        is_missing[
            rows[in_consensus], np.cumsum(is_common).take(columns[in_consensus]) - 1
        ] = False
        missing_rows, missing_columns = np.nonzero(is_missing)
        rows = np.append(rows[~in_consensus], missing_rows)
        columns = np.append(columns[~in_consensus], consensus[missing_columns])

        self.sizes = sizes
        self.n_deviations = np.bincount(rows, minlength=len(sizes))
        self.deviations = np.split(
            columns[np.argsort(rows, kind="stable")], np.cumsum(self.n_deviations)
        )
        self.postings = rows[np.argsort(columns)]
        self.n_postings = np.bincount(columns)
        self.starts = lengths_to_offsets(self.n_postings)

    def of(self, row: int) -> np.ndarray:
        """Return the size of each set's intersection with the set at `row`."""
        deviations = self.deviations[row]
        n_shared = np.bincount(
            self.postings[
                concat_ranges(self.starts[deviations], self.n_postings[deviations])
            ],
            minlength=len(self.sizes),
        )
        n_differing = self.n_deviations + len(deviations) - 2 * n_shared
        return (self.sizes + self.sizes[row] - n_differing) // 2


def cluster_near_duplicates(
    documents: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its cluster) and `kept` per document.

    Words are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words
    match nothing. Rows with a null `doc_id` are dropped, and rows that share an id are deduplicated
    by keeping the greatest text. Empty input returns no rows. Each task holds a few complete texts
    in memory, regardless of their length.
    """
    texts = deduplicate_by_key(select_texts(documents), "doc_id", "text")
    schema = "doc_id bigint, weight bigint, n_shingles bigint, digest binary, bands array<bigint>"
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, settings), schema), "signatures"
    )

    # Collapse identical shingle sets into one candidate, so exact duplicates never share a bucket.
    non_empty = signatures.filter("n_shingles > 0")
    aggregations = to_aliased_columns(
        id="min(doc_id)", weight="min_by(weight, doc_id)", bands="first(bands)"
    )
    candidates = non_empty.groupBy("digest").agg(*aggregations)
    groups = materialize(
        assign_group_leaders(
            candidates.selectExpr("id", "weight", "explode(bands) AS bucket")
        ),
        "groups",
    )
    components = _link_groups(groups, texts.withColumnRenamed("doc_id", "id"), settings)

    clustered = with_component_id(
        signatures.join(
            aggregate_by_key(non_empty, "digest", id="min(doc_id)"), "digest", "left"
        ),
        components,
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    ).selectExpr("*", "doc_id = component_id AS kept")


def drop_near_duplicates(
    documents: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Return one row for each document that `cluster_near_duplicates` marks as kept.

    Also retain what clustering ignores: all rows with a null `doc_id`, and one row per additional text of an id.
    """
    keep_flags = cluster_near_duplicates(documents, settings).select("doc_id", "kept")
    window = "OVER (PARTITION BY doc_id ORDER BY original.text DESC)"
    deduplicated = (
        documents.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS original")
        .join(keep_flags, "doc_id")
        .selectExpr(
            "original",
            "kept",
            f"rank() {window} AS first_place",
            f"row_number() {window} AS place",
        )
        .filter("place = first_place AND (kept OR place > 1)")
    )
    return deduplicated.select("original.*").union(documents.filter("doc_id IS NULL"))


def _compute_signatures(
    settings: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    signer = CirculantSigner(
        settings.bands * settings.band_rows, settings.universe, settings.seed
    )
    # A chunk must fit two texts of any length, and more chunks than texts would only replicate the group leader.
    max_weight = max(settings.chunk_bytes // 2, 1)
    for batch in split_text_batches(batches, SLICE_BYTES):
        shingle_sets = settings.shingle_sets(batch["text"])
        signatures = np.array(
            [signer.sign_finely(shingles) for shingles in shingle_sets]
        )
        band_hashes = splitmix64(np.arange(settings.bands))
        for coordinates in np.split(signatures, settings.band_rows, axis=1):
            band_hashes = splitmix64(band_hashes + coordinates)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "weight": np.minimum(
                    np.diff(flatten_strings(batch["text"])[1]) + MEMBER_BYTES,
                    max_weight,
                ),
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": to_list_array(
                    band_hashes.view(np.int64).ravel(),
                    np.full(len(shingle_sets), settings.bands),
                ),
            }
        )


def _link_groups(groups: DataFrame, texts: DataFrame, settings: MinHash) -> DataFrame:
    """Return the connected components formed by all matches within the candidate groups.

    Each chunk is first verified independently, together with its group leader. This resolves small
    groups and connects most of a large group of near duplicates; a document is checked only in the
    largest of its multi-chunk groups. If the unmatched members fit in one chunk, it is then compared
    with the other chunks. Groups with more unmatched members, such as pages from one template, are
    first split by the shingles that distinguish their members.
    """
    sized_groups = groups.join(
        aggregate_by_key(
            groups, "leader", n_chunks=f"ceil(sum(weight) / {settings.chunk_bytes})"
        ),
        "leader",
    )
    chunk_ids_expr = "IF(id = leader, sequence(0, n_chunks - 1), array(pmod(xxhash64(id), n_chunks)))"
    chunk_assignments = (
        sized_groups.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY id ORDER BY n_chunks DESC, leader) AS choice",
        )
        .filter("n_chunks = 1 OR choice = 1 OR id = leader")
        .selectExpr(
            "leader", "id", "id AS component_id", f"explode({chunk_ids_expr}) AS own"
        )
    )
    components = connected_components(
        _verify_tiles(
            replicate_to_tiles(chunk_assignments, "own", "array(own)"), texts, settings
        )
    )

    large_groups = sized_groups.filter("n_chunks > 1").drop("n_chunks")
    if large_groups.isEmpty():
        return components
    members = materialize(with_component_id(large_groups, components), "large-groups")
    groups_to_split = compute_chunk_layouts(
        members, "component_id", settings.chunk_bytes
    ).filter("n_stray > 1")
    if not groups_to_split.isEmpty():
        regrouped = _split_by_prefixes(
            members.join(groups_to_split, "leader", "left_semi"), texts, settings
        )
        unsplit = members.join(groups_to_split, "leader", "left_anti")
        members = materialize(unsplit.unionByName(regrouped).distinct(), "split-groups")
    residual_tiles = build_residual_tiles(members, "component_id", settings.chunk_bytes)
    return connected_components(
        components.union(_verify_tiles(residual_tiles, texts, settings))
    )


def _split_by_prefixes(
    members: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    """Regroup members by prefix filtering, so every similar pair still shares a group. Each text is read once."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            shingle_sets = settings.shingle_sets(batch["text"])
            shingles = to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                list(map(len, shingle_sets)),
            )
            yield pa.record_batch({"id": batch["id"], "shingles": shingles})

    members = materialize(members.drop("leader").distinct(), "scattered-members")
    member_texts = texts.join(
        broadcast_if_small(members, members.count()), "id", "left_semi"
    )
    shingle_sets = materialize(
        member_texts.mapInArrow(compute_shingles, "id bigint, shingles array<bigint>"),
        "shingle-sets",
    )
    elements = shingle_sets.selectExpr(
        "id", "bigint(size(shingles)) AS size", "explode(shingles) AS element"
    )
    buckets = materialize(
        prefix_filter_buckets(elements, settings.exact_threshold), "prefixes"
    )
    return assign_group_leaders(buckets).join(members, "id")


def _verify_tiles(tiles: DataFrame, texts: DataFrame, settings: MinHash) -> DataFrame:
    """Return edges connecting all components (`component_id`) that have similar members within a tile."""
    threshold = settings.exact_threshold

    def with_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = settings.shingle_sets(batch["text"])
        return batch.drop_columns("text").append_column(
            "shingles",
            to_list_array(np.concatenate(shingle_sets), list(map(len, shingle_sets))),
        )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_sorted_groups(
            map(with_shingles, split_text_batches(batches, SLICE_BYTES)), "tile"
        ):
            labels = tile["component_id"].to_numpy().copy()
            if edges := list(
                _spanning_links(*flatten_lists(tile["shingles"]), labels, threshold)
            ):
                yield pa.record_batch(list(np.transpose(edges)), names=["a", "b"])

    tiles = materialize(tiles.select("tile", "id", "component_id"), "tiles")
    members = texts.join(broadcast_if_small(tiles, tiles.count()), "id")
    return gather_tiles(members).mapInArrow(find_tile_edges, "a bigint, b bigint")


def _spanning_links(
    shingles: np.ndarray, sizes: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Compare members by exact Jaccard similarity and yield edges between the `labels` of similar pairs.

    Members already in the largest component are skipped, since each member outside it is compared with them.
    """
    intersections = SetIntersections(shingles, sizes)
    _, first_indices, component_sizes = np.unique(
        labels, return_index=True, return_counts=True
    )
    anchor = first_indices[component_sizes.argmax()]
    for member in np.roll(np.arange(len(sizes)), -anchor):
        if member == anchor or labels[member] != labels[anchor]:
            n_shared = intersections.of(member)
            is_similar = (
                n_shared * threshold.denominator
                >= (sizes + sizes[member] - n_shared) * threshold.numerator
            )
            yield from (
                (labels[member], other_label)
                for other_label in merge_labels(labels, member, is_similar)
            )
