import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from barloom.llm.candidates import (
    gather_tiles,
    prefix_filter_buckets,
    build_residual_tiles,
)
from barloom.llm.components import connected_components
from barloom.llm.embeddings import ProductCode, find_near_duplicate_vectors
from barloom.llm.minhash import (
    CirculantSigner,
    MinHash,
    SetIntersections,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    get_max_text_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
    find_connected_components,
    sort_rows,
)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (900, 900),
        (-1, -2),
        (-2, -1),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert sort_rows(result_df) == sort_rows(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_residual_tiles_pair_dominant_component_only_with_residual_rows(spark):
    rows = [(0, n, None if n < 3 else 7, 1) for n in range(1000)] + [
        (1, n, 7, 1) for n in range(50)
    ]
    members_df = spark.createDataFrame(
        rows, "leader bigint, id bigint, settled bigint, weight int"
    )
    assignments = (
        build_residual_tiles(members_df, "settled", 10).select("id", "tile").collect()
    )
    tiles_by_id = {
        n: {tile for member_id, tile in assignments if member_id == n}
        for n in range(1000)
    }
    assert all(len(tiles_by_id[n]) == 1 for n in range(3, 1000))
    assert all(
        tiles_by_id[residual_id] & tiles_by_id[n]
        for residual_id in range(3)
        for n in range(1000)
    )


@pytest.mark.parametrize("n_sets", [1, 2, 3, 40])
def test_intersection_sizes_are_exact_for_common_and_rare_elements(n_sets):
    rng = np.random.default_rng(n_sets)
    membership = rng.random((n_sets, 60)) < np.linspace(0, 1, 60)
    intersections = SetIntersections(np.nonzero(membership)[1], membership.sum(axis=1))
    assert [list(intersections.of(row)) for row in range(n_sets)] == (
        membership.astype(int) @ membership.T
    ).tolist()


def get_shingles(text):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def test_signatures_use_circular_shifts_and_estimate_jaccard_similarity():
    signer = CirculantSigner(coordinates=400, universe=1 << 14, seed=1)
    left = np.arange(3000, dtype=np.uint64)
    right = np.arange(1000, 4000, dtype=np.uint64)
    permutation = signer.shifts[:, 0]
    assert list(signer.sign(left)) == [
        np.roll(permutation, -shift)[signer.scatter[left]].min() for shift in range(400)
    ]
    assert np.mean(signer.sign(left) == signer.sign(right)) == pytest.approx(
        0.5, abs=0.07
    )


def test_fine_signatures_match_only_when_same_element_has_min_hash():
    signer = CirculantSigner(coordinates=400, universe=1 << 10, seed=1)
    left, right, shared = np.sort(
        np.random.default_rng(0).integers(2**64, size=(3, 500), dtype=np.uint64)
    )
    assert np.mean(signer.sign(left) == signer.sign(right)) > 0.1
    assert not any(signer.sign_finely(left) == signer.sign_finely(right))
    matches = signer.sign_finely(np.union1d(left, shared)) == signer.sign_finely(
        np.union1d(right, shared)
    )
    assert matches.mean() == pytest.approx(1 / 3, abs=0.09)
    assert signer.sign_finely(left[:0]).shape == (400,)


@pytest.mark.parametrize(
    "percent, chunk_bytes", [(85, 1 << 22), (85, 30_000), (80, 60_000)]
)
def test_text_clusters_match_brute_force_regardless_of_tiling(
    spark, percent, chunk_bytes
):
    rows = [
        (n, apply_random_edits(generate_text(0, 150), n % 6, n))
        for n in range(150, 0, -1)
    ]
    # Add a transitive chain whose endpoints share no shingles, and a pair with Jaccard similarity of exactly 17/20.
    rows += [
        (300 + n, " ".join(f"w{k}" for k in range(5 * n, 5 * n + 100)))
        for n in range(25)
    ]
    rows += [
        (400 + n, " ".join(f"v{k}" for k in range(n))) for n in (21, 24)
    ] + EDGE_CASE_ROWS
    shingles = {
        doc_id: get_shingles(text) for doc_id, text in get_max_text_by_id(rows).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (n_shared := len(shingles[a] & shingles[b]))
        and 100 * n_shared >= percent * (len(shingles[a]) + len(shingles[b]) - n_shared)
    ]
    expected = [
        (n, len(shingles[n]), component_id, n == component_id)
        for n, component_id in find_connected_components(shingles, edges).items()
    ]
    result_df = cluster_near_duplicates(
        make_documents(spark, rows), MinHash(percent / 100, chunk_bytes=chunk_bytes)
    )
    assert (421, 424) in edges and sort_rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)], ids=str
)
def test_similar_sets_share_a_prefix_bucket(spark, threshold):
    rng = random.Random(0)
    sets = [
        {element for element in range(12) if rng.random() < (element + 2) / 14} | {99}
        for _ in range(300)
    ]
    rows = [
        (set_id, len(members), element)
        for set_id, members in enumerate(sets)
        for element in members
    ]
    buckets = [set() for _ in sets]
    elements_df = spark.createDataFrame(rows, "id bigint, size bigint, element bigint")
    for set_id, bucket in prefix_filter_buckets(elements_df, threshold).collect():
        buckets[set_id].add(bucket)
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert similar_pairs and all(buckets[a] & buckets[b] for a, b in similar_pairs)


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows shuffled into tiles by each verification pass.

    The patch target must match the name under which each module imports ``gather_tiles``.
    """
    row_counts = []

    def partition_by_tile_spy(rows):
        row_counts.append(rows.count())
        return gather_tiles(rows)

    for module in ("minhash", "embeddings"):
        monkeypatch.setattr(f"barloom.llm.{module}.gather_tiles", partition_by_tile_spy)
    return row_counts


def test_templated_pages_are_shuffled_about_once_without_losing_matches(
    spark, tile_rows
):
    def make_page(doc_id, n_unique_words):
        return " ".join(
            [
                *(f"common{k}" for k in range(210)),
                *(f"own{doc_id}-{k}" for k in range(n_unique_words)),
            ]
        )

    # The last ten pages match on template text alone, so they only collide in oversized buckets.
    rows = [
        (doc_id, make_page(doc_id, 90 if doc_id < 3000 else 18))
        for doc_id in range(3010)
    ]
    result_df = cluster_near_duplicates(
        make_documents(spark, rows), MinHash(0.85, chunk_bytes=100_000)
    )
    assert sort_rows(result_df.select("doc_id", "component_id")) == sort_rows(
        (n, min(n, 3000)) for n, _ in rows
    )
    assert sum(tile_rows) < 1.5 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    expected = [
        (1, text),
        (5, None),
        (6, None),
        (7, "other"),
        (None, text),
        (2, " another text of a dropped id"),
    ]
    documents_df = make_documents(
        spark, [(3, apply_random_edits(text, 1, 0)), (2, text), (1, text), *expected]
    )
    assert sort_rows(drop_near_duplicates(documents_df)) == sort_rows(
        (*row, *COLLIDING_COLUMNS) for row in expected
    )


def make_vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr(
        "*", *(f"0 AS `{name}`" for name in (*COLLIDING_COLUMNS, "vector"))
    )


def l2_normalize(rows):
    return rows / np.linalg.norm(rows, axis=-1, keepdims=True)


def test_list_decoding_returns_exactly_the_filters_above_the_threshold():
    code = ProductCode(size=12, factors=3, mean_passed=10, min_passed=4, repeats=1)
    projections = (
        l2_normalize(np.random.default_rng(0).normal(size=(40, 9)))
        @ code.directions(9)[0]
    )
    rows, filters = code.decode(projections)
    for row in range(40):
        scores = np.array([sum(terms) for terms in product(*projections[:, row])])
        expected = np.flatnonzero(scores >= min(code.height, np.sort(scores)[-4]))
        assert sorted(filters[rows == row]) == list(expected)


@pytest.mark.parametrize("chunk_rows", [1024, 30])
def test_vector_clusters_match_brute_force_regardless_of_tiling(spark, chunk_rows):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=32) + rng.normal(size=(150, 32)) * rng.uniform(
        0.05, 0.35, (150, 1)
    )
    vectors = np.vstack(
        [
            rng.normal(size=(200, 32)),
            cluster,
            cluster[:5],
            cluster[:5],
            3 * cluster[5:9],
        ]
    )
    is_similar = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    result_df = find_near_duplicate_vectors(
        make_vectors(spark, list(enumerate(vectors.tolist()))), chunk_rows=chunk_rows
    )
    assert sort_rows(result_df) == sort_rows(
        (n, int(is_similar[n].sum()), component_ids[n], component_ids[n] == n)
        for n in component_ids
    )


def test_link_counts_are_exact_for_dense_clusters_of_different_dimensions(spark):
    rng = np.random.default_rng(2)
    rows = []
    expected = []
    for start_id, dimension in ((0, 16), (1000, 24)):
        cluster = rng.normal(size=dimension) + rng.normal(size=(200, dimension)) * 0.01
        rows += enumerate([*cluster.tolist(), *cluster[:10].tolist()], start=start_id)
        expected += [(start_id + n, 209, start_id, n == 0) for n in range(210)]
    assert sort_rows(
        find_near_duplicate_vectors(make_vectors(spark, rows), chunk_rows=20)
    ) == sort_rows(expected)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    vectors, noise = l2_normalize(rng.normal(size=(2, 1000, 64)))
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.repeat([0.950001, 0.949999], 500)[:, None]
    all_vectors = np.vstack(
        [vectors, cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    result_df = find_near_duplicate_vectors(
        make_vectors(spark, list(enumerate(all_vectors.tolist()))),
        code=ProductCode.for_rows(10**7),
    )
    n_links = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert n_links[:500].mean() >= 0.99 and not n_links[500:1000].any()


def generate_near_duplicate_vectors(n_vectors, n_pairs):
    """Generate vectors with pairwise cosine similarity of about 0.7, followed by near-duplicates.

    Each of the first ``n_pairs`` vectors gets one near-duplicate with similarity just above 0.95.
    """
    rng = np.random.default_rng(n_vectors)
    vectors = l2_normalize(
        np.sqrt(0.7) * l2_normalize(np.ones(64))
        + np.sqrt(0.3 / 64) * rng.normal(size=(n_vectors, 64))
    )
    noise = rng.normal(size=(n_pairs, 64))
    originals = vectors[:n_pairs]
    # Offset some near-duplicates directly towards the common direction, where the plain product code is used instead.
    noise[::10] = 1
    orthogonal = l2_normalize(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    return np.vstack(
        [vectors, 0.950001 * originals + np.sqrt(1 - 0.950001**2) * orthogonal]
    )


def test_vectors_with_a_common_direction_have_bounded_shuffle_and_high_recall(
    spark, tile_rows
):
    vectors = generate_near_duplicate_vectors(4000, 300)
    result = (
        find_near_duplicate_vectors(
            make_vectors(spark, list(enumerate(vectors.tolist())))
        )
        .toArrow()
        .sort_by("vec_id")
    )
    component_ids = result["component_id"].to_numpy()
    assert np.mean(component_ids[:300] == component_ids[4000:]) >= 0.95
    assert (
        result["n_links"].to_numpy() < (vectors @ vectors.T >= 0.95).sum(axis=1)
    ).all()
    assert sum(tile_rows) < 25 * len(vectors)


def test_handles_edge_case_vectors(spark):
    singletons = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *enumerate(singletons),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [-1.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    expected = [(n, 0, n, True) for n in range(len(singletons))] + [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert sort_rows(
        find_near_duplicate_vectors(make_vectors(spark, rows))
    ) == sort_rows(expected)


def test_empty_input_returns_empty_result(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()
    assert find_near_duplicate_vectors(make_vectors(spark, [])).isEmpty()
