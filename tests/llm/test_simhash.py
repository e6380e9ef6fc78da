import random
from itertools import permutations

import numpy as np
import pytest

from barloom.llm.simhash import compute_fingerprints, find_hamming_neighbours
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    generate_text,
    find_connected_components,
    sort_rows,
)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_each_bit_is_weighted_majority_of_term_hashes(spark):
    text = f"{generate_text(1, 200)} Again  again\nagain"
    words = text.lower().split()
    terms = spark.createDataFrame(
        list(zip(words, [*words[1:], None])), "word string, next string"
    )
    votes = [
        (row.hash, len(f"{row.word}{row.next or ''}".encode()))
        for row in terms.selectExpr("*", "xxhash64(word, next) AS hash").collect()
    ]
    margins = (
        sum(weight if term_hash >> bit & 1 else -weight for term_hash, weight in votes)
        for bit in range(64)
    )
    expected = sum(1 << bit for bit, margin in enumerate(margins) if margin > 0)
    assert (
        compute_fingerprints(make_documents(spark, [(1, text)])).first().fingerprint
        % 2**64
        == expected
    )


def test_hamming_distance_separates_near_duplicates_from_unrelated_texts(spark):
    texts = [generate_text(n, 400) for n in range(30)]
    rows = [
        *enumerate(texts),
        *((100 + n, apply_random_edits(text, 2, n)) for n, text in enumerate(texts)),
    ]
    fingerprints = dict(compute_fingerprints(make_documents(spark, rows)).collect())
    assert (
        np.mean(
            [
                hamming_distance(fingerprints[n], fingerprints[100 + n])
                for n in range(30)
            ]
        )
        < 4
    )
    assert (
        min(hamming_distance(fingerprints[n], fingerprints[n + 1]) for n in range(29))
        > 16
    )


def test_handles_edge_case_rows_without_python_udfs(spark):
    result = compute_fingerprints(make_documents(spark, EDGE_CASE_ROWS))
    fingerprints = dict(result.collect())
    assert set(fingerprints) == {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    assert fingerprints[1000] == fingerprints[1001] == fingerprints[1002] == 0
    assert (
        fingerprints[1003] == fingerprints[1004] != 0
        and fingerprints[1010] == fingerprints[None]
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    assert find_hamming_neighbours(
        compute_fingerprints(make_documents(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("radius, bucket_rows", [(3, 512), (3, 12), (0, 512), (5, 512)])
def test_neighbours_match_brute_force_regardless_of_bucket_size(
    spark, radius, bucket_rows
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = [
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for n in range(240)
    ]
    fingerprints = {n: value - 2**63 for n, value in enumerate(values)}
    edges = [
        (a, b)
        for a, b in permutations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    component_ids = find_connected_components(fingerprints, edges)
    expected = [
        (n, fingerprints[n], sum(a == n for a, _ in edges), component_ids[n])
        for n in fingerprints
    ] + [(999, None, 0, 999)]
    df = spark.createDataFrame(
        [*fingerprints.items(), (999, None)], "doc_id bigint, fingerprint bigint"
    )
    assert sort_rows(
        find_hamming_neighbours(df, radius, bucket_rows=bucket_rows)
    ) == sort_rows(expected)
