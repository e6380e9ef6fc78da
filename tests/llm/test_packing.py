import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm.jobs import resolve_tokenizer_path
from barloom.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from barloom.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    sort_rows,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return CachingEncoder(Tokenizer.from_file(resolve_tokenizer_path(request.param)))


@given(
    texts=st.lists(
        st.one_of(st.text(), st.text("  \n\t\x1c\x85\xa0 'sé1a.,", max_size=40)),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=500)
def test_caching_encoder_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        list(ids[start:end]) for start, end in zip(offsets, offsets[1:])
    ] == expected


@given(st.lists(st.integers(1, 40), max_size=14), st.integers(0, 90))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    sums = {0}
    for length in lengths:
        sums |= {total + length for total in sums if total + length <= capacity}
    subset = solve_subset_sum(Counter(lengths), capacity)
    assert sum(subset.elements()) == max(sums) and subset <= Counter(lengths)


def test_uses_two_bins_where_best_fit_decreasing_needs_three():
    assert sum(n_bins for _, n_bins in plan_bins(Counter([5, 4, 3, 3, 3, 2]), 10)) == 2


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length + length for length in range(1, 513)}
    plan = list(plan_bins(histogram, 512))
    packed = sum(
        (
            Counter({length: n * n_bins for length, n in counts.items()})
            for counts, n_bins in plan
        ),
        Counter(),
    )
    assert packed == histogram and len(plan) < 1024


def test_pieces_and_sequences_preserve_document_tokens(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    capacity = 128
    rows = (
        [(n, generate_text(n, n % 90)) for n in range(200)]
        + [(300 + n, " a" * n) for n in (126, 127, 128, 255)]
        + EDGE_CASE_ROWS
    )
    expected = []
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        expected += [
            (doc_id, n, a, b - a, ids[a:b].tobytes())
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]

    packed = pack_pieces(
        tokenize_into_pieces(make_documents(spark, rows), path, capacity), capacity
    )
    pieces = packed.orderBy("offset").collect()
    sequences = assemble_sequences(packed).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    assert len(sequences) <= sum(piece.length for piece in pieces) // capacity + 3
    for sequence in sequences:
        sequence_pieces = [
            piece for piece in pieces if piece.sequence_id == sequence.sequence_id
        ]
        assert sequence.offsets == [
            0,
            *accumulate(piece.length for piece in sequence_pieces[:-1]),
        ]
        assert (
            sequence.ids == b"".join(piece.ids for piece in sequence_pieces)
            and len(sequence.ids) <= 4 * capacity
        )


def test_skewed_lengths_and_colliding_column_names(spark):
    lengths = [3] * 600 + random.Random(0).choices(range(1, 11), k=300)
    extra_cols = [
        f"0 AS `{name}`"
        for name in {*COLLIDING_COLUMNS, "offset", "rank", "first"} - {"length"}
    ]
    packed = pack_pieces(
        spark.createDataFrame(enumerate(lengths), "n int, length int").selectExpr(
            "*", *extra_cols
        ),
        10,
    )
    token_positions = [
        (row.sequence_id, row.offset + i)
        for row in packed.collect()
        for i in range(row.length)
    ]
    assert (
        len(set(token_positions)) == sum(lengths)
        and max(offset for _, offset in token_positions) == 9
    )


def test_empty_tables_and_invalid_lengths(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            make_documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(None,), (0,), (11,), (10,)], "length int"), 10
        )
