import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.repeats import find_repeats, remove_repeats
from barloom.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    generate_text,
    sort_rows,
)


def reference_remove_repeats(rows, window):
    ranked = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked):
        for pos in range(len(data) - window + 1):
            min_rank_by_window.setdefault(data[pos : pos + window], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked):
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if min_rank_by_window[data[pos : pos + window]] < rank:
                removal_mask[pos : pos + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@given(
    st.one_of(
        st.binary(min_size=1, max_size=60),
        st.text("ab\0", min_size=1, max_size=200).map(str.encode),
    )
)
@settings(deadline=None, max_examples=300)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert list(order) == sorted(range(len(text)), key=lambda pos: text[pos:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(order, order[1:])
    ]
    assert list(permuted_lcp_array(data, order)[order]) == [0, *expected_lcp]


def test_suffix_array_recurses_on_large_alphabets_and_long_repeats():
    text = (generate_text(1, 3000) * 2 + generate_text(2, 500)).encode() + bytes(
        range(256)
    )
    assert list(suffix_array(np.frombuffer(text, np.uint8))) == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@pytest.mark.parametrize(
    "window, sizes",
    [
        (50, {}),
        (50, {"block_bytes": 50_000}),
        (50, {"block_bytes": 90_000, "crowded_pieces": 5}),
        (50, {"block_bytes": 50_000, "crowded_pieces": 5, "max_fan_out": 2}),
        (13, {}),
    ],
)
def test_repeats_match_reference_regardless_of_partitioning(spark, window, sizes):
    line = generate_text(0, 14)
    rows = [
        (n, f"{generate_text(n, 30)} {line} {generate_text(-n, 9)}\n{line}")
        for n in range(1, 40)
    ]
    rows += [
        (200 - n, apply_random_edits(generate_text(99, 120), n % 5, n))
        for n in range(60)
    ] + EDGE_CASE_ROWS
    result = find_repeats(make_documents(spark, rows), window, **sizes).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.spans],
            bytes(row.kept_bytes),
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, window))


def test_identical_rows_across_blocks_are_not_deduplicated_against_each_other(spark):
    rows = [
        (1, generate_text(1, 20)),
        *[(2, f"{generate_text(2, 40)} {generate_text(1, 20)}")] * 60,
        (3, generate_text(2, 40)),
    ]
    cleaned = remove_repeats(make_documents(spark, rows), block_bytes=8_000).selectExpr(
        "doc_id", "binary(text)"
    )
    expected = [
        (doc_id, kept_bytes)
        for doc_id, _, _, kept_bytes in reference_remove_repeats(rows, 50)
        if kept_bytes
    ]
    assert sort_rows(
        (doc_id, bytes(kept_bytes)) for doc_id, kept_bytes in cleaned.collect()
    ) == sort_rows(expected)


def test_matches_require_full_window_within_one_document(spark):
    text = "".join(map(chr, range(40, 126)))
    rows = [(1, text[:30]), (2, text[30:]), (3, text[:79]), (4, text[31:81])]
    kept_text_by_id = {
        row.doc_id: row.kept_text
        for row in find_repeats(make_documents(spark, rows)).collect()
    }
    assert kept_text_by_id == {**dict(rows), 4: ""}


def test_removal_preserves_schema_and_utf8_boundaries(spark):
    passage = "x" * 25 + "y" * 25
    rows = [(1, f"{passage}é"), (2, f"ab{passage}èz"), (3, passage), (4, None), (5, "")]
    documents = make_documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    cleaned = remove_repeats(documents)
    assert cleaned.dtypes == documents.dtypes
    expected = [(1, f"{passage}é", 51), (2, "abz", 3), (4, None, None), (5, "", 0)]
    assert sort_rows(cleaned) == [
        (doc_id, text, *COLLIDING_COLUMNS, n_chars)
        for doc_id, text, n_chars in expected
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_or_short_input_has_no_spans(spark, rows):
    assert [
        row.spans for row in find_repeats(make_documents(spark, rows)).collect()
    ] == [[]] * len(rows)
