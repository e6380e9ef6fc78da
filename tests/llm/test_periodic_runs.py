"""Test periodic run detection against a brute-force search over all periods."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm.periodic_runs import RunRule, collapse_runs, z_function
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, sort_rows


def reference_runs(
    words: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for all runs, trying every period and keeping the smallest for each span."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_run = lengths >= max(rule.min_words, rule.min_repeats * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped
    ).decode()


def assert_matches_reference(spark, rows, rule=RunRule()):
    expected = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = reference_runs(words, rule)
        expected.append((doc_id, len(words), runs, reference_collapse(words, runs)))
    actual = collapse_runs(make_documents(spark, rows), rule).collect()
    assert sort_rows(
        (*row[:2], list(map(tuple, row.runs)), row.collapsed) for row in actual
    ) == sort_rows(expected)
    return expected


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 5))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1)
    ]
    return (pattern * 6)[: int(len(pattern) * rng.uniform(1, 5))] + rng.choices(
        "abcd", k=rng.randint(0, 2)
    )


@given(st.lists(st.integers(0, 2), max_size=40))
def test_z_function_returns_common_prefix_lengths(items):
    def common_prefix_length(pos):
        return max(
            n for n in range(len(items) - pos + 1) if items[pos : pos + n] == items[:n]
        )

    assert z_function(items) == list(map(common_prefix_length, range(len(items))))


@pytest.mark.parametrize("rule", [RunRule(), RunRule(1, 2), RunRule(50, 4)], ids=str)
def test_nested_and_overlapping_runs(spark, small_arrow_batches, rule):
    rng, fibonacci = random.Random(1), ["a", "ab"]
    while len(fibonacci[-1]) < 3000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        fibonacci[-1],
        *(generate_nested_repeats(rng, rng.randint(1, 4)) for _ in range(300)),
    ]
    expected = assert_matches_reference(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)], rule
    )
    assert sum(len(runs) for _, _, runs, _ in expected) > 100


def test_minimum_run_length_boundary_at_every_offset(spark):
    rows = []
    for period in (1, 2, 3, 4, 7, 8, 9, 15, 16, 17, 31, 32):
        for offset in range(2 * period + 24):
            for is_short in (False, True):
                run = [
                    f"w{pos % period}" for pos in range(max(24, 3 * period) - is_short)
                ]
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            [*map(str, range(offset)), *run, *["end"] * (offset % 2)]
                        ),
                    )
                )
    assert [len(runs) for _, _, runs, _ in assert_matches_reference(spark, rows)] == [
        1,
        0,
    ] * (len(rows) // 2)


def test_matching_is_case_sensitive_and_normalizes_ascii_whitespace(spark):
    rows = [(1, "Go\tgo\n " * 12 + "stop"), (2, "a b " * 24)]
    assert assert_matches_reference(spark, rows) == [
        (1, 25, [(0, 24, 2)], "Go go stop"),
        (2, 24, [(0, 24, 1)], "a b"),
    ]


def test_edge_case_rows_and_duplicates(spark):
    repetitive_text = f"{generate_text(1, 40)} " + f"{generate_text(2, 5000)} " * 4
    duplicates = [(doc_id % 3 or None, "round and " * 30) for doc_id in range(200)]
    assert_matches_reference(
        spark, [*EDGE_CASE_ROWS, (1, repetitive_text), (1, "other " * 30), *duplicates]
    )


def test_empty_table(spark):
    assert_matches_reference(spark, [])


def test_only_candidate_texts_are_materialized(spark):
    rows = [
        (0, "again " * 100),
        *((doc_id, generate_text(doc_id, 300)) for doc_id in range(1, 50)),
    ]
    materialized = spark.read.parquet(
        *collapse_runs(make_documents(spark, rows)).inputFiles()
    )
    assert sort_rows(materialized.filter("text IS NOT NULL").select("doc_id")) == [(0,)]


def test_rule_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="two repeats"):
        RunRule(min_repeats=1)
