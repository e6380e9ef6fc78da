"""Test license detection against naive phrase search and a reference Levenshtein implementation."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barloom.llm.jobs import license_labels, read_table
from barloom.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES, LicenseTemplate
from barloom.llm.licenses import edit_distances, find_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, sort_rows

PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def reference_tokenize(text: str | None) -> list[str]:
    normalized = "".join(
        (c.lower() if c.isalnum() else " ") if c.isascii() else c for c in text or ""
    )
    return re.findall("[^ ]+", normalized)


def find_phrase_positions(words: list[str], phrase: list[str]) -> list[int]:
    return [
        i
        for i, word in enumerate(words)
        if word == phrase[0] and words[i : i + len(phrase)] == phrase
    ]


def reference_edit_distances(pattern: list, words: list, anchored: bool) -> list[int]:
    column = list(range(len(pattern) + 1))
    distances = []
    for word in words:
        prev_column = column
        column = [column[0] + anchored]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (word != pattern_word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        distances.append(column[-1])
    return distances


def assert_base_columns(result, rows):
    expected = []
    for doc_id, text in rows:
        words = reference_tokenize(text)
        matches = [
            (i, label)
            for label, phrase in PHRASES.items()
            for i in find_phrase_positions(words, phrase.split())
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    assert sort_rows(row[:6] for row in result) == sort_rows(expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in result
    )
    assert all(row.score == (1 if row.labels else 0) for row in result)


@given(
    st.lists(st.sampled_from("abc"), min_size=1),
    st.lists(st.sampled_from(["a", "b", "c", None])),
    st.booleans(),
)
def test_bit_parallel_edit_distances_match_reference(pattern, words, anchored):
    assert list(
        edit_distances(pattern, words, anchored=anchored)
    ) == reference_edit_distances(pattern, words, anchored)


def test_reports_span_for_every_exact_match(spark):
    rng = random.Random(0)
    templates = [
        LicenseTemplate("x", "a b a b a"),
        LicenseTemplate("y", "b b b"),
        LicenseTemplate("z", "b a b b"),
    ]
    rows = [(doc_id, " ".join(rng.choices("ab", k=doc_id))) for doc_id in range(80)]
    spans_by_doc = dict(
        find_licenses(make_documents(spark, rows), templates)
        .select("doc_id", "spans")
        .collect()
    )
    for doc_id, text in rows:
        expected = [
            (start, start + len(template.words), template_id, template.label, 1.0)
            for template_id, template in enumerate(templates)
            for start in find_phrase_positions(text.split(), template.words)
        ]
        assert list(map(tuple, spans_by_doc[doc_id])) == sorted(expected)


def test_edited_notices_match_iff_within_tolerance(spark):
    rng = random.Random(0)
    notice = LicenseTemplate("own", generate_text(0, 60), tolerance=0.2)
    rows = []
    for doc_id in range(150):
        words = list(notice.words)
        for _ in range(doc_id % 20):
            i = rng.randrange(len(words))
            words[i : i + 1] = rng.choice([[], ["other"], ["other", words[i]]])
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id + 1, doc_id % 7),
                        *words,
                        generate_text(doc_id + 500, doc_id % 5),
                    ]
                ),
            )
        )
    docs = make_documents(spark, rows)
    full_context_spans, default_spans = (
        dict(
            find_licenses(docs, [notice], **options).select("doc_id", "spans").collect()
        )
        for options in ({"context_words": 60}, {})
    )
    for doc_id, text in rows:
        words = reference_tokenize(text)
        distance = min(reference_edit_distances(notice.words, words, anchored=False))
        assert [span.similarity for span in full_context_spans[doc_id]] == [
            1 - distance / 60
        ] * (distance <= 12)
        for span in full_context_spans[doc_id]:
            assert (
                reference_edit_distances(
                    notice.words, words[span.start : span.end], anchored=True
                )[-1]
                == distance
            )
        assert all(
            span.similarity <= 1 - distance / 60 for span in default_spans[doc_id]
        )
        assert default_spans[doc_id] or distance > 10


def test_distinguishes_notices_of_similar_licenses(spark):
    def format_as_edited_comment(notice):
        words = notice.text.split()
        return "\n".join(f"# {word}" for word in [*words[:4], "INSERTED", *words[4:]])

    rows = [
        (i, f"{generate_text(i, 20)}\n{format_as_edited_comment(notice)}")
        for i, notice in enumerate(NOTICE_TEMPLATES)
    ]
    for doc_id, _, spans in find_licenses(make_documents(spark, rows)).collect():
        notice = NOTICE_TEMPLATES[doc_id]
        assert {span.label for span in spans} == {notice.label}
        assert (20, 21 + len(notice.words), TEMPLATES.index(notice)) in [
            span[:3] for span in spans
        ]


def test_scattered_or_reordered_notice_fragments_do_not_match(spark):
    (notice,) = (notice for notice in NOTICE_TEMPLATES if notice.label == "mit")
    chunks = [" ".join(notice.words[i : i + 6]) for i in range(0, len(notice.words), 6)]
    rows = [
        (1, f" {generate_text(1, 8)} ".join(chunks)),
        (2, " ".join(reversed(chunks))),
        (3, f"{chunks[0]} " * 200),
    ]
    rows.append((4, f"{rows[2][1]} {notice.text} {notice.text} {rows[2][1]}"))
    result_df = find_licenses(make_documents(spark, rows)).selectExpr(
        "doc_id", "spans.start"
    )
    assert sort_rows(result_df) == [
        (1, []),
        (2, []),
        (3, []),
        (4, [1200, 1200 + len(notice.words)]),
    ]


def test_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "CC-BY-NC cc_by_nc CC BY NC"),
        (1, "UNDER\x00the\nMIT (License); Apache License, Version 2.0"),
        (
            2,
            "under the mit licenses, apache license version 20, cc by nc, écc by nc, under the mİt license",
        ),
        (3, "cc by"),
        (4, "cc by nc " * 5000),
        *(
            (doc_id % 2 or None, "Released under the MIT License.")
            for doc_id in range(100)
        ),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_base_columns(license_labels(spark, str(tmp_path)).collect(), rows)
    assert find_licenses(make_documents(spark, [])).isEmpty()


def test_license_labels_on_sample_corpus(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    result = license_labels(spark, sample_dir).collect()
    assert_base_columns(result, texts.items())
    for label, line in (
        ("gpl-3", "General Public License, version 3"),
        ("all-rights-reserved", "All rights reserved"),
    ):
        labelled_ids = {row.doc_id for row in result if label in row.labels.split(",")}
        assert (
            labelled_ids
            == {doc_id for doc_id, text in texts.items() if line in text}
            != set()
        )


@pytest.mark.parametrize(
    "template",
    [
        LicenseTemplate("short", "MIT license"),
        LicenseTemplate("loose", generate_text(0, 30), 0.4),
    ],
)
def test_rejects_templates_too_short_or_too_tolerant_for_voting(spark, template):
    with pytest.raises(ValueError, match="too short or too tolerant"):
        find_licenses(make_documents(spark, []), [template])
