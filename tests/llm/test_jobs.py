"""Integration tests for the jobs and the corpus pipeline on the sample tables."""

import hashlib
import re
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barloom.__main__ import main
from barloom.llm import jobs
from barloom.llm.__main__ import JOBS
from barloom.llm.documents import held_out
from barloom.workspace import materialize
from tests.llm import test_near_duplicates, test_repeats, test_secret_scan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    generate_text,
    find_connected_components,
    sort_rows,
)


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return sort_rows(
        jobs.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, rows
):
    scores = jobs.language_model_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in scores} == {
        n: zlib.crc32(b"%d" % n) % 10 == 0 for n, _ in rows
    }
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9


def test_secret_spans(spark, sample_dir, rows):
    expected = []
    for doc_id, text in rows:
        spans = test_secret_scan.reference_scan(
            text, test_secret_scan.REFERENCE_RULES[:3], whole_matches=True
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = (sum(span[1] == rule for span in spans) for rule in range(3))
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert sort_rows(jobs.secret_spans(spark, sample_dir).drop("spans")) == sort_rows(
        expected
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake test data.
    texts = [
        (1, f"é😀 Token = '{'0a' * 16}'"),
        (2, "password=1234567 secret:12345678"),
        (3, None),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    span_rows = [
        (1, 1, 0, 1, "assign:3:44,hex:12:44"),
        (2, 1, 0, 0, "assign:17:32"),
        (3, 0, 0, 0, ""),
    ]
    expected = [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in span_rows
    ]
    assert sort_rows(jobs.secret_spans(spark, str(tmp_path))) == sort_rows(expected)


def test_repeated_passages(spark, sample_dir, rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in test_repeats.reference_remove_repeats(
            rows, 50
        )
    ]
    assert sort_rows(jobs.repeated_passages(spark, sample_dir)) == sort_rows(expected)


def test_sentencepiece_encoding_round_trips(spark, sample_dir, rows):
    assert jobs.sentencepiece_ids(spark, sample_dir).filter(
        "round_trips"
    ).count() == len(rows)


def test_predicts_quality_for_held_out_documents(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        scored_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.95
    )


def test_predicts_toxicity_for_documents_with_withheld_labels(
    spark, sample_dir, tmp_path
):
    large_sample_dir = Path(sample_dir).with_name("sf0.1")
    labels = jobs.read_table(spark, str(large_sample_dir), "labels")
    labels.filter(f"NOT {held_out(folds=4)}").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(large_sample_dir / "documents.parquet")
    scores = jobs.toxicity_scores(spark, str(tmp_path)).selectExpr(
        "doc_id", "labelled", "int(toxic) AS flagged"
    )
    flag_rates = dict(
        labels.filter(held_out(folds=4))
        .join(scores, "doc_id")
        .groupBy("toxic")
        .avg("flagged")
        .collect()
    )
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.02
    train_ids = labels.filter(f"NOT {held_out(folds=4)} AND toxic IS NOT NULL").select(
        "doc_id"
    )
    assert sort_rows(scores.filter("labelled").select("doc_id")) == sort_rows(train_ids)


def test_text_duplicates(spark, sample_dir, rows):
    sets = {doc_id: test_near_duplicates.get_shingles(text) for doc_id, text in rows}
    candidates = (
        (a, b)
        for a, b in combinations(sets, 2)
        if 0.8 < len(sets[a]) / len(sets[b]) < 1.25
    )
    edges = [
        (a, b)
        for a, b in candidates
        if 185 * len(sets[a] & sets[b]) >= 85 * (len(sets[a]) + len(sets[b]))
    ]
    expected = [
        (n, len(sets[n]), min_id, n == min_id)
        for n, min_id in find_connected_components(sets, edges).items()
    ]
    assert edges and sort_rows(jobs.text_duplicates(spark, sample_dir)) == sort_rows(
        expected
    )


def test_embedding_duplicates(spark, sample_dir):
    ids, vectors = zip(
        *jobs.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    unit_vectors = test_near_duplicates.l2_normalize(np.array(vectors))
    expected = zip(
        ids, ((unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1).tolist()
    )
    assert sort_rows(
        jobs.embedding_duplicates(spark, sample_dir).select("vec_id", "n_links")
    ) == sort_rows(expected)


def test_piece_checksums_match_tokenizer_output(spark, sample_dir, rows):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
    ids = {
        n: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for n, text in rows
    }
    pieces = jobs.packing_plan(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )


def test_packing_uses_near_minimum_sequence_count(spark, sample_dir):
    plan = jobs.packing_plan(spark, sample_dir)
    n_sequences, n_tokens = plan.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert n_sequences <= n_tokens / 2048 + 2


def test_each_stage_changes_only_targeted_documents(spark, sample_dir):
    # The insults and the password are synthetic test data.
    input_rows = [
        (1, generate_text(1, 300)),
        (2, f"{generate_text(2, 40)} you stupid pathetic worthless idiot"),
        (3, apply_random_edits(generate_text(1, 300), 2, 0)),
        (4, f"{generate_text(4, 200)}.{generate_text(1, 60)}"),
        (5, f"{generate_text(5, 20)} password=notarealone"),
    ]
    docs = make_documents(spark, input_rows + EDGE_CASE_ROWS)
    expected_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), name)
        assert docs.dtypes == expected_dtypes
        stage_outputs.append(
            dict(
                docs.filter("doc_id BETWEEN 1 AND 1001")
                .select("doc_id", "text")
                .collect()
            )
        )
    input_texts = {**dict(input_rows), 1000: None, 1001: ""}
    assert stage_outputs[0] == {
        doc_id: text for doc_id, text in input_texts.items() if doc_id != 2
    }
    assert stage_outputs[1] == {
        doc_id: text for doc_id, text in input_texts.items() if doc_id not in (2, 3)
    }
    assert stage_outputs[2] == {**stage_outputs[1], 4: f"{generate_text(4, 200)}."}
    assert stage_outputs[3] == {
        **stage_outputs[2],
        5: f"{generate_text(5, 20)} password=[REDACTED]",
    }
    assert (
        corpus_pipeline.packing(spark, docs, sample_dir).filter("piece = 0").count()
        == docs.count()
    )


def test_pipeline_packs_most_documents_without_duplicates(spark, sample_dir, rows):
    pieces = corpus_pipeline.run(spark, sample_dir).select("doc_id", "piece").collect()
    texts = dict(rows)
    packed_texts = [texts[doc_id] for doc_id, piece in pieces if piece == 0]
    assert (
        0.7 * len(rows) < len(packed_texts) == len(set(packed_texts)) < 0.95 * len(rows)
    )


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_table(spark, sample_dir, name).filter("false").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_job_runs_from_cli(spark, sample_dir, tmp_path, rows):
    main(
        ["fingerprint_neighbours", sample_dir, "--save", f"{tmp_path}/saved"],
        {job.__name__: job for job in JOBS},
    )
    component_ids = dict(
        spark.read.parquet(f"{tmp_path}/saved")
        .select("doc_id", "component_id")
        .collect()
    )
    assert (
        len({(text, component_ids[doc_id]) for doc_id, text in rows})
        == len({text for _, text in rows})
        < len(rows)
    )


def test_readme_example(spark, sample_dir):
    _, _, section = (
        (Path(__file__).parents[2] / "README.md")
        .read_text()
        .partition("## Text corpora")
    )
    namespace = {"spark": spark, "data_dir": sample_dir}
    exec(re.search("```python\n(.*?)```", section, re.DOTALL)[1], namespace)
    assert namespace["sequences"].selectExpr("max(length(ids))").first()[0] == 4 * 2048
