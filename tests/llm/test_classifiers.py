import math
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from barloom.llm.documents import (
    sample_distinct_labelled_texts,
    sample_labelled_documents,
)
from barloom.llm.learning import sigmoid
from barloom.llm.quality import FILTER_BYTES, Chunks, QualityNetwork
from barloom.llm.toxicity import SeverityModel, drop_toxic, fit_ordinal
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    sort_rows,
)

# Synthetic insults, keyed by severity grade.
INSULTS = {
    0: [""],
    1: ["zorkle", "Zorkles!", "blarg"],
    2: ["grumph", "GRUMPHING", "(snerd)"],
}


def labels(spark, rows, label_col):
    return spark.createDataFrame(rows, f"doc_id bigint, {label_col} int").selectExpr(
        "*", "'x' AS text", "7 AS label"
    )


def generate_low_quality_text(seed):
    """Generate synthetic text with deliberately noisy formatting."""
    words = generate_text(seed, 60).split()
    return random.Random(seed).choice(
        ["!! ".join(words).upper(), " | ".join(words), "### ".join(words)]
    )


def test_sample_respects_limit_and_returns_one_row_per_document(spark):
    docs_df = make_documents(
        spark, [*((n, "a") for n in range(50)), (1, "b"), (None, "c")]
    )
    labels_df = labels(
        spark, [*((n, 0) for n in range(1, 500)), (1, 1), (0, None), (None, 1)], "toxic"
    )
    assert sample_labelled_documents(docs_df, labels_df, "toxic", 20).count() == 20
    assert sorted(sample_labelled_documents(docs_df, labels_df, "toxic", 99).collect())[
        :2
    ] == [(1, "b", 1), (2, "a", 0)]


def test_distinct_sample_deduplicates_texts(spark):
    other_rows = [
        (500, "a"),
        (500, "a"),
        (500, "b"),
        (501, None),
        (502, ""),
        (503, "unlabelled"),
        (None, "c"),
    ]
    docs_df = make_documents(spark, [*((n, "copy") for n in range(500)), *other_rows])
    labels_df = labels(
        spark,
        [*((n, int(n == 1)) for n in range(1, 503)), (502, 1), (0, None), (None, 1)],
        "toxic",
    )
    expected = [(1, "copy", 0), (500, "a", 0), (500, "b", 0), (501, "", 1)]
    assert (
        sorted(sample_distinct_labelled_texts(docs_df, labels_df, "toxic", 4).collect())
        == expected
    )
    assert sample_distinct_labelled_texts(docs_df, labels_df, "toxic", 3).count() == 3


@pytest.mark.parametrize("size", [0, 5, 128, 129, 251, 252, 1000])
def test_chunks_cover_every_convolution_window(size):
    chunks = Chunks(pa.array(["x" * size]))
    window_starts = {
        start + offset
        for start in chunks.starts
        for offset in range(128 - FILTER_BYTES + 1)
    }
    assert (
        window_starts >= set(range(size - FILTER_BYTES + 1))
        and (chunks.symbols(slice(None)) < 256).sum() >= size
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape
        for name, values in vars(QualityNetwork.untrained(rng)).items()
    }
    network = QualityNetwork(
        **{name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    )
    texts = pa.array(
        [generate_text(1, 99).encode()[:200], generate_text(2, 99).encode()[:200]]
    )
    is_good = np.array([True, False])

    def compute_loss(**overrides):
        scores = replace(network, **overrides).probabilities(texts)
        return -np.log(np.where(is_good, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(
        Chunks(texts).symbols(slice(None)), is_good
    ).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        weights = getattr(network, name)
        central_difference = (
            compute_loss(**{name: weights + step})
            - compute_loss(**{name: weights - step})
        ) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_quality_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape
        for name, values in vars(QualityNetwork.untrained(rng)).items()
    }
    network = QualityNetwork(
        **{name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    )

    def reference_score(text):
        byte_ids, logits = list((text or "").encode()), []
        byte_ids += [256] * (128 - len(byte_ids))
        for start in [*range(0, len(byte_ids) - 128, 123), len(byte_ids) - 128]:
            windows = [
                network.embedding[byte_ids[offset : offset + 6]].ravel()
                for offset in range(start, start + 123)
            ]
            pooled = np.max([window @ network.filters for window in windows], axis=0)
            logits.append(
                np.tanh(pooled @ network.hidden + network.hidden_bias) @ network.output
            )
        return 1 / (1 + math.exp(-np.mean(logits) - network.output_bias[0]))

    rows = [
        *(
            (size, generate_text(size, 200)[:size])
            for size in (5, 127, 128, 129, 251, 700)
        ),
        *EDGE_CASE_ROWS[:6],
    ]
    scores = dict(
        make_documents(spark, rows).select("doc_id", network.score("text")).collect()
    )
    assert scores == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in rows}
    )


def test_severities_match_reference_sum_over_terms_and_stems(spark):
    weights = {("zorkle", 0): 2.0, ("blar", 4): 1.0, ("grump", 5): 3.0, ("ka", 0): -0.5}
    thresholds = [1.0, 2.5]
    hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(term.encode(), stem_length)
            for term, stem_length in weights
        ],
        np.uint64,
    )
    model = SeverityModel(
        hashes.view(np.int64), np.array([*weights.values()]), np.array(thresholds)
    )

    def reference_severity(text):
        terms = re.findall(r"[^\W_]+", (text or "").lower())
        features = {
            (term[: stem_length or None], stem_length)
            for term in terms
            for stem_length in (0, 4, 5)
        }
        score = sum(weights.get(feature, 0) for feature in features)
        return sum(1 / (1 + math.exp(threshold - score)) for threshold in thresholds)

    words = [*INSULTS[1], *INSULTS[2], "blarg-zorkle", "unzorkle", "bla", "ka"]
    rows = [
        *((n, " ".join(random.Random(n).choices(words, k=n % 5))) for n in range(100)),
        *EDGE_CASE_ROWS[:9],
    ]
    severities = dict(
        make_documents(spark, rows)
        .select("doc_id", model.rate("text")["severity"])
        .collect()
    )
    assert severities == pytest.approx(
        {doc_id: reference_severity(text) for doc_id, text in rows}
    )


def test_quality_scores_on_unseen_and_edge_case_texts(spark):
    rows = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 60))
        for n in range(400)
    ]
    labels_df = labels(
        spark,
        [(n, int(n % 4 > 0)) for n in range(250)] + [(1000, 0), (1006, 1)],
        "quality",
    )
    docs_df = make_documents(
        spark,
        [
            *rows,
            *EDGE_CASE_ROWS,
            (2000, generate_text(1, 300) + generate_low_quality_text(0) * 60),
        ],
    )
    network = QualityNetwork.train(docs_df, labels_df, steps=120, max_bytes=100_000)
    scored_rows = docs_df.select("doc_id", network.score("text")).collect()
    scores = dict(scored_rows)
    assert np.mean([(scores[n] >= 0.5) == (n % 4 > 0) for n in range(250, 400)]) >= 0.98
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[1000] == scores[1001] and scores[2000] < 0.5


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((6000, 3)) < 0.4
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 3.0])
    grades = (
        sigmoid((features @ weights)[:, None] - thresholds) > rng.random((6000, 1))
    ).sum(axis=1)
    fitted_params = fit_ordinal(*np.nonzero(features), grades, np.ones(6000), 3)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.15
    )


def test_severity_grades_on_unseen_and_edge_case_texts(spark):
    grades = {n: (0, 0, 0, 1, 2)[n % 5] for n in range(900)}
    rows = [
        (n, f"{generate_text(n, 30)} {random.Random(n).choice(INSULTS[grade])}")
        for n, grade in grades.items()
    ]
    docs_df = make_documents(
        spark, [*rows, *EDGE_CASE_ROWS, (2000, f"{generate_text(1, 30_000)} “grumphy”")]
    )
    model = SeverityModel.train(
        docs_df,
        labels(spark, [*list(grades.items())[:600], (1000, 0), (700, -1)], "toxic"),
    )
    predictions = dict(docs_df.select("doc_id", model.rate("text")).collect())
    assert [predictions[n].grade for n in range(600, 900)] == [
        grades[n] for n in range(600, 900)
    ]
    assert (
        all(abs(predictions[n].severity - grades[n]) < 0.2 for n in grades)
        and predictions[2000].grade > 0
    )
    non_toxic_rows = [row for row in rows if not grades[row[0]]] + EDGE_CASE_ROWS
    assert sort_rows(drop_toxic(docs_df, model)) == sort_rows(
        (*row, *COLLIDING_COLUMNS) for row in non_toxic_rows
    )


def test_binary_labels_are_split_into_mild_and_severe(spark):
    insults = ("", "", "", "", "", "zorkle", "blarg", "zorkle blarg snerd grumph")
    docs_df = make_documents(
        spark, [(n, f"{generate_text(n, 30)} {insults[n % 8]}") for n in range(480)]
    )
    labels_df = labels(spark, [(n, int(n % 8 > 4)) for n in range(400)], "toxic")
    predictions = dict(
        docs_df.select(
            "doc_id",
            SeverityModel.train(docs_df, labels_df, split_flagged=True).rate("text"),
        ).collect()
    )
    assert [predictions[n].grade for n in range(400, 480)] == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        2,
    ] * 10


@pytest.mark.parametrize(
    "n_copies, ending", [(160, ""), (30, " {}")], ids=["exact", "near"]
)
def test_duplicates_of_long_toxic_text_do_not_displace_insult_features(
    spark, n_copies, ending
):
    toxic_flags = {n: int(n % 5 == 0) for n in range(2000)}
    rows = [
        (n, f"{generate_text(n, 30)} {random.Random(n).choice(INSULTS[flag])}")
        for n, flag in toxic_flags.items()
    ]
    # Synthetic toxic text: many distinct filler words and a single insult.
    toxic_template = " ".join(f"w{n}" for n in range(3000)) + " zorkle" + ending
    duplicate_rows = [
        (n, toxic_template.format(n)) for n in range(5000, 5000 + n_copies)
    ]
    docs_df = make_documents(spark, rows + duplicate_rows)
    labels_df = labels(
        spark,
        [*list(toxic_flags.items())[:1500], *((n, 1) for n, _ in duplicate_rows)],
        "toxic",
    )
    model = SeverityModel.train(docs_df, labels_df)
    predictions = dict(docs_df.select("doc_id", model.rate("text")).collect())
    assert [predictions[n].grade for n in range(1500, 2000)] == [
        toxic_flags[n] for n in range(1500, 2000)
    ]
    assert all(predictions[n].grade == 1 for n, _ in duplicate_rows)
    assert len(model.features) > 3000 if ending else len(model.features) < 100


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled")]])
def test_models_trained_without_labels_return_neutral_scores(spark, rows):
    docs_df = make_documents(spark, rows)
    quality = QualityNetwork.train(docs_df, labels(spark, [], "quality")).score("text")
    severity = SeverityModel.train(
        docs_df, labels(spark, [], "toxic"), split_flagged=True
    ).rate("text")
    assert docs_df.select(quality, severity).collect() == [(0.5, (0, 0, 0))] * len(rows)
