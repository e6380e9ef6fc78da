import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.elias_fano import EliasFano
from barloom.llm.language_model import LanguageModel, score_corpus
from barloom.llm.ngram_trie import PROBABILITIES, Trie, build_trie
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text, sort_rows

ROWS = [(n, generate_text(n % 70, 60).replace(" ka ", " of the ")) for n in range(100)]
ROWS += [
    (100 + n, " ".join(f"of the w{k}" for k in range(n, 900))) for n in range(12)
] + EDGE_CASE_ROWS
IS_HELD_OUT = "pmod(doc_id, 3) = 0"


def tokens(text):
    return [b"", *(text or "").encode().lower().split(), b""]


def reference_scores(rows, order, witten_bell=False):
    held_out = [doc_id is None or doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter()
    for words in (
        tokens(text)
        for (_, text), is_held_out in zip(rows, held_out)
        if not is_held_out
    ):
        counts.update((word,) for word in words[1:])
        counts.update(
            tuple(words[i : i + n])
            for n in range(2, order + 1)
            for i in range(len(words) - n + 1)
        )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)
    continuations = Counter(ngram[:-1] for ngram in counts)

    def quantize(probability):
        return probability and 10 ** (round(math.log10(probability) * 20) / 20)

    for (doc_id, text), is_held_out in zip(rows, held_out):
        words, baseline, score = tokens(text), 0.0, 0.0
        for i in range(1, len(words)):
            probability = (counts[(words[i],)] + 0.1) / (
                total + 0.1 * (len(unigram_counts) + 1)
            )
            baseline += math.log10(probability)
            for length in range(1, min(order, i + 1)):
                context = tuple(words[i - length : i])
                if freq := counts[context]:
                    mass = (
                        continuations[context]
                        if witten_bell or length > 1 and freq <= 1000
                        else 4 * freq**0.75
                    )
                    backoff = (
                        mass / (freq + mass)
                        if length == 1
                        else quantize(mass / (freq + mass))
                    )
                    probability = (
                        quantize(counts[(*context, words[i])] / (freq + mass))
                        + backoff * probability
                    )
            score += math.log10(min(probability, 1))
        yield doc_id, is_held_out, len(words) - 1, sum(
            (word,) in counts for word in words[1:]
        ), total, baseline, score


def assert_close(actual, expected):
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:-2] == expected_row[:-2]
        assert actual_row[-2:] == pytest.approx(expected_row[-2:], rel=1e-9)


@given(
    st.lists(st.integers(0, 2**20), max_size=80),
    st.integers(0, 40),
    st.lists(st.integers(0, 2**61), max_size=9),
)
@settings(deadline=None)
def test_elias_fano_round_trips_and_finds_successors(values, shift, extra_targets):
    values = np.sort(np.array(values, np.int64)) << shift
    encoded = EliasFano.encode(values)
    targets = np.concatenate(
        [values, values + 1, np.array([0, *extra_targets], np.int64)]
    )
    assert list(encoded.at(np.arange(len(encoded)))) == list(values)
    assert list(encoded.successor(targets)) == list(np.searchsorted(values, targets))


@pytest.mark.parametrize(
    "steps", [[0, 1], [0, 1, 900], [0] * 500 + [10**7], [1] * 3000 + [10**9]], ids=len
)
def test_elias_fano_handles_long_duplicate_runs_and_large_gaps(steps):
    values = np.cumsum(np.random.default_rng(0).choice(steps, 50_000))
    encoded = EliasFano.encode(values)
    targets = np.concatenate([values, values + 1, values // 2])
    indices, is_match = encoded.search(targets)
    assert np.array_equal(encoded.at(np.arange(len(values))), values)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_match, np.isin(targets, values))


def test_elias_fano_lookups_avoid_full_decompression():
    encoded = EliasFano.encode(np.arange(2_000_000) * 5)
    tracemalloc.start()
    successors = encoded.at(encoded.successor(np.array([0, 4_999_996])))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(successors) == [0, 5_000_000] and peak_bytes < 50_000


def test_trie_file_is_compact_and_probabilities_sum_to_one(tmp_path):
    ngrams = np.random.default_rng(0).integers(1, [20, 20, 2000], (50_000, 3))
    path = tmp_path / "trie"
    path.write_bytes(
        build_trie(
            ngrams.T, np.ones(len(ngrams)), np.bincount(ngrams[:, 0])[ngrams[:, 0]]
        )
    )
    assert path.stat().st_size < 2 * len(ngrams)
    with path.open("rb") as file:
        prob_codes, backoff_codes = Trie(file.fileno()).look_up(
            [np.full(3000, 3), np.full(3000, 7), np.arange(3000)]
        )
    assert PROBABILITIES[prob_codes[2]].sum() + PROBABILITIES[
        backoff_codes[1][0]
    ] == pytest.approx(1, abs=0.06)


@pytest.mark.parametrize(
    "order, block_bytes", [(3, 1 << 22), (3, 80_000), (2, 200_000), (5, 150_000)]
)
def test_scores_match_brute_force_regardless_of_sharding(spark, order, block_bytes):
    scores = score_corpus(
        make_documents(spark, ROWS), IS_HELD_OUT, order, block_bytes=block_bytes
    )
    assert_close(scores, reference_scores(ROWS, order))


def test_scores_match_brute_force_with_limited_fan_out(spark):
    scores = score_corpus(
        make_documents(spark, ROWS), IS_HELD_OUT, block_bytes=80_000, max_fan_out=2
    )
    assert_close(scores, reference_scores(ROWS, 3))


def test_reloaded_model_with_split_bigrams_matches_reference_scores(spark, tmp_path):
    docs = make_documents(spark, ROWS)
    model = LanguageModel.train(docs.filter(f"NOT {IS_HELD_OUT}"), block_bytes=60_000)
    assert model.layout.split_pairs["of the"] > 1
    model.save(str(tmp_path))
    scores = LanguageModel.load(spark, str(tmp_path)).score(docs).drop("held_out")
    assert_close(
        scores, [(doc_id, *rest) for doc_id, _, *rest in reference_scores(ROWS, 3)]
    )


def test_held_out_likelihood_is_no_worse_than_witten_bell(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    scores = score_corpus(docs, IS_HELD_OUT).filter("held_out").collect()
    baseline = reference_scores(
        sort_rows(docs.select("doc_id", "text")), 3, witten_bell=True
    )
    assert sum(row.score for row in scores) >= sum(
        score for _, is_held_out, *_, score in baseline if is_held_out
    )


def test_empty_corpus_and_empty_training_set(spark):
    assert score_corpus(make_documents(spark, [])).isEmpty()
    assert sort_rows(score_corpus(make_documents(spark, [(1, "a b")]), "true")) == [
        (1, True, 3, 0, 0, 0.0, 0.0)
    ]
