import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.jobs import resolve_tokenizer_path
from barloom.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, sort_rows


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(Path(path).read_bytes())


@given(
    texts=st.lists(
        st.one_of(st.text(), st.text(" ▁\n=-*aeinst", max_size=90)),
        min_size=8,
        max_size=20,
    )
)
@settings(deadline=None, max_examples=25)
def test_token_ids_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encoding_matches_sentencepiece_across_full_vocabulary(model, library):
    pieces = random.Random(0).sample(model.texts, len(model.texts))
    texts = ["".join(pieces[i : i + 50]) for i in range(0, len(pieces), 50)] + [
        " " * n + "x" for n in range(70)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_chunked_encoding_of_long_words_matches_sentencepiece(
    path, library, monkeypatch
):
    monkeypatch.setattr("barloom.llm.pieces.STRETCH_BYTES", 37)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(alphabet, k=150))
        for alphabet in ("-=", "aeinst", "оеанит", " ")
    ]
    texts.append("é" * 99 + "😀")
    assert PieceModel(Path(path).read_bytes()).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_peak_memory_is_bounded_for_long_single_character_run(path, library):
    text = " " * 8_000_003 + "x"
    model = PieceModel(Path(path).read_bytes())
    model.encode(pa.array([text[-50_000:]]))
    tracemalloc.start()
    ids = model.encode(pa.array([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.to_pylist() == [library.encode(text)] and peak_bytes < 30 * len(text)


def test_edge_case_rows_round_trip(spark, path, library):
    encoded = encode_pieces(make_documents(spark, EDGE_CASE_ROWS), path).cache()
    assert sort_rows(encoded) == sort_rows(
        (doc_id, library.encode(text or ""), True) for doc_id, text in EDGE_CASE_ROWS
    )
    assert sort_rows(decode_pieces(encoded, path)) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert decode_pieces(encode_pieces(make_documents(spark, []), path), path).isEmpty()


def test_decode_skips_null_special_and_out_of_range_ids(model, library):
    ids = pa.array(
        [
            None,
            [1, *library.encode("hi"), None, -4, 99_999, 2],
            [library.piece_to_id("<0xFF>")],
        ]
    )
    assert model.decode(ids).to_pylist() == ["", "hi", "�"]
    assert model.encode(pa.array([None, ""], pa.string())).to_pylist() == [[], []]
