"""Tokenize documents with a `tokenizers` file and split the ids into pieces that fit a training sequence."""

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from barloom.llm.batches import (
    MEGABYTE,
    to_binary_array,
    flatten_strings,
    split_text_batches,
)
from barloom.llm.documents import select_texts
from barloom.llm.words import WordCache

ID_TYPE = np.dtype("<u4")
WORDS_PER_CALL = 64


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the result into pieces of at most `max_length` ids.

    Only longer documents are split, and only their first piece may be shorter than `max_length`.
    Each row has `doc_id`, the index `piece`, `start` (token offset in the document), `length`, and
    `ids` as little-endian unsigned 32-bit integers. A null or empty text yields only `eos_id`.
    Duplicate rows and rows with a null id are tokenized too. Executors do not need access to the
    tokenizer file. Empty input returns no rows. Each text is held in task memory in full,
    regardless of length.
    """
    if max_length < 1:
        raise ValueError(f"capacity must be positive, got {max_length}")
    # Each tokenizer instance leaks a cache in its process, so broadcast one for all of a worker's tasks to share.
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer.value)
        for batch in split_text_batches(batches, 2 * MEGABYTE):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            n_ids = np.diff(offsets) + 1
            n_pieces = -(-n_ids // max_length)
            rows = parent_indices(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            ends = n_ids[rows] - (n_pieces[rows] - 1 - piece_indices) * max_length
            lengths = np.minimum(ends, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids.view(np.uint8),
                        lengths_to_offsets(lengths) * ID_TYPE.itemsize,
                    ),
                }
            )

    return select_texts(documents).mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class CachingEncoder:
    """Encodes texts with a word-level cache, so each distinct word is tokenized only once.

    Caching requires a plain byte-level tokenizer: splitting or joining texts at `_safe_split_mask`
    boundaries does not change its ids, and its tokens cover every byte. Other tokenizers bypass the cache.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.is_plain = _is_plain_byte_level(tokenizer)
        self.token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        self.cache = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        data, offsets = flatten_strings(texts)
        if not self.is_plain:
            return self._tokenize(data, offsets)
        ids, offsets = self.cache.translate(
            data, offsets, _safe_split_mask(data), self._ids_of
        )
        return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value. Words are joined to amortize per-call overhead."""
        data, offsets = flatten_strings(words)
        is_joined = _safe_split_mask(data)[offsets] & (
            np.arange(len(offsets)) % WORDS_PER_CALL > 0
        )
        ids, _ = self._tokenize(data, offsets[~is_joined])
        id_offsets = np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        return to_binary_array(ids.view(np.uint8), id_offsets * ID_TYPE.itemsize)

    def _tokenize(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, id_offsets = array("I"), [0]
        for text in to_binary_array(data, offsets).view(pa.string()).to_pylist():
            ids.fromlist(
                self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            id_offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(id_offsets)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or re.search("[^!-~]|[.,]", token.content)
            for token in added_tokens
        )
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to `len(data)` marking where the byte-level pre-tokenizer always splits.

    It splits where whitespace follows non-whitespace, and where a full stop or comma follows a letter.
    """
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    # Visible ASCII and the characters from U+00C0 to U+07FF are never whitespace.
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_visible & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[2:-1] |= is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    return is_boundary
