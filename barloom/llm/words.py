"""Word tokenization for text batches, dictionary-encoded so each distinct word is processed only once."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barloom.llm.batches import MEGABYTE, to_binary_array, flatten_strings

MAX_CACHE_BYTES = 16 * MEGABYTE


class EncodedWords(NamedTuple):
    """The flattened words of all texts, as `codes` indexing `distinct`; `lengths` is the word count per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array, *, lower: bool = True) -> EncodedWords:
    """Split each text on ASCII whitespace, lowercasing A-Z by default. A null text yields no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = pc.list_flatten(token_lists)
    row_indices = pc.list_parent_indices(token_lists)
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    lengths = np.bincount(row_indices.filter(is_word).to_numpy(), minlength=len(texts))
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in values),
        np.uint64,
        len(values),
    )


class WordCache:
    """Transforms texts word by word, caching the results for up to `MAX_CACHE_BYTES` of words across batches."""

    def __init__(self):
        self.words = self.results = pa.array([], pa.binary())

    def translate(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_boundary: np.ndarray,
        transform: Callable[[pa.Array], pa.Array],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split `flatten_strings` output into words and concatenate the binary values `transform` maps them to."""
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self.words) if self.words.nbytes <= MAX_CACHE_BYTES else 0
        encoded = pa.concat_arrays(
            [self.words[:n_cached], to_binary_array(data, boundaries)]
        ).dictionary_encode()
        self.words = encoded.dictionary
        self.results = pa.concat_arrays(
            [self.results[:n_cached], transform(self.words[n_cached:])]
        )
        output_bytes, word_offsets = flatten_strings(
            self.results.take(encoded.indices[n_cached:])
        )
        return output_bytes, word_offsets[np.searchsorted(boundaries, offsets)]
