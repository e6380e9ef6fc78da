"""An n-gram trie with Elias-Fano encoded levels and smoothed probabilities quantized to one byte.

Based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). Level n
stores the last word of each n-gram, grouped by its context, which is an entry of level n - 1.
Monotone `pointers` delimit the groups. Each group's word ids are offset by the last value of the
previous group, so the whole level is monotone as well.

Smoothing interpolates with the lower-order model, weighted by a pseudo-count m:

    P(w | h) = c(hw) / (c(h) + m)  +  m / (c(h) + m) * P(w | h without its first word)

As in Witten and Bell (1991), m is the number of distinct words that follow h. The continuations of a
unigram or a frequent context may span several shards, so those contexts use m = 4 c(h)^0.75 instead.

Each entry stores the first term as its `share` and, for use as a context, the coefficient of the
second as its `backoff`. Both depend only on the counts along one path, so a trie can be one shard of
a model.
"""

import mmap
import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import changes, dense_ranks, lengths_to_offsets
from barloom.llm.elias_fano import EliasFano

# Id used for unknown words and for padding n-grams past the end of a text.
PADDING_WORD_ID = 0

# Code k represents 10 ** (-k / 20), so the quantization error is at most 0.025 in log10.
STEPS_PER_DECADE = 20
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(10 ** (-np.arange(IMPOSSIBLE) / STEPS_PER_DECADE), 0.0)

LOOKUP_BATCH_SIZE = 1 << 14

# A multi-word context with at most this many occurrences has all its continuations in one shard.
RARE_CONTEXT_THRESHOLD = 1000


def prior_mass(context_counts: np.ndarray) -> np.ndarray:
    """Return the pseudo-count for the lower-order model. It grows sublinearly, like vocabulary size."""
    sqrt_counts = np.sqrt(np.maximum(context_counts, 1))
    return 4 * sqrt_counts * np.sqrt(sqrt_counts)


def backoff_weights(context_counts: np.ndarray) -> np.ndarray:
    mass = prior_mass(context_counts)
    return mass / (context_counts + mass)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.rint(np.log10(probabilities) * -STEPS_PER_DECADE), IMPOSSIBLE - 1
    ).astype(np.uint8)


def build_trie(
    columns: Sequence[np.ndarray], counts: np.ndarray, first_word_counts: np.ndarray
) -> bytes:
    """Build a trie and serialize it as an Arrow IPC file with one row per level.

    `columns` hold the word ids of the n-grams, which may repeat, and `counts` their frequencies.
    Lower-order counts are aggregated by prefix, except for unigram counts, which are passed in.
    """
    rows = np.flatnonzero(counts)
    contexts = np.zeros(len(rows), np.int64)
    context_counts = np.ones(1)
    levels = []
    for depth, column in enumerate(columns):
        has_word = column.take(rows) != PADDING_WORD_ID
        rows = rows[has_word]
        contexts = contexts[has_word]
        words = column.take(rows).astype(np.int64)
        entries, first_indices = dense_ranks(
            contexts * (words.max(initial=0) + 1) + words
        )
        contexts = contexts.take(first_indices)
        words = words.take(first_indices)
        entry_counts = (
            np.bincount(entries, counts.take(rows))
            if depth
            else first_word_counts.take(rows.take(first_indices))
        )
        n_continuations = np.bincount(contexts, minlength=len(context_counts))
        mass = prior_mass(context_counts)
        if depth > 1:
            mass = np.where(
                context_counts <= RARE_CONTEXT_THRESHOLD,
                np.maximum(n_continuations, 1),
                mass,
            )
            levels[-1]["backoffs"] = quantise(mass / (context_counts + mass)).tobytes()
        totals = context_counts + mass
        deltas = np.where(changes(contexts), words, np.diff(words, prepend=0))
        levels.append(
            {
                "pointers": _serialize_elias_fano(lengths_to_offsets(n_continuations)),
                "words": _serialize_elias_fano(lengths_to_offsets(deltas)),
                "shares": (
                    quantise(entry_counts / totals.take(contexts)).tobytes()
                    if depth
                    else b""
                ),
                "backoffs": b"",
            }
        )
        contexts, context_counts = entries, entry_counts

    table = pa.Table.from_pylist(levels)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class TrieLevel:
    """The n-grams of one order. `words` starts with a zero, the base offset of the first group."""

    pointers: EliasFano
    words: EliasFano
    shares: np.ndarray
    backoffs: np.ndarray

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return each (context, word) entry index, or -1, using a successor search from the group's base offset."""
        # In sorted lookups, adjacent queries often share a group, and a group often ends where the next begins.
        is_new_context = changes(contexts)
        contexts = contexts.compress(is_new_context)
        group_ids = np.cumsum(is_new_context) - 1
        starts = self.pointers.at(contexts)
        gap_indices = np.flatnonzero(np.roll(contexts, -1) != contexts + 1)
        ends = np.roll(starts, -1)
        ends[gap_indices] = self.pointers.at(contexts.take(gap_indices) + 1)
        positions, is_match = self.words.search(
            self.words.at(starts).take(group_ids) + words
        )
        return np.where(
            is_match
            & (positions > starts.take(group_ids))
            & (positions <= ends.take(group_ids)),
            positions - 1,
            -1,
        )


class Trie:
    """A trie queried directly from a memory-mapped file."""

    def __init__(self, file_descriptor: int):
        buffer = pa.py_buffer(mmap.mmap(file_descriptor, 0, access=mmap.ACCESS_READ))
        self.levels = [
            TrieLevel(
                _deserialize_elias_fano(row["pointers"]),
                _deserialize_elias_fano(row["words"]),
                _as_byte_view(row["shares"]),
                _as_byte_view(row["backoffs"]),
            )
            for row in pa.ipc.open_file(buffer).get_batch(0).to_struct_array()
        ]

    @classmethod
    def from_image(cls, serialized: bytes) -> "Trie":
        """Memory-map the output of `build_trie` through an anonymous Linux file, leaving nothing on disk."""
        with os.fdopen(os.memfd_create("trie"), "wb") as file:
            file.write(serialized)
            file.flush()
            return cls(file.fileno())

    def look_up(self, columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized share and backoff for every prefix of each n-gram, one row per prefix length.

        Each distinct prefix is searched once, in its level's sort order.
        """
        n_rows = len(columns[0])
        shares = np.full((len(columns), n_rows), IMPOSSIBLE, np.uint8)
        backoffs = np.full_like(shares, CERTAIN)
        rows, entries = np.arange(n_rows), np.zeros(n_rows, np.int64)
        for depth, (level, column) in enumerate(zip(self.levels, columns)):
            words = column.take(rows).astype(np.int64)
            prefix_ids, first_indices = dense_ranks(
                entries * (words.max(initial=0) + 1) + words
            )
            batches = np.array_split(
                first_indices, len(first_indices) // LOOKUP_BATCH_SIZE + 1
            )
            matches = np.concatenate(
                [
                    level.find(entries.take(batch), words.take(batch))
                    for batch in batches
                ]
            ).take(prefix_ids)
            rows, entries = rows.compress(matches >= 0), matches.compress(matches >= 0)
            for codes, level_codes in (
                (shares, level.shares),
                (backoffs, level.backoffs),
            ):
                if len(level_codes):
                    codes[depth][rows] = level_codes.take(entries)
        return shares, backoffs


def _serialize_elias_fano(values: np.ndarray) -> dict:
    fields = vars(EliasFano.encode(values))
    return {
        name: value.tobytes() if isinstance(value, np.ndarray) else value
        for name, value in fields.items()
    }


def _deserialize_elias_fano(serialized: pa.StructScalar) -> EliasFano:
    fields = {
        name: (
            _as_byte_view(value)
            if isinstance(value, pa.BinaryScalar)
            else value.as_py()
        )
        for name, value in serialized.items()
    }
    return EliasFano(**fields)


def _as_byte_view(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint8)
