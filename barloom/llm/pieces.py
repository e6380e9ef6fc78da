"""SentencePiece encoding and decoding by suffix-array matching.

The words in a batch are deduplicated and indexed with a suffix array. A binary search finds the range
of occurrences of each vocabulary piece, and each occurrence becomes a lattice edge from its start
offset to its end offset. The edges are sorted by position and relaxed.

BPE scores are merge ranks, so the highest-scoring path is not the model's segmentation. The correct
path is the unique one on which every pair of adjacent pieces, encoded in isolation, merges back into
the same two pieces. An edge is therefore relaxed only if its piece is compatible with the piece that
ends at its start, which yields exactly the same ids as the SentencePiece library.

A run of one repeated character has over a dozen edges per byte, so words are indexed in slices. Very
long words are split into overlapping chunks, each seeded with the pieces from the previous chunk
that extend into it.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from barloom.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from barloom.llm.batches import (
    MEGABYTE,
    to_binary_array,
    flatten_strings,
    map_in_slices,
    to_list_array,
    split_text_batches,
)
from barloom.llm.documents import select_texts
from barloom.llm.suffix_array import suffix_array
from barloom.llm.words import WordCache

SPACE_MARK = "▁"
# This byte never occurs in UTF-8, so no piece can span it.
SEPARATOR = 0xFF
SLICE_BYTES = 4 * MEGABYTE
INDEXED_BYTES = MEGABYTE // 2
STRETCH_BYTES = 1 << 14
ID_TYPE = np.dtype(np.int32)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, the token `ids` and a `round_trips` flag for lossless decoding.

    Requires a BPE model with byte fallback. The model is broadcast, so executors do not need access
    to the file. No BOS or EOS ids are added, so null and empty texts produce no ids. Duplicate rows
    and rows with a null id are encoded normally. Text containing the model's whitespace marker,
    U+2581, does not round-trip because the marker decodes to a space. Empty input returns no rows.
    Each text is held in memory in full, using about 30 bytes per input byte.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_broadcast.value)
        for batch in split_text_batches(batches, SLICE_BYTES):
            ids = model.encode(batch["text"])
            round_trips = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trips": round_trips}
            )

    return select_texts(documents).mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>, round_trips boolean"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. A null array decodes to an empty string.

    Null, control and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_broadcast.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
            )

    return encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids").mapInArrow(
        decode_batches, "doc_id bigint, text string"
    )


class PieceModel:
    """Tokenizer built from a serialized model. The library only loads it and normalises text; it never segments."""

    def __init__(self, image: bytes):
        self.library = model = sentencepiece.SentencePieceProcessor(model_proto=image)
        vocab_ids = list(range(len(model)))
        scores = model.get_score(vocab_ids)
        self.byte_ids = np.flatnonzero(model.is_byte(vocab_ids)).astype(np.int32)
        if len(self.byte_ids) != 256 or any(score % 1 for score in scores):
            raise ValueError("the model must be of the BPE kind, with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_special = np.any([check(vocab_ids) for check in special_checks], axis=0)
        tokens = (
            token.replace(SPACE_MARK, " ") for token in model.id_to_piece(vocab_ids)
        )
        self.texts = [
            "" if special else token for token, special in zip(tokens, is_special)
        ]
        ranks = {text: -score for text, score in zip(self.texts, scores) if text}
        self.is_character = np.array([len(text) == 1 for text in self.texts])
        self.no_piece = model.unk_id()
        self.adds_space = model.normalize("a") != "a"

        piece_bytes = [text.encode() for text in self.texts]
        self.searched = np.flatnonzero(~is_special).astype(np.int32)
        self.patterns = np.array([piece_bytes[piece_id] for piece_id in self.searched])
        for byte_value, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte_value])
        self.spellings = pa.array(piece_bytes)
        self.sizes = np.array([len(piece) for piece in piece_bytes], np.int32)
        self.may_follow = lru_cache(1 << 18)(
            partial(_is_compatible_pair, self.texts, ranks)
        )
        self.cache = WordCache()
        self._relax_stretch = lru_cache(64)(self._relax_stretch)

        # A word boundary lies between any two bytes that are never adjacent within a piece or UTF-8 character.
        pattern_bytes = self.patterns.view(np.uint8).reshape(len(self.patterns), -1)
        self.ends_word = np.ones((256, 256), bool)
        self.ends_word[pattern_bytes[:, :-1], pattern_bytes[:, 1:]] = self.ends_word[
            :, 0x80:0xC0
        ] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalised = [
            self.library.normalize(text or "").replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_strings(pa.array(normalised, pa.large_string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.ends_word[data[:-1], data[1:]]
        ids, offsets = self.cache.translate(data, offsets, is_boundary, self._segment)
        return to_list_array(ids.view(ID_TYPE), np.diff(offsets) // ID_TYPE.itemsize)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array(
            (self._spell(ids.values) if ids.is_valid else "" for ids in encoded),
            pa.string(),
        )

    def _spell(self, ids: pa.Array) -> str:
        ids = ids.drop_null().to_numpy()
        ids = ids[(ids >= 0) & (ids < len(self.sizes))]
        text = (
            flatten_strings(self.spellings.take(ids))[0]
            .tobytes()
            .decode(errors="replace")
        )
        return text.removeprefix(" ") if self.adds_space else text

    def _segment(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed into a binary value."""
        is_long = pc.greater(pc.binary_length(words), STRETCH_BYTES)
        short_word_ids = map_in_slices(
            self._segment_together, pc.if_else(is_long, b"", words), INDEXED_BYTES
        )
        long_word_ids = pa.array(
            map(self._segment_in_stretches, words.filter(is_long).to_pylist()),
            pa.binary(),
        )
        return pc.replace_with_mask(short_word_ids, is_long, long_word_ids)

    def _segment_in_stretches(self, word: bytes) -> bytes:
        overlap, start = self.patterns.itemsize, 0
        backpointers = np.full(len(word) + overlap, self.no_piece, ID_TYPE)
        while start < len(word):
            end = min(start + STRETCH_BYTES, len(word))
            while end < len(word) and 0x80 <= word[end] < 0xC0:
                end += 1
            carryover = backpointers[start : start + overlap].tobytes()
            backpointers[start : end + overlap] = self._relax_stretch(
                word[start : end + overlap], end - start, carryover
            )
            start = end
        ids = array("i")
        position = len(word)
        last_piece_ids = memoryview(backpointers)
        sizes = memoryview(self.sizes)
        while position:
            ids.append(last_piece_ids[position])
            position -= sizes[ids[-1]]
        return ids[::-1].tobytes()

    def _relax_stretch(
        self, text: bytes, chunk_size: int, carryover: bytes
    ) -> np.ndarray:
        """Relax the edges starting in the first `chunk_size` bytes, seeded with the `carryover` backpointers."""
        starts, piece_ids = self._edges(
            np.append(np.frombuffer(text, np.uint8), np.uint8(SEPARATOR))
        )
        depths = np.arange(chunk_size + self.patterns.itemsize, dtype=np.int32)
        in_chunk = starts < chunk_size
        return self._relax(
            starts[in_chunk],
            piece_ids[in_chunk],
            depths,
            np.frombuffer(carryover, ID_TYPE),
        )

    def _segment_together(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_strings(words)
        data = np.insert(data, offsets[1:], SEPARATOR)
        lengths = np.diff(offsets) + 1
        starts, piece_ids = self._edges(data)
        backpointers = self._relax(
            starts, piece_ids, concat_ranges(0, lengths).astype(np.int32)
        )

        ends = lengths_to_offsets(lengths)[1:] - 1
        on_path = np.zeros(len(data), bool)
        positions = ends
        while len(positions):
            on_path[positions] = True
            positions = positions - self.sizes[backpointers[positions]]
            positions = positions[backpointers[positions] != self.no_piece]
        return to_binary_array(
            backpointers[on_path].view(np.uint8),
            np.append(0, np.cumsum(on_path)[ends]) * ID_TYPE.itemsize,
        )

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece match, with byte fallback for out-of-vocabulary characters."""
        suffixes = suffix_array(data)
        lower, upper = (
            self._bound(data, suffixes, comparison)
            for comparison in (np.less, np.less_equal)
        )
        starts = suffixes.take(concat_ranges(lower, upper - lower))
        piece_ids = np.repeat(self.searched, upper - lower)
        is_character = self.is_character.take(piece_ids)
        is_unknown = data != SEPARATOR
        is_unknown[
            concat_ranges(
                starts[is_character], self.sizes.take(piece_ids[is_character])
            )
        ] = False
        unknown_positions = np.flatnonzero(is_unknown).astype(np.int32)
        return np.append(starts, unknown_positions), np.append(
            piece_ids, self.byte_ids[data[unknown_positions]]
        )

    def _bound(
        self, data: np.ndarray, suffixes: np.ndarray, comparison: np.ufunc
    ) -> np.ndarray:
        """Count, per piece, the suffixes whose same-length prefix satisfies `comparison` (vectorized binary search)."""
        width = self.patterns.itemsize
        windows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
        prefix_mask = np.arange(width) < self.sizes[self.searched, None]
        counts = np.zeros(len(self.patterns), np.int64)
        for bit in reversed(range(len(suffixes).bit_length())):
            probes = np.minimum(counts + (1 << bit), len(suffixes))
            prefixes = (
                (windows[suffixes[probes - 1]] * prefix_mask)
                .view(self.patterns.dtype)
                .ravel()
            )
            counts = np.where(comparison(prefixes, self.patterns), probes, counts)
        return counts

    def _relax(
        self,
        starts: np.ndarray,
        piece_ids: np.ndarray,
        depths: np.ndarray,
        carryover: Sequence[int] = (),
    ) -> np.ndarray:
        """Return backpointers: the id of the last piece in the segmentation ending at each position.

        `depths` gives each position's offset within its word. Edges at the same depth are relaxed as
        a batch, while the few deep edges of very long words are relaxed one at a time.
        `carryover` seeds the leading backpointers when the text continues a previous chunk.
        """
        edge_depths = depths.take(starts)
        depth_order = stable_argsort(edge_depths)
        starts, piece_ids = starts.take(depth_order), piece_ids.take(depth_order)
        ends = starts + self.sizes.take(piece_ids)
        vocab_size = len(self.sizes)
        backpointers, n_processed = np.full(len(depths), self.no_piece, np.int32), 0
        backpointers[: len(carryover)] = carryover
        for first, end in pairwise(run_offsets(edge_depths.take(depth_order))):
            if end - first < 64:
                break
            pairs = (
                backpointers.take(starts[first:end]) * np.int64(vocab_size)
                + piece_ids[first:end]
            )
            ranks, unique_indices = dense_ranks(pairs)
            is_compatible = np.fromiter(
                map(self.may_follow, pairs[unique_indices].tolist()), bool
            )
            valid_edges = first + np.flatnonzero(is_compatible.take(ranks))
            backpointers[ends.take(valid_edges)], n_processed = (
                piece_ids.take(valid_edges),
                end,
            )
        last_piece_ids = memoryview(backpointers)
        for start, end, piece_id in zip(
            *(memoryview(values[n_processed:]) for values in (starts, ends, piece_ids))
        ):
            if self.may_follow(last_piece_ids[start] * vocab_size + piece_id):
                last_piece_ids[end] = piece_id
        return backpointers


def _is_compatible_pair(texts: list[str], ranks: dict[str, float], pair: int) -> bool:
    """Check that BPE merges the characters of two pieces back into the same pieces. `pair` packs both ids."""
    left = texts[pair // len(texts)]
    right = texts[pair % len(texts)]
    if not right:
        return True
    parts = [*left, *right]
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts == [left, right] if left else parts == [right]
