"""Exact substring deduplication across documents, using suffix arrays.

A *window* is `min_bytes` consecutive bytes of one document. The corpus is too large to index in one
task, so identical windows are first co-located by their *anchor*, or minimizer: the minimum hash of
their shorter substrings.

1. Count the anchors. A window whose anchor occurs in no other document cannot be a repeat.
2. Shuffle the remaining windows to shards by anchor. Adjacent windows usually share an anchor and
   are sent as one *piece* of text. To avoid skew, windows with a hot anchor are partitioned
   individually by a hash of their full content.
3. Build a suffix array over each shard's pieces. Adjacent suffixes with a common prefix of
   `min_bytes` are identical windows, and all but those in the earliest document are repeats.

Hashes are only used for routing. Repeats are identified by comparing the actual bytes.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barloom.llm.arrays import (
    changes,
    dense_ranks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
    stable_argsort,
    unaligned_uint64_view,
)
from barloom.llm.batches import (
    MEGABYTE,
    to_binary_array,
    flatten_strings,
    to_list_array,
    extract_substrings,
)
from barloom.llm.blocks import BLOCK_BYTES, Blocks, Exchange
from barloom.llm.documents import passthrough_struct, select_texts, replace_text
from barloom.llm.routing import MAX_FAN_OUT, ShardRoutes, pack, build_replies, unpack
from barloom.llm.suffix_array import permuted_lcp_array, suffix_array

ARRAY_BYTES = 4 * MEGABYTE
PIECE_WINDOWS = 64
HOT_PIECE_THRESHOLD = 30_000
UNIQUE, SHARED, CROWDED = range(3)
MAX_DOC_ID = np.iinfo(np.int64).max
RESULT_FIELDS = "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"

# A run of `size` windows at offset `start` that duplicates the run at offset `source` in the same block.
COPY_DTYPE = np.dtype([("start", np.uint32), ("source", np.uint32), ("size", np.uint8)])
# A block's copy records are passed through a shard and back, then applied in this order.
COPY_COLUMNS = ("window_copies", "piece_copies")


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    crowded_pieces: int = HOT_PIECE_THRESHOLD,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Texts are compared as unmodified UTF-8 bytes. Returns one row per input row with `doc_id`,
    `n_bytes`, the maximal removed `spans` (byte offsets, end exclusive), the remaining `kept_bytes`,
    and `kept_text`, which also drops any character split by a span boundary.

    Nothing is removed from null, empty or short texts. Repeats within a document are kept, and rows
    with the same `doc_id` are not deduplicated against each other. Null ids are ordered last.
    `block_bytes` and `crowded_pieces` control task size without affecting the result, but a text longer
    than a block is still held in memory in full. With more than `max_fan_out` blocks, the shuffle
    goes through relays. Empty input returns no rows.
    """
    return _find_repeated_spans(
        select_texts(documents), min_bytes, block_bytes, crowded_pieces, max_fan_out
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace each text with `kept_text` from `find_repeats`, dropping documents emptied by deduplication."""
    spans_df = _find_repeated_spans(
        select_texts(documents, passthrough_struct(documents)),
        min_bytes,
        block_bytes,
        HOT_PIECE_THRESHOLD,
        MAX_FAN_OUT,
    )
    return replace_text(
        spans_df.filter("size(spans) = 0 OR kept_text != ''"),
        "kept_text",
        documents.columns,
    )


def _find_repeated_spans(
    texts: DataFrame,
    min_bytes: int,
    block_bytes: int,
    crowded_pieces: int,
    max_fan_out: int,
) -> DataFrame:
    if min_bytes < 8:
        raise ValueError(f"min_bytes must be at least 8, got {min_bytes}")
    blocks = Blocks.of(texts, block_bytes)
    search = _RepeatSearch(min_bytes, blocks.count, crowded_pieces)
    exchange = Exchange(blocks, blocks.count, max_fan_out)
    anchors = exchange.ask(search.list_anchors, ["tags", "counts"])
    categories = exchange.answer(anchors, search.grade_anchors, ["grades"])
    pieces = exchange.ask_again(
        categories,
        search.send_pieces,
        ["tags", "ids", "starts", "sizes", "text", *COPY_COLUMNS],
    )
    repeats = exchange.answer(
        pieces, search.judge_pieces, ["starts", "sizes", *COPY_COLUMNS]
    )
    fields = [
        *blocks.rows.drop("text", "block").schema,
        *StructType.fromDDL(RESULT_FIELDS),
    ]
    return exchange.at_blocks(repeats, search.cut_texts, StructType(fields))


class _BlockText:
    """A block's documents, concatenated in `doc_id` order."""

    def __init__(self, block: pa.Table):
        self.data, self.offsets = flatten_strings(block["text"].combine_chunks())
        self.ids = block["doc_id"].fill_null(MAX_DOC_ID).to_numpy()

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids.take(self.row_at(positions))


@dataclass(frozen=True)
class _RepeatSearch:
    """The stages of `find_repeats`, which alternate between blocks and shards."""

    window: int
    n_shards: int
    crowded_pieces: int

    def list_anchors(self, block: pa.Table) -> pa.Table:
        """Build requests containing a block's distinct anchors and their piece counts."""
        _, _, keys = self._pieces(_BlockText(block))
        keys, counts = np.unique(keys, return_counts=True)
        return ShardRoutes(keys >> 32).requests(
            block, tags=keys.astype(np.uint32), counts=counts.astype(np.uint32)
        )

    def grade_anchors(self, requests: pa.Table) -> pa.Table:
        """Classify each anchor as unique to one block, shared across blocks, or hot enough to overload a shard."""
        tags, bounds = unpack(requests["tags"], np.uint32)
        anchors, _ = dense_ranks(tags)
        n_pieces = np.bincount(anchors, unpack(requests["counts"], np.uint32)[0])
        categories = np.select(
            [n_pieces > self.crowded_pieces, np.bincount(anchors) > 1],
            [CROWDED, SHARED],
            UNIQUE,
        )
        return build_replies(
            requests, bounds, grades=categories.astype(np.uint8).take(anchors)
        )

    def send_pieces(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Build requests with a block's deduplicated candidate pieces. The first message carries the copy records."""
        text = _BlockText(block)
        starts, sizes, keys, is_hot = self._suspect_pieces(text, replies)
        first_indices, piece_copies = self._distinct(text, starts, sizes)
        regular_indices = first_indices[~is_hot[first_indices]]
        hot_indices = first_indices[is_hot[first_indices]]

        hot_starts = concat_ranges(starts[hot_indices], sizes[hot_indices])
        first_indices, window_copies = self._distinct(
            text, hot_starts, np.ones_like(hot_starts)
        )
        hot_starts = hot_starts[first_indices]
        starts = np.append(starts[regular_indices], hot_starts)
        sizes = np.append(sizes[regular_indices], np.ones_like(hot_starts))
        keys = np.append(
            keys[regular_indices],
            self._keys(_hash_at(text.data, hot_starts, self.window)),
        )

        requests = ShardRoutes(keys >> 32).requests(
            block,
            tags=keys.astype(np.uint8),
            ids=text.id_at(starts),
            starts=starts.astype(np.uint32),
            sizes=sizes.astype(np.uint8),
            text=extract_substrings(text.data, starts, sizes + self.window - 1),
        )
        for name, copies in zip(COPY_COLUMNS, (window_copies, piece_copies)):
            requests = requests.append_column(
                name, pack(copies, len(copies) * (np.arange(len(requests) + 1) > 0))
            )
        return requests

    def judge_pieces(self, requests: pa.Table) -> pa.Table:
        """Find the runs of windows in a shard's pieces that also occur in an earlier document."""
        sizes, bounds = unpack(requests["sizes"], np.uint8)
        sizes = sizes.astype(np.int64)
        doc_ids = unpack(requests["ids"], np.int64)[0]
        pieces = to_binary_array(
            unpack(requests["text"], np.uint8)[0],
            lengths_to_offsets(sizes + self.window - 1),
        )
        pieces = pieces.dictionary_encode()

        # Identical windows share a tag, so a large shard can be bucketed by tag and indexed one bucket at a time.
        buckets = unpack(requests["tags"], np.uint8)[0].astype(np.int64) % (
            pieces.dictionary.nbytes // ARRAY_BYTES + 1
        )
        offsets = lengths_to_offsets(sizes)
        bucket_order = stable_argsort(buckets)
        is_repeat = np.zeros(offsets[-1], bool)
        for start, end in pairwise(run_offsets(buckets[bucket_order])):
            indices = bucket_order[start:end]
            repeat_mask = self._repeated_windows(
                pieces.take(indices), doc_ids[indices], sizes[indices]
            )
            is_repeat[concat_ranges(offsets[indices], sizes[indices])] = repeat_mask

        run_starts, run_ends = _mask_to_spans(is_repeat, offsets)
        piece_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        starts = (
            unpack(requests["starts"], np.uint32)[0][piece_indices]
            + run_starts
            - offsets[piece_indices]
        )
        bounds = np.searchsorted(piece_indices, bounds)
        replies = build_replies(
            requests,
            bounds,
            starts=starts.astype(np.uint32),
            sizes=(run_ends - run_starts).astype(np.uint8),
        )
        for name in COPY_COLUMNS:
            replies = replies.append_column(name, requests[name])
        return replies

    def cut_texts(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Remove the repeated spans from a block's texts and return the result rows."""
        text = _BlockText(block)
        starts, ends = _mask_to_spans(self._repeat_starts(text, replies), text.offsets)
        is_removed = _spans_to_mask(len(text.data), starts, ends + self.window - 1)
        starts, ends = _mask_to_spans(is_removed, text.offsets)
        rows = text.row_at(starts)
        spans = pa.StructArray.from_arrays(
            [starts - text.offsets[rows], ends - text.offsets[rows]], ["start", "end"]
        )
        valid_utf8 = _remove_bytes(
            text,
            _spans_to_mask(
                len(text.data), *_expand_to_utf8_boundaries(text, starts, ends)
            ),
        )
        return pa.table(
            {
                **{
                    name: block[name]
                    for name in block.column_names
                    if name not in ("text", "block")
                },
                "n_bytes": np.diff(text.offsets),
                "spans": to_list_array(spans, np.bincount(rows, minlength=len(block))),
                "kept_bytes": _remove_bytes(text, is_removed),
                "kept_text": valid_utf8.view(pa.string()),
            }
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to keys with the shard id in the high 32 bits and a per-shard anchor tag in the low 32 bits."""
        return (splitmix64(hashes) % np.uint64(self.n_shards << 32)).astype(np.int64)

    def _pieces(self, text: _BlockText) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and key of each run of windows that share an anchor."""
        is_window = _spans_to_mask(
            len(text.data), text.offsets[:-1], text.offsets[1:] - self.window + 1
        )
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        batch_size = 1 << 15
        for offset in range(0, len(text.data) - self.window + 1, batch_size):
            minimizers = _compute_minimizers(
                text.data[offset : offset + batch_size + self.window - 1], self.window
            )
            positions = np.flatnonzero(
                changes(minimizers)
                | changes(is_window[offset : offset + len(minimizers)])
            )
            starts.append(offset + positions)
            anchors.append(minimizers[positions])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        sizes = (
            np.diff(starts, append=len(text.data) - self.window + 1) * is_window[starts]
        )
        n_pieces = -(-sizes // PIECE_WINDOWS)
        run_ids = parent_indices(n_pieces)
        piece_offsets = concat_ranges(0, n_pieces) * PIECE_WINDOWS
        return (
            starts[run_ids] + piece_offsets,
            np.minimum(sizes[run_ids] - piece_offsets, PIECE_WINDOWS),
            self._keys(anchors[run_ids]),
        )

    def _suspect_pieces(
        self, text: _BlockText, replies: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Filter `_pieces` to candidates whose anchor is hot or occurs in another document, and flag the hot ones."""
        starts, sizes, keys = self._pieces(text)
        anchors, first_indices = dense_ranks(keys)
        categories = ShardRoutes(keys[first_indices] >> 32).answers(
            replies["grades"], np.uint8
        )
        doc_ids = text.id_at(starts)
        shared_in_block = anchors[doc_ids != doc_ids[first_indices].take(anchors)]
        categories[shared_in_block] = np.maximum(categories[shared_in_block], SHARED)
        categories = categories.take(anchors)
        candidates = np.flatnonzero(categories != UNIQUE)
        return (
            starts[candidates],
            sizes[candidates],
            keys[candidates],
            categories[candidates] == CROWDED,
        )

    def _distinct(
        self, text: _BlockText, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate pieces by content, returning first-occurrence indices and a `COPY_DTYPE` record per duplicate."""
        content_ids = (
            extract_substrings(text.data, starts, sizes + self.window - 1)
            .dictionary_encode()
            .indices.to_numpy()
        )
        content_ids, first_indices = dense_ranks(content_ids)
        copies = np.rec.fromarrays(
            [starts, starts[first_indices][content_ids], sizes], dtype=COPY_DTYPE
        )
        return np.sort(first_indices), np.asarray(
            copies[copies["start"] != copies["source"]]
        )

    def _repeated_windows(
        self, pieces: pa.DictionaryArray, doc_ids: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Flag each window that also occurs in a piece with a smaller `doc_id`. Identical pieces are indexed once."""
        unique_codes, content_ids = np.unique(
            pieces.indices.to_numpy(), return_inverse=True
        )
        data, offsets = flatten_strings(pieces.dictionary.take(unique_codes))
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
        sentinel_rank = len(doc_ids)
        piece_min_ranks = np.full(len(unique_codes), sentinel_rank, np.int32)
        np.minimum.at(piece_min_ranks, content_ids, doc_ranks)

        suffixes = suffix_array(data)
        is_group_start = (permuted_lcp_array(data, suffixes) < self.window).take(
            suffixes
        )
        indices = np.flatnonzero(
            _spans_to_mask(len(data), offsets[:-1], offsets[1:] - self.window + 1).take(
                suffixes
            )
        )
        windows = suffixes.take(indices)
        groups = run_offsets(np.cumsum(is_group_start, dtype=np.int32).take(indices))
        min_ranks = np.repeat(piece_min_ranks, np.diff(offsets))
        min_ranks[windows] = np.repeat(
            np.minimum.reduceat(min_ranks.take(windows), groups[:-1]), np.diff(groups)
        )
        return min_ranks.take(concat_ranges(offsets[content_ids], sizes)) < np.repeat(
            doc_ranks, sizes
        )

    @staticmethod
    def _repeat_starts(text: _BlockText, replies: pa.Table) -> np.ndarray:
        """Flag the bytes at which a repeated window starts, propagating the shard results to in-block copies."""
        is_repeat = np.zeros(len(text.data), bool)
        is_repeat[
            concat_ranges(
                unpack(replies["starts"], np.uint32)[0],
                unpack(replies["sizes"], np.uint8)[0],
            )
        ] = True
        for copies, _ in (unpack(replies[name], COPY_DTYPE) for name in COPY_COLUMNS):
            is_later_doc = np.repeat(
                text.id_at(copies["start"]) > text.id_at(copies["source"]),
                copies["size"],
            )
            source_is_repeat = is_repeat[
                concat_ranges(copies["source"], copies["size"])
            ]
            is_repeat[concat_ranges(copies["start"], copies["size"])] = (
                is_later_doc | source_is_repeat
            )
        return is_repeat


def _compute_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's minimizer: the minimum hash over its substrings of about half the window size."""
    n_words = max(window_size // 16, 1)
    word_hashes = splitmix64(unaligned_uint64_view(data))
    minimizers = word_hashes[: len(word_hashes) - 8 * (n_words - 1)].copy()
    for word_index in range(1, n_words):
        minimizers *= np.uint64(0x9E3779B97F4A7C15)
        minimizers += word_hashes[8 * word_index :][: len(minimizers)]
    covered_bytes = 8 * n_words
    while covered_bytes < window_size:
        shift = min(covered_bytes - 8 * n_words + 1, window_size - covered_bytes)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        covered_bytes = covered_bytes + shift
    return minimizers


def _hash_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    words = unaligned_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = splitmix64(hashes ^ words[starts + offset])
    return hashes


def _spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside any span. `starts` must be in ascending order."""
    ends = np.minimum(
        np.maximum.accumulate(np.maximum(ends, starts)),
        np.append(starts[1:], size)[: len(starts)],
    )
    boundaries = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def _mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at `offsets`."""
    is_boundary = np.append(changes(mask), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    true_runs = np.flatnonzero(mask[boundaries[:-1]])
    return boundaries[true_runs], boundaries[true_runs + 1]


def _expand_to_utf8_boundaries(
    text: _BlockText, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each span so that both ends fall on UTF-8 character boundaries."""
    is_continuation = np.append(text.data & 0xC0 == 0x80, False)
    is_continuation[text.offsets] = False
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return starts, ends


def _remove_bytes(text: _BlockText, is_removed: np.ndarray) -> pa.Array:
    starts, ends = _mask_to_spans(is_removed, text.offsets)
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, text.offsets)
    ]
    return to_binary_array(text.data[~is_removed], text.offsets - removed_before)
