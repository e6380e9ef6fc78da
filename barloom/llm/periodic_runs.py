"""Detect and collapse periodic runs in text, such as repetition loops in generated output.

Periods are grouped into octaves (power-of-two ranges): 1, 2-3, 4-7 and so on. For each octave, a document
is split into overlapping tiles around evenly spaced boundaries. Tiles are distributed across the cluster
and processed independently, using Z-functions computed in both directions from the boundary (Main and
Lorentz, 1984). The resulting fragments are shuffled by document and period, then merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from barloom.functions.expressions import to_aliased_columns
from barloom.llm.arrays import (
    changes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from barloom.llm.batches import (
    MEGABYTE,
    flatten_strings,
    to_list_array,
    extract_substrings,
    split_text_batches,
)
from barloom.llm.documents import select_texts
from barloom.llm.sql import aggregate_by_key
from barloom.llm.words import EncodedWords, split_words
from barloom.workspace import materialize

SLICE_BYTES = 2 * MEGABYTE
MAX_SEED_LENGTH = 8
RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"

# Each document that may contain a run produces one row with its text and one row per tile.
TILE_FIELDS = "digest binary, doc_id bigint, text string, octave int, boundary bigint, words binary"
TILE_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "doc_id": pa.int64(),
        "text": pa.string(),
        "octave": pa.int32(),
        "boundary": pa.int64(),
        "words": pa.binary(),
    }
)


class Octave(NamedTuple):
    """Tiling parameters for periods in the range [`lowest`, 2 * `lowest`).

    In a run, at least `min_matches` consecutive words equal the word one period later. With
    boundaries spaced `step` apart, `seed` of those words immediately follow some boundary.
    """

    lowest: int
    min_matches: int

    @property
    def seed(self) -> int:
        return min(MAX_SEED_LENGTH, (self.min_matches + 1) // 2)

    @property
    def step(self) -> int:
        return self.min_matches - self.seed + 1

    @property
    def reach(self) -> int:
        """Number of words a tile extends past its boundary. The tile starts at the previous boundary."""
        return self.step + self.seed + 2 * self.lowest


@dataclass(frozen=True)
class RunRule:
    """Run thresholds: a run must span at least `min_words` words and `min_repeats` times its smallest period."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError(f"a run has at least two repeats, got {self.min_repeats}")

    def octave(self, min_period: int) -> Octave:
        return Octave(
            min_period,
            max(
                self.min_words - 2 * min_period + 1, (self.min_repeats - 1) * min_period
            ),
        )

    def octaves(self, n_words: int) -> Iterator[Octave]:
        """Return the octaves in which a text of `n_words` words can contain a run."""
        return (
            self.octave(1 << exponent)
            for exponent in range((int(n_words) // self.min_repeats).bit_length())
        )


def collapse_runs(documents: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return `doc_id`, `n_words`, the detected `runs` and the `collapsed` text for each input row.

    Words are split on ASCII whitespace, indexed from 0 and case-sensitive. Each run has a `start`,
    a `length` and its smallest `period`, and is maximal: no adjacent word extends it. Runs may overlap
    and are sorted by start, then period. `collapsed` drops the words after the first period of each
    run and joins the rest with single spaces.

    Null and empty texts have no words or runs, and empty input returns no rows. Ids may be null or
    duplicated: each row's result depends only on its text, and identical texts are solved once. A task
    holds an entire text while tiling it, using about 30 bytes of memory per input byte. The input is
    read twice so that texts without candidate tiles are neither materialized nor shuffled.
    """
    texts = select_texts(documents)
    texts_and_tiles = materialize(
        texts.mapInArrow(partial(_split_into_tiles, rule), TILE_FIELDS), "period-tiles"
    )

    tile_key = ["digest", "octave", "boundary"]
    tiles = (
        texts_and_tiles.filter("octave IS NOT NULL")
        .select(*tile_key, "words")
        .dropDuplicates(tile_key)
    )
    fragments = tiles.mapInArrow(
        partial(_solve_tiles, rule),
        "digest binary, period bigint, start bigint, end bigint",
    )
    runs = aggregate_by_key(
        _merge_fragments(fragments, rule),
        "digest",
        runs="sort_array(collect_list(struct(start, length, period)))",
    )

    output_schema = f"doc_id bigint, n_words bigint, collapsed string, runs {RUNS_TYPE}"
    tiled = (
        texts_and_tiles.filter("octave IS NULL")
        .join(runs, "digest", "left")
        .select("doc_id", "text", "runs")
    )
    untiled = texts.selectExpr("*", f"CAST(NULL AS {RUNS_TYPE}) AS runs")
    return (
        tiled.mapInArrow(_collapse_tiled, output_schema)
        .union(untiled.mapInArrow(partial(_collapse_untiled, rule), output_schema))
        .selectExpr("doc_id", "n_words", "coalesce(runs, array()) AS runs", "collapsed")
    )


def z_function(items: list[int]) -> list[int]:
    """Return the length of the longest common prefix of `items` and each of its suffixes."""
    size = len(items)
    z, left, right = [size] * size, 0, 0
    for i in range(1, size):
        length = min(z[i - left], right - i) if i < right else 0
        while i + length < size and items[length] == items[i + length]:
            length += 1
        z[i] = length
        if i + length > right:
            left, right = i, i + length
    return z


def solve_tile(
    words: list[int], boundary: int, octave: Octave
) -> Iterator[tuple[int, int, int]]:
    """Yield each candidate period with the number of matching words before and after the boundary."""
    forward_z = z_function(words[boundary:])
    n_shifts = min(2 * octave.lowest, len(forward_z))
    periods, multiples = [], set()
    for shift in range(1, n_shifts):
        if forward_z[shift] >= octave.seed and shift not in multiples:
            # A period is minimal unless its repeating unit is itself a repetition (Fine and Wilf).
            multiples.update(
                range(2 * shift, min(shift + forward_z[shift] + 1, n_shifts), shift)
            )
            if shift >= octave.lowest:
                periods.append(shift)
    if periods:
        backward_z = z_function(
            [
                *reversed(words[:boundary]),
                -1,
                *reversed(words[: boundary + periods[-1]]),
            ]
        )
        for period in periods:
            n_before = backward_z[-boundary - period]
            n_after = forward_z[period]
            if n_before + n_after >= octave.min_matches:
                yield period, n_before, n_after


def _find_candidate_boundaries(
    words: EncodedWords, rule: RunRule
) -> Iterator[tuple[Octave, np.ndarray, np.ndarray]]:
    """Yield each octave with the row and word indices of boundaries whose seed repeats at one of its periods.

    Tiles at other boundaries contain no fragments. The check is exact, so it depends only on each row's text.
    """
    word_offsets = lengths_to_offsets(words.lengths)
    max_length = words.lengths.max()
    codes = np.pad(words.codes, (0, max_length))
    for octave in rule.octaves(max_length):
        is_long_enough = words.lengths >= max(
            rule.min_words, rule.min_repeats * octave.lowest
        )
        counts = is_long_enough * (
            (words.lengths - octave.lowest - octave.seed) // octave.step + 1
        )
        rows = parent_indices(counts)
        boundaries = concat_ranges(0, counts) * octave.step
        positions = word_offsets[rows] + boundaries

        lookahead = sliding_window_view(codes, octave.lowest)[positions + octave.lowest]
        tile_ids, shifts = np.divmod(
            np.flatnonzero(lookahead == codes[positions, None]), octave.lowest
        )
        match_positions = positions[tile_ids] + octave.lowest + shifts
        in_bounds = match_positions + octave.seed <= word_offsets[rows[tile_ids] + 1]
        tile_ids = tile_ids[in_bounds]
        match_positions = match_positions[in_bounds]
        for offset in range(1, octave.seed):
            is_match = (
                codes[positions[tile_ids] + offset] == codes[match_positions + offset]
            )
            tile_ids = tile_ids[is_match]
            match_positions = match_positions[is_match]
        candidates = tile_ids[changes(tile_ids)]
        yield octave, rows[candidates], boundaries[candidates]


def _split_into_tiles(
    rule: RunRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_batch(digest: np.ndarray, **columns) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(digest), field.type) for field in TILE_SCHEMA
        }
        return pa.record_batch(
            null_columns | {"digest": digest, **columns}, TILE_SCHEMA
        )

    for batch in split_text_batches(batches, SLICE_BYTES):
        words = split_words(batch["text"], lower=False)
        candidates = list(_find_candidate_boundaries(words, rule))
        tiled_rows = np.flatnonzero(_has_tile(len(batch), candidates))
        (data, byte_offsets), digests = flatten_strings(batch["text"]), np.empty(
            len(batch), object
        )
        for row in tiled_rows:
            digests[row] = xxhash.xxh3_128_digest(
                data[byte_offsets[row] : byte_offsets[row + 1]]
            )
        yield build_batch(
            digests[tiled_rows],
            doc_id=batch["doc_id"].take(tiled_rows),
            text=batch["text"].take(tiled_rows),
        )

        word_offsets = lengths_to_offsets(words.lengths)
        itemsize = words.codes.itemsize
        for octave, all_rows, all_boundaries in candidates:
            batch_size = SLICE_BYTES // (itemsize * (octave.step + octave.reach)) + 1
            for start in range(0, len(all_rows), batch_size):
                rows = all_rows[start : start + batch_size]
                boundaries = all_boundaries[start : start + batch_size]
                tile_starts = np.maximum(boundaries - octave.step, 0)
                tile_ends = np.minimum(boundaries + octave.reach, words.lengths[rows])
                tiles = extract_substrings(
                    words.codes.view(np.uint8),
                    (word_offsets[rows] + tile_starts) * itemsize,
                    (tile_ends - tile_starts) * itemsize,
                )
                yield build_batch(
                    digests[rows],
                    octave=[octave.lowest] * len(rows),
                    boundary=boundaries,
                    words=tiles,
                )


def _has_tile(
    n_rows: int, candidates: list[tuple[Octave, np.ndarray, np.ndarray]]
) -> np.ndarray:
    has_tile = np.zeros(n_rows, bool)
    for _, rows, _ in candidates:
        has_tile[rows] = True
    return has_tile


def _solve_tiles(
    rule: RunRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find each tile's fragments: intervals [`start`, `end`) in which every word equals the word one `period` later."""
    for batch in batches:
        fragments = []
        for digest, min_period, boundary, tile in zip(*batch.to_pydict().values()):
            octave = rule.octave(min_period)
            words = np.frombuffer(tile, np.int32).tolist()
            for period, n_before, n_after in solve_tile(
                words, min(boundary, octave.step), octave
            ):
                fragments.append(
                    (digest, period, boundary - n_before, boundary + n_after)
                )
        if fragments:
            yield pa.record_batch(
                list(zip(*fragments)), names=["digest", "period", "start", "end"]
            )


def _merge_fragments(fragments: DataFrame, rule: RunRule) -> DataFrame:
    """Merge overlapping or adjacent fragments per text and period, keeping runs that meet the length thresholds."""
    window_prefix = "PARTITION BY digest, period ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        fragments.selectExpr(
            "*", f"start > max(end) OVER ({window_prefix} 1 PRECEDING) AS follows_gap"
        )
        .selectExpr(
            "*", f"count_if(follows_gap) OVER ({window_prefix} CURRENT ROW) AS stretch"
        )
        .groupBy("digest", "period", "stretch")
        .agg(
            *to_aliased_columns(
                start="min(start)", length="max(end) - min(start) + period"
            )
        )
        .filter(f"length >= greatest({rule.min_words}, {rule.min_repeats} * period)")
    )


def _collapse_tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        yield _collapse_batch(batch, split_words(batch["text"], lower=False))


def _collapse_untiled(
    rule: RunRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        words = split_words(batch["text"], lower=False)
        yield _collapse_batch(batch, words).filter(
            ~_has_tile(len(batch), list(_find_candidate_boundaries(words, rule)))
        )


def _collapse_batch(batch: pa.RecordBatch, words: EncodedWords) -> pa.RecordBatch:
    word_offsets = lengths_to_offsets(words.lengths)
    keep_mask = np.ones(len(words.codes), bool)
    for row, run in zip(
        pc.list_parent_indices(batch["runs"]).to_pylist(),
        pc.list_flatten(batch["runs"]).to_pylist(),
    ):
        run_start = word_offsets[row] + run["start"]
        keep_mask[run_start + run["period"] : run_start + run["length"]] = False
    retained_words = to_list_array(
        words.distinct.take(words.codes[keep_mask]),
        np.diff(lengths_to_offsets(keep_mask)[word_offsets]),
    )
    collapsed = pc.binary_join(retained_words, pa.scalar(" ", words.distinct.type))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.lengths,
            "collapsed": collapsed,
            "runs": batch["runs"],
        }
    )
