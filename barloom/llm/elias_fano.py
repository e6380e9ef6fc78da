"""Elias-Fano encoding of non-decreasing integers, searchable without decompression.

Based on Vigna, "Quasi-Succinct Indices" (2013). The low `width` bits of each value are stored
verbatim. The high part is unary-coded: the i-th value sets bit `high + i + 1`. This takes about
2 + log2(largest / count) bits per value. The positions of every 64th one and every 64th zero are
also stored, so a lookup reads only a few words and never unpacks the sequence.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from barloom.llm.arrays import unaligned_uint64_view

SAMPLE_SHIFT = 6
# A 64-bit load from the byte containing a bit position yields at least this many bits starting at that position.
WORD_BITS = 56
MAX_SCAN_WORDS = 5

BYTE_ONES = 0x01010101010101
BYTE_TOPS = 0x80808080808080
# Entry 8 * byte + rank is the position of the set bit with that rank in that byte.
SELECT_IN_BYTE_TABLE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of `length` values up to `largest`. Its byte arrays may be views of a memory-mapped file."""

    length: int
    largest: int
    width: int
    low: np.ndarray
    high: np.ndarray
    zero_samples: np.ndarray
    one_samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode up to a billion non-decreasing values."""
        length = len(values)
        largest = int(values.max(initial=0))
        width = min(max((largest // max(length, 1)).bit_length() - 1, 0), WORD_BITS)
        bits = np.zeros((largest >> width) + length + 3, bool)
        ones = (values >> width) + np.arange(1, length + 1)
        bits[ones] = True
        zeros = np.flatnonzero(~bits)
        samples = (
            positions[:: 1 << SAMPLE_SHIFT].astype("<u4").view(np.uint8)
            for positions in (zeros, ones)
        )
        high = np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8))

        low_parts = (values & (1 << width) - 1).astype(np.uint64)
        offsets = np.arange(length) * width
        shifts = (offsets & 63).astype(np.uint64)
        low = np.zeros(length * width // 64 + 2, "<u8")
        np.add.at(low, offsets >> 6, low_parts << shifts)
        np.add.at(
            low[1:], offsets >> 6, low_parts >> np.uint64(1) >> np.uint64(63) - shifts
        )
        return cls(length, largest, width, low.view(np.uint8), high, *samples)

    def __len__(self) -> int:
        return self.length

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        return (self._select(1, indices) - indices - 1) << self.width | self._low_at(
            indices
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        return self.search(targets)[0]

    def search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `successor` index of each target and whether it is an exact match.

        The zeros in the unary part delimit the bucket of values that share the target's high part.
        That bucket is then binary-searched on the low bits.
        """
        highs = np.minimum(targets >> self.width, (self.largest >> self.width) + 1)
        delimiters = self._select(0, highs)
        bucket_words = self._word_at(1, delimiters + 1)
        bucket_sizes = np.bitwise_count(bucket_words & ~(bucket_words + 1))
        indices = delimiters - highs
        ends, oversized = indices + bucket_sizes, np.flatnonzero(
            bucket_sizes == WORD_BITS
        )
        ends[oversized] = self._select(0, highs[oversized] + 1) - highs[oversized] - 1

        is_equal, pending = np.zeros(len(targets), bool), np.flatnonzero(bucket_sizes)
        starts, ends, lows = (
            values.take(pending)
            for values in (indices, ends, targets & (1 << self.width) - 1)
        )
        while len(pending):
            mids = (starts + ends) >> 1
            mid_lows = self._low_at(mids)
            is_equal[pending.compress(mid_lows == lows)] = True
            is_below = mid_lows < lows
            starts += is_below * (mids + 1 - starts)
            ends = mids + is_below * (ends - mids)
            indices[pending] = starts
            active = np.flatnonzero(starts < ends)
            pending, starts, ends, lows = (
                values.take(active) for values in (pending, starts, ends, lows)
            )
        return indices, is_equal

    def _low_at(self, indices: np.ndarray) -> np.ndarray | int:
        return (
            _read_bits(self.low, indices * self.width) & (1 << self.width) - 1
            if self.width
            else 0
        )

    def _word_at(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Return a bitmask of where the unary part equals `bit`, starting at each position."""
        words = _read_bits(self.high, positions)
        return (words if bit else ~words) & (1 << WORD_BITS) - 1

    def _samples(self, bit: int) -> np.ndarray:
        return (self.one_samples if bit else self.zero_samples).view("<u4")

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the `bit` with each zero-based rank, scanning by word from the preceding sample."""
        positions = self._samples(bit)[ranks >> SAMPLE_SHIFT].astype(np.int64)
        remaining = ranks & (1 << SAMPLE_SHIFT) - 1
        words = self._word_at(bit, positions)
        pending = np.flatnonzero(remaining >= np.bitwise_count(words))
        for n_words in count(1):
            if not len(pending):
                return positions + _select_in_word(words, remaining)
            if n_words == MAX_SCAN_WORDS:
                next_positions, next_remaining = self._jump(bit, ranks.take(pending))
            else:
                next_positions = positions.take(pending) + WORD_BITS
                next_remaining = remaining.take(pending) - np.bitwise_count(
                    words.take(pending)
                )
            next_words = self._word_at(bit, next_positions)
            positions[pending], remaining[pending], words[pending] = (
                next_positions,
                next_remaining,
                next_words,
            )
            pending = pending.compress(next_remaining >= np.bitwise_count(next_words))

    def _jump(self, bit: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Skip long runs of the opposite bit: return its last sample before each target and the remaining ranks."""
        opposite_samples = self._samples(1 - bit)
        indices = np.zeros_like(ranks)
        for power in reversed(range(len(opposite_samples).bit_length())):
            probes = np.minimum(indices + (1 << power), len(opposite_samples) - 1)
            indices = np.where(
                opposite_samples[probes] - (probes << SAMPLE_SHIFT) <= ranks,
                probes,
                indices,
            )
        starts = opposite_samples[indices].astype(np.int64)
        return starts, ranks - starts + (indices << SAMPLE_SHIFT)


def _read_bits(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return unaligned_uint64_view(data)[positions >> 3].view(np.int64) >> (positions & 7)


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of each word's set bit of the given rank, using cumulative popcounts to find its byte."""
    counts = words - (words >> 1 & 0x55 * BYTE_ONES)
    counts = (counts & 0x33 * BYTE_ONES) + (counts >> 2 & 0x33 * BYTE_ONES)
    cumulative = (counts + (counts >> 4) & 0x0F * BYTE_ONES) * BYTE_ONES
    shifts = (
        np.bitwise_count(
            (ranks * BYTE_ONES | BYTE_TOPS) - cumulative & BYTE_TOPS
        ).astype(np.int64)
        << 3
    )
    return shifts + SELECT_IN_BYTE_TABLE.take(
        ((words >> shifts & 0xFF) << 3) + ranks - (cumulative << 8 >> shifts & 0xFF)
    )
