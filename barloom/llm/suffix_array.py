"""Suffix arrays by induced sorting (SA-IS), and permuted longest common prefix (PLCP) arrays.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
A suffix is *S-type* (smaller) if it sorts before the next suffix, and *L-type* otherwise. An *LMS*
(leftmost S-type) suffix is an S-type suffix preceded by an L-type one. The end of the text sorts
before every symbol.
"""

import numpy as np

from barloom.llm.arrays import (
    changes,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    unaligned_uint64_view,
)

# Marks a slot that the current pass has yet to fill. Slots that it skips hold 0, the only suffix
# that induces no other.
PENDING = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, for fewer than 2**31 small non-negative integers."""
    if len(symbols) < 2:
        return np.arange(len(symbols), dtype=np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(symbols, is_s_type)
    if len(lms_positions) > 1:
        initial_order = buckets.induce(
            lms_positions.take(stable_argsort(symbols.take(lms_positions)))
        )
        lms_by_substring = initial_order[is_lms.take(initial_order)]
        del initial_order
        ranks = _rank_lms_substrings(symbols, lms_positions, lms_by_substring)
        all_unique = ranks.max() == len(ranks) - 1
        lms_positions = (
            lms_by_substring if all_unique else lms_positions.take(suffix_array(ranks))
        )
    return buckets.induce(lms_positions)


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's common prefix length in bytes with its predecessor in `order`.

    A pair is reducible if it is the previous pair advanced by one byte, making its length one less.
    Only irreducible pairs are compared directly.
    """
    size = len(data)
    predecessors = np.empty(size, np.int32)
    predecessors[order[1:]], predecessors[order[:1]] = order[:-1], size
    is_irreducible = np.ones(size + 1, bool)
    np.not_equal(predecessors[1:], predecessors[:-1] + 1, out=is_irreducible[1:size])
    bucket_starts = np.unique(lengths_to_offsets(np.bincount(data)))[:-1]
    is_irreducible[order[bucket_starts] + 1] = True
    starts = np.flatnonzero(is_irreducible[:size]).astype(np.int32)
    prev_starts = predecessors.take(starts)
    match_ends = np.zeros(size, np.int32)
    match_ends[starts] = starts + _match_lengths(
        data, starts, prev_starts, size - np.maximum(starts, prev_starts)
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


class _Buckets:
    """Suffix array slots bucketed by first symbol. S-type suffixes come last in each bucket."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        self.symbols, self.is_smaller = symbols, is_s_type
        self.sizes = np.bincount(symbols)
        self.bounds = lengths_to_offsets(self.sizes)
        n_s_type = np.bincount(symbols[is_s_type], minlength=len(self.sizes))
        sub_bucket_sizes = np.column_stack([self.sizes - n_s_type, n_s_type]).ravel()
        self.holds_smaller = np.repeat(
            np.tile([False, True], len(self.sizes)), sub_bucket_sizes
        )

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        size = len(self.symbols)
        last_bucket = len(self.sizes) - 1
        order = ~self.holds_smaller * np.int32(PENDING)
        n_lms = np.bincount(self.symbols.take(lms_positions), minlength=len(self.sizes))
        order[concat_ranges(self.bounds[1:] - n_lms, n_lms)] = lms_positions

        heads = self.bounds[:-1].copy()
        order[heads[self.symbols[-1]]] = size - 1
        heads[self.symbols[-1]] += 1
        _induce_sort(order, heads, self.symbols, ~self.is_smaller)

        # Run the backward pass as a forward pass over the reversed array.
        reversed_order = (order | self.holds_smaller * np.int32(PENDING))[::-1].copy()
        _induce_sort(
            reversed_order,
            size - self.bounds[:0:-1],
            last_bucket - self.symbols,
            self.is_smaller,
        )
        return reversed_order[::-1].copy()


def _induce_sort(
    order: np.ndarray, heads: np.ndarray, buckets: np.ndarray, should_induce: np.ndarray
) -> None:
    """Scan `order` left to right, inserting each suffix's predecessor at its bucket head if `should_induce`.

    All slots before the first pending one are final, so each step processes them as a batch.
    """
    predecessor_buckets = np.zeros(len(order), np.min_scalar_type(len(heads)))
    predecessor_buckets[1:] = (
        buckets[:-1].astype(predecessor_buckets.dtype) + 1
    ) * should_induce[:-1]
    heads = np.append(0, heads)
    index_range = np.arange(1 << 16)
    position, batch_size = 0, 256
    while position < len(order):
        batch = order[position : position + batch_size]
        min_idx = batch.argmin()
        if batch[min_idx] == PENDING:
            batch = batch[:min_idx]
        position = position + len(batch)
        batch_size = min(3 * len(batch) + 1024, len(index_range))
        targets = predecessor_buckets.take(batch)
        if targets.itemsize == 1:
            sources = targets.argsort(kind="stable")[
                len(batch) - np.count_nonzero(targets) :
            ]
            targets = targets.take(sources).astype(np.intp)
        else:
            sources = targets.nonzero()[0]
            pairs = targets.take(sources).astype(np.int64) << 16 | sources
            pairs.sort()
            targets, sources = pairs >> 16, pairs & 0xFFFF
        indices = index_range[: len(sources)]
        slots = (
            heads.take(targets)
            + indices
            - np.maximum.accumulate(indices * changes(targets))
        )
        order[slots] = batch.take(sources) - 1
        heads[targets] = slots + 1


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    run_starts = np.flatnonzero(changes(symbols))
    run_symbols = symbols.take(run_starts)
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], False),
        np.diff(run_starts, append=len(symbols)),
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_by_substring: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring (from one LMS position to the next), in text order."""
    by_start = np.zeros(len(symbols) // 2 + 1, np.int32)
    by_start[lms_positions[:-1] >> 1] = np.diff(lms_positions) + 1
    n_bytes = by_start.take(lms_by_substring >> 1) * symbols.itemsize
    pairs = np.flatnonzero(n_bytes[1:] == n_bytes[:-1])
    starts = lms_by_substring.astype(np.int64) * symbols.itemsize
    limits = n_bytes.take(pairs)
    is_new_rank = np.ones(len(lms_positions), bool)
    match_lengths = _match_lengths(
        symbols.view(np.uint8), starts.take(pairs), starts.take(pairs + 1), limits
    )
    is_new_rank[pairs + 1] = match_lengths < limits
    by_start[lms_by_substring >> 1] = np.cumsum(is_new_rank, dtype=np.int32) - 1
    return by_start.take(lms_positions >> 1)


def _match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, capped at `limits`. Compares eight bytes at a time."""
    words = unaligned_uint64_view(np.append(data, np.zeros(8, np.uint8)))
    lengths = np.empty(len(left), np.int32)
    batch_size = 1 << 16
    for batch_start in range(0, len(left), batch_size):
        pairs = np.arange(batch_start, min(batch_start + batch_size, len(left)))
        offset = 0
        while len(pairs):
            diff_bits = (
                words[offset:][left.take(pairs)] ^ words[offset:][right.take(pairs)]
            )
            lengths[pairs] = np.int32(offset) + (
                np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            )
            pairs, offset = pairs[diff_bits == 0], offset + 8
            pairs = pairs[limits.take(pairs) > offset]
    return np.minimum(lengths, limits)
