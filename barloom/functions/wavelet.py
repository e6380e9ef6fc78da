"""Batched range order statistics using a wavelet matrix (Claude, Navarro and Ordóñez, 2015)."""

import numpy as np


def range_nth_smallest(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, kth: np.ndarray
) -> np.ndarray:
    """Return the `kth` smallest value (0-based) of `values[start:end]` for each query. NaN sorts last.

    The matrix has one level per bit of the value ranks. Each level stably partitions the ranks by
    that bit, zeros first. Prefix counts of the zeros determine which partition holds a query's result
    and its range at the next level. All queries advance together, so only one level is in memory at a time.
    """
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.arange(len(values))
    starts, ends, kth = (
        array.astype(np.int32) for array in np.broadcast_arrays(starts, ends, kth)
    )
    n_low = np.zeros(len(values) + 1, np.int32)
    for bit in reversed(range((len(values) - 1).bit_length())):
        is_low = ranks & (1 << bit) == 0
        np.cumsum(is_low, out=n_low[1:])
        low_starts = n_low.take(starts)
        low_ends = n_low.take(ends)
        is_high = kth >= low_ends - low_starts
        kth -= is_high * (low_ends - low_starts)
        starts = low_starts + is_high * (n_low[-1] + starts - 2 * low_starts)
        ends = low_ends + is_high * (n_low[-1] + ends - 2 * low_ends)
        ranks = np.concatenate([ranks.compress(is_low), ranks.compress(~is_low)])
    return values[order[ranks[starts]]]
