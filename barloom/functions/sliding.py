"""Rolling sums, standard deviations, correlations and quantiles.

Spark recomputes every sliding window frame row by row, which makes these aggregates many times
slower than necessary. Input arrays hold complete series concatenated together; `position` is the
1-based row number within each series, and NaN marks a missing value.
"""

from collections.abc import Sequence

import numpy as np

from barloom.functions.wavelet import range_nth_smallest

# Number of windows sorted or multiplied per block; small enough to fit in the CPU cache.
SORT_BLOCK_SIZE = 512

# Up to this window size, a vectorised sort of every window is faster than a wavelet matrix.
MAX_SORTED_WINDOW = 512

# Up to this window size, moments are computed separately per window. Larger windows share cumulative sums.
MAX_DIRECT_WINDOW = 64


def rolling_sum(
    position: np.ndarray, values: np.ndarray, *, rows: int
) -> list[np.ndarray]:
    """Sum the last `rows` rows, or return NaN if any is missing. Adds oldest first to match Spark's rounding."""
    total = np.zeros(len(values))
    with np.errstate(invalid="ignore", over="ignore"):
        for lagged in _window_values(values, rows):
            total += lagged
    return [np.where(position >= rows, total, np.nan)]


def rolling_deviation(
    position: np.ndarray, values: np.ndarray, *, rows: int
) -> list[np.ndarray]:
    """Return the sample standard deviation of the last `rows` rows, or NaN if any is missing.

    Uses Welford's algorithm (1962), as Spark does.
    """
    mean, m2 = np.zeros((2, len(values)))
    with np.errstate(invalid="ignore", over="ignore"):
        for count, lagged in enumerate(_window_values(values, rows), 1):
            delta = lagged - mean
            mean_delta = delta / count
            mean += mean_delta
            m2 += delta * (delta - mean_delta)
        return [np.where(position >= rows, np.sqrt(m2 / (rows - 1)), np.nan)]


def rolling_correlations(
    position: np.ndarray,
    *series: np.ndarray,
    pairs: Sequence[tuple[int, int]],
    rows: int
) -> list[np.ndarray]:
    """Compute the Pearson correlation of each pair of `series` over the last `rows` rows.

    The result is NaN if either series is incomplete or constant within the window. Short windows with
    the same values give bitwise identical results at any offset, so correlations shared by many
    targets are stored only once.
    """
    compute_comoments = (
        _direct_comoments if rows <= MAX_DIRECT_WINDOW else _anchored_comoments
    )
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        moments = compute_comoments(
            series, [*((a, a) for a in range(len(series))), *pairs], rows
        )
        norms = np.sqrt(moments[: len(series)])
        norms[(position < rows) | (norms == 0)] = np.nan
        return [
            np.clip(comoment / norms[a] / norms[b], -1, 1)
            for comoment, (a, b) in zip(moments[len(series) :], pairs)
        ]


def rolling_quantiles(
    position: np.ndarray,
    values: np.ndarray,
    *,
    levels: Sequence[float],
    rows: int,
    min_values: int
) -> list[np.ndarray]:
    """Compute exact, linearly interpolated quantiles of the last `rows` rows, requiring `min_values` observations."""
    compute_quantiles = (
        sorted_quantiles if rows <= MAX_SORTED_WINDOW else wavelet_quantiles
    )
    return compute_quantiles(
        position, values, levels=levels, rows=rows, min_values=min_values
    )


def wavelet_quantiles(
    position: np.ndarray,
    values: np.ndarray,
    *,
    levels: Sequence[float],
    rows: int,
    min_values: int
) -> list[np.ndarray]:
    """Compute `rolling_quantiles` with wavelet matrices.

    Each matrix spans only a few windows, so the cost per row is logarithmic in the window size.
    """
    values = np.where(np.isfinite(values), values, np.nan)
    ends = np.arange(1, len(values) + 1)
    starts = ends - np.minimum(position, rows)
    cumulative_counts = np.concatenate([[0], np.cumsum(~np.isnan(values))])
    counts = cumulative_counts[ends] - cumulative_counts[starts]

    quantiles = np.full((len(levels), len(values)), np.nan)
    chunk_size = max(rows, 4 * SORT_BLOCK_SIZE)
    for chunk_start in range(0, len(values), chunk_size):
        valid_rows = chunk_start + np.flatnonzero(
            counts[chunk_start : chunk_start + chunk_size] >= min_values
        )
        if len(valid_rows):
            offset = starts[valid_rows[0]]
            quantile_idx = np.outer(levels, counts[valid_rows] - 1)
            ranges = (starts[valid_rows] - offset, ends[valid_rows] - offset)
            bounds = (np.floor(quantile_idx), np.ceil(quantile_idx))
            lower, upper = range_nth_smallest(
                values[offset : chunk_start + chunk_size], *ranges, np.array(bounds)
            )
            quantiles[:, valid_rows] = lower + (upper - lower) * (quantile_idx % 1)
    return list(quantiles)


def sorted_quantiles(
    position: np.ndarray,
    values: np.ndarray,
    *,
    levels: Sequence[float],
    rows: int,
    min_values: int
) -> list[np.ndarray]:
    """Compute `rolling_quantiles` by sorting every window."""
    # Pad between series so that no window with at least `min_values` rows overlaps the previous series.
    ends = (
        np.arange(len(values)) + (rows - min_values) * np.cumsum(position == 1) + rows
    )
    padded = np.full(ends[-1] + 1, np.nan)
    padded[ends] = np.where(np.isfinite(values), values, np.nan)
    cumulative_counts = np.cumsum(~np.isnan(padded))
    counts = cumulative_counts[ends] - cumulative_counts[ends - rows]

    # Sort windows as int32 ranks, with missing values ranked last.
    order = np.argsort(padded)
    sorted_values = padded[order]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    windows = np.lib.stride_tricks.sliding_window_view(ranks, rows)

    quantiles = np.full((len(levels), len(values)), np.nan)
    valid_rows = np.flatnonzero((position >= min_values) & (counts >= min_values))
    for block in np.split(
        valid_rows, range(SORT_BLOCK_SIZE, len(valid_rows), SORT_BLOCK_SIZE)
    ):
        window_ranks = windows[ends[block] - rows + 1]
        window_ranks.sort(axis=1)
        quantile_idx, window_idx = np.outer(levels, counts[block] - 1), np.arange(
            len(block)
        )
        lower, upper = (
            sorted_values[window_ranks[window_idx, round_fn(quantile_idx).astype(int)]]
            for round_fn in (np.floor, np.ceil)
        )
        quantiles[:, block] = lower + (upper - lower) * (quantile_idx % 1)
    return list(quantiles)


def _window_values(values: np.ndarray, rows: int) -> np.ndarray:
    """Return the trailing window of each row, indexed by [offset in window, row]."""
    padded = np.pad(values, (rows - 1, 0), constant_values=np.nan)
    return np.lib.stride_tricks.sliding_window_view(padded, len(values))


def _direct_comoments(
    series: Sequence[np.ndarray], pairs: Sequence[tuple[int, int]], rows: int
) -> np.ndarray:
    """Compute window comoments, indexed by [pair, row], after shifting each window by its last value."""
    windows = [_window_values(values, rows).T for values in series]
    moments = np.empty((len(pairs), len(series[0])))
    for start in range(0, moments.shape[1], SORT_BLOCK_SIZE):
        block = slice(start, start + SORT_BLOCK_SIZE)
        shifted = [
            np.subtract(window[block], window[block, -1:], order="C")
            for window in windows
        ]
        sums = [np.einsum("ij->i", values) for values in shifted]
        for moment, (a, b) in zip(moments, pairs):
            moment[block] = (
                np.einsum("ij,ij->i", shifted[a], shifted[b]) - sums[a] * sums[b] / rows
            )
    return moments


def _anchored_comoments(
    series: Sequence[np.ndarray], pairs: Sequence[tuple[int, int]], rows: int
) -> np.ndarray:
    """Compute window comoments in constant time per row. Rounding error depends on the anchor positions."""
    shifted = [_anchor_deviations(values, rows) for values in series]
    sums = [_window_sums(values) for values in shifted]
    moments = [
        _window_sums(shifted[a] * shifted[b]) - sums[a] * sums[b] / rows
        for a, b in pairs
    ]
    return np.array(moments)[:, : len(series[0])]


def _anchor_deviations(values: np.ndarray, rows: int) -> np.ndarray:
    """Return the deviations of the preceding and following values from each anchor (every
    `rows`-th value), indexed by [direction, offset, anchor].

    Each window contains exactly one anchor. Subtracting a value inside the window keeps the
    moments numerically stable at any magnitude and makes them exactly zero for a constant window.
    """
    padded = np.pad(values, (rows - 1, -len(values) % rows), constant_values=np.nan)
    following = padded[rows - 1 :].reshape(-1, rows).T
    preceding = padded[: following.size].reshape(-1, rows).T[::-1]
    return np.stack([preceding, following]) - following[0]


def _window_sums(terms: np.ndarray) -> np.ndarray:
    """Sum each row's window by combining the cumulative sums on either side of its anchor."""
    preceding, following = terms.cumsum(axis=1)
    return (preceding[::-1] + following).T.ravel()
