"""Exponentially weighted mean and standard deviation, which have no Spark window function.

An observation that is `age` rows old has weight `decay_factor(span) ** age`, and weights are normalised
over the observations so far. A missing value (NaN) still decays the weights and repeats the previous
result. Input arrays hold complete series concatenated together; `position` is the 1-based row number
within each series.
"""

import math
from typing import NamedTuple

import numpy as np

# A weight this small is below double precision, even after the square root in a standard deviation.
NEGLIGIBLE_WEIGHT = 1e-32

# Lower bound on decay across a gap. The next standard deviation depends on these weights, so they must not underflow.
MIN_DECAY_WEIGHT = 1e-100


def decay_factor(span: int) -> float:
    return 1 - 2 / (span + 1)


def horizon(span: int) -> int:
    """Return the number of observations after which older ones have negligible weight."""
    return math.ceil(math.log(NEGLIGIBLE_WEIGHT, decay_factor(span))) if span > 1 else 1


def weighted_mean(
    position: np.ndarray, values: np.ndarray, *, span: int
) -> list[np.ndarray]:
    """Compute the exponentially weighted mean, defined from the first observation of each series."""
    obs = _build_observations(position, values, span)
    return [
        _forward_fill(
            position, obs.rows, values[obs.rows] - obs.old_share * obs.surprise
        )
    ]


def weighted_deviation(
    position: np.ndarray, values: np.ndarray, *, span: int, scale: float = 1.0
) -> list[np.ndarray]:
    """Compute the bias-corrected weighted standard deviation times `scale`; NaN until `span` observations exist."""
    obs = _build_observations(position, values, span)
    return [
        _forward_fill(
            position,
            obs.rows,
            scale * _standard_deviation(obs.number, *_variances(obs), span),
        )
    ]


class Moments(NamedTuple):
    """Mergeable aggregation state for contiguous segments of rows. Each field has one entry per segment.

    `lead` counts the rows up to and including the first observation, and `gap` those after the last.
    `fade` is the cumulative decay between those two observations, and `weight` is the total weight.
    The mean is stored as `last - above` (the last value and its offset from the mean), so rounding error
    does not depend on the magnitude of the values. `variance` is biased and must be divided by
    `correction`. For a segment without observations, `lead` is the row count and all other fields are 0.
    """

    lead: np.ndarray
    gap: np.ndarray
    n_values: np.ndarray
    fade: np.ndarray
    weight: np.ndarray
    last: np.ndarray
    above: np.ndarray
    variance: np.ndarray
    correction: np.ndarray

    def mean(self) -> np.ndarray:
        return np.where(self.n_values > 0, self.last - self.above, np.nan)

    def deviation(self, span: int) -> np.ndarray:
        return _standard_deviation(self.n_values, self.variance, self.correction, span)


def running_moments(position: np.ndarray, values: np.ndarray, span: int) -> Moments:
    """Compute the cumulative moments of each series up to and including each row."""
    obs = _build_observations(position, values, span)
    obs_positions = position[obs.rows]
    obs_fields = (
        obs_positions[np.arange(len(obs_positions)) + 1 - obs.number],
        obs_positions,
        obs.number,
        _solve_linear_recurrence(obs.fade, (obs.number == 1).astype(float)),
        obs.weight,
        values[obs.rows],
        obs.old_share * obs.surprise,
        *_variances(obs),
    )
    first_pos, last_pos, *other_fields = (
        _forward_fill(position, obs.rows, field) for field in obs_fields
    )
    return Moments(
        np.fmin(first_pos, position),
        *np.where(np.isnan(first_pos), 0, [position - last_pos, *other_fields])
    )


def merge_moments(earlier: Moments, later: Moments, span: int) -> Moments:
    """Merge the moments of two adjacent segments. The operation is associative."""
    decay = _decay_weights(earlier.gap + later.lead, span) * later.fade
    weight = decay * earlier.weight + later.weight
    with np.errstate(invalid="ignore"):
        old_share = decay * earlier.weight / weight
        new_share = later.weight / weight
    mean_delta = (later.last - earlier.last) - (later.above - earlier.above)
    merged = later._replace(
        lead=earlier.lead,
        n_values=earlier.n_values + later.n_values,
        fade=earlier.fade * decay,
        weight=weight,
        above=later.above + old_share * mean_delta,
        variance=old_share * earlier.variance
        + new_share * later.variance
        + old_share * new_share * mean_delta**2,
        correction=old_share**2 * earlier.correction
        + new_share**2 * later.correction
        + 2 * old_share * new_share,
    )
    only_earlier = earlier._replace(gap=earlier.gap + later.lead)
    only_later = later._replace(lead=earlier.lead + later.lead)
    return Moments(
        *np.where(
            earlier.n_values == 0,
            only_later,
            np.where(later.n_values == 0, only_earlier, merged),
        )
    )


def exclusive_prefix_moments(segments: Moments, span: int) -> Moments:
    """Merge the moments preceding each segment, using an exclusive prefix scan that doubles its stride each pass."""
    totals = np.pad(segments, ((0, 0), (1, 0)))[:, :-1]
    stride = 1
    while stride < totals.shape[1]:
        totals[:, stride:] = merge_moments(
            Moments(*totals[:, :-stride]), Moments(*totals[:, stride:]), span
        )
        stride *= 2
    return Moments(*totals)


class _Observations(NamedTuple):
    """State for each finite value: its row index, its observation number within the series, the decay applied
    to earlier values, the total weight, their share of that weight, and its deviation from their weighted mean.
    """

    rows: np.ndarray
    number: np.ndarray
    fade: np.ndarray
    weight: np.ndarray
    old_share: np.ndarray
    surprise: np.ndarray


def _build_observations(
    position: np.ndarray, values: np.ndarray, span: int
) -> _Observations:
    rows = np.flatnonzero(np.isfinite(values))
    index = np.arange(len(rows))
    series_start = rows + 1 - position[rows]
    is_first = np.diff(series_start, prepend=-1) != 0
    count = index - np.maximum.accumulate(index * is_first) + 1

    decay = np.where(is_first, 0.0, _decay_weights(np.diff(rows, prepend=0), span))
    weight = _solve_linear_recurrence(decay, np.ones(len(rows)))
    old_share = decay * _lag_one(weight) / weight

    # Track the offset from the mean rather than the mean itself, so rounding error does not depend on magnitude.
    diffs = np.diff(values[rows], prepend=0.0)
    offset_from_mean = _solve_linear_recurrence(old_share, old_share * diffs)
    return _Observations(
        rows, count, decay, weight, old_share, diffs + _lag_one(offset_from_mean)
    )


def _decay_weights(ages: np.ndarray, span: int) -> np.ndarray:
    return np.maximum(decay_factor(span) ** ages, MIN_DECAY_WEIGHT if span > 1 else 0)


def _variances(obs: _Observations) -> tuple[np.ndarray, np.ndarray]:
    """Return each observation's biased variance and bias correction (1 - sum of squared normalised weights)."""
    old_share = obs.old_share
    new_share = 1 - obs.old_share
    # Both recurrences add only non-negative terms, which avoids catastrophic cancellation on constant runs.
    return _solve_linear_recurrence(
        old_share, old_share * new_share * obs.surprise**2
    ), _solve_linear_recurrence(old_share**2, 2 * old_share * new_share)


def _standard_deviation(
    n_values: np.ndarray, variance: np.ndarray, correction: np.ndarray, span: int
) -> np.ndarray:
    return np.sqrt(
        variance / np.where((n_values >= span) & (span > 1), correction, np.nan)
    )


def _solve_linear_recurrence(factor: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Solve y[t] = factor[t] * y[t-1] + inputs[t] with a vectorised prefix scan that doubles its stride each pass."""
    total = inputs.copy()
    factor = factor[1:]
    stride = 1
    while factor.any():
        total[stride:] += factor * total[:-stride]
        factor = factor[stride:] * factor[:-stride]
        stride *= 2
    return total


def _lag_one(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0.0], values))[:-1]


def _forward_fill(
    position: np.ndarray, rows: np.ndarray, results: np.ndarray
) -> np.ndarray:
    """Forward-fill the results at the observed `rows` within each series."""
    row_results = np.full(len(position), np.nan)
    row_results[rows] = results
    is_fill_source = position == 1
    is_fill_source[rows] = True
    return row_results[np.maximum.accumulate(np.arange(len(position)) * is_fill_source)]
