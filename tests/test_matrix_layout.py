"""Tests that rolling correlations are accurate and identical across targets, so the feature matrix compresses well."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from barloom import defaults
from barloom.functions.sliding import rolling_correlations


def correlations(pair, rows):
    return rolling_correlations(
        np.arange(pair.shape[1]) + 1, *pair, pairs=[(0, 1)], rows=rows
    )[0][rows - 1 :]


@pytest.mark.parametrize("rows", defaults.WINDOWS)
def test_market_correlations_are_independent_of_target_listing_date(rows):
    market_returns = np.random.default_rng(0).normal(size=(2, 1200))
    for listing_offset in (1, 7, 601):
        assert np.array_equal(
            correlations(market_returns[:, listing_offset:], rows),
            correlations(market_returns, rows)[listing_offset:],
        )


@pytest.mark.parametrize("rows", [64, 65, 252])
def test_short_and_long_windows_match_pearson_correlation(rows):
    pair = np.random.default_rng(1).normal(size=(2, 700))
    pair[0, 300] = np.nan
    expected = [
        np.corrcoef(pair[:, end - rows : end])[0, 1] for end in range(rows, 701)
    ]
    np.testing.assert_allclose(correlations(pair, rows), expected, rtol=0, atol=1e-12)
