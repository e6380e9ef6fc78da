"""Tests that labels computed without shuffling features match a window over the full feature matrix."""

import re

import numpy as np

from barloom.features import FeatureRecipe, Leads, add_features, build_feature_matrix
from barloom.features.labels import build_labelled_matrix
from tests.compare import assert_same
from tests.test_skew import NOISY_PRICES, SMALL_CHUNKS, UNCHUNKED, make_intraday_bars


def test_labels_span_empty_chunks_without_shuffling_features(
    spark, small_arrow_batches, capsys
):
    # The volatility ratio is null over a long run of constant prices, so all rows in several chunks are dropped.
    bars_df = make_intraday_bars(
        spark, np.concatenate([NOISY_PRICES[:200], np.ones(545), NOISY_PRICES[200:365]])
    )
    recipe = FeatureRecipe(windows=(2, 3))
    labels = Leads("log_return", next_time="label_ts")
    expected = add_features(
        build_feature_matrix(bars_df, recipe, UNCHUNKED), UNCHUNKED, labels
    ).toArrow()
    assert 300 < len(expected) < 500

    labelled_df = build_labelled_matrix(bars_df, recipe, SMALL_CHUNKS, labels)
    assert_same(labelled_df, expected)
    labelled_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\n(Input.*)", capsys.readouterr().out)
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "log_return" in columns
    ]
