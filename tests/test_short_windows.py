"""Tests that short rolling aggregates give identical results when merged into an existing NumPy scan."""

import math

import numpy as np

from barloom.features.averages import MovingAverages
from barloom.features.family import add_features
from barloom.features.volume import VolumeActivity
from barloom.timeline import DAILY, Timeline
from tests.compare import assert_same


def test_scans_match_window_functions_exactly(spark, small_arrow_batches):
    values = (1e6 + np.random.default_rng(0).normal(size=400)).tolist()
    values[90], values[170], values[172], values[250], values[300:370] = (
        None,
        math.inf,
        -math.inf,
        math.nan,
        [0.1] * 70,
    )
    rows = [
        (length, step, value)
        for length in (1, 4, 63, 400)
        for step, value in enumerate(values[:length])
    ]
    series = spark.createDataFrame(rows, "series int, step int, x double")
    timeline = Timeline("series", "step")
    averages = MovingAverages("x")
    activity = VolumeActivity("x")
    window_result = add_features(
        series, timeline, averages, activity.only("x_(momentum|volatility)_.*")
    )
    scan_result = add_features(series, timeline, averages, activity)
    assert_same(scan_result.select(*window_result.columns), window_result, tolerance=0)


def test_partition_count_scales_with_row_count(spark):
    bars = spark.range(95).selectExpr("string(id) AS symbol")
    assert DAILY.gather(bars, task_rows=10).rdd.getNumPartitions() == 10
    assert (
        DAILY.gather(bars, task_rows=1000).rdd.getNumPartitions()
        == DAILY.gather(bars).rdd.getNumPartitions()
    )
