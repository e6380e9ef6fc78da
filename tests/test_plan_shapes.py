"""Tests for the physical plan properties that jobs need to run at scale."""

import re
from datetime import date

import pytest

from barloom.operators.per_series import scan_series
from barloom.plans import calendars, daily_features, diagnostics, intraday, single_steps
from barloom.sources.requests import RequestResults, select_bars
from barloom.sources.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles", "python_steps"),
    [
        (calendars.align_calendars, 0, 0),
        (calendars.attach_indicators, 0, 0),
        (daily_features.calendar_features, 0, 0),
        (daily_features.moving_averages, 1, 0),
        (daily_features.volatility_features, 1, 1),
        (diagnostics.adf_test, 1, 1),
        (diagnostics.cross_correlation, 1, 0),
        (diagnostics.return_autocorrelation, 1, 0),
        (intraday.build_features_intraday, 1, 1),
        (single_steps.volume_momentum, 1, 0),
        (single_steps.vix_level_regimes, 0, 0),
    ],
)
def test_shuffle_and_python_operator_counts(
    spark, awkward_dir, plan_of, job, shuffles, python_steps
):
    plan = plan_of(job(spark, awkward_dir))
    assert plan.count("hashpartitioning(symbol") == shuffles
    assert (
        len(re.findall(r"^\(\d+\) (ArrowEvalPython|\w+InArrow)", plan, re.MULTILINE))
        == python_steps
    )
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    ("job", "n_computed"),
    [
        (single_steps.rolling_corr_target, 12),
        (single_steps.vol_ratio, 6),
        (single_steps.volume_spike, 1),
    ],
)
def test_single_feature_computes_only_required_columns_in_python(
    spark, awkward_dir, monkeypatch, job, n_computed
):
    computed_cols = set()

    def spy_scan_series(df, scans):
        computed_cols.update(name for scan in scans for name in scan.outputs)
        return scan_series(df, scans)

    monkeypatch.setattr("barloom.features.family.scan_series", spy_scan_series)
    job(spark, awkward_dir)
    assert len(computed_cols) == n_computed


def test_symbol_filter_is_pushed_down(spark, awkward_dir, plan_of):
    bars = select_bars(
        Tables(spark, awkward_dir).daily_bars, "EDGES", start=date(2016, 1, 1)
    )
    assert "EqualTo(symbol,EDGES)" in plan_of(bars)
    assert sorted(row.dt for row in bars.collect()) == [
        date(2016, 1, 1),
        date(2025, 11, 12),
    ]
