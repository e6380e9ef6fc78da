"""Tests that features configure codegen for JIT compilation in an externally created SparkSession."""

import pytest

from barloom import DAILY
from barloom.features import Calendar, add_features


@pytest.mark.parametrize(("own", "expected"), [(None, "8000"), ("20000", "20000")])
def test_add_features_sets_huge_method_limit_unless_configured(spark, own, expected):
    session = spark.newSession()
    key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(key)
    if own:
        session.conf.set(key, own)
    add_features(
        session.sql("SELECT 'A' AS symbol, DATE '2024-01-02' AS dt"), DAILY, Calendar()
    )
    assert session.conf.get(key) == expected
