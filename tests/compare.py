"""Assertions that compare results regardless of row order, with a floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run `query` in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert len(expected) > 0, "the tables give this statement nothing to show"
    assert_same(result_df, expected)


def assert_same(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that column names, types and rows match. Null and NaN are treated as distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(pc.field(field.name), "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            is_match = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=0,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            is_match = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_match
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        display_cols = list(dict.fromkeys([*actual.column_names[:3], field.name]))
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {field.name}: got {actual.select(display_cols).take(mismatches[:3]).to_pylist()}, "
            f"expected {expected.select(display_cols).take(mismatches[:3]).to_pylist()}"
        )
