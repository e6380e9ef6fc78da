"""Apply NumPy functions to time-ordered series on executors, as scans or grouped summaries.

Both load an entire series into memory, so series length must be bounded, either by the calendar or
by `barloom.operators.chunking`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from barloom.functions.expressions import quote
from barloom.timeline import Timeline

POSITION_COL = "_position"


class Scan(NamedTuple):
    """`kernel(position, *inputs)` returns one array per output. NaN represents null in inputs and outputs."""

    kernel: Callable[..., Sequence[np.ndarray]]
    inputs: tuple[str, ...]
    outputs: tuple[str, ...]


def scan_series(df: DataFrame, scans: Iterable[Scan]) -> DataFrame:
    """Add the output columns of all scans in one Arrow pass. A scan may read the outputs of earlier scans.

    `POSITION_COL` must come from `Timeline.position`, with no rows reordered or dropped since; the UDF
    raises if it detects either. Only the input columns are sent to Python. Spark loses partitioning
    and ordering information after a Python UDF, so a subsequent window triggers another shuffle.
    """
    unique_scans = list({scan.outputs: tuple(scan) for scan in scans}.values())
    output_cols = [name for _, _, outputs in unique_scans for name in outputs]
    input_cols = sorted(
        {name for _, inputs, _ in unique_scans for name in inputs}.difference(
            output_cols
        )
    )

    def run_scans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for position, *values in _rebatch_by_series(batches):
            position, columns = position.astype(np.int64), dict(zip(input_cols, values))
            for kernel, inputs, outputs in unique_scans:
                columns.update(
                    zip(outputs, kernel(position, *(columns[name] for name in inputs)))
                )
            arrays = [pa.array(columns[name], from_pandas=True) for name in output_cols]
            yield pa.StructArray.from_arrays(arrays, output_cols)

    # Each result depends on preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
    result_type = StructType([StructField(name, DoubleType()) for name in output_cols])
    scan_udf = arrow_udf(run_scans, result_type).asNondeterministic()
    udf_args = ", ".join(
        f"double({quote(name)})" for name in (POSITION_COL, *input_cols)
    )
    scanned_df = df.withColumn("_scan", scan_udf(expr(f"struct({udf_args})")))
    return scanned_df.selectExpr("* EXCEPT (_scan)", "_scan.*")


def summarize_series(
    df: DataFrame,
    timeline: Timeline,
    columns: Sequence[str],
    summarize: Callable[..., Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Call `summarize` once per series, with one float array per column in time order.

    `summarize` yields any number of rows as dictionaries matching `schema`; omitted fields are
    null. The timeline's key columns are prepended to the result.
    """
    timeline.require_whole()
    keys = timeline.keys
    value_cols = [f"_value_{index}" for index in range(len(columns))]
    summary_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(summary_schema)

    def summarize_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("_time")
        rows = list(summarize(*(group[name].to_numpy() for name in value_cols)))
        return with_group_keys(pa.Table.from_pylist(rows, arrow_schema), group, keys)

    cast_exprs = [
        f"double({quote(column)}) AS {name}"
        for column, name in zip(columns, value_cols)
    ]
    return (
        df.selectExpr(
            *timeline.quoted_keys, f"{quote(timeline.time)} AS _time", *cast_exprs
        )
        .groupBy(*timeline.quoted_keys)
        .applyInArrow(summarize_group, build_keyed_schema(df, keys, summary_schema))
    )


def build_keyed_schema(
    df: DataFrame, keys: Sequence[str], fields: StructType
) -> StructType:
    """Build a schema with the key columns of `df` followed by `fields`."""
    return StructType(
        [*(StructField(key, df.schema[key].dataType) for key in keys), *fields]
    )


def with_group_keys(
    result: pa.Table, group: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> pa.Table:
    """Prepend the key values of `group` to every row of `result`."""
    first_row_indices = np.zeros(len(result), dtype=np.int32)
    for index, key in enumerate(keys):
        result = result.add_column(index, key, group[key].take(first_row_indices))
    return result


def _rebatch_by_series(batches: Iterator[pa.StructArray]) -> Iterator[np.ndarray]:
    """Regroup Arrow batches into matrices (one row per field) that end on series boundaries."""
    buffer, last_position = [], 0
    for batch in batches:
        matrix = np.stack(
            [field.to_numpy(zero_copy_only=False) for field in batch.flatten()]
        )
        position = matrix[0]
        if not np.all(
            (position == 1) | (np.diff(position, prepend=last_position) == 1)
        ):
            raise RuntimeError("the rows of a series arrived out of order")
        last_position = position[-1]
        series_starts = np.flatnonzero(position == 1)
        if len(series_starts) and (buffer or series_starts[-1]):
            yield np.hstack([*buffer, matrix[:, : series_starts[-1]]])
            buffer = []
            matrix = matrix[:, series_starts[-1] :]
        buffer.append(matrix)
    if buffer:
        yield np.hstack(buffer)
