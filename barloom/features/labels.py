"""Add lead labels to a feature matrix without shuffling it.

A window function after the feature UDF would shuffle every feature column. However, that UDF emits each
series, or each chunk of a long series, as contiguous sorted rows, so nearly all labels can be computed
within the partition. Only the last rows of a chunk need values from the first rows of later chunks.
These boundary rows of the long series are precomputed and labelled in a separate, small DataFrame.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from barloom.features.family import FeatureFamily, only_features
from barloom.features.matrix import FeatureRecipe, build_feature_matrix
from barloom.features.offsets import Leads
from barloom.functions.expressions import to_select_exprs, to_aliased_columns, quote
from barloom.partitioning import broadcast_if_small
from barloom.timeline import Timeline
from barloom.workspace import materialize

CHUNK_ID_COLUMN = "_stretch"
IS_BOUNDARY_COLUMN = "_is_edge"


def build_labelled_matrix(
    dataset: DataFrame, recipe: FeatureRecipe, timeline: Timeline, labels: Leads
) -> DataFrame:
    """Return the result of `build_feature_matrix` with `labels` added. Lead offsets count rows of that matrix."""
    labelled_df = _label_within_chunks(dataset, recipe, timeline, labels).drop(
        IS_BOUNDARY_COLUMN
    )
    if timeline.chunk_rows is None:
        return labelled_df
    row_counts_df = dataset.groupBy(*timeline.quoted_keys).agg(
        *to_aliased_columns(_rows="count(*)")
    )
    long_keys_df = materialize(
        row_counts_df.filter(f"_rows > {timeline.chunk_rows}").drop("_rows"),
        "long-series",
    )
    if not (n_long_series := long_keys_df.count()):
        return labelled_df

    long_series_df = dataset.join(
        broadcast_if_small(long_keys_df, n_long_series),
        list(timeline.keys),
        "left_semi",
    )
    boundary_df = _label_within_chunks(long_series_df, recipe, timeline, labels).filter(
        IS_BOUNDARY_COLUMN
    )
    boundary_df = materialize(
        boundary_df.select(*map(quote, (*timeline.columns, *labels.inputs))),
        "chunk-edges",
    )
    label_aliases = {
        name: f"_beyond_{index}" for index, name in enumerate(labels.column_names)
    }
    boundary_labels_df = materialize(
        only_features(boundary_df, timeline, labels), "edge-labels"
    ).withColumnsRenamed(label_aliases)
    label_exprs = {
        name: f"coalesce({quote(name)}, {alias})"
        for name, alias in label_aliases.items()
    }
    joined_df = labelled_df.join(
        broadcast_if_small(boundary_labels_df, boundary_labels_df.count()),
        list(timeline.columns),
        "left",
    )
    return joined_df.selectExpr(
        *map(quote, labelled_df.drop(*label_exprs).columns),
        *to_select_exprs(label_exprs),
    )


class _ChunkId(FeatureFamily):
    """Adds a chunk ID by hashing the timeline's keys, which include the chunk key when a series is chunked."""

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        return {CHUNK_ID_COLUMN: f"xxhash64({', '.join(['0', *timeline.quoted_keys])})"}


def _label_within_chunks(
    dataset: DataFrame, recipe: FeatureRecipe, timeline: Timeline, labels: Leads
) -> DataFrame:
    """Build the feature matrix with the labels available within each row's own chunk.

    `IS_BOUNDARY_COLUMN` flags the rows near either end of a chunk.
    """
    matrix_df = build_feature_matrix(dataset, recipe, timeline, _ChunkId())
    sources = labels.sources(timeline)
    time_column = timeline.time
    lookahead = labels.lookahead

    def compute_leads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in _align_batches_to_chunks(batches):
            indices, bounds = np.arange(len(rows)), np.array(
                [0, *_find_chunk_starts(rows), len(rows)]
            )
            n_before = indices - np.repeat(bounds[:-1], np.diff(bounds))
            n_after = np.repeat(bounds[1:], np.diff(bounds)) - indices - 1
            times = rows.field(time_column)
            if pc.any(
                pc.greater(times[:-1], times[1:]).filter(n_after[:-1] > 0)
            ).as_py():
                raise RuntimeError("the rows of a series arrived out of order")
            leads = [
                rows.field(name).take(pa.array(indices + k, mask=n_after < k))
                for name, k in sources.values()
            ]
            yield pa.StructArray.from_arrays(
                [*leads, np.minimum(n_before, n_after) < lookahead],
                [*sources, IS_BOUNDARY_COLUMN],
            )

    fields = [
        StructField(label, matrix_df.schema[name].dataType)
        for label, (name, _) in sources.items()
    ]
    # Each result depends on other rows, so mark the UDF nondeterministic to prevent filter pushdown.
    label_udf = arrow_udf(
        compute_leads,
        StructType([*fields, StructField(IS_BOUNDARY_COLUMN, BooleanType())]),
    ).asNondeterministic()
    labelled_df = matrix_df.withColumn(
        "_labels",
        label_udf(struct(*map(quote, (CHUNK_ID_COLUMN, time_column, *labels.inputs)))),
    )
    return labelled_df.selectExpr(f"* EXCEPT ({CHUNK_ID_COLUMN}, _labels)", "_labels.*")


def _find_chunk_starts(rows: pa.StructArray) -> np.ndarray:
    """Return the indices at which the chunk ID changes."""
    return np.flatnonzero(np.diff(rows.field(CHUNK_ID_COLUMN).to_numpy())) + 1


def _align_batches_to_chunks(
    batches: Iterator[pa.StructArray],
) -> Iterator[pa.StructArray]:
    """Regroup Arrow batches so that each one ends on a chunk boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_arrays([*pending, batch])
        if last_start := _find_chunk_starts(rows).max(initial=0):
            yield rows[:last_start]
        pending = [rows[last_start:]]
    yield from pending
