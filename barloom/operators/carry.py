"""Exponentially weighted statistics for long series, without copying rows between chunks.

An overlap would have to be 37 times the span. However, later rows only need a chunk's `Moments`,
and merging those is associative. So the first pass aggregates each chunk to its moments, a prefix
scan over these small summaries gives each chunk its initial state, and a second pass resumes from it.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.expressions import quote
from barloom.functions.weighted import (
    Moments,
    merge_moments,
    exclusive_prefix_moments,
    running_moments,
    weighted_deviation,
    weighted_mean,
)
from barloom.operators.chunking import CHUNK_COL, SERIES_ROWS_COL
from barloom.operators.cleaning import with_expressions
from barloom.operators.per_series import (
    POSITION_COL,
    Scan,
    scan_series,
    summarize_series,
)
from barloom.timeline import Timeline

MOMENTS_COL = "_moments"
N_MOMENTS = len(Moments._fields)


class WeightedStatistic(NamedTuple):
    """Defines output column `name` as the weighted mean of `column`, or `scale` times its weighted standard deviation."""

    name: str
    kind: Literal["mean", "deviation"]
    column: str
    span: int
    scale: float = 1.0

    def scan(self) -> Scan:
        """Build the scan that computes this statistic over an unchunked series."""
        kernel = (
            weighted_mean
            if self.kind == "mean"
            else partial(weighted_deviation, scale=self.scale)
        )
        return Scan(partial(kernel, span=self.span), (self.column,), (self.name,))


def add_weighted_statistics(
    df: DataFrame, timeline: Timeline, statistics: Sequence[WeightedStatistic]
) -> DataFrame:
    """Add the statistics to unchunked series."""
    return _apply_scans(df, timeline, [statistic.scan() for statistic in statistics])


def add_weighted_statistics_chunked(
    df: DataFrame, chunk_timeline: Timeline, statistics: Sequence[WeightedStatistic]
) -> DataFrame:
    """Add the statistics to series that `split_series` has split into non-overlapping chunks."""
    prefix_exprs = {
        f"_carried_{i}": f"coalesce({MOMENTS_COL}[{i}], 0)"
        for i in range(N_MOMENTS * len(statistics))
    }
    scans = [
        Scan(
            partial(_resume_weighted_statistic, statistic),
            (statistic.column, *prefix_columns),
            (statistic.name,),
        )
        for statistic, prefix_columns in zip(
            statistics, np.reshape([*prefix_exprs], (-1, N_MOMENTS)).tolist()
        )
    ]
    joined = df.join(
        _compute_prefix_moments(df, chunk_timeline, statistics),
        list(chunk_timeline.keys),
        "left",
    )
    scanned = _apply_scans(
        with_expressions(joined, prefix_exprs).drop(MOMENTS_COL), chunk_timeline, scans
    )
    return scanned.selectExpr(
        *map(
            quote,
            dict.fromkeys([*df.columns, *(statistic.name for statistic in statistics)]),
        )
    )


def _compute_prefix_moments(
    df: DataFrame, chunk_timeline: Timeline, statistics: Sequence[WeightedStatistic]
) -> DataFrame:
    """For each chunk of a long series, compute `MOMENTS_COL`: the moments of all earlier rows, concatenated by statistic.

    One task handles all chunks of a series, but only as one summary row each. Chunks are split at hour
    boundaries, so the time range of the series bounds their number.
    """
    spans = [statistic.span for statistic in statistics]

    def summarize_chunk(*columns: np.ndarray) -> Iterator[dict]:
        position = np.arange(1, len(columns[0]) + 1)
        moments = [
            running_moments(position, values, span)
            for values, span in zip(columns, spans)
        ]
        yield {MOMENTS_COL: np.array(moments)[:, :, -1].ravel()}

    def accumulate_moments(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(CHUNK_COL)
        chunk_moments = np.stack(summaries[MOMENTS_COL].to_numpy()).T.reshape(
            len(spans), N_MOMENTS, -1
        )
        prefix_moments = np.concatenate(
            [
                exclusive_prefix_moments(Moments(*fields), span)
                for fields, span in zip(chunk_moments, spans)
            ]
        )
        return summaries.drop_columns(MOMENTS_COL).append_column(
            MOMENTS_COL, pa.array(list(prefix_moments.T))
        )

    columns = [statistic.column for statistic in statistics]
    long_series = df.filter(f"{SERIES_ROWS_COL} IS NOT NULL")
    summaries = summarize_series(
        long_series,
        chunk_timeline,
        columns,
        summarize_chunk,
        f"{MOMENTS_COL} array<double>",
    )
    series_keys = [quote(key) for key in chunk_timeline.keys if key != CHUNK_COL]
    return summaries.groupBy(*series_keys).applyInArrow(
        accumulate_moments, summaries.schema
    )


def _resume_weighted_statistic(
    statistic: WeightedStatistic,
    position: np.ndarray,
    values: np.ndarray,
    *earlier: np.ndarray,
) -> list[np.ndarray]:
    moments = merge_moments(
        Moments(*earlier),
        running_moments(position, values, statistic.span),
        statistic.span,
    )
    return [
        (
            moments.mean()
            if statistic.kind == "mean"
            else statistic.scale * moments.deviation(statistic.span)
        )
    ]


def _apply_scans(df: DataFrame, timeline: Timeline, scans: Sequence[Scan]) -> DataFrame:
    output_columns = [name for scan in scans for name in scan.outputs]
    numbered = with_expressions(
        df.drop(*output_columns), {POSITION_COL: timeline.position()}
    )
    return scan_series(numbered, scans).drop(POSITION_COL)
