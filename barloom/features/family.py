"""The feature family base class, and functions that add multiple families to a DataFrame in one pass."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from copy import copy
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from barloom import defaults
from barloom.arguments import require_columns, require_distinct_names
from barloom.functions.expressions import to_select_exprs, quote
from barloom.functions.weighted import horizon
from barloom.operators.carry import (
    WeightedStatistic,
    add_weighted_statistics,
    add_weighted_statistics_chunked,
)
from barloom.operators.chunking import Stage, transform_series
from barloom.operators.cleaning import nan_to_null, with_expressions
from barloom.operators.per_series import POSITION_COL, Scan, scan_series
from barloom.operators.rolling import RollingAggregate, add_blockwise_aggregates
from barloom.session import limit_codegen_method_size
from barloom.timeline import DAILY, Timeline

# Propagating the state of weighted statistics across chunks costs extra passes, so it is only
# worthwhile when the chunk overlap would exceed both of these limits.
MAX_OVERLAP_CHUNKS = 2
MAX_OVERLAP_ROWS = horizon(max(defaults.WINDOWS))


class FeatureFamily(ABC):
    """Declarative definition of a group of related feature columns.

    Families added together share execution steps: first all `helpers`, then the `rolling` aggregates,
    then all weighted `statistics` and `scans`, then all `outputs`. Each step can reference columns from
    earlier steps, except that an output with a window function cannot reference a scan: all window
    functions run first, while the rows are still partitioned. If there are any scans, short-window
    aggregates also run as scans.
    """

    inputs: tuple[str, ...] = ()
    rolling: tuple[RollingAggregate, ...] = ()
    # Statistics read only input columns, whose lookback is then counted in non-null values rather than rows.
    statistics: tuple[WeightedStatistic, ...] = ()
    _wanted = ".*"

    @property
    def horizon(self) -> int:
        """Number of preceding values the `statistics` depend on."""
        return max(
            (horizon(statistic.span) for statistic in self.statistics), default=0
        )

    @property
    def lookback(self) -> int:
        """Number of preceding rows a result depends on."""
        return 0

    @property
    def lookahead(self) -> int:
        """Number of following rows a result depends on."""
        return 0

    @property
    def column_names(self) -> list[str]:
        return list(filter(self.wants, self.outputs(DAILY)))

    def only(self, pattern: str) -> Self:
        """Return a copy that computes only the columns whose names fully match `pattern`."""
        family = copy(self)
        family._wanted = pattern
        return family

    def given_statistics(self) -> Self:
        """Return a copy that reads its `statistics` from existing columns instead of computing them."""
        family = copy(self)
        family.statistics = ()
        return family

    def wants(self, name: str) -> bool:
        return re.fullmatch(self._wanted, name, re.DOTALL) is not None

    def helpers(self, timeline: Timeline) -> dict[str, str]:
        """Return the intermediate columns and their SQL expressions."""
        return {}

    def scans(self) -> list[Scan]:
        """Return the scans that compute intermediate columns with NumPy."""
        return []

    @abstractmethod
    def outputs(self, timeline: Timeline) -> dict[str, str]:
        """Return the output columns, in order, and their SQL expressions."""


class _SeriesEnd(FeatureFamily):
    @property
    def lookback(self) -> int:
        raise ValueError("the end of a series cannot be seen from inside its chunks")

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        next_time = timeline.lag(quote(timeline.time), -1)
        return {
            "n_rows": f"bigint({timeline.position()})",
            "_is_last": f"{next_time} IS NULL",
        }


def add_features(
    df: DataFrame, timeline: Timeline, *families: FeatureFamily, holes: str = "true"
) -> DataFrame:
    """Append each family's columns. A family may depend on the outputs of earlier ones.

    NaN inputs become null, and existing columns with the same name as an output are replaced. Missing
    input columns raise `ValueError` before any work is done. `holes` can save a pass over long series;
    see `transform_series`.
    """
    output_columns = set()
    for family in families:
        require_columns(
            df,
            [
                name
                for name in (*timeline.columns, *family.inputs)
                if name not in output_columns
            ],
        )
        output_columns.update(family.column_names)
    require_distinct_names(output_columns.union(df.columns))
    return transform_series(
        df, timeline, *build_feature_stages(timeline, families), holes=holes
    )


def only_features(
    df: DataFrame, timeline: Timeline, *families: FeatureFamily
) -> DataFrame:
    """Like `add_features`, but select only the key, time and feature columns."""
    feature_columns = [name for family in families for name in family.column_names]
    return add_features(df, timeline, *families).selectExpr(
        *map(quote, (*timeline.columns, *feature_columns))
    )


def latest_features(
    df: DataFrame, timeline: Timeline, *families: FeatureFamily
) -> DataFrame:
    """Like `add_features`, but return only the latest row of each series, with its row count as `n_rows`."""
    return (
        add_features(df, timeline, *families, _SeriesEnd())
        .filter("_is_last")
        .drop("_is_last")
    )


def build_feature_stages(
    timeline: Timeline, families: Iterable[FeatureFamily]
) -> list[Stage]:
    """Build the `transform_series` stages that compute the families.

    Chunk boundaries depend on where the weighted inputs are non-null, so a family starts a new stage
    if its weighted statistics read a column added by the current one. Weighted statistics whose lookback
    spans several chunks get their own stage, which propagates state across chunks instead of overlapping them.
    """
    families = [family for family in families if family.column_names]
    if timeline.chunk_rows is None:
        return [Stage(partial(_add_families, families=families), lookback=0)]
    stages = []
    max_overlap = max(MAX_OVERLAP_CHUNKS * timeline.chunk_rows, MAX_OVERLAP_ROWS)
    for group in _group_independent_families(
        families, lambda family: (statistic.column for statistic in family.statistics)
    ):
        exceeds_max_overlap = max(family.horizon for family in group) > max_overlap
        stages += (
            _build_stateful_stages(group)
            if exceeds_max_overlap
            else [build_overlap_stage(group)]
        )
    return stages


def build_overlap_stage(families: Sequence[FeatureFamily]) -> Stage:
    """Build a single stage whose chunk overlap covers the families' combined lookback and lookahead.

    No family may compute weighted statistics on a column added by another.
    """
    layers = _group_independent_families(families, lambda family: family.inputs)
    return Stage(
        partial(_add_families, families=families),
        lookback=sum(max(family.lookback for family in layer) for layer in layers),
        lookahead=sum(max(family.lookahead for family in layer) for layer in layers),
        weighted=tuple(
            dict.fromkeys(
                statistic.column
                for family in families
                for statistic in family.statistics
            )
        ),
    )


def passthrough_outputs(names: Iterable[str]) -> dict[str, str]:
    """Return output expressions that select helper or scan columns unchanged."""
    return {name: quote(name) for name in names}


def _build_stateful_stages(families: Sequence[FeatureFamily]) -> list[Stage]:
    """Build a stage for the required statistics, plus one for the remaining work if it needs a lookback or lookahead."""
    required_columns = {
        name
        for family in families
        for scan in _get_required_scans(family, DAILY)
        for name in scan.outputs
    }
    statistics = list(
        dict.fromkeys(
            stat
            for family in families
            for stat in family.statistics
            if stat.name in required_columns
        )
    )
    intermediate_columns = required_columns.difference(
        *(family.column_names for family in families)
    )
    output_stage = build_overlap_stage(
        [family.given_statistics() for family in families]
    )

    def add_outputs(df: DataFrame, timeline: Timeline) -> DataFrame:
        return output_stage.transform(df, timeline).drop(*intermediate_columns)

    def build_statistics_stage(
        postprocess: Callable[[DataFrame, Timeline], DataFrame],
    ) -> Stage:
        return Stage(
            lambda df, timeline: postprocess(
                add_weighted_statistics(df, timeline, statistics), timeline
            ),
            lookback=0,
            carry=lambda df, chunk_timeline: postprocess(
                add_weighted_statistics_chunked(df, chunk_timeline, statistics),
                chunk_timeline,
            ),
        )

    if not statistics:
        return [output_stage]
    if output_stage.lookback or output_stage.lookahead:
        return [
            build_statistics_stage(postprocess=lambda df, _: df),
            output_stage._replace(transform=add_outputs),
        ]
    return [build_statistics_stage(postprocess=add_outputs)]


def _group_independent_families(
    families: Iterable[FeatureFamily],
    get_inputs: Callable[[FeatureFamily], Iterable[str]],
) -> list[list[FeatureFamily]]:
    """Group consecutive families that do not depend on each other's outputs."""
    groups, group_outputs = [], set()
    for family in families:
        if not groups or group_outputs.intersection(get_inputs(family)):
            groups.append([])
            group_outputs = set()
        groups[-1].append(family)
        group_outputs.update(family.column_names)
    return groups


def _add_families(
    df: DataFrame, timeline: Timeline, families: Sequence[FeatureFamily]
) -> DataFrame:
    limit_codegen_method_size(df.sparkSession)
    for layer in _group_independent_families(families, lambda family: family.inputs):
        df = _add_layer(df, timeline, layer)
    return df


def _get_requested_outputs(family: FeatureFamily, timeline: Timeline) -> dict[str, str]:
    return {
        name: expression
        for name, expression in family.outputs(timeline).items()
        if family.wants(name)
    }


def _get_required_scans(family: FeatureFamily, timeline: Timeline) -> list[Scan]:
    """Return the scans the outputs depend on, directly or transitively. Spark cannot prune inside a Python UDF."""
    references, required_scans = (
        " ".join(_get_requested_outputs(family, timeline).values()),
        [],
    )
    for scan in reversed(
        [*(statistic.scan() for statistic in family.statistics), *family.scans()]
    ):
        if any(quote(name) in references for name in scan.outputs):
            required_scans.insert(0, scan)
            references += " ".join(map(quote, scan.inputs))
    return required_scans


def _add_layer(
    df: DataFrame, timeline: Timeline, families: Sequence[FeatureFamily]
) -> DataFrame:
    inputs, helpers, scans, outputs = set(), {}, [], {}
    for family in families:
        inputs.update(family.inputs)
        helpers.update(family.helpers(timeline))
        scans.extend(_get_required_scans(family, timeline))
        outputs.update(_get_requested_outputs(family, timeline))
    retained_columns = [name for name in df.columns if name not in outputs]
    require_distinct_names([*retained_columns, *outputs])

    stale_columns = [
        name for scan in scans for name in scan.outputs if name in df.columns
    ]
    df = nan_to_null(df.drop(*stale_columns) if stale_columns else df, inputs)
    df = with_expressions(df, helpers)
    rolling_aggs = dict.fromkeys(agg for family in families for agg in family.rolling)
    df = add_blockwise_aggregates(
        df, timeline, (agg for agg in rolling_aggs if agg.is_long)
    )
    references = " ".join(
        [*outputs.values(), *(quote(name) for scan in scans for name in scan.inputs)]
    )
    short_aggs = [
        agg for agg in rolling_aggs if not agg.is_long and quote(agg.name) in references
    ]
    if scans:
        scans = [*(agg.scan() for agg in short_aggs), *scans]
        window_exprs = {
            name: expression
            for name, expression in outputs.items()
            if timeline.has_window(expression)
        }
        df = scan_series(
            with_expressions(df, window_exprs | {POSITION_COL: timeline.position()}),
            scans,
        )
        outputs |= passthrough_outputs(window_exprs)
    else:
        df = with_expressions(
            df, {agg.name: agg.expression(timeline) for agg in short_aggs}
        )
    return df.selectExpr(*map(quote, retained_columns), *to_select_exprs(outputs))
