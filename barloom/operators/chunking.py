"""Windows over series that are too long for one task.

A long series is cut at clock hours into chunks of about `Timeline.chunk_rows` rows. Each chunk
also receives an overlap, copies of the rows that it looks at, so it can be treated as a series of
its own; the overlap is dropped afterwards. Short series stay whole.

Finding the cuts runs jobs while the plan is built: a count per series, and for the long ones a
count per hour. Only those hourly counts, which the calendar bounds, ever meet in one task.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from barloom.functions.expressions import (
    hour_number,
    is_finite,
    to_aliased_columns,
    null_unless,
    quote,
)
from barloom.partitioning import broadcast_if_small
from barloom.timeline import Timeline
from barloom.workspace import cached, materialize

CHUNK_COL = "_chunk"
IS_OVERLAP_COL = "_is_overlap"
SERIES_ROWS_COL = "_series_rows"


class Stage(NamedTuple):
    """A transformation whose result for a row depends on `lookback` earlier and `lookahead` later rows.

    Weighted statistics hold their state over missing values. For each column in `weighted`, the
    stage therefore also looks back `lookback` finite values, however long ago those were.

    A stage with a `carry` hands its state from chunk to chunk itself. Where series are cut, that
    takes the place of `transform`, and gets the result of `split_series` without any overlap.
    """

    transform: Callable[[DataFrame, Timeline], DataFrame]
    lookback: int
    lookahead: int = 0
    weighted: tuple[str, ...] = ()
    carry: Callable[[DataFrame, Timeline], DataFrame] | None = None


def transform_series(
    df: DataFrame, timeline: Timeline, *stages: Stage, holes: str = "true"
) -> DataFrame:
    """Apply the stages in turn to every series, in chunks where the timeline asks for it.

    A stage may drop rows or leave them without a value, and the next one must then look further.
    `holes` tells the input rows to which that can happen, together with at most one neighbour.
    While they are rare, one shuffle with twice the overlap serves all stages. Otherwise the result
    of each stage is written out and cut afresh.
    """
    if timeline.chunk_rows is None:
        return _apply_stages(df, timeline, stages)
    with _find_long_series(df, timeline) as long_series:
        if long_series is None:
            return _apply_stages(
                _repartition_and_deduplicate(df, _unchunked_timeline(timeline)),
                _unchunked_timeline(timeline),
                stages,
            )
        if len(stages) > 1 and not any(
            stage.lookahead or stage.carry for stage in stages
        ):
            lookback = sum(stage.lookback for stage in stages)
            cuts = _ChunkPlan(df, timeline, long_series, 2 * lookback, holes=holes)
            if 2 * cuts.most_holes() <= lookback:
                return cuts.transform(stages)
        for place, stage in enumerate(stages):
            df = materialize(df, "series-stage") if place else df
            df = _ChunkPlan(
                df,
                timeline,
                long_series,
                stage.lookback,
                stage.lookahead,
                stage.weighted,
            ).transform([stage])
        return df


def split_series(
    df: DataFrame, timeline: Timeline, lookback: int, starts_at: str | None = None
) -> tuple[DataFrame, Timeline]:
    """Cut the long series into overlapping chunks, for callers that reduce each chunk themselves.

    Returns the rows and the timeline on which each chunk is a series. The rows gain `CHUNK`
    (0 at a series' start), `IS_OVERLAP` and `SERIES_ROWS` (null for a series that stays whole).
    Given the condition `starts_at`, a long series loses the rows before the first that meets it, if any does.
    """
    time = quote(timeline.time)
    keys = list(timeline.keys)
    starts = {"_start": f"min({null_unless(starts_at, time)})"} if starts_at else {}
    with _find_long_series(df, timeline, **starts) as long_series:
        if long_series is not None:
            if starts_at:
                df = (
                    df.join(long_series, keys, "left")
                    .filter(f"({time} < _start) IS NOT TRUE")
                    .drop("_start")
                )
            return _ChunkPlan(
                df, timeline, long_series, lookback
            ).chunks(), _per_chunk_timeline(timeline)
    unsplit = (
        f"0L AS {CHUNK_COL}",
        f"false AS {IS_OVERLAP_COL}",
        f"bigint(NULL) AS {SERIES_ROWS_COL}",
    )
    return _repartition_and_deduplicate(df, _unchunked_timeline(timeline)).selectExpr(
        "*", *unsplit
    ), _per_chunk_timeline(timeline)


class _ChunkPlan:
    """Where the rows of `df` go so that every chunk sees as far as a `Stage` does."""

    def __init__(
        self,
        df: DataFrame,
        timeline: Timeline,
        long_series: DataFrame,
        lookback: int,
        lookahead: int = 0,
        weighted: Sequence[str] = (),
        holes: str = "false",
    ):
        self.df, self.timeline = df, timeline
        observed = {
            f"_values_{place}": is_finite(quote(name))
            for place, name in enumerate(weighted)
        }
        long_rows = df.join(long_series, list(timeline.keys), "left_semi")
        hours = _count_rows_by_hour(long_rows, timeline, {"_holes": holes, **observed})
        self.routes = materialize(
            _assign_hours_to_chunks(hours, timeline, lookback, lookahead, [*observed]),
            "chunk-routes",
        )

    def most_holes(self) -> int:
        """The greatest number of holes in any chunk's overlap."""
        overlaps = (
            self.routes.filter("_reach > _home")
            .selectExpr("*", f"explode(sequence(_home + 1, _reach)) AS {CHUNK_COL}")
            .groupBy(*self.timeline.quoted_keys, CHUNK_COL)
            .agg(*to_aliased_columns(_holes="sum(_holes)"))
        )
        return overlaps.selectExpr("coalesce(max(_holes), 0)").first()[0]

    def chunks(self) -> DataFrame:
        df = self.df
        timeline = self.timeline
        columns = list(map(quote, self.df.columns))
        n_routes, most_repeats = self.routes.selectExpr(
            "count(*)", "coalesce(max(_repeats), 0)"
        ).first()
        if most_repeats > timeline.chunk_rows:
            # A few repeats are cheapest to drop inside their chunk; a flood must shrink on the way.
            df = df.dropDuplicates(list(timeline.columns))
        destinations = "sequence(coalesce(_from, 0), coalesce(_reach, 0))"
        routed = (
            df.selectExpr("*", f"{hour_number(quote(timeline.time))} AS _hour")
            .join(
                broadcast_if_small(self.routes, n_routes),
                [*timeline.keys, "_hour"],
                "left",
            )
            .selectExpr(
                *columns,
                SERIES_ROWS_COL,
                "_home",
                f"explode({destinations}) AS {CHUNK_COL}",
            )
            .selectExpr(
                *columns,
                CHUNK_COL,
                f"{CHUNK_COL} != coalesce(_home, 0) AS {IS_OVERLAP_COL}",
                SERIES_ROWS_COL,
            )
        )
        return _repartition_and_deduplicate(routed, _per_chunk_timeline(timeline))

    def transform(self, stages: Sequence[Stage]) -> DataFrame:
        if carry := stages[0].carry:
            return carry(self.chunks(), _per_chunk_timeline(self.timeline)).drop(
                CHUNK_COL, IS_OVERLAP_COL, SERIES_ROWS_COL
            )
        transformed = _apply_stages(
            self.chunks().drop(SERIES_ROWS_COL),
            _per_chunk_timeline(self.timeline),
            stages,
        )
        return transformed.filter(f"NOT {IS_OVERLAP_COL}").drop(
            CHUNK_COL, IS_OVERLAP_COL
        )


@contextmanager
def _find_long_series(
    df: DataFrame, timeline: Timeline, **aggregates: str
) -> Iterator[DataFrame | None]:
    """The keys and any `aggregates` of the series that need cutting, or None if there are none."""
    sizes = df.groupBy(*timeline.quoted_keys).agg(
        *to_aliased_columns(_rows="count(*)", **aggregates)
    )
    with cached(sizes.filter(f"_rows > {timeline.chunk_rows}").drop("_rows")) as keys:
        count = keys.count()
        yield broadcast_if_small(keys, count) if count else None


def _count_rows_by_hour(
    df: DataFrame, timeline: Timeline, conditions: Mapping[str, str]
) -> DataFrame:
    """Per series and hour: its distinct rows, those that meet each named condition, and the repeats."""
    keys = timeline.quoted_keys
    time = quote(timeline.time)
    per_row = to_aliased_columns(
        **{name: f"bool_or({holds})" for name, holds in conditions.items()},
        _repeats="count(*) - 1",
    )
    totals = to_aliased_columns(
        **{name: f"count_if({name})" for name in conditions},
        _rows="count(*)",
        _repeats="sum(_repeats)",
    )
    return (
        df.groupBy(*keys, time)
        .agg(*per_row)
        .groupBy(*keys, *to_aliased_columns(_hour=hour_number(time)))
        .agg(*totals)
    )


def _assign_hours_to_chunks(
    counts: DataFrame,
    timeline: Timeline,
    lookback: int,
    lookahead: int,
    observed: Sequence[str],
) -> DataFrame:
    """Give each hour its own chunk (`_home`), and the first (`_from`) and last (`_reach`) that need it.

    `observed` names the counts of the weighted columns' values. Such a value travels with the
    `lookback` rows after it, which age it; a longer gap need not be copied, since no weight outlasts
    that many rows. `_repeats` becomes the total of the whole chunk.
    """
    hours = Timeline(timeline.keys, "_hour")
    keys = ", ".join(timeline.quoted_keys)
    counted = ("_rows", *observed)

    def over(order: str, first: str, last: str) -> str:
        return f"OVER (PARTITION BY {keys} ORDER BY {order} RANGE BETWEEN {first} AND {last})"

    # The last chunk that looks back beyond the start of an hour needs the hour before it.
    ahead = f"{max(lookback - 1, 0)} FOLLOWING"
    behind = f"{lookahead} PRECEDING"
    beyond = (
        f"max(_home) {over(f'{name}_before', 'UNBOUNDED PRECEDING', ahead)} AS {name}_beyond"
        for name in counted
    )
    ages = (
        f"_rows_before - {hours.running(f'max(IF({name} > 0, _end, NULL))')} AS {name}_age"
        for name in observed
    )
    reaches = [
        null_unless(f"{name}_age < {lookback}", hours.lag(f"{name}_beyond", -1))
        for name in observed
    ]
    reaches.append(hours.lag("_rows_beyond", -1) if lookback else "NULL")
    return (
        counts.selectExpr(
            "*",
            *(
                f"{hours.running(f'sum({name})')} - {name} AS {name}_before"
                for name in counted
            ),
        )
        .selectExpr(
            "*",
            f"_rows_before DIV {timeline.chunk_rows} AS _home",
            "_rows_before + _rows AS _end",
        )
        .selectExpr(
            "*",
            *beyond,
            *ages,
            f"min(_home) {over('_end', behind, 'CURRENT ROW')} AS _looks_past",
        )
        .selectExpr(
            *map(quote, hours.columns),
            "_home",
            f"least(_home, {hours.lag('_looks_past') if lookahead else 'NULL'}) AS _from",
            f"greatest(_home, {', '.join(reaches)}) AS _reach",
            f"sum(_repeats) OVER (PARTITION BY {keys}, _home) AS _repeats",
            "_holes",
            f"{hours.overall('sum(_rows)')} AS {SERIES_ROWS_COL}",
        )
    )


def _repartition_and_deduplicate(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Shuffle by series and drop repeated times, on the sort that the windows need anyway."""
    time = quote(timeline.time)
    marked = timeline.gather(df).selectExpr(
        "*", f"{timeline.lag(time)} <=> {time} AS _is_repeat"
    )
    return marked.filter("NOT _is_repeat").drop("_is_repeat")


def _unchunked_timeline(timeline: Timeline) -> Timeline:
    return Timeline(timeline.keys, timeline.time)


def _per_chunk_timeline(timeline: Timeline) -> Timeline:
    return Timeline((*timeline.keys, CHUNK_COL), timeline.time)


def _apply_stages(
    df: DataFrame, timeline: Timeline, stages: Sequence[Stage]
) -> DataFrame:
    for stage in stages:
        df = stage.transform(df, timeline)
    return df
