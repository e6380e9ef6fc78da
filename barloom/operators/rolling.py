"""Rolling sums and standard deviations whose cost is independent of the window size.

Spark recomputes the aggregate for every sliding frame. For long windows, the series is instead split
into window-sized blocks, so each window is a suffix of one block plus a prefix of the next. Both are
cumulative aggregates, computed backwards and forwards respectively. Values are never subtracted from
a running total, so an extreme or missing value affects only the windows that contain it.
"""

from collections.abc import Iterable
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from barloom.functions.expressions import quote, without_nan
from barloom.functions.sliding import rolling_deviation, rolling_sum
from barloom.operators.cleaning import with_expressions
from barloom.operators.per_series import Scan
from barloom.timeline import Timeline

# Up to this window size, a sliding frame is cheaper than the two sorts of blockwise aggregation.
MAX_FRAME_ROWS = 128

BLOCK_POSITION_COL = "_block_place"
BLOCK_COL = "_block"


class RollingAggregate(NamedTuple):
    """An aggregate of a column over the last `rows` rows, null unless all of them have a value."""

    function: Literal["sum", "stddev_samp"]
    column: str
    rows: int

    @property
    def name(self) -> str:
        return f"_{self.function}_{self.rows}_{self.column}"

    @property
    def is_long(self) -> bool:
        return self.rows > MAX_FRAME_ROWS

    def expression(self, timeline: Timeline) -> str:
        """Return a sliding window expression or, for long windows, the column from `add_blockwise_aggregates`."""
        return (
            quote(self.name)
            if self.is_long
            else timeline.rolling(self.function, quote(self.column), self.rows)
        )

    def scan(self) -> Scan:
        """Return the equivalent NumPy scan, which is much cheaper when the rows already pass through Python."""
        kernel = rolling_sum if self.function == "sum" else rolling_deviation
        return Scan(partial(kernel, rows=self.rows), (self.column,), (self.name,))


def add_blockwise_aggregates(
    df: DataFrame, timeline: Timeline, aggregates: Iterable[RollingAggregate]
) -> DataFrame:
    """Add each aggregate as a column under its `name`. Each window size costs two local sorts and no shuffle."""
    get_window_size = attrgetter("rows")
    for rows, group in groupby(
        sorted(dict.fromkeys(aggregates), key=get_window_size), get_window_size
    ):
        df = _add_aggregates_for_window(df, timeline, rows, list(group))
    return df


def _add_aggregates_for_window(
    df: DataFrame, timeline: Timeline, rows: int, aggregates: list[RollingAggregate]
) -> DataFrame:
    keys = timeline.quoted_keys
    time_col = quote(timeline.time)
    block_window = f"PARTITION BY {', '.join([*keys, BLOCK_COL])} ORDER BY {time_col}"
    # Equivalent to ordering by time, but written so that Spark reuses the existing sort order.
    series_window = f"{'PARTITION BY ' * bool(keys)}{', '.join(keys)} ORDER BY {BLOCK_COL}, {time_col}"

    suffix_exprs = {}
    partial_exprs = {}
    result_exprs = {}
    for i, aggregate in enumerate(aggregates):
        suffix_col, previous_col, current_col = (
            f"_{part}_{i}" for part in ("suffix", "earlier", "later")
        )
        suffix_exprs[suffix_col] = _build_partial_aggregate(
            aggregate, f"OVER ({block_window} DESC ROWS UNBOUNDED PRECEDING)"
        )
        partial_exprs[previous_col] = (
            f"lag({suffix_col}, {rows - 1}) OVER ({series_window})"
        )
        partial_exprs[current_col] = _build_partial_aggregate(
            aggregate, f"OVER ({block_window} ROWS UNBOUNDED PRECEDING)"
        )
        result_exprs[aggregate.name] = without_nan(
            _merge_partial_aggregates(aggregate, previous_col, current_col)
        )

    row_index = f"({timeline.position()} - 1)"
    for exprs in (
        {
            BLOCK_COL: f"{row_index} DIV {rows}",
            BLOCK_POSITION_COL: f"{row_index} % {rows} + 1L",
        },
        suffix_exprs,
        partial_exprs,
        result_exprs,
    ):
        df = with_expressions(df, exprs)
    return df.drop(BLOCK_COL, BLOCK_POSITION_COL, *suffix_exprs, *partial_exprs)


def _build_partial_aggregate(aggregate: RollingAggregate, frame: str) -> str:
    """Build the partial aggregate for a window's rows within one block. Missing values propagate as NaN."""
    value = f"coalesce({quote(aggregate.column)}, double('nan'))"
    if aggregate.function == "sum":
        return f"sum({value}) {frame}"
    # The mean of equal values must be exact, so that a constant window has a standard deviation of exactly zero.
    variance = f"var_pop({value}) {frame}"
    return f"struct({variance} AS variance, IF({variance} = 0, {value}, avg({value}) {frame}) AS mean)"


def _merge_partial_aggregates(
    aggregate: RollingAggregate, previous_col: str, current_col: str
) -> str:
    """Merge two partial aggregates using the pairwise formula of Chan, Golub and LeVeque (1979)."""
    rows = aggregate.rows
    n_previous = f"({aggregate.rows} - {BLOCK_POSITION_COL})"
    if aggregate.function == "sum":
        return f"{current_col} + IF({n_previous} = 0, 0, {previous_col})"
    between_block_term = f"{BLOCK_POSITION_COL} / {rows} * pow({current_col}.mean - {previous_col}.mean, 2)"
    previous_contribution = f"IF({n_previous} = 0, 0, {n_previous} * ({previous_col}.variance + {between_block_term}))"
    return f"sqrt(try_divide({BLOCK_POSITION_COL} * {current_col}.variance + {previous_contribution}, {rows - 1}))"
