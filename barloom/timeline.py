"""Partitioning, ordering and window expressions for time series."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.arguments import ColumnNames, normalize_names
from barloom.functions.expressions import quote
from barloom.partitioning import repartition_by_keys


@dataclass(frozen=True)
class Timeline:
    """A time series specification: partition by `keys` and order by the non-null column `time`.

    A daily series has at most one row per date and fits in one task. If a series may be too large
    for one task, set `chunk_rows` to process it in overlapping chunks of about that many rows.
    Chunked timelines deduplicate rows by keys and time; unchunked timelines require that
    combination to be unique.

    The window methods take and return Spark SQL expressions. Offsets and frames are in rows, not days.
    They raise on a chunked timeline to avoid accidentally shuffling a long series into a single task.
    """

    keys: ColumnNames = ("symbol",)
    time: str = "dt"
    chunk_rows: int | None = None

    def __post_init__(self):
        object.__setattr__(
            self, "keys", normalize_names(self.keys, "keys", allow_empty=True)
        )
        if self.chunk_rows is not None and (self.chunk_rows < 1 or not self.keys):
            raise ValueError(
                "chunking needs a positive chunk_rows and at least one key"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, self.time)

    @property
    def quoted_keys(self) -> list[str]:
        return [quote(key) for key in self.keys]

    def require_whole(self) -> None:
        """Raise if the timeline is chunked, since a series may then not fit in a single task."""
        if self.chunk_rows is not None:
            raise ValueError(
                "this step needs each series in one task, so its timeline cannot have chunks"
            )

    def gather(self, df: DataFrame, task_rows: int | None = None) -> DataFrame:
        """Repartition by the series keys so downstream windows and aggregations reuse one shuffle.

        Setting `task_rows` triggers an eager count and caps the average partition size at that many rows.
        """
        if not self.keys:
            return df
        return repartition_by_keys(
            df, self.keys, math.ceil(df.count() / task_rows) if task_rows else 1
        )

    def position(self) -> str:
        """Return the 1-based row number within the series."""
        return self._over("row_number()")

    def lag(self, value: str, rows: int = 1) -> str:
        """Return `value` lagged by `rows` rows; a negative offset acts as a lead."""
        return self._over(f"lag({value}, {rows})")

    def trailing(self, aggregate: str, rows: int) -> str:
        """Apply `aggregate` over the last `rows` rows, allowing partial windows."""
        return self._over(
            aggregate, f"ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW"
        )

    def rolling(self, function: str, value: str, rows: int) -> str:
        """Apply `function(value)` over the last `rows` rows; null if the window is partial or has missing values."""
        # NaN propagates through sums and moments, which avoids counting the non-null values in every frame.
        aggregate = self.trailing(f"{function}(coalesce({value}, double('nan')))", rows)
        return f"IF({self.position()} >= {rows}, nanvl({aggregate}, NULL), NULL)"

    def run_length(self, value: str) -> str:
        """Count the consecutive rows with the same `value`, ending at the current row."""
        run_start = self.running(
            f"max(IF({value} <=> {self.lag(value)}, 1, {self.position()}))"
        )
        return f"({self.position()} - {run_start} + 1)"

    def running(self, aggregate: str) -> str:
        """Apply `aggregate` over all rows up to and including the current row."""
        return self._over(aggregate, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

    def earlier(self, aggregate: str) -> str:
        """Apply `aggregate` over all rows before the current row."""
        return self._over(aggregate, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    def overall(self, aggregate: str) -> str:
        """Apply `aggregate` over the entire series."""
        return self._over(
            aggregate, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )

    @staticmethod
    def has_window(expression: str) -> bool:
        return " OVER (" in expression

    def _over(self, function: str, frame: str = "") -> str:
        self.require_whole()
        partition_clause = (
            f"PARTITION BY {', '.join(self.quoted_keys)} " if self.keys else ""
        )
        return (
            f"{function} OVER ({partition_clause}ORDER BY {quote(self.time)} {frame})"
        )


DAILY = Timeline("symbol", "dt")
HOURLY = Timeline("symbol", "hour_start")
INTRADAY = Timeline("symbol", "ts", chunk_rows=40_000)
