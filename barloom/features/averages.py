"""Moving average and rolling quartile features."""

from functools import partial
from itertools import product

from barloom import defaults
from barloom.arguments import ColumnNames, RowCounts, normalize_names, normalize_windows
from barloom.features.family import FeatureFamily, passthrough_outputs
from barloom.functions.expressions import exceeds, to_indicator, quote
from barloom.functions.sliding import rolling_quantiles
from barloom.operators.per_series import Scan
from barloom.operators.rolling import RollingAggregate
from barloom.timeline import Timeline


class MovingAverages(FeatureFamily):
    """Adds `{series}_ma_{w}`, the flag `{series}_above_ma_{w}` and `{series}_spread_ma_{short}_{long}`.

    Until the window is full, the average is null and the flag is 0. The average of a constant window
    is exactly that constant. The spread is the shortest-window average minus the longest-window
    average, and requires at least two windows.
    """

    def __init__(self, series: ColumnNames, windows: RowCounts = defaults.WINDOWS):
        self.inputs = normalize_names(series, "series")
        self.windows = normalize_windows(windows)
        self.rolling = tuple(
            RollingAggregate("sum", name, w)
            for name, w in product(self.inputs, self.windows)
        )

    @property
    def lookback(self) -> int:
        return max(self.windows) - 1

    def helpers(self, timeline: Timeline) -> dict[str, str]:
        return {
            f"_run_{name}": timeline.run_length(quote(name)) for name in self.inputs
        }

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        def average_expr(name: str, rows: int) -> str:
            # Detect constant windows by run length: rounding error in the sum grows with the values,
            # so a fixed tolerance would not work.
            is_constant = f"{quote(f'_run_{name}')} >= {rows}"
            return f"IF({is_constant}, {quote(name)}, {quote(RollingAggregate('sum', name, rows).name)} / {rows})"

        columns = {
            f"{name}_ma_{w}": average_expr(name, w)
            for name, w in product(self.inputs, self.windows)
        }
        for name, w in product(self.inputs, self.windows):
            columns[f"{name}_above_ma_{w}"] = to_indicator(
                exceeds(quote(name), average_expr(name, w))
            )
        short, long = min(self.windows), max(self.windows)
        if short < long:
            for name in self.inputs:
                columns[f"{name}_spread_ma_{short}_{long}"] = (
                    f"{average_expr(name, short)} - {average_expr(name, long)}"
                )
        return columns


class QuartileBands(FeatureFamily):
    """Adds `{series}_q25`, `{series}_q75` and the flags `{series}_above_q75` and `{series}_below_q25`.

    Exact quartiles are computed over a trailing window of `rows` rows. If the fraction of non-null
    values in the window is below `coverage`, the quartiles are null and the flags are 0.
    """

    def __init__(
        self,
        series: ColumnNames,
        rows: int = defaults.TRADING_DAYS_PER_YEAR,
        coverage: float = 0.8,
    ):
        self.inputs = normalize_names(series, "series")
        (self.rows,) = normalize_windows(rows, "rows")
        if not 0 < coverage <= 1:
            raise ValueError(f"coverage must lie in (0, 1], got {coverage}")
        self.min_values = max(int(rows * coverage), 1)

    @property
    def lookback(self) -> int:
        return self.rows - 1

    def scans(self) -> list[Scan]:
        kernel = partial(
            rolling_quantiles,
            levels=(0.25, 0.75),
            rows=self.rows,
            min_values=self.min_values,
        )
        return [
            Scan(kernel, (name,), (f"{name}_q25", f"{name}_q75"))
            for name in self.inputs
        ]

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        columns = {}
        for _, (name,), (lower, upper) in self.scans():
            columns |= passthrough_outputs([lower, upper])
            columns[f"{name}_above_q75"] = to_indicator(
                exceeds(quote(name), quote(upper))
            )
            columns[f"{name}_below_q25"] = to_indicator(
                exceeds(quote(lower), quote(name))
            )
        return columns
