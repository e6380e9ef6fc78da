"""Trading volume features."""

import math

from barloom.arguments import RowCounts, normalize_names, normalize_windows
from barloom.features.family import FeatureFamily, passthrough_outputs
from barloom.functions.expressions import to_indicator, number, quote
from barloom.operators.carry import WeightedStatistic
from barloom.operators.rolling import RollingAggregate
from barloom.timeline import Timeline

# Volume windows are configured independently of the price feature windows.
VOLUME_SPANS = (5, 21)
MOMENTUM_WINDOWS = (3, 5)
SPIKE_FACTOR = 2.0


class VolumeActivity(FeatureFamily):
    """Volume features prefixed with the log volume column name, plus a `volume_spike` flag.

    `_diff_1` is the first difference, `_ewm_{w}` the exponentially weighted mean (EWM) and `_buzz_{w}`
    the log volume minus that mean. `_momentum_{w}` and `_volatility_{w}` are the rolling sum and sample
    standard deviation of the differences. A spike is a volume above `spike_factor` times the
    baseline given by the longest-span EWM.
    """

    def __init__(
        self,
        log_volume: str = "log_volume",
        spans: RowCounts = VOLUME_SPANS,
        momentum_windows: RowCounts = MOMENTUM_WINDOWS,
        spike_factor: float = SPIKE_FACTOR,
    ):
        self.inputs = normalize_names([log_volume], "log_volume")
        self.log_volume = log_volume
        self.change = f"{log_volume}_diff_1"
        self.levels = {
            span: f"{log_volume}_ewm_{span}"
            for span in normalize_windows(spans, "spans")
        }
        self.statistics = tuple(
            WeightedStatistic(name, "mean", log_volume, span)
            for span, name in self.levels.items()
        )
        self.momenta = [
            RollingAggregate("sum", self.change, w)
            for w in normalize_windows(momentum_windows, "momentum_windows")
        ]
        self.deviations = [
            RollingAggregate("stddev_samp", self.change, w) for w in self.levels
        ]
        self.rolling = (*self.momenta, *self.deviations)
        self.spike_buzz = math.log(spike_factor)

    @property
    def lookback(self) -> int:
        return max(self.horizon, *(aggregate.rows for aggregate in self.rolling))

    def helpers(self, timeline: Timeline) -> dict[str, str]:
        volume = quote(self.log_volume)
        return {self.change: f"{volume} - {timeline.lag(volume)}"}

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        prefix = self.log_volume
        diff_col = quote(self.change)
        buzz_exprs = {
            w: f"{quote(self.log_volume)} - {quote(ewm_col)}"
            for w, ewm_col in self.levels.items()
        }
        return {
            **passthrough_outputs([self.change, *self.levels.values()]),
            **{f"{prefix}_buzz_{w}": buzz_exprs[w] for w in buzz_exprs},
            **{
                f"{prefix}_momentum_{aggregate.rows}": quote(aggregate.name)
                for aggregate in self.momenta
            },
            **{
                f"{prefix}_volatility_{aggregate.rows}": quote(aggregate.name)
                for aggregate in self.deviations
            },
            "volume_spike": to_indicator(
                f"{buzz_exprs[max(buzz_exprs)]} > {number(self.spike_buzz)}"
            ),
        }
