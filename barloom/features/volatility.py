"""Exponentially weighted volatility of returns, and features derived from it."""

import math
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from barloom import defaults
from barloom.arguments import ColumnNames, RowCounts, normalize_names, normalize_windows
from barloom.features.averages import QuartileBands
from barloom.features.family import FeatureFamily, add_features, passthrough_outputs
from barloom.features.offsets import TARGET_RETURN, LogReturns
from barloom.functions.expressions import (
    COMPARISON_TOLERANCE,
    is_valid_price,
    number,
    null_unless,
    quote,
)
from barloom.functions.sliding import rolling_correlations
from barloom.operators.carry import WeightedStatistic
from barloom.operators.per_series import Scan
from barloom.timeline import Timeline


def volatility_column_name(returns: str, span: int) -> str:
    """Return the volatility column name for a return column and span."""
    return f"{returns}_vol_{span}"


class Volatility(FeatureFamily):
    """Adds `{returns}_vol_{w}` and, given at least two spans, `{returns}_vol_ratio_{short}_{long}`.

    Volatility is the annualised, bias-corrected exponentially weighted standard deviation, and is null
    until there are w non-null returns. On a null return, the weights still decay and the previous value
    is forward-filled. The ratio is null where the long-span volatility is zero within rounding tolerance.
    """

    def __init__(
        self,
        returns: ColumnNames,
        spans: RowCounts = defaults.WINDOWS,
        periods_per_year: float = defaults.TRADING_DAYS_PER_YEAR,
    ):
        self.inputs = self.returns = normalize_names(returns, "returns")
        self.spans = normalize_windows(spans, "spans")
        self.statistics = tuple(
            WeightedStatistic(
                volatility_column_name(name, w),
                "deviation",
                name,
                w,
                math.sqrt(periods_per_year),
            )
            for name, w in product(self.returns, self.spans)
        )

    @property
    def lookback(self) -> int:
        return self.horizon

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        columns = passthrough_outputs(
            volatility_column_name(name, w)
            for name, w in product(self.returns, self.spans)
        )
        short, long = min(self.spans), max(self.spans)
        if short < long:
            for name in self.returns:
                short_vol = quote(volatility_column_name(name, short))
                long_vol = quote(volatility_column_name(name, long))
                columns[f"{name}_vol_ratio_{short}_{long}"] = null_unless(
                    f"{long_vol} >= {number(COMPARISON_TOLERANCE)}",
                    f"{short_vol} / {long_vol}",
                )
        return columns


class RelativeVolatility(FeatureFamily):
    """Compares the first series of a `Volatility` (the target) with each of its other series.

    `vol_spread_{target}_{other}_{w}` is the difference between their volatilities at each span.
    `vol_corr_{target}_{other}_{long}` is the rolling correlation of their longest-span volatilities,
    over a window as long as that span.
    """

    def __init__(self, volatility: Volatility):
        self.volatility = volatility
        self.inputs = volatility.inputs
        self.statistics = volatility.statistics
        self.target = volatility.returns[0]
        self.others = normalize_names(
            volatility.returns[1:], "series beside the target"
        )
        self.long = max(volatility.spans)
        self.correlations = tuple(
            f"vol_corr_{self.target}_{other}_{self.long}" for other in self.others
        )

    @property
    def lookback(self) -> int:
        return self.horizon + self.long

    def scans(self) -> list[Scan]:
        long_vols = tuple(
            volatility_column_name(name, self.long) for name in self.volatility.returns
        )
        kernel = partial(
            rolling_correlations,
            pairs=[(0, index) for index in range(1, len(long_vols))],
            rows=self.long,
        )
        return [Scan(kernel, long_vols, self.correlations)]

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        spreads = {
            f"vol_spread_{self.target}_{other}_{w}": (
                f"{quote(volatility_column_name(self.target, w))} - {quote(volatility_column_name(other, w))}"
            )
            for other, w in product(self.others, self.volatility.spans)
        }
        return spreads | passthrough_outputs(self.correlations)


class VolatilityRegimes(FeatureFamily):
    """Adds `{returns}_high_vol_regime` and `{returns}_low_vol_regime` for each series of a `Volatility`.

    They flag a longest-span volatility above its upper or below its lower quartile over a trailing window
    of `rows` rows. Both are 0, not null, when the window has too few values. `with_quartiles` also
    adds the quartile columns, named as in `QuartileBands`.
    """

    def __init__(
        self,
        volatility: Volatility,
        rows: int = defaults.TRADING_DAYS_PER_YEAR,
        coverage: float = 0.8,
        *,
        with_quartiles: bool = False,
    ):
        self.with_quartiles = with_quartiles
        self.inputs = volatility.inputs
        self.statistics = volatility.statistics
        self.slow = {
            name: volatility_column_name(name, max(volatility.spans))
            for name in volatility.returns
        }
        self.bands = QuartileBands(self.slow.values(), rows, coverage)

    @property
    def lookback(self) -> int:
        return self.horizon + self.bands.lookback

    def scans(self) -> list[Scan]:
        return self.bands.scans()

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        band_exprs = self.bands.outputs(timeline)
        columns = {}
        for name, long_vol in self.slow.items():
            if self.with_quartiles:
                columns |= passthrough_outputs([f"{long_vol}_q25", f"{long_vol}_q75"])
            columns[f"{name}_high_vol_regime"] = band_exprs[f"{long_vol}_above_q75"]
            columns[f"{name}_low_vol_regime"] = band_exprs[f"{long_vol}_below_q25"]
        return columns


def add_volatility_across_gaps(
    df: DataFrame, timeline: Timeline, price: str, spans: RowCounts = defaults.WINDOWS
) -> DataFrame:
    """Add `log_return` and its `Volatility`. Long series are shuffled only once, provided missing prices are rare."""
    families = LogReturns(target=price), Volatility(TARGET_RETURN, spans)
    return add_features(
        df, timeline, *families, holes=f"{is_valid_price(quote(price))} IS NOT TRUE"
    )
