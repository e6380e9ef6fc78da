"""Market regime features derived from a stress index."""

from barloom import defaults
from barloom.arguments import normalize_names
from barloom.features.family import FeatureFamily
from barloom.functions.expressions import to_indicator, log_ratio, number, quote
from barloom.timeline import Timeline


class MarketRegimes(FeatureFamily):
    """Adds four non-null flags, all based on strict inequalities.

    `vix_regime_low` and `vix_regime_high` compare the index level with the thresholds. `vix_spike` flags
    a relative increase above `spike` from the previous row, and `vix_calm_down` flags a log return below
    `calm_down`. The log return is computed unless `vix_returns` names a precomputed column.
    """

    def __init__(
        self,
        vix: str = "vix",
        vix_returns: str | None = None,
        *,
        low_threshold: float = defaults.LOW_VOLATILITY_THRESHOLD,
        high_threshold: float = defaults.HIGH_VOLATILITY_THRESHOLD,
        spike: float = 0.2,
        calm_down: float = -0.15,
    ):
        self.inputs = normalize_names([vix], "vix") + normalize_names(
            vix_returns, "vix_returns", allow_empty=True
        )
        self.vix, self.vix_returns = vix, vix_returns
        self.calm_below = low_threshold
        self.stressed_above = high_threshold
        self.spike, self.calm_down = spike, calm_down

    @property
    def lookback(self) -> int:
        return 1

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        level = quote(self.vix)
        previous_level = timeline.lag(level)
        returns = (
            quote(self.vix_returns)
            if self.vix_returns
            else log_ratio(level, previous_level)
        )
        return {
            "vix_regime_low": to_indicator(f"{level} < {number(self.calm_below)}"),
            "vix_regime_high": to_indicator(f"{level} > {number(self.stressed_above)}"),
            "vix_spike": to_indicator(
                f"try_divide({level}, {previous_level}) - 1 > {number(self.spike)}"
            ),
            "vix_calm_down": to_indicator(f"{returns} < {number(self.calm_down)}"),
        }
