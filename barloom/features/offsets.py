"""Features based on fixed row offsets: log returns, lags, leads, differences and change events."""

from collections.abc import Mapping

from barloom import defaults
from barloom.arguments import ColumnNames, RowCounts, normalize_names, normalize_offsets
from barloom.features.family import FeatureFamily
from barloom.functions.expressions import log_ratio, null_unless, quote
from barloom.operators.price_checks import is_invalid_for_returns
from barloom.timeline import Timeline

TARGET_RETURN = "log_return"


def returns_of(price: str) -> str:
    """Return the log return column name for a non-target price."""
    return f"{price}_logreturns"


class LogReturns(FeatureFamily):
    """Adds ln(price / previous price) as `log_return` for the target and `{price}_logreturns` for other prices.

    A return is null on the first row, when the current or previous price is missing or zero, and when
    the price changes sign. With `strict`, a missing or zero price fails the job instead.
    """

    def __init__(
        self,
        prices: ColumnNames = (),
        *,
        target: str | None = None,
        strict: bool = False,
    ):
        other_prices = normalize_names(prices, "prices", allow_empty=target is not None)
        self.names: Mapping[str, str] = {
            **({} if target is None else {target: TARGET_RETURN}),
            **{price: returns_of(price) for price in other_prices},
        }
        self.inputs = normalize_names(self.names, "prices")
        self.strict = strict

    @property
    def lookback(self) -> int:
        return 1

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        return {
            name: self._expression(quote(price), timeline)
            for price, name in self.names.items()
        }

    def _expression(self, price: str, timeline: Timeline) -> str:
        log_return = log_ratio(price, timeline.lag(price))
        if not self.strict:
            return log_return
        row_json = f"to_json(struct({', '.join(map(quote, timeline.columns))}, {price}), map('ignoreNullFields', 'false'))"
        return f"IF({is_invalid_for_returns(price)}, raise_error('missing or zero price: ' || {row_json}), {log_return})"


class _LaggedFamily(FeatureFamily):
    def __init__(self, series: ColumnNames, lags: RowCounts = defaults.LAGS):
        self.inputs = normalize_names(series, "series")
        self.lags = normalize_offsets(lags)

    @property
    def lookback(self) -> int:
        return max(*self.lags, 0) + 1

    @property
    def lookahead(self) -> int:
        return -min(*self.lags, 0)


class Lags(_LaggedFamily):
    """Adds `{series}_lag_{k}`: the value k rows earlier. A negative k gives a lead."""

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        return {
            f"{name}_lag_{k}": timeline.lag(quote(name), k)
            for name in self.inputs
            for k in self.lags
        }


class Leads(FeatureFamily):
    """Adds forecasting labels: the next row's time as `next_time`, and the value k rows later as `{series}_lead_{k}`."""

    def __init__(
        self, series: ColumnNames, leads: RowCounts = defaults.LAGS, *, next_time: str
    ):
        self.inputs = normalize_names(series, "series")
        self.leads = normalize_offsets(leads)
        self.next_time = next_time
        if min(self.leads) < 1:
            raise ValueError(f"leads must be positive, got {self.leads}")

    @property
    def lookahead(self) -> int:
        return max(self.leads)

    def sources(self, timeline: Timeline) -> dict[str, tuple[str, int]]:
        """Map each label to its source column and lead offset."""
        lead_sources = {
            f"{name}_lead_{k}": (name, k) for name in self.inputs for k in self.leads
        }
        return {self.next_time: (timeline.time, 1), **lead_sources}

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        return {
            label: timeline.lag(quote(name), -k)
            for label, (name, k) in self.sources(timeline).items()
        }


class Differences(_LaggedFamily):
    """Adds `diff_1_{series}_lag_{k}`: the first difference lagged by k rows. Lag 0 is named `diff_1_{series}`."""

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        return {
            _lag_name(f"diff_1_{name}", k): _lagged_diff(name, k, timeline)
            for name in self.inputs
            for k in self.lags
        }


class ChangeEvents(_LaggedFamily):
    """Adds `{series}_event` and its lags: 0 if the value is non-null and equals the previous one, otherwise 1.

    The first row, rows with a missing value and rows right after a missing value therefore count as events.
    """

    def outputs(self, timeline: Timeline) -> dict[str, str]:
        return {
            _lag_name(f"{name}_event", k): null_unless(
                f"{timeline.lag(quote(timeline.time), k)} IS NOT NULL",
                f"IF({_lagged_diff(name, k, timeline)} = 0, 0, 1)",
            )
            for name in self.inputs
            for k in (0, *self.lags)
        }


def _lag_name(name: str, lag: int) -> str:
    return f"{name}_lag_{lag}" if lag else name


def _lagged_diff(name: str, lag: int, timeline: Timeline) -> str:
    return f"{timeline.lag(quote(name), lag)} - {timeline.lag(quote(name), lag + 1)}"
