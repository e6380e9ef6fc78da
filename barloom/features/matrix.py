"""Build the full feature matrix from an aligned dataset."""

from pyspark.sql import DataFrame

from barloom import defaults
from barloom.arguments import (
    ColumnNames,
    RowCounts,
    normalize_names,
    normalize_offsets,
    normalize_windows,
    require_columns,
)
from barloom.features.averages import MovingAverages
from barloom.features.calendar import Calendar
from barloom.features.correlation import RollingCorrelations
from barloom.features.family import FeatureFamily, add_features, build_feature_stages
from barloom.features.offsets import (
    TARGET_RETURN,
    ChangeEvents,
    Differences,
    Lags,
    LogReturns,
    returns_of,
)
from barloom.features.stress import MarketRegimes
from barloom.features.volatility import (
    RelativeVolatility,
    Volatility,
    VolatilityRegimes,
)
from barloom.features.volume import VolumeActivity
from barloom.functions.expressions import is_valid_price, quote
from barloom.operators.chunking import Stage, transform_series
from barloom.operators.cleaning import drop_incomplete_rows, to_log_volume
from barloom.timeline import DAILY, Timeline


class FeatureRecipe:
    """Configures the role of each dataset column. Only the target price is required.

    `exogenous` are other prices, `vix` is a stress index and `indicators` are economic series.
    Indicators listed in `rates` also get change events. Empty `windows` or `lags` fall back to the defaults.
    """

    def __init__(
        self,
        target: str = "price",
        exogenous: ColumnNames | None = None,
        *,
        volume: str | None = None,
        vix: str | None = None,
        indicators: ColumnNames | None = None,
        rates: ColumnNames = defaults.RATES,
        windows: RowCounts | None = None,
        lags: RowCounts | None = None,
    ):
        self.target = target
        self.volume = volume
        self.vix = vix
        self.exogenous = normalize_names(exogenous, "exogenous", allow_empty=True)
        self.prices = normalize_names([target], "target") + self.exogenous
        self.indicators = normalize_names(indicators, "indicators", allow_empty=True)
        self.rates = [
            name
            for name in normalize_names(rates, "rates", allow_empty=True)
            if name in self.indicators
        ]
        self.windows = normalize_windows(windows or defaults.WINDOWS)
        self.lags = normalize_offsets(lags or defaults.LAGS)
        if volume in self.prices:
            raise ValueError(f"{volume!r} is the volume and cannot also be a price")
        if target in self.exogenous:
            raise ValueError(f"{target!r} is the target and cannot also be exogenous")

    @property
    def inputs(self) -> list[str]:
        return [
            name
            for name in (*self.prices, self.volume, self.vix, *self.indicators)
            if name is not None
        ]

    @property
    def base_series(self) -> tuple[str, ...]:
        """The matrix columns from which all features are derived."""
        optional_columns = self.vix, self.volume and "log_volume", *self.indicators
        return (
            TARGET_RETURN,
            *map(returns_of, self.exogenous),
            *filter(None, optional_columns),
        )

    @property
    def calendar_marks(self) -> list[str]:
        """Columns that fingerprint a target's trading calendar, ordered by increasing lookback.

        Rows for the same date have equal values if their targets traded on the same days over that lookback.
        """
        return [
            f"{returns_of(price)}_ma_{w}"
            for price in self.exogenous[:1]
            for w in sorted(self.windows)
        ]

    def families(self) -> list[FeatureFamily]:
        """Return the families computed after returns and log volume, in output column order."""
        exogenous_returns = [returns_of(price) for price in self.exogenous]
        returns = [TARGET_RETURN, *exogenous_returns]
        lag_inputs = (
            [*exogenous_returns, "log_volume"] if self.volume else exogenous_returns
        )
        volatility = Volatility(returns, self.windows)
        candidates = [
            lag_inputs and Lags(lag_inputs, self.lags),
            Calendar(),
            self.volume and VolumeActivity(),
            volatility,
            exogenous_returns and RelativeVolatility(volatility),
            VolatilityRegimes(volatility),
            exogenous_returns
            and RollingCorrelations(TARGET_RETURN, exogenous_returns, self.windows),
            MovingAverages(returns, self.windows),
            self.vix and MarketRegimes(self.vix),
            self.indicators and Differences(self.indicators, self.lags),
            self.rates and ChangeEvents(self.rates, self.lags),
        ]
        return [family for family in candidates if family]


def build_feature_matrix(
    dataset: DataFrame,
    recipe: FeatureRecipe,
    timeline: Timeline = DAILY,
    *extra_families: FeatureFamily,
) -> DataFrame:
    """Compute all features and drop incomplete rows, which removes each series' warm-up period.

    Returns are computed before rows with no trades are dropped, so the price change into such a row is
    lost. A missing or zero price fails the job; use `filter_valid_series` to remove such series first.

    A row's features include its own `log_return`. Use them to predict the next row's return;
    predicting the same row's return would cause target leakage.
    """
    return drop_incomplete_rows(
        derive_features(dataset, recipe, timeline, *extra_families)
    )


def derive_features(
    dataset: DataFrame,
    recipe: FeatureRecipe,
    timeline: Timeline,
    *extra_families: FeatureFamily,
    only: str = ".*",
) -> DataFrame:
    """Compute the recipe's features and any `extra_families`, keeping incomplete rows.

    `only` is a regex that filters the recipe's features other than returns and log volume; see `FeatureFamily.only`.
    """
    require_columns(dataset, [*timeline.columns, *recipe.inputs])

    def add_returns(df: DataFrame, stage_timeline: Timeline) -> DataFrame:
        df = add_features(
            df,
            stage_timeline,
            LogReturns(recipe.exogenous, target=recipe.target, strict=True),
        )
        return to_log_volume(df, recipe.volume) if recipe.volume else df

    families = [*(family.only(only) for family in recipe.families()), *extra_families]
    stages = Stage(add_returns, lookback=1), *build_feature_stages(timeline, families)
    is_valid = " AND ".join(
        is_valid_price(quote(name)) for name in (*recipe.prices, recipe.volume) if name
    )
    return transform_series(
        dataset, timeline, *stages, holes=f"({is_valid}) IS NOT TRUE"
    )
