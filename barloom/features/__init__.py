"""Model-ready time series features. Choose feature families and pass them to `add_features`."""

from barloom.features.averages import MovingAverages, QuartileBands
from barloom.features.calendar import Calendar
from barloom.features.correlation import RollingCorrelations
from barloom.features.family import (
    FeatureFamily,
    add_features,
    latest_features,
    only_features,
)
from barloom.features.matrix import FeatureRecipe, build_feature_matrix
from barloom.features.offsets import (
    ChangeEvents,
    Differences,
    Lags,
    Leads,
    LogReturns,
    returns_of,
)
from barloom.features.stress import MarketRegimes
from barloom.features.volatility import (
    RelativeVolatility,
    Volatility,
    VolatilityRegimes,
    add_volatility_across_gaps,
)
from barloom.features.volume import VolumeActivity

__all__ = [
    "Calendar",
    "ChangeEvents",
    "Differences",
    "FeatureFamily",
    "FeatureRecipe",
    "Lags",
    "Leads",
    "LogReturns",
    "MarketRegimes",
    "MovingAverages",
    "QuartileBands",
    "RelativeVolatility",
    "RollingCorrelations",
    "Volatility",
    "VolatilityRegimes",
    "VolumeActivity",
    "add_features",
    "add_volatility_across_gaps",
    "build_feature_matrix",
    "latest_features",
    "only_features",
    "returns_of",
]
