"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barloom.plans import (
    cache_upkeep,
    calendars,
    daily_features,
    datasets,
    diagnostics,
    feature_matrix,
    forecasts,
    ingest,
    intraday,
    reports,
    single_steps,
)
from barloom.streaming import cache_folder, downloads, feed, live_features

JOB_MODULES = (
    ingest,
    cache_upkeep,
    calendars,
    datasets,
    daily_features,
    single_steps,
    feature_matrix,
    intraday,
    diagnostics,
    reports,
    forecasts,
    downloads,
    cache_folder,
    feed,
    live_features,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first parameters are `(spark, data_dir)`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
