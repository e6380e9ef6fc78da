"""Aligned datasets, features, diagnostics and forecasts for many market time series on Spark."""

import sys

from pyspark import cloudpickle

from barloom.timeline import DAILY, HOURLY, INTRADAY, Timeline

# Pickle UDFs and their helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DAILY", "HOURLY", "INTRADAY", "Timeline"]
