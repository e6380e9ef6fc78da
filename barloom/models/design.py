"""Specification and design matrix of a return model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.expressions import to_select_exprs, quote
from barloom.timeline import Timeline


@dataclass(frozen=True)
class ReturnModel:
    """Regression of a return on an intercept, its own `ar_order` lags and exogenous series lagged by one row.

    `exogenous` maps the name of each exogenous coefficient to its source column.
    """

    response: str
    ar_order: int
    exogenous: Mapping[str, str]

    @property
    def ar_terms(self) -> list[str]:
        return [f"ar{lag}" for lag in range(1, self.ar_order + 1)]

    @property
    def terms(self) -> list[str]:
        return [*self.ar_terms, *self.exogenous]

    def rows(self, returns: DataFrame, timeline: Timeline) -> DataFrame:
        """Select the keys, time, one column per term and the response, dropping rows missing a term or the response."""
        response = quote(self.response)
        terms = {
            name: timeline.lag(response, lag)
            for lag, name in enumerate(self.ar_terms, start=1)
        }
        terms |= {
            name: timeline.lag(quote(column)) for name, column in self.exogenous.items()
        }
        rows = returns.selectExpr(
            *map(quote, timeline.columns), *to_select_exprs(terms), response
        )
        return rows.dropna(subset=[*map(quote, terms), response])
