"""Build datasets that align each target's trading days with shared auxiliary series and indicators."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from barloom import defaults
from barloom.arguments import ColumnNames, normalize_aliases, normalize_names
from barloom.functions.expressions import (
    day,
    is_missing,
    to_aliased_columns,
    quote,
    without_nan,
)
from barloom.operators.alignment import (
    align_series,
    build_shared_calendar,
    with_indicators,
)
from barloom.operators.cleaning import (
    drop_incomplete_rows,
    in_date_range,
    filter_positive_volume,
)
from barloom.sources.downloads import IS_SUPERSEDED, mark_superseded
from barloom.timeline import DAILY

log = logging.getLogger(__name__)

IfAbsent = Literal["warn", "skip", "fail"]


@dataclass(frozen=True)
class DatasetRecipe:
    """Configuration of the series and date range to include in a dataset.

    `auxiliaries` maps symbols to price column aliases, and `target_name` is the target's price alias.
    `indicators` is a list of series or a mapping of series to column aliases. Empty `targets`
    selects all symbols. Bars are filtered to `start <= dt < end`, with defaults for omitted bounds;
    observations are filtered only by explicitly provided bounds, both inclusive.
    """

    auxiliaries: Mapping[str, str] = field(default_factory=dict)
    indicators: Mapping[str, str] | ColumnNames = ()
    start: date | None = None
    end: date | None = None
    targets: ColumnNames = ()
    target_name: str = "price"
    rates: Sequence[str] = defaults.RATES

    def __post_init__(self):
        object.__setattr__(
            self, "indicators", normalize_aliases(self.indicators, "indicators")
        )
        for name in ("targets", "rates"):
            object.__setattr__(
                self, name, normalize_names(getattr(self, name), name, allow_empty=True)
            )

    def of_targets(self, rows: DataFrame) -> DataFrame:
        return rows.filter(col("symbol").isin(*self.targets)) if self.targets else rows

    def target_bars(self, bars: DataFrame) -> DataFrame:
        """Select `symbol`, `dt`, the aliased price and `volume` from all bars of the target symbols."""
        price_expr = f"{without_nan('adj_close')} AS {quote(self.target_name)}"
        return self.of_targets(bars).selectExpr("symbol", "dt", price_expr, "volume")

    def in_range(self, bars: DataFrame) -> DataFrame:
        return bars.filter(in_date_range(self.start, self.end))

    def observed(self, observations: DataFrame) -> DataFrame:
        return observations.filter(
            f"dt BETWEEN {day(self.start or date.min)} AND {day(self.end or date.max)}"
        )


def assemble_dataset(
    recipe: DatasetRecipe,
    bars: DataFrame,
    auxiliary_bars: DataFrame,
    observations: DataFrame | None = None,
) -> DataFrame:
    """Align all series to each target's trading days and drop incomplete rows. `bars` is not shuffled."""
    targets_df = filter_positive_volume(recipe.in_range(recipe.target_bars(bars)))
    aligned_df = align_series(
        targets_df, recipe.in_range(auxiliary_bars), recipe.auxiliaries
    )
    return drop_incomplete_rows(_with_indicators(recipe, aligned_df, observations))


def check_series(
    recipe: DatasetRecipe,
    bars: DataFrame,
    auxiliary_bars: DataFrame,
    observations: DataFrame,
    if_absent: IfAbsent = "warn",
) -> DatasetRecipe | None:
    """Report the recipe's targets, auxiliary symbols and indicators that have no rows in its date range.

    A missing auxiliary symbol or indicator would leave every dataset empty, so 'skip' returns a recipe
    without it and 'warn' returns None. 'fail' raises LookupError for any missing series, including targets.
    """
    if if_absent not in ("warn", "skip", "fail"):
        raise ValueError(
            f"if_absent must be 'warn', 'skip' or 'fail', got {if_absent!r}"
        )
    series_by_role = {
        "target": (recipe.targets, recipe.in_range(bars).select("symbol")),
        "auxiliary symbol": (
            recipe.auxiliaries,
            recipe.in_range(auxiliary_bars).select("symbol"),
        ),
        "indicator": (
            recipe.indicators,
            recipe.observed(observations).select("series_name"),
        ),
    }
    matched_dfs = [
        df.toDF("name").filter(col("name").isin(list(names))).select(lit(role), "name")
        for role, (names, df) in series_by_role.items()
    ]
    # Safe to collect: at most one row per name in the recipe.
    found = set(reduce(DataFrame.union, matched_dfs).distinct().collect())
    missing = [
        f"{role} {name!r}"
        for role, (names, _) in series_by_role.items()
        for name in names
        if (role, name) not in found
    ]

    if missing and if_absent == "fail":
        raise LookupError(f"no rows for {', '.join(missing)}")
    for description in missing:
        log.warning("no rows for %s", description)
    filtered_recipe = replace(
        recipe,
        auxiliaries={
            name: alias
            for name, alias in recipe.auxiliaries.items()
            if ("auxiliary symbol", name) in found
        },
        indicators={
            name: alias
            for name, alias in recipe.indicators.items()
            if ("indicator", name) in found
        },
    )
    return filtered_recipe if if_absent == "skip" or filtered_recipe == recipe else None


def count_dropped_rows(
    recipe: DatasetRecipe,
    bars: DataFrame,
    auxiliary_bars: DataFrame,
    observations: DataFrame | None = None,
) -> DataFrame:
    """Count the bars that `assemble_dataset` drops per target, attributing each to the first matching rule."""

    def any_missing(columns: Sequence[str]) -> str:
        return " OR ".join(["false", *(is_missing(quote(name)) for name in columns)])

    rules = {
        "n_out_of_range": f"NOT {in_date_range(recipe.start, recipe.end)}",
        "n_not_traded": "(volume > 0) IS NOT TRUE",
        "n_off_calendar": "_is_shared IS NULL" if recipe.auxiliaries else "false",
        "n_missing_price": any_missing(
            [recipe.target_name, *recipe.auxiliaries.values()]
        ),
        "n_missing_rate": any_missing([*recipe.indicators.values()]),
        "n_kept": "true",
    }
    targets_df = recipe.target_bars(bars)
    if recipe.auxiliaries:
        calendar_df = build_shared_calendar(
            auxiliary_bars, recipe.auxiliaries
        ).selectExpr("*", "true AS _is_shared")
        targets_df = targets_df.join(broadcast(calendar_df), "dt", "left")
    when_clauses = " ".join(
        f"WHEN {rule} THEN {index}" for index, rule in enumerate(rules.values())
    )
    count_exprs = {
        name: f"count_if(_rule = {index})" for index, name in enumerate(rules)
    }
    return (
        _with_indicators(recipe, targets_df, observations)
        .selectExpr("symbol", f"CASE {when_clauses} END AS _rule")
        .groupBy("symbol")
        .agg(*to_aliased_columns(n_bars="count(*)", **count_exprs))
    )


def describe_changes(
    existing_df: DataFrame, affected_keys_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Summarise the effect of replacing existing rows with `updates_df` for the affected symbols and dates.

    Returns `outcome`, `n_before`, `n_after` and the new `last_dt` for each symbol with rows before or after.
    Only affected rows are joined to the updates. All others are counted within their input partitions.
    """
    join_keys = list(DAILY.columns)
    value_struct = f"struct({', '.join(quote(name) for name in existing_df.columns if name not in join_keys)})"
    changes_df = affected_keys_df.select(*join_keys).join(
        updates_df.selectExpr(*join_keys, f"{value_struct} AS new"), join_keys, "left"
    )
    flagged_df = mark_superseded(existing_df, affected_keys_df)
    unaffected_df = flagged_df.filter(f"NOT {IS_SUPERSEDED}").selectExpr(
        *join_keys, "true", "true", "true"
    )
    compared_df = (
        flagged_df.filter(IS_SUPERSEDED)
        .selectExpr(*join_keys, f"{value_struct} AS old")
        .join(changes_df, join_keys, "full")
        .selectExpr(
            *join_keys,
            "old IS NOT NULL AS in_old",
            "new IS NOT NULL AS in_new",
            "old <=> new AS is_equal",
        )
    )
    outcome_expr = """
        CASE WHEN n_before = 0 THEN 'created'
             WHEN n_after = 0 THEN 'removed'
             WHEN is_equal THEN 'kept'
             ELSE 'rewritten'
        END"""
    agg_exprs = to_aliased_columns(
        n_before="count_if(in_old)",
        n_after="count_if(in_new)",
        last_dt="max(IF(in_new, dt, NULL))",
        is_equal="bool_and(is_equal)",
    )
    return (
        compared_df.union(unaffected_df)
        .groupBy("symbol")
        .agg(*agg_exprs)
        .filter("n_before + n_after > 0")
        .selectExpr(
            "symbol", f"{outcome_expr} AS outcome", "n_before", "n_after", "last_dt"
        )
    )


def _with_indicators(
    recipe: DatasetRecipe, rows: DataFrame, observations: DataFrame | None
) -> DataFrame:
    if not recipe.indicators:
        return rows
    if observations is None:
        raise ValueError("the recipe names indicators, so observations are needed")
    return with_indicators(
        rows, recipe.observed(observations), recipe.indicators, rates=recipe.rates
    )
