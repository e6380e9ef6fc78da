"""Argument validation that runs while the query plan is built, before any Spark job starts."""

from collections.abc import Iterable, Mapping
from numbers import Integral

from pyspark.sql import DataFrame

ColumnNames = str | Iterable[str]
RowCounts = int | Iterable[int]


def normalize_names(
    names: ColumnNames | None, arg_name: str, *, allow_empty: bool = False
) -> tuple[str, ...]:
    """Return one or more names as a deduplicated tuple. For a mapping, use its keys."""
    normalized = (
        (names,) if isinstance(names, str) else tuple(dict.fromkeys(names or ()))
    )
    if not normalized and not allow_empty:
        raise ValueError(f"{arg_name} must not be empty")
    if not all(isinstance(name, str) and name for name in normalized):
        raise ValueError(f"{arg_name} must be non-empty strings, got {normalized}")
    return normalized


def normalize_aliases(
    names: Mapping[str, str] | ColumnNames | None, arg_name: str
) -> dict[str, str]:
    """Return a possibly empty mapping from alias to column name. Plain names map to themselves."""
    aliases = normalize_names(names, arg_name, allow_empty=True)
    return {
        alias: names[alias] if isinstance(names, Mapping) else alias
        for alias in aliases
    }


def normalize_offsets(offsets: RowCounts, arg_name: str = "lags") -> tuple[int, ...]:
    """Return one or more integers as a non-empty, deduplicated tuple."""
    normalized = (
        tuple(dict.fromkeys(offsets)) if isinstance(offsets, Iterable) else (offsets,)
    )
    if not normalized or not all(isinstance(offset, Integral) for offset in normalized):
        raise ValueError(
            f"{arg_name} must be one or more whole numbers, got {normalized}"
        )
    return tuple(int(offset) for offset in normalized)


def normalize_windows(windows: RowCounts, arg_name: str = "windows") -> tuple[int, ...]:
    """Like `normalize_offsets`, but require each window size to be at least one row."""
    normalized = normalize_offsets(windows, arg_name)
    if min(normalized) < 1:
        raise ValueError(f"{arg_name} must be at least 1, got {normalized}")
    return normalized


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `ValueError` if `df` is missing any of the named columns."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"unknown columns: {missing_columns}")


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise `ValueError` on duplicate column names, ignoring case as Spark does."""
    seen = set()
    for name in names:
        if name.lower() in seen:
            raise ValueError(f"column name {name!r} is used twice (case is ignored)")
        seen.add(name.lower())
