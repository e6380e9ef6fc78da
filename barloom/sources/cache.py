"""Parse and write the cache of downloaded CSV files, named `{file_key}_{start}_{end}.csv`.

Column order varies between files and some lines are corrupt, so Spark's CSV reader, which applies
a single schema by position, is unsuitable. Each file's header is parsed with string functions
instead. The files may be table rows or files in a folder; see `barloom.sources.lines`.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from barloom.functions.expressions import (
    to_select_exprs,
    to_aliased_columns,
    null_unless,
    quote,
)
from barloom.sources.files import write_files
from barloom.sources.lines import TextFiles
from barloom.sources.symbol_csv import COLUMN_HEADERS

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
FILE_NAME_PATTERN = f"(?s)(.+)_{DATE_PATTERN}_{DATE_PATTERN}[.]csv"
DECIMAL_PATTERN = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
VOLUME_PATTERN = "[+-]?[0-9]+([.]0)?"

READ_COLUMNS = ("dt", "adj_close", "volume")

# File-level SQL expressions over the columns of `TextFiles.heads`.
HAS_DATE_COLUMN = "array_contains(split(header, ','), 'Date')"
FILE_KEY = rf"regexp_extract(file_name, r'\A{FILE_NAME_PATTERN}\z', 1)"
FILE_ERROR_REASON = f"""
    CASE WHEN {FILE_KEY} = '' THEN 'bad_name'
         WHEN n_lines = 0 THEN 'empty'
         WHEN size(array_except(array('Date', 'Adj Close', 'Volume'), split(header, ','))) > 0 THEN 'bad_header'
         WHEN n_lines = 1 THEN 'no_rows'
    END"""


def cache_file_name(symbol: str, start: str, end: str) -> str:
    """Return a SQL expression for a download's cache file name, with `^` removed and `=` replaced by `_`."""
    return f"translate({symbol} || '_' || string({start}) || '_' || string({end}) || '.csv', '=^', '_')"


def write_cache_files(files: DataFrame, folder: str) -> None:
    """Write rows of `file_name` and `csv_text` to a folder, skipping existing files.

    Spark does not list zero-byte files, so empty content is written as a blank line to keep the file visible.
    """
    write_files(
        files.selectExpr("file_name", "coalesce(nullif(csv_text, ''), '\\n') AS text"),
        folder,
        replace=False,
    )


def find_invalid_files(files: TextFiles) -> DataFrame:
    """Return the `file_name` and `problem` of each file that fails file-level validation."""
    return files.heads.selectExpr(
        "file_name", f"{FILE_ERROR_REASON} AS problem"
    ).filter("problem IS NOT NULL")


def parse_valid_lines(files: TextFiles, *extra_columns: str) -> DataFrame:
    """Parse each valid line into `file_name`, `file_key`, any file-level `extra_columns`, `line_no` and the bar."""
    return (
        _parse_usable_files(files, *extra_columns)
        .filter("is_good")
        .drop("line", "is_dated", "is_good")
    )


def find_invalid_lines(files: TextFiles) -> DataFrame:
    """Return the `file_name`, `line_no` and `line` of each invalid line in the usable files."""
    return (
        _parse_usable_files(files)
        .filter("NOT is_good")
        .select("file_name", "line_no", "line")
    )


def deduplicate_lines_by_date(files: TextFiles) -> DataFrame:
    """Return one bar per `file_name` and date, keeping the last valid line."""
    aggregations = to_aliased_columns(bar="max_by(struct(adj_close, volume), line_no)")
    return (
        parse_valid_lines(files)
        .groupBy("file_name", "dt")
        .agg(*aggregations)
        .selectExpr("file_name", "dt", "bar.*")
    )


def dated_bars(files: TextFiles) -> DataFrame:
    """Return `file_name`, `dt` and all six values for each line with a valid date and the expected field count.

    Any file with a Date column is included. A value is null if its column is missing or its field is invalid.
    """
    return (
        _parse_lines(files, COLUMN_HEADERS)
        .filter("is_dated")
        .select("file_name", *COLUMN_HEADERS)
    )


def full_bars(files: TextFiles) -> DataFrame:
    """Return the `dated_bars` in which each of the six values is valid, empty or missing from the header."""
    return (
        _parse_lines(files, COLUMN_HEADERS)
        .filter("is_good")
        .select("file_name", *COLUMN_HEADERS)
    )


def find_rejected_lines(files: TextFiles) -> DataFrame:
    """Return the data lines that `full_bars` rejects, with the same schema as `find_invalid_lines`."""
    return (
        _parse_lines(files, COLUMN_HEADERS)
        .filter("NOT is_good")
        .select("file_name", "line_no", "line")
    )


def audit(files: TextFiles) -> DataFrame:
    """Summarise each file's status, valid and invalid line counts, and date coverage."""
    valid_date = null_unless("is_good", "dt")
    aggregations = to_aliased_columns(
        status="IF(every(is_good), 'ok', 'damaged')",
        n_good="count_if(is_good)",
        n_bad="count_if(NOT is_good)",
        n_dates=f"bigint(size(collect_set({valid_date})))",
        first_dt=f"min({valid_date})",
        last_dt=f"max({valid_date})",
    )
    usable_file_stats = (
        _parse_usable_files(files).groupBy("file_name").agg(*aggregations)
    )
    return usable_file_stats.union(
        find_invalid_files(files).selectExpr("*", "0L", "0L", "0L", "NULL", "NULL")
    )


def consolidate_bars(files: TextFiles) -> DataFrame:
    """Deduplicate by `file_key` and date, keeping the last valid line of the file with the latest `saved_at`."""
    latest_bar = "max_by(struct(adj_close, volume, file_name), struct(saved_at, file_name, line_no))"
    return (
        parse_valid_lines(files, "saved_at")
        .groupBy("file_key", "dt")
        .agg(
            *to_aliased_columns(winner=latest_bar, n_files="count(DISTINCT file_name)")
        )
        .selectExpr("file_key", "dt", "winner.*", "n_files")
    )


def _cast_field(column: str, field: str) -> str:
    """Return a SQL expression that casts a CSV field to its bar column's type, or to null if it is invalid."""
    pattern, cast_expr = {
        "dt": (f"(?!0000){DATE_PATTERN}", f"try_cast({field} AS DATE)"),
        "volume": (
            VOLUME_PATTERN,
            f"try_cast(substring_index({field}, '.', 1) AS BIGINT)",
        ),
    }.get(column, (DECIMAL_PATTERN, f"try_cast({field} AS DOUBLE)"))
    return null_unless(rf"{field} RLIKE r'\A(?:{pattern})\z'", cast_expr)


def _parse_usable_files(files: TextFiles, *extra_columns: str) -> DataFrame:
    lines = _parse_lines(
        files,
        READ_COLUMNS,
        file_key=FILE_KEY,
        **{name: quote(name) for name in extra_columns},
        problem=FILE_ERROR_REASON,
    )
    return lines.filter("problem IS NULL").drop("problem")


def _parse_lines(
    files: TextFiles, columns: Iterable[str], **file_exprs: str
) -> DataFrame:
    """Return `TextFiles.lines` with `file_name`, the typed `columns` and the `is_dated` and `is_good` flags."""
    field_indices = {
        f"{name}_at": f"int(array_position(split(header, ','), '{COLUMN_HEADERS[name]}')) - 1"
        for name in columns
    }
    fields = {name: f"get(fields, {name}_at)" for name in columns}
    parse_exprs = {
        "n_fields": "size(fields)",
        **{name: _cast_field(name, field) for name, field in fields.items()},
    }
    parse_exprs |= {
        f"{name}_is_empty": f"coalesce({field}, '') = ''"
        for name, field in fields.items()
    }
    is_dated = "n_fields = width AND dt IS NOT NULL"
    is_valid = " AND ".join(
        [is_dated, *(f"({name} IS NOT NULL OR {name}_is_empty)" for name in columns)]
    )
    passthrough_columns = "file_name", *map(quote, file_exprs), "line_no", "line"
    return (
        files.lines(
            file_name="file_name",
            **file_exprs,
            width="size(split(header, ','))",
            **field_indices,
        )
        .selectExpr("*", "split(line, ',') AS fields")
        # Use a generator to parse each field once; predicate pushdown would duplicate and re-evaluate plain expressions.
        .selectExpr(
            "*", f"inline(array(struct({', '.join(to_select_exprs(parse_exprs))})))"
        )
        .selectExpr(
            *passthrough_columns,
            *columns,
            f"{is_dated} AS is_dated",
            f"{is_valid} AS is_good",
        )
    )
