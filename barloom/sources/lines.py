"""Expose text files with a header as one DataFrame of files and one of lines.

Lines end in LF or CRLF and are numbered from 1. Empty lines are skipped, and the first non-empty line
is the header. The input can be table rows or files in a folder; both give the same result.
"""

from abc import ABC, abstractmethod
from copy import copy
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from barloom.functions.expressions import (
    to_select_exprs,
    to_aliased_columns,
    null_unless,
    quote,
)
from barloom.partitioning import repartition_by_keys
from barloom.sources.files import STORED_FILE_NAME, decode_file_name
from barloom.sources.names import NameDictionary
from barloom.sources.pruning import filter_by_keys
from barloom.workspace import materialize


class TextFiles(ABC):
    """Text files, each with a `file_name`, a `header` (empty if missing) and `n_lines` (including the header)."""

    _parts: DataFrame

    @property
    @abstractmethod
    def heads(self) -> DataFrame:
        """File-level metadata, one row per file."""

    @abstractmethod
    def lines(self, **file_exprs: str) -> DataFrame:
        """Return one row per data line: the named SQL expressions over `heads`, then `line_no` and `line`."""

    def only(self, requested_files: DataFrame) -> Self:
        """Return a copy filtered to the files whose `file_name` is in `requested_files`."""
        filtered = copy(self)
        filtered._parts = self._parts.join(
            requested_files.select("file_name").distinct(), "file_name", "left_semi"
        )
        return filtered


class TextTable(TextFiles):
    """Files stored as rows with a `file_name` and their full text, which may be null. `heads` keeps all columns."""

    def __init__(self, files: DataFrame, text: str = "csv_text"):
        self._parts = files
        self._lines = (
            f"split(replace(coalesce({quote(text)}, ''), '\\r\\n', '\\n'), '\\n')"
        )

    @property
    def heads(self) -> DataFrame:
        return self._with_heads(self._parts).drop("_lines")

    def lines(self, **file_exprs: str) -> DataFrame:
        # Repartition first: the text compresses so well that all the data could be in a single input split.
        return (
            self._with_heads(repartition_by_keys(self._parts, ["file_name"]))
            .selectExpr(
                *to_select_exprs(file_exprs),
                "_lines",
                "array_position(_lines, header) AS _header_no",
            )
            .selectExpr(
                "* EXCEPT (_lines)", "posexplode_outer(_lines) AS (_place, line)"
            )
            .filter("_place >= _header_no AND line != ''")
            .selectExpr(*map(quote, file_exprs), "_place + 1L AS line_no", "line")
        )

    def _with_heads(self, files: DataFrame) -> DataFrame:
        non_empty_lines = "array_remove(_lines, '')"
        return files.selectExpr("*", f"{self._lines} AS _lines").selectExpr(
            "*",
            f"coalesce(get({non_empty_lines}, 0), '') AS header",
            f"bigint(size({non_empty_lines})) AS n_lines",
        )


class TextFolder(TextFiles):
    """The `*.csv` files in a folder, built from their complete `read_raw_lines` output.

    Spark reads large files in splits, so no task or row holds a whole file. The lines are materialized
    once, with their order within each split, then joined to split metadata that supplies the file's
    header and the line offset. The join key includes the split, so a large file cannot cause skew.
    """

    def __init__(self, raw_lines: DataFrame, folder: str):
        self._rows = materialize(
            raw_lines.selectExpr("*", "monotonically_increasing_id() AS _id"), "lines"
        )
        splits = NameDictionary(raw_lines.sparkSession, folder).restore(
            _compute_split_metadata(self._rows), "file_name"
        )
        self._parts = materialize(splits, "splits")

    @classmethod
    def scan(
        cls, spark: SparkSession, folder: str, requested_files: DataFrame | None = None
    ) -> Self:
        """Eagerly read a folder, optionally limited to the files whose `file_name` is in `requested_files`."""
        raw_lines = read_raw_lines(spark.read, folder)
        if requested_files is None:
            return cls(raw_lines, folder)
        named_lines = raw_lines.selectExpr(
            "*", f"{decode_file_name('_file')} AS _stored"
        )
        filtered_lines = filter_by_keys(
            named_lines, requested_files.selectExpr(f"{STORED_FILE_NAME} AS _stored")
        )
        return cls(filtered_lines.drop("_stored"), folder).only(requested_files)

    @property
    def heads(self) -> DataFrame:
        return self._parts.filter("_split = 0").select("file_name", "header", "n_lines")

    def lines(self, **file_exprs: str) -> DataFrame:
        splits = self._parts.selectExpr(
            "_file",
            "_split",
            "_shift",
            "_header_no",
            "_open_no",
            *to_select_exprs(file_exprs),
        )
        return (
            self._rows.join(splits, ["_file", "_split"])
            .selectExpr("*", "_id + _shift AS line_no")
            .filter("line_no > _header_no")
            .selectExpr(
                *map(quote, file_exprs),
                "line_no",
                f"{_strip_carriage_return('line', 'line_no')} AS line",
            )
            .filter("line != ''")
        )


def read_raw_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the input lines for a `TextFolder` using `spark.read` or `spark.readStream`.

    Only `*.csv` files are opened: Spark could infer a compression codec from another extension and fail.
    """
    lines = reader.schema("line string").text(
        folder, lineSep="\n", pathGlobFilter="*.csv"
    )
    metadata_exprs = {
        "_file": "_metadata.file_name",
        "_split": "_metadata.file_block_start",
        "_size": "_metadata.file_size",
    }
    return lines.selectExpr(*to_select_exprs(metadata_exprs), "line")


def _compute_split_metadata(rows: DataFrame) -> DataFrame:
    """Return one row per split with its file-level metadata and line offset.

    A row's line number is `_id + _shift`. `_open_no` is the number of the last line if it has no trailing LF.
    """
    non_empty_id = null_unless("line NOT IN ('', '\\r')", "_id")
    aggregations = to_aliased_columns(
        first_id="min(_id)",
        n_rows="count(*)",
        n_bytes="sum(octet_length(line) + 1L)",
        n_filled=f"count({non_empty_id})",
        filled_id=f"min({non_empty_id})",
        filled_line=f"min_by(line, {non_empty_id})",
        return_id="max(IF(line = '\\r', _id, NULL))",
    )
    file_window = "OVER (PARTITION BY _file ORDER BY _split ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    unterminated_line_no = f"""
        CASE WHEN n_unseen IN (-1, 2) THEN sum(n_rows) {file_window}
             WHEN n_unseen NOT IN (0, 3) THEN raise_error(_file || ' changed while it was read, or was read twice')
        END"""
    first_line = (
        f"coalesce(first(coalesce(filled_line, lone_return), true) {file_window}, '')"
    )
    return (
        rows.groupBy("_file", "_split", "_size")
        .agg(*aggregations)
        .selectExpr(
            "*",
            "sum(n_rows) OVER (PARTITION BY _file ORDER BY _split) - n_rows + 1 - first_id AS _shift",
        )
        # The reader exposes neither a byte order mark (three bytes) nor a missing final LF; infer both from the file size.
        .selectExpr("*", f"_size - sum(n_bytes) {file_window} AS n_unseen")
        .selectExpr("*", f"{unterminated_line_no} AS _open_no")
        .selectExpr(
            "*", "IF(return_id + _shift = _open_no, '\\r', NULL) AS lone_return"
        )
        .selectExpr(
            "*",
            f"coalesce(min(filled_id + _shift) {file_window}, _open_no) AS _header_no",
            f"IF(n_unseen >= 2, '\\uFEFF', '') || {first_line} AS first_line",
        )
        .selectExpr(
            "_file",
            "_split",
            "_shift",
            "_header_no",
            "_open_no",
            f"{decode_file_name('_file')} AS file_name",
            f"{_strip_carriage_return('first_line', '_header_no')} AS header",
            f"sum(n_filled + int(lone_return IS NOT NULL)) {file_window} AS n_lines",
        )
    )


def _strip_carriage_return(line: str, line_no: str) -> str:
    """Return a SQL expression that strips the CR of a CRLF line ending. A CR not followed by LF is preserved."""
    ends_with_crlf = f"endswith({line}, '\\r') AND NOT ({line_no} <=> _open_no)"
    return f"IF({ends_with_crlf}, left({line}, length({line}) - 1), {line})"
