"""Read and write daily tables as CSV, partitioned by symbol or by file name, for consumers outside Spark."""

import math
import re
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from barloom.functions.expressions import to_select_exprs, quote, text
from barloom.operators.cleaning import nan_to_null
from barloom.partitioning import repartition_by_keys
from barloom.sources.files import (
    is_mounted,
    resolve_file_system,
    list_visible_files,
    write_files,
    write_subfolders,
)
from barloom.sources.names import MAX_NAME_BYTES, NameDictionary, to_storage_name
from barloom.workspace import materialize, path_exists, qualify_path

# Conventional CSV header for each bar column; other columns keep their own names.
COLUMN_HEADERS = {
    "dt": "Date",
    "open_px": "Open",
    "high_px": "High",
    "low_px": "Low",
    "close_px": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

# Characters that Spark percent-encodes (as %XX) in partition directory names.
_PARTITION_ESCAPE_PATTERN = r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
# Partition value that Spark reads back as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PARTITION_FILE = "part-00000.csv"
# Small files are parsed and passed to Spark in batches of about this many bytes.
BATCH_BYTES = 1_000_000
# Scale the task count with the file count so that each task's sort fits in memory.
FILES_PER_TASK = 500


def write_symbol_csv(
    rows: DataFrame, folder: str, symbols: DataFrame | None = None, key: str = "symbol"
) -> DataFrame:
    """Overwrite each symbol's `symbol={symbol}` partition with a single CSV file sorted by ascending `dt`.

    Other partitions are left unchanged. Null and NaN are written as empty fields, and doubles keep full
    precision. If given, `symbols` must include every symbol in `rows`; any others get a header-only file
    so that no stale data remains. A symbol that is not a valid directory name is stored under a
    surrogate name; see `barloom.sources.names`. Any other string column without nulls can be used as
    the partition `key`. Returns the symbols written.

    On a mounted file system, tasks write their files directly, because Spark's writer spawns several
    processes per file to set permissions and then moves the partitions sequentially. Spark's writer is
    still used for other file systems and to overwrite partitions containing differently named files.
    """
    spark = rows.sparkSession
    partition_expr = _partition_value(key)
    is_new_folder = not path_exists(spark, folder)
    symbols = materialize(
        (rows if symbols is None else symbols).select(key).distinct(), "csv-symbols"
    )
    NameDictionary(spark, folder).record(symbols.selectExpr(partition_expr, key))
    if is_mounted(spark, folder) and _write_in_tasks(rows, folder, symbols, key):
        return symbols

    columns = rows.drop(key).columns
    fields = {
        f"field_{index}": f"string({quote(name)})" for index, name in enumerate(columns)
    }
    lines = nan_to_null(rows).selectExpr(
        f"{partition_expr} AS {key}", "dt", *to_select_exprs(fields)
    )
    lines = lines.union(
        symbols.selectExpr(
            partition_expr, "date(NULL)", *map(text, _get_column_headers(columns))
        )
    )
    writer = (
        repartition_by_keys(lines, [key])
        .sortWithinPartitions(key, "dt")
        .drop("dt")
        .write.partitionBy(key)
    )
    writer = writer.options(
        escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    # Dynamic overwrite stages all partitions and moves them sequentially; append avoids that for a new folder.
    writer.option("partitionOverwriteMode", "dynamic").csv(
        folder, "append" if is_new_folder else "overwrite"
    )
    return symbols


def read_symbol_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    symbols: DataFrame | None = None,
    key: str = "symbol",
) -> DataFrame:
    """Read the output of `write_symbol_csv`, given the schema it was written with.

    Without `symbols`, reads the whole folder and fails on a mismatched header or malformed line. With
    `symbols`, other symbols' files may have any schema, and on a mounted file system they are not listed.
    """
    if symbols is not None and is_mounted(spark, folder):
        return _read_in_tasks(qualify_path(spark, folder), schema, symbols, key)
    fields = [
        StructField(COLUMN_HEADERS.get(field.name, field.name), field.dataType)
        for field in schema
    ]
    strict_opts = (
        {"enforceSchema": False, "mode": "FAILFAST"} if symbols is None else {}
    )
    reader = spark.read.options(
        escape='"',
        positiveInf="Infinity",
        negativeInf="-Infinity",
        header=True,
        **strict_opts,
    )
    source_columns = {
        name: quote(field.name) for name, field in zip(schema.names, fields)
    }
    stored_rows = reader.csv(folder, StructType(fields)).selectExpr(
        *to_select_exprs(source_columns)
    )
    rows = NameDictionary(spark, folder).restore(stored_rows, key)
    return (
        rows
        if symbols is None
        else rows.join(symbols, key, "left_semi").select(*map(quote, schema.names))
    )


def write_keyed_csv(rows: DataFrame, headers: DataFrame, folder: str, key: str) -> None:
    """Overwrite each `key` partition with a single CSV file that has its own columns, sorted by ascending `dt`.

    Both DataFrames have the `key` column and a string array, `fields`; `rows` also has `dt`. `headers` has
    one row per key, and a key without data rows gets a header-only file. Other partitions are left unchanged.
    """
    line_expr = f"concat_ws(',', transform(fields, field -> {_quote_csv_field('field')})) AS line"
    lines = rows.selectExpr(quote(key), "dt", line_expr).union(
        headers.selectExpr(quote(key), "date(NULL)", line_expr)
    )
    writer = (
        repartition_by_keys(lines, [key])
        .sortWithinPartitions(quote(key), "dt")
        .drop("dt")
        .write.partitionBy(key)
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").text(folder)


def write_dated_csv(rows: DataFrame, folder: str, *, replace: bool = True) -> None:
    """Write numeric and date columns to one CSV file per `file_name`, sorted by ascending `dt`; see `write_files`.

    Null and NaN are written as empty fields, and doubles keep full precision. The header is derived
    from the column names.
    """
    columns = [name for name in rows.columns if name != "file_name"]
    fields = {f"field_{index}": quote(name) for index, name in enumerate(columns)}
    rows = nan_to_null(rows).selectExpr("file_name", "dt", *to_select_exprs(fields))
    sorted_rows = (
        repartition_by_keys(rows, ["file_name"])
        .sortWithinPartitions("file_name", "dt")
        .drop("dt")
    )
    write_files(
        sorted_rows,
        folder,
        _render_csv_lines,
        preamble=_format_header(_get_column_headers(columns)),
        replace=replace,
    )


def _write_in_tasks(rows: DataFrame, folder: str, symbols: DataFrame, key: str) -> bool:
    """Write the partition files directly from Spark tasks.

    Values are shuffled before being serialized to text. An empty placeholder row per symbol ensures
    that every symbol gets a file.
    """
    value_schema = rows.drop(key).schema
    partition_expr = f"{_partition_value(key)} AS key"
    fields = {
        f"field_{index}": quote(name) for index, name in enumerate(value_schema.names)
    }
    csv_exprs = (
        (
            f"coalesce(string({name}), '')"
            if isinstance(column.dataType, NumericType | DateType)
            else _quote_csv_field(name)
        )
        for name, column in zip(fields, value_schema)
    )
    values = nan_to_null(rows).selectExpr(
        partition_expr, "dt", "true AS is_row", *to_select_exprs(fields)
    )
    n_tasks = math.ceil(symbols.count() / FILES_PER_TASK)
    lines = (
        repartition_by_keys(
            values.unionByName(
                symbols.selectExpr(partition_expr), allowMissingColumns=True
            ),
            ["key"],
            n_tasks,
        )
        .sortWithinPartitions("key", "dt")
        .selectExpr(
            "key",
            f"IF(is_row, concat_ws(',', {', '.join(csv_exprs)}) || '\\n', '') AS text",
        )
    )
    header = _format_header(_get_column_headers(value_schema.names))
    return write_subfolders(
        lines, folder, partial(_partition_name, key), PARTITION_FILE, header
    )


def _read_in_tasks(
    location: str, schema: StructType, symbols: DataFrame, key: str
) -> DataFrame:
    """Read the symbols' partitions directly in Spark tasks, avoiding a full file listing."""
    fields = {
        name: f"field_{index}" for index, name in enumerate(schema.names) if name != key
    }

    def read_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(location)
        keys, contents, n_bytes = [], [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            path = f"{root}/{_partition_name(key, row['stored'])}"
            for name in list_visible_files(file_system, path):
                with file_system.open_input_file(f"{path}/{name}") as file:
                    contents.append(file.read())
                keys.append(row["key"])
                n_bytes += len(contents[-1])
            if n_bytes >= BATCH_BYTES:
                yield from _parse_csv_batch(
                    contents, keys, [*fields.values()]
                ).to_batches()
                keys, contents, n_bytes = [], [], 0
        if keys:
            yield from _parse_csv_batch(contents, keys, [*fields.values()]).to_batches()

    distinct_keys = repartition_by_keys(symbols.select(key).dropna(), [key]).distinct()
    partitions = distinct_keys.selectExpr(
        f"{key} AS key", f"{_partition_value(key)} AS stored"
    )
    # Go through an RDD to drop size statistics; Spark would estimate the output from the symbols and broadcast it.
    raw_rows = partitions.rdd.toDF(partitions.schema).mapInArrow(
        read_partitions,
        ", ".join(f"{name} string" for name in (*fields.values(), "key")),
    )
    return raw_rows.select(
        *(
            raw_rows[fields.get(field.name, "key")]
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def _parse_csv_batch(
    contents: list[bytes], keys: list[str], fields: list[str]
) -> pa.Table:
    """Parse several CSV files into the string columns `fields`, dropping headers and adding each file's `key`.

    Parser startup costs more than parsing a small file, so the files are concatenated. Each is preceded
    by a separator line with a random marker, which is used to map rows back to their file.
    """
    marker = uuid.uuid4().hex
    separator = f"\n{marker}{',' * (len(fields) - 1)}\n".encode()
    table = csv.read_csv(
        pa.BufferReader(separator.join([b"", *contents])),
        csv.ReadOptions(column_names=fields, use_threads=False),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=dict.fromkeys(fields, pa.string()),
            null_values=[""],
            strings_can_be_null=True,
        ),
    )
    is_separator = pc.equal(table[0], marker).fill_null(False).to_numpy()
    if is_separator.sum() != len(keys):
        raise ValueError(f"a quote is never closed in one of the files of {keys}")
    is_data_row = ~(is_separator | np.roll(is_separator, 1))
    file_indices = np.cumsum(is_separator)[is_data_row] - 1
    return table.filter(is_data_row).append_column(
        "key", pa.array(keys, pa.string()).take(file_indices)
    )


def _quote_csv_field(field: str) -> str:
    value = f"string({field})"
    return rf"""IF({value} RLIKE '[",\r\n]', '"' || replace({value}, '"', '""') || '"', coalesce({value}, ''))"""


def _partition_name(key: str, value: str | None) -> str:
    """Return the partition directory name that Spark uses for this key and value."""
    return f"{key}=" + re.sub(
        _PARTITION_ESCAPE_PATTERN,
        lambda match: f"%{ord(match[0]):02X}",
        value or _HIVE_DEFAULT_PARTITION,
    )


def _partition_value(key: str) -> str:
    max_bytes = MAX_NAME_BYTES - len(f"{key}=")
    escaped = f"regexp_replace({key}, {text(_PARTITION_ESCAPE_PATTERN)}, '%00')"
    within_limit = f"octet_length({key}) <= {max_bytes // 3} OR octet_length({escaped}) <= {max_bytes}"
    return to_storage_name(
        key, fits=f"{key} != {text(_HIVE_DEFAULT_PARTITION)} AND ({within_limit})"
    )


def _get_column_headers(columns: list[str]) -> list[str]:
    return [COLUMN_HEADERS.get(name, name) for name in columns]


def _format_header(headers: list[str]) -> str:
    fields = (
        '"' + header.replace('"', '""') + '"' if set(header) & set('",\r\n') else header
        for header in headers
    )
    return ",".join(fields) + "\n"


def _render_csv_lines(batch: pa.RecordBatch) -> pa.Array:
    """Render one CSV line per row, using Arrow because it formats doubles much faster than the JVM."""
    names = [name for name in batch.column_names if name.startswith("field_")]
    fields = [batch[name].cast(pa.string()).fill_null("") for name in names]
    return pc.binary_join_element_wise(
        pc.binary_join_element_wise(*fields, ","), "", "\n"
    )
