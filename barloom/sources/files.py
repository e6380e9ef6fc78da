"""Write and list text files with explicit file names.

Spark's writers generate their own file names, but cached downloads and requested datasets are looked
up by name. Here each task writes directly to a hidden temporary file and then renames it, so writes
are atomic and a retried task simply writes the same content again.

Names that are too long, could resolve outside the folder or would be treated as hidden are replaced
by a surrogate; see `barloom.sources.names`. All other names are stored unchanged.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote as percent_encode

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from barloom.functions.expressions import text
from barloom.sources.names import MAX_NAME_BYTES, NameDictionary, to_storage_name
from barloom.workspace import (
    is_single_machine,
    make_folder,
    qualify_path,
    get_shared_root,
)

WRITABLE_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs")

# Matches names that Spark does not treat as hidden or as globs, and that Hadoop's path parser does not split.
_SAFE_NAME_PATTERN = r"\A(?![._])[^*?{}\[\]\\/:]*+(?<!\._COPYING_)\z"

# The on-disk name for `file_name`. The length limit leaves room for Hadoop's `.{name}.crc` checksum file.
STORED_FILE_NAME = to_storage_name(
    "file_name",
    fits=f"octet_length(file_name) <= {MAX_NAME_BYTES - len('..crc')} AND file_name RLIKE {text(_SAFE_NAME_PATTERN)}",
    suffix="IF(endswith(file_name, '.csv'), '.csv', '')",
)


def decode_file_name(encoded_name: str) -> str:
    """Return a SQL expression that URL-decodes Spark's `_metadata.file_name` to the on-disk name."""
    return f"IF(contains({encoded_name}, '%'), url_decode(replace({encoded_name}, '+', '%2B')), {encoded_name})"


def list_non_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of each file not matching `*.csv`, without reading file contents."""
    listing = spark.read.format("binaryFile").load(folder)
    file_names = listing.selectExpr(
        f"{decode_file_name('_metadata.file_name')} AS file_name"
    )
    return NameDictionary(spark, folder).restore(
        file_names.filter("NOT endswith(file_name, '.csv')"), "file_name"
    )


def write_files(
    rows: DataFrame,
    folder: str,
    render: Callable[[pa.RecordBatch], pa.Array] = itemgetter("text"),
    *,
    preamble: str = "",
    replace: bool = True,
) -> None:
    """Write one file per `file_name`, containing `preamble` followed by its rows as formatted by `render`.

    Any non-null name is allowed. Each file's rows must be contiguous within one partition. Existing
    files are overwritten only if `replace` is set, and unrelated files are never modified. Raises
    immediately if tasks cannot write to the folder.
    """
    location = _ensure_writable_folder(rows.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(location)
        chunks = (
            chunk
            for batch in batches
            for chunk in _concat_by_file(batch["file_name"], render(batch))
        )
        for name, file_chunks in groupby(chunks, key=itemgetter(0)):
            path = f"{root}/{name}"
            if replace or file_system.get_file_info(path).type == fs.FileType.NotFound:
                _commit_file(
                    file_system,
                    path,
                    chain([preamble.encode()], map(itemgetter(1), file_chunks)),
                )
        yield from ()

    NameDictionary(rows.sparkSession, folder).record(
        rows.selectExpr(STORED_FILE_NAME, "file_name")
    )
    output_rows = rows.selectExpr(
        "* EXCEPT (file_name)", f"{STORED_FILE_NAME} AS file_name"
    )
    output_rows.mapInArrow(write_partition, "file_name string").write.save(
        format="noop", mode="append"
    )


def is_mounted(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder is on a locally mounted file system, which tasks can access without Hadoop."""
    return qualify_path(spark, folder).startswith("file:")


def write_subfolders(
    rows: DataFrame,
    folder: str,
    get_subfolder: Callable[[str | None], str],
    file_name: str,
    preamble: str,
) -> bool:
    """For each `key`, write `preamble` and its rows' `text` to `file_name` under `get_subfolder(key)`.

    Each key's rows must be contiguous within one partition. Subfolders that contain any other visible
    file are skipped. Returns whether every subfolder was written.
    """
    location = make_folder(rows.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(location)
        chunks = (
            chunk
            for batch in batches
            for chunk in _concat_by_file(batch["key"], batch["text"])
        )
        for key, file_chunks in groupby(chunks, key=itemgetter(0)):
            path = f"{root}/{get_subfolder(key)}"
            if set(list_visible_files(file_system, path)) <= {file_name}:
                file_system.create_dir(path, recursive=False)
                _commit_file(
                    file_system,
                    f"{path}/{file_name}",
                    chain([preamble.encode()], map(itemgetter(1), file_chunks)),
                )
            else:
                yield pa.record_batch({"occupied": [path]})

    return rows.mapInArrow(write_partition, "occupied string").count() == 0


def list_visible_files(file_system: fs.FileSystem, path: str) -> list[str]:
    """List the names in a folder that Spark does not treat as hidden. A missing folder gives an empty list."""
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return [
        entry.base_name
        for entry in entries
        if not entry.base_name.startswith((".", "_"))
    ]


def _ensure_writable_folder(spark: SparkSession, folder: str) -> str:
    location = qualify_path(spark, folder)
    scheme = location.partition(":")[0]
    if scheme not in WRITABLE_SCHEMES:
        raise ValueError(
            f"named files can be written to {WRITABLE_SCHEMES}, not to {location}"
        )
    if scheme == "file" and not is_single_machine(spark):
        if not f"{location}/".startswith(
            f"{qualify_path(spark, get_shared_root(spark))}/"
        ):
            raise ValueError(f"{location} would be a different folder on each executor")
    return make_folder(spark, folder)


def _commit_file(
    file_system: fs.FileSystem, path: str, chunks: Iterable[bytes | pa.Buffer]
) -> None:
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            stream.writelines(chunks)
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(
        percent_encode(location.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _concat_by_file(
    names: pa.Array, texts: pa.Array
) -> Iterator[tuple[str, pa.Buffer]]:
    """Return the name and concatenated bytes of each run of consecutive rows with the same file name."""
    runs = pc.run_end_encode(names)
    grouped = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], texts)
    concatenated = pc.binary_join(grouped, pa.scalar("", texts.type))
    return zip(
        runs.values.to_pylist(), (content.as_buffer() for content in concatenated)
    )
