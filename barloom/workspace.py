"""Utilities for storing outputs and checkpoints on the cluster's shared file system."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Feature values rarely repeat, so dictionary encoding only adds overhead. Features derived from a shared market
# series are nearly identical across symbols, which Zstandard can exploit if a page holds many symbols.
WIDE_TABLE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": "65536",
}
WIDE_TABLE_MAX_OPEN_FILES = 4


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_single_machine(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a checkpoint folder is set so iterative Spark algorithms can truncate their lineage."""
    root = get_shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/barloom/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, label: str
) -> str:
    """Return `output_folder` if provided, otherwise a new unique path."""
    folder = output_folder or generate_unique_path(spark, label)
    log.info("writing %s to %s", label, folder)
    return folder


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), *, wide: bool = False
) -> None:
    """Overwrite the entire Parquet table at `path` and write a `_SUCCESS` marker, regardless of session defaults.

    Set `wide` for feature tables to use stronger compression and write a few partitions concurrently without sorting.
    """
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    writer = df.write.options(**options, **(WIDE_TABLE_WRITE_OPTIONS if wide else {}))
    with (
        setting(df.sparkSession, OPEN_FILES_SETTING, WIDE_TABLE_MAX_OPEN_FILES)
        if wide
        else nullcontext()
    ):
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)


def save_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), *, wide: bool = False
) -> DataFrame:
    """Write `df` with `write_table` and read it back."""
    write_table(df, path, partition_by, wide=wide)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str, *, wide: bool = False) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed once and survives executor loss."""
    return save_table(df, generate_unique_path(df.sparkSession, label), wide=wide)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the `with` block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of the `with` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist and return its fully qualified path."""
    file_system, folder = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(folder)
    return qualify_path(spark, path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subfolders of `path`."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{path}/*")
    return [
        entry.getPath().getName()
        for entry in file_system.globStatus(pattern) or ()
        if entry.isDirectory()
    ]


def list_committed_tables(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subfolders of `path` that contain a `_SUCCESS` marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    ]


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, destination = _resolve_hadoop_path(spark, target)
    if file_system.exists(destination) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], destination
    ):
        raise OSError(f"could not move {source} to {target}")


def path_exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
