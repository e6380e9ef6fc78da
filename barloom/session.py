"""Spark sessions for the command line and the tests."""

import os

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods above this size, and codegen for wide feature tables exceeds it.
MAX_COMPILED_METHOD_BYTES = 8000


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Cap whole-stage codegen method size at the JIT limit, unless the session already sets a limit.

    Plans are evaluated lazily, so the setting must remain on the session.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, MAX_COMPILED_METHOD_BYTES)


def get_submitted_session() -> SparkSession:
    """Return the Spark session configured by `spark-submit`."""
    return (
        SparkSession.builder.appName("barloom")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_local_session(cores: int | None = None, memory: str = "4g") -> SparkSession:
    """Get or create a local Spark session."""
    cores = cores or os.cpu_count()
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("barloom")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config(METHOD_LIMIT_SETTING, MAX_COMPILED_METHOD_BYTES)
        # By default, partition discovery launches one listing task per partition directory.
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
