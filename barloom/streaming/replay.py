"""Replay a stored table through a streaming job for backfills or testing."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from barloom.functions.expressions import quote
from barloom.streaming.job import StreamJob
from barloom.workspace import (
    list_committed_tables,
    make_folder,
    move_path,
    list_subfolders,
    write_table,
)

REPLAY_BATCH_COLUMN = "wave"
MIN_REPLAY_BATCHES = 3
ROWS_PER_REPLAY_BATCH = 1_000_000_000


def assign_batches_by_arrival(
    df: DataFrame, arrival_col: str, n_batches: int | None = None
) -> DataFrame:
    """Assign rows to similarly sized batches by the non-null timestamp `arrival_col`. Ties share a batch."""
    n_batches = n_batches or _compute_batch_count(df)
    epoch_seconds = f"bigint({quote(arrival_col)} - TIMESTAMP_NTZ '1970-01-01')"
    probabilities = [batch / n_batches for batch in range(1, n_batches + 1)]
    upper_bounds = df.selectExpr(f"{epoch_seconds} AS seconds").approxQuantile(
        "seconds", probabilities, 0.1 / n_batches
    )
    exceeds_bound_exprs = [
        f"int({epoch_seconds} > {int(bound)})" for bound in upper_bounds[:-1]
    ]
    return df.selectExpr(
        "*", f"{' + '.join(['0', *exceeds_bound_exprs])} AS {REPLAY_BATCH_COLUMN}"
    )


def assign_batches_by_key(
    df: DataFrame, key_col: str, n_batches: int | None = None
) -> DataFrame:
    """Assign rows to batches by hashing `key_col`, regardless of time. Rows with the same key share a batch."""
    return df.selectExpr(
        "*",
        f"pmod(hash({quote(key_col)}), {n_batches or _compute_batch_count(df)}) AS {REPLAY_BATCH_COLUMN}",
    )


def replay(
    batched_df: DataFrame, job: StreamJob, streams: Sequence[str] = ("true",)
) -> None:
    """Move one batch at a time into the landing folder, resuming the job from its checkpoint for each.

    The table is staged once, partitioned by `REPLAY_BATCH_COLUMN`, so delivering a batch only renames
    its folder. An interrupted replay resumes where it stopped. Each predicate in `streams` filters a
    separate streaming source; the job receives their union.
    """
    spark = job.spark
    staging_dir = f"{job.folder}/staged"
    landing_dir = f"{job.folder}/landing"
    if "staged" not in list_committed_tables(spark, job.folder):
        write_table(batched_df, staging_dir, partition_by=[REPLAY_BATCH_COLUMN])
    make_folder(spark, landing_dir)
    reader = spark.readStream.schema(batched_df.drop(REPLAY_BATCH_COLUMN).schema)
    stream_df = reduce(
        DataFrame.union,
        (reader.parquet(f"{landing_dir}/*").filter(predicate) for predicate in streams),
    )

    if list_subfolders(spark, landing_dir):
        job.catch_up(stream_df)
    for batch_id in sorted(
        int(name.removeprefix(f"{REPLAY_BATCH_COLUMN}="))
        for name in list_subfolders(spark, staging_dir)
    ):
        move_path(
            spark,
            f"{staging_dir}/{REPLAY_BATCH_COLUMN}={batch_id}",
            f"{landing_dir}/{batch_id}",
        )
        job.catch_up(stream_df)


def _compute_batch_count(df: DataFrame) -> int:
    return max(MIN_REPLAY_BATCHES, math.ceil(df.count() / ROWS_PER_REPLAY_BATCH))
