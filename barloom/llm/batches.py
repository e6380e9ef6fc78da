"""Helpers for limiting the size of Arrow batches in Spark tasks and converting them to and from NumPy arrays."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from barloom.llm.arrays import lengths_to_offsets, run_offsets

MEGABYTE = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 6 MB, unless the session already configures a limit.

    By default a text batch can be ten times larger, and the JVM holds several off-heap copies of it.
    Plans are evaluated lazily, so the setting must remain on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 6 * MEGABYTE)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `slice_bytes` of `text` each. Individual texts are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(run_offsets(byte_offsets // slice_bytes)):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across tasks, and the Arrow and libc allocators cannot reuse each other's
    retained memory. Without this, their peak usage would accumulate across operators.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := sys.platform == "linux" and getattr(
        ctypes.CDLL(None), "malloc_trim", None
    ):
        malloc_trim(0)


def map_in_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, slice_bytes: int
) -> pa.Array:
    """Apply `func` to `texts` in slices of about `slice_bytes` and concatenate the results."""
    slices = split_text_batches([pa.record_batch({"text": texts})], slice_bytes)
    return pa.concat_arrays([func(batch["text"]) for batch in slices] or [func(texts)])


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with the same `key`. Much cheaper than a grouped map for very small groups."""

    def iter_runs():
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            for start, end in pairwise(run_offsets(keys)):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(iter_runs(), key=itemgetter(0)):
        chunks = [chunk for _, chunk in group]
        yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_strings`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract byte ranges from `data` as a binary array. Ranges may overlap."""
    views = pa.LargeListViewArray.from_arrays(
        starts.astype(np.int64), lengths.astype(np.int64), pa.array(data)
    )
    return to_binary_array(views.flatten().to_numpy(), lengths_to_offsets(lengths))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened values and list lengths; the inverse of `to_list_array`. Nulls are treated as empty lists."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths
