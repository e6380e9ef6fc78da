"""Shuffle-based message routing between document blocks and the shards of a key space.

Within a task, a *message* is a row with a `block`, a `shard` and array payload columns. For the shuffle,
all messages from one task to one `address` are packed into an *envelope*: a single row of compressed columns.

Up to a few thousand receivers are addressed directly. Beyond that, envelopes would be too numerous
and too small to compress, so they are shuffled in two stages through *relays*. Each relay serves one
group of senders and one group of receivers, and repacks its messages by receiver. For n senders and
n receivers, this shuffles 2 n sqrt(n) rows instead of n squared, and each relay holds about as much
data as one sender.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData

from barloom.llm.arrays import lengths_to_offsets, run_offsets, stable_argsort
from barloom.llm.batches import flatten_strings

MAX_FAN_OUT = 2048
ENDPOINTS = ("block", "shard")
SIZES_SUFFIX = "_sizes"


class ShardRoutes:
    """Mapping from a block's keys to their destination shards."""

    def __init__(self, shards: np.ndarray):
        self.order = stable_argsort(shards)
        sorted_shards = shards.take(self.order)
        self.bounds = run_offsets(sorted_shards)
        self.shards = sorted_shards[self.bounds[:-1]].astype(np.int32)

    def requests(
        self, block: pa.Table | pa.RecordBatch, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        """Build one request per shard with that shard's slice of each column. Strings are concatenated."""
        packed = {
            name: self._pack(values.take(self.order))
            for name, values in columns.items()
        }
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(self.shards)),
                "shard": self.shards,
                **packed,
            }
        )

    def answers(self, column: pa.ChunkedArray, dtype: type) -> np.ndarray:
        """Unpack the shard replies and restore the original key order."""
        values = np.empty(len(self.order), dtype)
        values[self.order] = unpack(column, dtype)[0]
        return values

    def _pack(self, sorted_values: np.ndarray | pa.Array) -> pa.Array:
        if isinstance(sorted_values, np.ndarray):
            return pack(sorted_values, self.bounds)
        data, offsets = flatten_strings(sorted_values)
        return pack(data, offsets[self.bounds])


def build_replies(
    requests: pa.Table, bounds: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one reply per request, slicing each column at `bounds`."""
    packed = {name: pack(values, bounds) for name, values in columns.items()}
    return pa.table(
        {**{endpoint: requests[endpoint] for endpoint in ENDPOINTS}, **packed}
    )


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split an array at `bounds` into a zero-copy list column with one entry per message."""
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    items = pa.Array.from_buffers(pa.binary(values.itemsize), len(values), [None, data])
    return pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), items)


def unpack(
    column: pa.ChunkedArray, dtype: type | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Reverse `pack`, returning the flat values and their bounds. Without a `dtype`, values are raw bytes."""
    list_array = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    items = list_array.flatten()
    width = list_array.type.value_type.byte_width
    data = np.frombuffer(items.buffers()[1] or b"", np.uint8)[items.offset * width :][
        : len(items) * width
    ]
    return data.view(f"V{width}" if dtype is None else dtype), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )


@dataclass(frozen=True)
class Hop:
    """A one-way shuffle of messages from the `sender` endpoint to the `receiver` endpoint."""

    sender: str
    n_senders: int
    receiver: str
    n_receivers: int
    max_fan_out: int = MAX_FAN_OUT

    @property
    def is_relayed(self) -> bool:
        return self.n_receivers > self.max_fan_out

    def seal(self, messages: pa.Table) -> pa.Table:
        """Pack a sender's messages into envelopes. Addresses depend only on the endpoints, so are stable on retry."""
        addresses = messages[self.receiver].to_numpy()
        if self.is_relayed:
            n_groups = isqrt(self.n_receivers)
            sender_groups = messages[self.sender].to_numpy() % -(
                -self.n_senders // n_groups
            )
            addresses = sender_groups * n_groups + addresses // -(
                -self.n_receivers // n_groups
            )
        return _pack_envelopes(messages, addresses)

    def deliver(self, envelopes: DataFrame) -> GroupedData:
        """Group envelopes by receiver. The function applied to each group must call `unpack_envelopes` first."""

        def repack_by_receiver(incoming: pa.Table) -> pa.Table:
            messages = unpack_envelopes(incoming)
            return _pack_envelopes(messages, messages[self.receiver].to_numpy())

        if self.is_relayed:
            envelopes = repartition_and_group(
                envelopes, "address", self.n_senders
            ).applyInArrow(repack_by_receiver, envelopes.schema)
        return repartition_and_group(envelopes, "address", self.n_receivers)


def repartition_and_group(rows: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by `key` using as many partitions as groups, since the rows are small but expensive to process."""
    return rows.repartition(n_groups, key).groupBy(key)


def envelope_schema(columns: Sequence[str]) -> str:
    """Return the DDL schema for envelopes with the given payload columns."""
    names = (
        *ENDPOINTS,
        *(name + suffix for name in columns for suffix in ("", SIZES_SUFFIX)),
    )
    return ", ".join(("address int", *(f"{name} binary" for name in names)))


def unpack_envelopes(envelopes: pa.Table) -> pa.Table:
    """Decompress envelopes into messages. When envelope types are mixed, missing payloads become empty arrays."""
    messages = {}
    for endpoint in ENDPOINTS:
        values, n_messages = _decompress(envelopes[endpoint])
        messages[endpoint] = values.view(np.int32)
    for name in envelopes.column_names:
        if name + SIZES_SUFFIX in envelopes.column_names:
            is_present = np.repeat(pc.is_valid(envelopes[name]).to_numpy(), n_messages)
            sizes = np.zeros(len(is_present), np.uint32)
            sizes[is_present] = _decompress(envelopes[name + SIZES_SUFFIX])[0].view(
                np.uint32
            )
            messages[name] = pack(
                _decompress(envelopes[name])[0], lengths_to_offsets(sizes)
            )
    return pa.table(messages)


def _pack_envelopes(messages: pa.Table, addresses: np.ndarray) -> pa.Table:
    if (np.diff(addresses) < 0).any():
        order = stable_argsort(addresses)
        messages, addresses = messages.take(order), addresses.take(order)
    bounds = run_offsets(addresses)
    envelopes = {"address": addresses[bounds[:-1]].astype(np.int32)}
    envelopes |= {
        endpoint: _compress(messages[endpoint].to_numpy(), bounds)
        for endpoint in ENDPOINTS
    }
    for name in messages.drop_columns(list(ENDPOINTS)).column_names:
        values, offsets = unpack(messages[name])
        envelopes[name] = _compress(values, offsets[bounds])
        envelopes[name + SIZES_SUFFIX] = _compress(
            np.diff(offsets).astype(np.uint32), bounds
        )
    return pa.table(envelopes)


def _compress(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split each slice into byte planes, compress it with zstd and prepend a one-byte header with the item size."""
    compress = zstandard.ZstdCompressor(level=1).compress
    header = bytes([values.itemsize])
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.array(
        [
            header + compress(planes[:, start:end].copy())
            for start, end in pairwise(bounds)
        ],
        pa.binary(),
    )


def _decompress(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decompress all non-null slices, returning the concatenated raw values and the value count per slice."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = column.drop_null().to_pylist()
    parts = [
        np.frombuffer(decompress(memoryview(part)[1:]), np.uint8).reshape(part[0], -1)
        for part in parts
    ]
    planes = np.concatenate(
        [part for part in parts if part.size] or [np.empty((1, 0), np.uint8)], axis=1
    )
    values = np.stack(list(planes), axis=1).view(f"V{len(planes)}").ravel()
    return values, np.array([part.shape[1] for part in parts], np.int64)
