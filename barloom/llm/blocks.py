"""Block partitioning of documents, for operators that need a corpus-wide lookup for every word or byte.

Exploding to one row per word would make the join many times larger than the corpus. Instead, each
block deduplicates its keys and sends one request, containing an array of keys, to each shard of the
key space. The shard returns one response per request. This limits skew: a shard receives even a hot
key only once per block. The `routing` module delivers the messages.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barloom.functions.expressions import to_aliased_columns
from barloom.llm.batches import MEGABYTE, split_text_batches
from barloom.llm.routing import (
    MAX_FAN_OUT,
    Hop,
    repartition_and_group,
    unpack_envelopes,
    envelope_schema,
)
from barloom.workspace import materialize

BLOCK_BYTES = 6 * MEGABYTE
# Per-row overhead excluding the text, so that empty documents also count towards the block size.
ROW_BYTES = 32

Step = Callable[..., pa.Table]


@dataclass(frozen=True)
class Blocks:
    """Documents shuffled into `count` blocks. All steps of a query reuse that shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int) -> "Blocks":
        """Partition documents by content hash, so that task retries are deterministic. `text` must be non-null.

        If the duplicates of one row would produce an oversized block, partition all rows by a generated
        ID instead, and materialize them to shared storage to keep the IDs stable.
        """
        keyed_df = documents.selectExpr("*", "xxhash64(doc_id, text) AS key")
        size_expr = f"octet_length(text) + {ROW_BYTES}L"
        key_sizes_df = keyed_df.groupBy("key").agg(
            *to_aliased_columns(together=f"sum({size_expr})", alone=f"max({size_expr})")
        )
        total_bytes, max_duplicate_bytes = key_sizes_df.selectExpr(
            "coalesce(sum(together), 0)", "coalesce(max(together - alone), 0)"
        ).first()
        if max_duplicate_bytes > block_bytes // 2:
            numbered_df = documents.selectExpr(
                "*", "xxhash64(monotonically_increasing_id()) AS key"
            )
            keyed_df = materialize(numbered_df, "numbered-documents")
        n_blocks = total_bytes // block_bytes + 1
        bucketed_df = keyed_df.selectExpr(
            "* EXCEPT (text, key)",
            "binary(text) AS text",
            f"int(pmod(key, {n_blocks})) AS block",
        )
        return cls(
            bucketed_df.mapInArrow(_compress_texts, bucketed_df.schema).repartition(
                n_blocks, "block"
            ),
            n_blocks,
        )


class Exchange:
    """A request/response exchange between document blocks and `n_shards` shards.

    Each step's function takes and returns Arrow tables. For steps that return messages, `columns`
    names the array columns of the payload.
    """

    def __init__(self, blocks: Blocks, n_shards: int, max_fan_out: int = MAX_FAN_OUT):
        self.blocks, self.n_shards = blocks, n_shards
        self.outward = Hop("block", blocks.count, "shard", n_shards, max_fan_out)
        self.homeward = Hop("shard", n_shards, "block", blocks.count, max_fan_out)

    def ask(self, func: Step, columns: Sequence[str]) -> DataFrame:
        """Build requests by applying `func` to the rows of each block."""
        pack = self.outward.seal
        grouped = self.blocks.rows.groupBy("block")
        return grouped.applyInArrow(
            lambda rows: pack(func(_decompress_block(rows))), envelope_schema(columns)
        )

    def ask_again(
        self, responses: DataFrame, func: Step, columns: Sequence[str]
    ) -> DataFrame:
        """Build follow-up requests by applying `func` to each block's rows and previous `responses`."""
        pack = self.outward.seal
        return self.at_blocks(
            responses,
            lambda rows, block_responses: pack(func(rows, block_responses)),
            envelope_schema(columns),
        )

    def answer(
        self, requests: DataFrame, func: Step, columns: Sequence[str]
    ) -> DataFrame:
        """Build responses by applying `func` to the `requests` of each shard."""
        pack = self.homeward.seal
        return self.at_shards(
            requests,
            lambda shard_requests: pack(func(shard_requests)),
            envelope_schema(columns),
        )

    def answer_from(
        self,
        lookup_df: DataFrame,
        requests: DataFrame,
        func: Step,
        columns: Sequence[str],
    ) -> DataFrame:
        """Build responses like `answer`, also passing `func` the rows of `lookup_df` with the same `shard`."""
        pack = self.homeward.seal
        cogrouped = self.outward.deliver(requests).cogroup(
            repartition_and_group(lookup_df, "shard", self.n_shards)
        )
        return cogrouped.applyInArrow(
            lambda envelopes, rows: pack(func(unpack_envelopes(envelopes), rows)),
            envelope_schema(columns),
        )

    def at_shards(self, requests: DataFrame, func: Step, schema: str) -> DataFrame:
        """Apply `func` to the `requests` of each shard."""
        return self.outward.deliver(requests).applyInArrow(
            lambda envelopes: func(unpack_envelopes(envelopes)), schema
        )

    def at_blocks(
        self, responses: DataFrame, func: Step, schema: StructType | str
    ) -> DataFrame:
        """Apply `func` to each block's rows and its `responses`, which are sorted by `shard`."""
        cogrouped = self.blocks.rows.groupBy("block").cogroup(
            self.homeward.deliver(responses)
        )
        return cogrouped.applyInArrow(
            lambda rows, envelopes: func(
                _decompress_block(rows), unpack_envelopes(envelopes).sort_by("shard")
            ),
            schema,
        )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress `text` with Zstandard, roughly halving its size compared with the shuffle codec alone."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in split_text_batches(batches, 4 * MEGABYTE):
        texts = pa.array(map(compress, batch["text"].to_pylist()), pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _decompress_block(rows: pa.Table) -> pa.Table:
    """Decompress a block's texts, sorting its rows so that every step sees the same order."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = pa.array(map(decompress, rows["text"].to_pylist()), pa.large_binary())
    return rows.set_column(
        rows.schema.get_field_index("text"), "text", texts.view(pa.large_string())
    )
