"""Corpus vocabulary: a sharded lookup table of word counts and ids, queried by document blocks."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.llm.arrays import lengths_to_offsets
from barloom.llm.batches import to_binary_array, split_text_batches
from barloom.llm.blocks import Exchange
from barloom.llm.routing import Hop, ShardRoutes, envelope_schema, build_replies, unpack
from barloom.llm.words import EncodedWords, hash_strings, split_words
from barloom.workspace import materialize

REQUEST_COLUMNS = ("words", "lengths")
# A bigram is only counted in a text slice if it exceeds this fraction of the slice's tokens.
FREQUENT_WORD_FRACTION = 1 / 8192


def tokenize_with_boundaries(texts: pa.Array) -> EncodedWords:
    """Split each text into words and append the boundary token (the empty string, last in `distinct`)."""
    words = split_words(texts)
    distinct = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([""])])
    return EncodedWords(
        distinct,
        np.insert(words.codes, np.cumsum(words.lengths), len(distinct) - 1),
        words.lengths + 1,
    )


def route_words_to_shards(words: pa.Array, n_shards: int) -> ShardRoutes:
    return ShardRoutes((hash_strings(words) % np.uint64(n_shards)).astype(np.int64))


@dataclass(frozen=True)
class Vocabulary:
    """A `table` of `shard`, `word`, `id` and `count`. Ids start at 1, and frequent words get low ids.

    The table also holds frequent bigrams, joined by a space, with a lower bound on their
    count. These are only used for load balancing.
    """

    table: DataFrame
    n_shards: int

    @classmethod
    def count(
        cls, texts: DataFrame, exchange: Exchange, slice_bytes: int
    ) -> "Vocabulary":
        """Count all tokens in `text`. No replies are needed, so the texts are counted in their existing partitions."""
        n_shards = exchange.n_shards
        partial_counts = texts.selectExpr(
            "spark_partition_id() AS block", "text"
        ).mapInArrow(
            partial(_count_ngrams_by_slice, exchange.outward, slice_bytes),
            envelope_schema([*REQUEST_COLUMNS, "counts"]),
        )
        table = exchange.at_shards(
            partial_counts,
            lambda requests: _aggregate_word_counts(requests, n_shards),
            "shard int, word string, id bigint, count bigint",
        )
        return cls(materialize(table, "vocabulary"), n_shards)

    def totals(self) -> tuple[int, int, int]:
        """Return the total token count, the distinct token count and the maximum id."""
        words = self.table.filter("NOT contains(word, ' ')")
        return tuple(
            words.selectExpr(
                "coalesce(sum(count), 0)", "count(*)", "coalesce(max(id), 0)"
            ).first()
        )

    def frequent_pairs(self, count_threshold: int, limit: int) -> dict[str, int]:
        """Return the counts of the top `limit` bigrams whose count exceeds `count_threshold`."""
        bigrams = self.table.filter(
            f"contains(word, ' ') AND count > {count_threshold}"
        ).select("word", "count")
        return dict(bigrams.orderBy(["count", "word"], ascending=False).take(limit))

    def look_up(self, exchange: Exchange) -> DataFrame:
        """Look up the `ids` and `counts` of each block's distinct tokens, routed by `route_words_to_shards`.

        Out-of-vocabulary tokens get zeros.
        """
        n_shards = self.n_shards
        requests = exchange.ask(
            lambda block: _build_word_requests(
                block,
                tokenize_with_boundaries(block["text"].chunk(0)).distinct,
                n_shards,
            ),
            REQUEST_COLUMNS,
        )
        return exchange.answer_from(
            self.table, requests, _build_lookup_replies, ["ids", "counts"]
        )


def _build_word_requests(
    block: pa.Table | pa.RecordBatch,
    words: pa.Array,
    n_shards: int,
    **extra_columns: np.ndarray,
) -> pa.Table:
    lengths = pc.binary_length(words).to_numpy()
    return route_words_to_shards(words, n_shards).requests(
        block, words=words, lengths=lengths, **extra_columns
    )


def _decode_requested_words(requests: pa.Table) -> tuple[pa.Array, np.ndarray]:
    lengths, request_offsets = unpack(requests["lengths"], np.int32)
    return (
        to_binary_array(
            unpack(requests["words"], np.uint8)[0], lengths_to_offsets(lengths)
        ).view(pa.string()),
        request_offsets,
    )


def _count_ngrams_by_slice(
    leg: Hop, slice_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, slice_bytes):
        words, codes, _ = tokenize_with_boundaries(batch["text"])
        bigrams, bigram_counts = np.unique(
            np.roll(codes, 1) * np.int64(len(words)) + codes, return_counts=True
        )
        is_frequent = bigram_counts > max(1, len(codes) * FREQUENT_WORD_FRACTION)
        bigrams = pc.binary_join_element_wise(
            *map(words.take, np.divmod(bigrams[is_frequent], len(words))), " "
        )
        counts = np.append(np.bincount(codes), bigram_counts[is_frequent]).astype(
            np.uint32
        )
        yield from leg.seal(
            _build_word_requests(
                batch,
                pa.concat_arrays([words, bigrams]),
                leg.n_receivers,
                counts=counts,
            )
        ).to_batches()


def _aggregate_word_counts(requests: pa.Table, n_shards: int) -> pa.Table:
    words = _decode_requested_words(requests)[0].dictionary_encode()
    shard = requests["shard"][0]
    counts = np.bincount(
        words.indices.to_numpy(), unpack(requests["counts"], np.uint32)[0]
    ).astype(np.int64)
    ranked = pa.table(
        {
            "shard": pa.repeat(shard, len(counts)),
            "word": words.dictionary,
            "count": counts,
        }
    )
    ranked = ranked.sort_by([("count", "descending"), ("word", "ascending")])
    return ranked.add_column(
        2, "id", [np.arange(len(counts)) * n_shards + shard.as_py() + 1]
    )


def _build_lookup_replies(requests: pa.Table, known: pa.Table) -> pa.Table:
    words, request_offsets = _decode_requested_words(requests)
    matches = known.select(["id", "count"]).take(
        pc.index_in(words, known["word"].combine_chunks())
    )
    ids, counts = (column.fill_null(0).to_numpy() for column in matches.columns)
    return build_replies(requests, request_offsets, ids=ids, counts=counts)
