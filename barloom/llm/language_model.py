"""Score documents with an n-gram language model trained on a full corpus.

The model is unpruned, so it grows with the corpus and is never collected on one node. It consists
of a sharded vocabulary and one `ngram_trie` per shard, with n-grams partitioned by their leading
bigram. Each block of documents sends lookup requests for its distinct n-grams to the shards and
aggregates the responses. N-grams that start with a hot bigram are salted across several shards.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barloom.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from barloom.llm.blocks import BLOCK_BYTES, Blocks, Exchange
from barloom.llm.documents import select_texts
from barloom.llm.ngram_trie import (
    PADDING_WORD_ID,
    PROBABILITIES,
    RARE_CONTEXT_THRESHOLD,
    Trie,
    backoff_weights,
    build_trie,
)
from barloom.llm.routing import MAX_FAN_OUT, ShardRoutes, build_replies, unpack
from barloom.llm.vocabulary import (
    Vocabulary,
    tokenize_with_boundaries,
    route_words_to_shards,
)
from barloom.llm.words import EncodedWords
from barloom.workspace import materialize

SMOOTHING_PSEUDOCOUNT = 0.1
BYTES_PER_TOKEN = 6
MAX_SALTED_PAIRS = 8192

SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class ModelLayout:
    """Model metadata needed by every task. `split_pairs` maps each hot bigram to its number of salt buckets."""

    order: int
    n_shards: int
    n_tokens: int
    n_distinct: int
    largest_id: int
    split_pairs: dict[str, int]

    @property
    def word_columns(self) -> list[str]:
        return [f"word_{position}" for position in range(self.order)]

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.largest_id)

    @property
    def codes_type(self) -> np.dtype:
        """Response dtype: probability codes for an n-gram's prefixes of length >= 2, then the intermediate backoffs."""
        return np.dtype((np.void, 2 * self.order - 3))


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. `tries` has one row per `shard`, with the serialized trie in `image`."""

    layout: ModelLayout
    vocabulary: Vocabulary
    tries: DataFrame

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        order: int = 3,
        *,
        block_bytes: int = BLOCK_BYTES,
        max_fan_out: int = MAX_FAN_OUT,
    ) -> "LanguageModel":
        """Train a model by counting every n-gram in `documents`. Input rows are not deduplicated."""
        texts = select_texts(documents, "false AS held_out")
        blocks = Blocks.of(texts, block_bytes)
        exchange = Exchange(blocks, blocks.count, max_fan_out)
        vocabulary, layout = _count_words(texts, exchange, order, block_bytes)
        tries = exchange.at_shards(
            _emit_ngram_requests(layout, exchange, vocabulary.look_up(exchange)),
            lambda requests: pa.table(
                {
                    "shard": requests["shard"][:1],
                    "image": [_build_shard_trie(layout, requests)],
                }
            ),
            "shard int, image binary",
        )
        return cls(layout, vocabulary, materialize(tries, "tries"))

    def score(
        self,
        documents: DataFrame,
        *,
        block_bytes: int = BLOCK_BYTES,
        max_fan_out: int = MAX_FAN_OUT,
    ) -> DataFrame:
        """Score `documents`, returning the same columns as `score_corpus` with every row marked `held_out`."""
        layout = self.layout
        blocks = Blocks.of(select_texts(documents, "true AS held_out"), block_bytes)

        def handle_requests(requests: pa.Table, trie_rows: pa.Table) -> pa.Table:
            return _lookup_ngrams(
                layout,
                requests,
                (
                    trie_rows["image"][0].as_py()
                    if len(trie_rows)
                    else _build_shard_trie(layout, requests)
                ),
            )

        exchange = Exchange(blocks, layout.n_shards, max_fan_out)
        word_responses = self.vocabulary.look_up(exchange)
        ngram_responses = exchange.answer_from(
            self.tries,
            _emit_ngram_requests(layout, exchange, word_responses),
            handle_requests,
            ["codes"],
        )
        return _sum_scores(layout, exchange, word_responses, ngram_responses)

    def save(self, model_dir: str) -> None:
        """Write the model to `model_dir`, which must not already contain a model."""
        self.vocabulary.table.write.parquet(f"{model_dir}/vocabulary")
        self.tries.write.parquet(f"{model_dir}/tries")
        self.tries.sparkSession.sql(
            "SELECT ?", [json.dumps(asdict(self.layout))]
        ).write.text(f"{model_dir}/layout")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        layout = ModelLayout(
            **json.loads(spark.read.text(f"{model_dir}/layout").first()[0])
        )
        vocabulary = Vocabulary(
            spark.read.parquet(f"{model_dir}/vocabulary"), layout.n_shards
        )
        return cls(layout, vocabulary, spark.read.parquet(f"{model_dir}/tries"))


def score_corpus(
    documents: DataFrame,
    held_out: str = "false",
    order: int = 3,
    *,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Score all documents with a model trained on those where the SQL predicate `held_out` is false.

    Equivalent to `LanguageModel.train` followed by `score`, but shuffles each n-gram only once: each
    shard builds its trie and serves lookups in the same task.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended, so a null or
    empty text has one token. Every input row, including duplicates and null ids, yields `doc_id`,
    `held_out`, `n_tokens`, `n_known` (in-vocabulary tokens), `train_tokens`, and two log10
    probabilities: `base_score` from unigram counts with add-0.1 smoothing, and `score` from the
    n-gram model, which backs off to those unigrams. Both are 0 if the training set is empty.
    `block_bytes` only controls task size; a longer text is still loaded in full. With more than
    `max_fan_out` blocks, requests are routed to shards through relays, which does not affect the
    result. Empty input returns no rows.
    """
    texts = select_texts(documents, f"({held_out}) IS NOT FALSE AS held_out")
    blocks = Blocks.of(texts, block_bytes)
    exchange = Exchange(blocks, blocks.count, max_fan_out)
    vocabulary, layout = _count_words(
        texts.filter("NOT held_out"), exchange, order, block_bytes
    )
    word_responses = vocabulary.look_up(exchange)
    ngram_requests = _emit_ngram_requests(layout, exchange, word_responses)
    ngram_responses = exchange.answer(
        ngram_requests,
        lambda requests: _lookup_ngrams(
            layout, requests, _build_shard_trie(layout, requests)
        ),
        ["codes"],
    )
    return _sum_scores(layout, exchange, word_responses, ngram_responses)


def _count_words(
    texts: DataFrame, exchange: Exchange, order: int, block_bytes: int
) -> tuple[Vocabulary, ModelLayout]:
    if order < 2:
        raise ValueError(f"the order must be at least 2, got {order}")
    vocabulary = Vocabulary.count(texts, exchange, block_bytes)
    n_shards = exchange.n_shards
    tokens_per_bucket = block_bytes // BYTES_PER_TOKEN // 4 + 1
    hot_pairs = vocabulary.frequent_pairs(
        max(tokens_per_bucket, RARE_CONTEXT_THRESHOLD), MAX_SALTED_PAIRS
    )
    buckets_per_pair = {
        pair: min(count // tokens_per_bucket + 1, n_shards)
        for pair, count in hot_pairs.items()
    }
    return vocabulary, ModelLayout(
        order, n_shards, *vocabulary.totals(), buckets_per_pair
    )


class _Ngrams:
    """A block's distinct n-grams as `columns` of word ids, with their training `counts` and shard `routes`.

    `of_token` maps each token to the n-gram starting one position before it. N-grams are padded past
    the end of their text. The same boundary token serves as end-of-text marker and start-of-text context.
    """

    def __init__(self, layout: ModelLayout, block: pa.Table, responses: pa.Table):
        self.tokens = tokens = tokenize_with_boundaries(block["text"].chunk(0))
        word_routes = route_words_to_shards(tokens.distinct, layout.n_shards)
        word_ids = word_routes.answers(responses["ids"], np.int64).astype(
            layout.id_type
        )
        word_counts = word_routes.answers(responses["counts"], np.int64)
        self.token_counts = word_counts.take(tokens.codes)

        boundary_code = len(word_ids) - 1
        padding_code = len(word_ids)
        codes = [np.roll(tokens.codes, 1), tokens.codes]
        while len(codes) < layout.order:
            codes.append(
                np.where(
                    codes[-1] >= boundary_code, padding_code, np.roll(codes[-1], -1)
                )
            )
        word_ids = np.append(word_ids, layout.id_type.type(PADDING_WORD_ID))
        ranks, _ = dense_ranks(word_ids)
        self.of_token = ranks.take(codes[0])
        for column in codes[1:]:
            self.of_token, first_indices = dense_ranks(
                self.of_token * len(word_ids) + ranks.take(column)
            )
        is_training_token = np.repeat(~block["held_out"].to_numpy(), tokens.lengths)
        counts = np.bincount(
            self.of_token[is_training_token], minlength=len(first_indices)
        )

        codes, self.counts, salts = _salt_hot_pairs(
            layout,
            tokens,
            word_ids,
            [column.take(first_indices) for column in codes],
            counts,
        )
        self.columns = [word_ids.take(column) for column in codes]
        self.first_word_counts = word_counts.take(codes[0])
        pair_hashes = (
            splitmix64(splitmix64(self.columns[0]) + self.columns[1]) >> np.uint64(2)
        ).view(np.int64)
        self.routes = ShardRoutes((pair_hashes + salts) % layout.n_shards)


def _salt_hot_pairs(
    layout: ModelLayout,
    tokens: EncodedWords,
    word_ids: np.ndarray,
    codes: list[np.ndarray],
    counts: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray | int]:
    """Assign n-grams that start with a hot bigram to salt buckets by their third word.

    Each bucket still needs the bigram's total count, so it gets an extra padded n-gram carrying the
    count from the other buckets. Returns the extended codes and counts, and the salts.
    """
    if not layout.split_pairs or layout.order == 2:
        return codes, counts, 0
    padding_code = len(tokens.distinct)
    n_buckets = np.array([*layout.split_pairs.values()])
    pair_words = pc.split_pattern(pa.array([*layout.split_pairs]), " ").flatten()
    pair_words = (
        pc.index_in(pair_words, tokens.distinct)
        .fill_null(padding_code)
        .to_numpy()
        .reshape(-1, 2)
        .T
    )
    prefix_keys, hot_keys = (
        pair[0] * np.int64(len(word_ids)) + pair[1] for pair in (codes, pair_words)
    )
    pair_indices = pc.index_in(prefix_keys, pa.array(hot_keys)).fill_null(-1).to_numpy()
    hot_rows = np.flatnonzero(pair_indices >= 0)
    pair_indices = pair_indices[hot_rows]
    salts = np.zeros(len(counts), np.int64)
    salts[hot_rows] = (
        word_ids[codes[2][hot_rows]].astype(np.int64) % n_buckets[pair_indices]
    )

    bucket_totals = np.bincount(
        lengths_to_offsets(n_buckets)[pair_indices] + salts[hot_rows],
        counts[hot_rows],
        n_buckets.sum(),
    )
    residual_counts = (
        np.repeat(
            np.bincount(pair_indices, counts[hot_rows], len(n_buckets)), n_buckets
        )
        - bucket_totals
    )
    padded_buckets = np.flatnonzero(residual_counts)
    extra_codes = [
        *pair_words[:, parent_indices(n_buckets)[padded_buckets]],
        *np.full((layout.order - 2, len(padded_buckets)), padding_code),
    ]
    codes = [np.append(column, extra) for column, extra in zip(codes, extra_codes)]
    return (
        codes,
        np.append(counts, residual_counts[padded_buckets]),
        np.append(salts, concat_ranges(0, n_buckets)[padded_buckets]),
    )


def _emit_ngram_requests(
    layout: ModelLayout, exchange: Exchange, word_responses: DataFrame
) -> DataFrame:
    def build_requests(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = _Ngrams(layout, block, responses)
        return ngrams.routes.requests(
            block,
            counts=ngrams.counts.astype(np.uint32),
            first_word_counts=ngrams.first_word_counts.astype(np.float32),
            **dict(zip(layout.word_columns, ngrams.columns)),
        )

    return exchange.ask_again(
        word_responses,
        build_requests,
        ["counts", "first_word_counts", *layout.word_columns],
    )


def _build_shard_trie(layout: ModelLayout, requests: pa.Table) -> bytes:
    columns = [
        unpack(requests[name], layout.id_type)[0] for name in layout.word_columns
    ]
    first_word_counts = unpack(requests["first_word_counts"], np.float32)[0]
    return build_trie(
        columns, unpack(requests["counts"], np.uint32)[0], first_word_counts
    )


def _lookup_ngrams(
    layout: ModelLayout, requests: pa.Table, serialized_trie: bytes
) -> pa.Table:
    columns, offsets = zip(
        *(unpack(requests[name], layout.id_type) for name in layout.word_columns)
    )
    prob_codes, backoff_codes = Trie.from_image(serialized_trie).look_up(columns)
    codes = (
        np.column_stack([*prob_codes[1:], *backoff_codes[1:-1]])
        .view(layout.codes_type)
        .ravel()
    )
    return build_replies(requests, offsets[0], codes=codes)


def _sum_scores(
    layout: ModelLayout,
    exchange: Exchange,
    word_responses: DataFrame,
    ngram_responses: DataFrame,
) -> DataFrame:
    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ngrams = _Ngrams(layout, block, responses)
        counts = ngrams.token_counts
        lengths = ngrams.tokens.lengths
        codes = ngrams.routes.answers(responses["codes"], layout.codes_type).take(
            ngrams.of_token
        )
        prob_codes, backoff_codes = np.split(
            codes.view(np.uint8).reshape(len(codes), -1).T, [layout.order - 1]
        )

        unigram_probs = (counts + SMOOTHING_PSEUDOCOUNT) / (
            layout.n_tokens + SMOOTHING_PSEUDOCOUNT * (layout.n_distinct + 1)
        )
        smoothed_probs = (
            PROBABILITIES.take(prob_codes[0])
            + backoff_weights(np.roll(counts, 1)) * unigram_probs
        )
        for lag, (prob_code, backoff_code) in enumerate(
            zip(prob_codes[1:], backoff_codes), start=1
        ):
            higher_order_probs = (
                PROBABILITIES.take(np.roll(prob_code, lag))
                + PROBABILITIES.take(np.roll(backoff_code, lag)) * smoothed_probs
            )
            smoothed_probs = np.where(
                concat_ranges(0, lengths) >= lag, higher_order_probs, smoothed_probs
            )

        doc_offsets = lengths_to_offsets(lengths)[:-1]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts > 0, doc_offsets, dtype=np.int64),
                "train_tokens": np.full(len(block), layout.n_tokens),
                "base_score": np.add.reduceat(np.log10(unigram_probs), doc_offsets),
                "score": np.add.reduceat(
                    np.log10(np.minimum(smoothed_probs, 1)), doc_offsets
                ),
            }
        )

    return exchange.at_blocks(
        word_responses.unionByName(ngram_responses, allowMissingColumns=True),
        score_block,
        SCORES_SCHEMA,
    )
