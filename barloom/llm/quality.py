"""A byte-level convolutional network for text quality classification.

Bytes are embedded and convolved in overlapping chunks that cover the whole document. Filter
activations are max-pooled per chunk and passed through a hidden layer to produce a chunk logit. The
mean logit over all chunks gives the document's probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from barloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from barloom.llm.batches import MEGABYTE, flatten_strings, map_in_slices
from barloom.llm.documents import sample_labelled_documents
from barloom.llm.learning import AdamOptimizer, sigmoid
from barloom.workspace import materialize

CHUNK_BYTES, FILTER_BYTES = 128, 6
# Chunks overlap so that every filter window is fully contained in at least one chunk.
STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
EMBEDDING_SIZE, N_FILTERS, N_HIDDEN = 8, 32, 16
PADDING_ID = 256


class Chunks:
    """Overlapping text chunks. The last chunk aligns with its text's end; short or null texts get one padded chunk."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_strings(texts)
        self.windows = sliding_window_view(
            np.append(data, np.zeros(CHUNK_BYTES, np.uint8)), CHUNK_BYTES
        )
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        self.counts = -(-last_starts // STRIDE) + 1
        rows = parent_indices(self.counts)
        self.starts = offsets[rows] + np.minimum(
            concat_ranges(0, self.counts) * STRIDE, last_starts[rows]
        )
        self.text_ends = offsets[rows + 1]

    def symbols(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the padded byte ids of the selected chunks, one chunk per row."""
        starts = self.starts[indices]
        is_text = np.arange(CHUNK_BYTES) < (self.text_ends[indices] - starts)[:, None]
        return np.where(is_text, self.windows[starts], np.int16(PADDING_ID))


@dataclass(frozen=True)
class QualityNetwork:
    """The quality classifier and its weights."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityNetwork":
        """Create a network with random weights and a zero output layer, so every text scores 0.5."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.5, (PADDING_ID + 1, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, N_FILTERS)),
            rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
            *(np.zeros(size) for size in (N_HIDDEN, N_HIDDEN, 1)),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        *,
        max_rows: int = 8_000,
        max_bytes: int = 32 * MEGABYTE,
        steps: int = 800,
        seed: int = 0,
    ) -> "QualityNetwork":
        """Train a network to predict whether `label` is 1, using texts from `sample_labelled_documents`.

        The sample is limited to `max_rows` untruncated texts totalling at most `max_bytes`, and training
        runs on the driver. Returns an untrained network if there are no labelled documents.
        """
        sample_df = sample_labelled_documents(
            documents, labels, label, max_rows
        ).filter(f"octet_length(text) <= {max_bytes}")
        sample_df = materialize(
            sample_df.selectExpr("*", "xxhash64(doc_id) AS draw"), "quality-sample"
        )
        sizes = (
            sample_df.selectExpr("draw", "octet_length(text) AS size")
            .toArrow()
            .sort_by("draw")
        )
        selected_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= max_bytes
        ]
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        if len(selected_hashes):
            rows = (
                sample_df.filter(col("draw") <= int(selected_hashes[-1]))
                .toArrow()
                .sort_by("doc_id")
            )
            network.fit(
                Chunks(rows["text"].combine_chunks()),
                rows["label"].to_numpy() == 1,
                steps,
                rng,
            )
        return network

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text has label 1. Null is treated as an empty string and scored normally."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return map_in_slices(
                lambda batch: pa.array(self.probabilities(batch)), texts, 4 * MEGABYTE
            )

        return quality(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, batch_size = Chunks(texts), 32
        logits = np.empty(len(chunks.starts))
        for start in range(0, len(logits), batch_size):
            pooled = self._responses(
                chunks.symbols(slice(start, start + batch_size))
            ).max(axis=0)
            logits[start : start + batch_size] = (
                np.tanh(pooled @ self.hidden + self.hidden_bias) @ self.output
            )
        return sigmoid(
            np.bincount(parent_indices(chunks.counts), logits) / chunks.counts
            + self.output_bias
        )

    def fit(
        self, chunks: Chunks, targets: np.ndarray, steps: int, rng: np.random.Generator
    ) -> None:
        """Fit the weights with Adam. Each mini-batch samples 48 texts and three chunks from anywhere in each."""
        optimiser = AdamOptimizer(vars(self), rate=0.02, steps=steps)
        chunk_offsets = lengths_to_offsets(chunks.counts)
        for _ in range(steps):
            rows = rng.integers(len(targets), size=48)
            chunk_indices = chunk_offsets[rows, None] + rng.integers(
                chunks.counts[rows, None], size=(len(rows), 3)
            )
            optimiser.step(
                self.gradients(chunks.symbols(chunk_indices.ravel()), targets[rows])
            )

    def gradients(
        self, byte_ids: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients. Each text must have the same number of consecutive chunks."""
        activations = self._responses(byte_ids)
        pooled = activations.max(axis=0)
        max_positions = activations.argmax(axis=0)
        hidden_output = np.tanh(pooled @ self.hidden + self.hidden_bias)
        logits = (hidden_output @ self.output).reshape(len(targets), -1)
        errors = sigmoid(logits.mean(axis=1) + self.output_bias) - targets

        d_logits = np.repeat(errors / logits.size, logits.shape[1]).astype(
            self.output.dtype
        )
        d_hidden = d_logits[:, None] * self.output * (1 - hidden_output**2)
        d_pooled = d_hidden @ self.hidden.T
        # With max pooling, only the bytes in each filter's argmax window affect the output.
        max_windows = sliding_window_view(byte_ids, FILTER_BYTES, axis=1)[
            np.arange(len(byte_ids))[:, None], max_positions
        ]
        embedded = self.embedding.take(max_windows, axis=0).reshape(
            *max_positions.shape, -1
        )
        d_embedded = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        return {
            "embedding": np.column_stack(
                [
                    np.bincount(max_windows.ravel(), grad, PADDING_ID + 1)
                    for grad in d_embedded.T
                ]
            ),
            "filters": np.einsum("cfw,cf->wf", embedded, d_pooled),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden_output,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _responses(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the convolution output with axes (position, chunk, filter)."""
        windows = sliding_window_view(byte_ids.T, FILTER_BYTES, axis=0)
        embedded = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(STRIDE, len(byte_ids), N_FILTERS)
