"""Score toxicity severity with cumulative-link ordinal regression on sparse word features.

Based on McCullagh, "Regression Models for Ordinal Data" (1980). A text's score s is the sum of its
feature weights, and ordered thresholds map it to grades: P(grade > k) = sigmoid(s - threshold k).

Features are binary indicators for terms (lower-cased runs of letters and digits) and for their
four- and five-character prefixes, which generalize to unseen inflections. Unlike term frequency,
an indicator is not diluted when a single insult appears in a very long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from barloom.functions.expressions import to_aliased_columns
from barloom.llm.arrays import (
    changes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from barloom.llm.batches import (
    MEGABYTE,
    flatten_lists,
    map_in_slices,
    to_list_array,
    split_text_batches,
)
from barloom.llm.documents import sample_distinct_labelled_texts
from barloom.llm.learning import AdamOptimizer, sigmoid
from barloom.llm.words import hash_strings, split_words
from barloom.workspace import materialize

STEM_LENGTHS = (4, 5)
SLICE_BYTES = 3 * MEGABYTE
# Feature selection: minimum document frequency, and minimum z-score of those documents' grades against the sample.
MIN_DOCUMENTS, MIN_DEVIATION = 3, 4.0
LASSO, RIDGE = 0.2, 0.05


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with hashed `features`, their `weights`, and ascending `thresholds` between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        *,
        split_flagged: bool = False,
        toxic_weight: float = 5.0,
        max_rows: int = 30_000,
    ) -> "SeverityModel":
        """Train on the grades 0, 1, 2, ... in `label_col`, sampling at most `max_rows` distinct labelled texts.

        Feature selection runs in Spark, and the weights of all selected features are fitted on the
        driver. Documents above grade 0 get sample weight `toxic_weight` because they are rare and
        costly to miss. Negative labels are ignored. If no grade is above 0, the model rates every
        text 0.

        For binary labels, `split_flagged` adds a third grade: toxic documents with more than the
        median number of strongly toxic features are treated as severe.
        """
        valid_labels_df = labels.filter(col(label_col).cast("int") >= 0)
        sample_df = materialize(
            sample_distinct_labelled_texts(
                documents, valid_labels_df, label_col, max_rows
            ),
            "toxicity-sample",
        )
        features = _select_informative_features(sample_df)

        def extract_feature_indices(texts: pa.Array) -> pa.Array:
            rows, columns, _ = _build_sparse_features(texts, features)
            return to_list_array(
                columns.astype(np.int32), np.bincount(rows, minlength=len(texts))
            )

        @arrow_udf("array<int>")
        def feature_indices_udf(texts: pa.Array) -> pa.Array:
            return map_in_slices(extract_feature_indices, texts, SLICE_BYTES)

        matrix = (
            sample_df.select(
                "doc_id", "label", feature_indices_udf("text").alias("present")
            )
            .toArrow()
            .sort_by("doc_id")
        )
        (columns, counts), grades = (
            flatten_lists(matrix["present"].combine_chunks()),
            matrix["label"].to_numpy(),
        )
        if split_flagged:
            grades = _infer_severity_grades(parent_indices(counts), columns, grades > 0)
        sample_weights = np.where(grades > 0, toxic_weight, 1.0)
        return cls(
            features,
            *fit_ordinal(
                parent_indices(counts), columns, grades, sample_weights, len(features)
            ),
        )

    def rate(self, text: Column | str) -> Column:
        """Score `text` as a struct of `severity` (expected grade), `p_toxic` (P(grade > 0)) and the median `grade`.

        Null and empty texts are scored like any text with none of the model's features. Each text
        is held in task memory in full, regardless of length.
        """

        @arrow_udf("severity double, p_toxic double, grade int")
        def toxicity(texts: pa.Array) -> pa.Array:
            return map_in_slices(self._ratings, texts, SLICE_BYTES)

        return toxicity(text)

    def _ratings(self, texts: pa.Array) -> pa.Array:
        rows, columns, _ = _build_sparse_features(texts, self.features)
        p_above = sigmoid(
            np.bincount(rows, self.weights[columns], len(texts))[:, None]
            - self.thresholds
        )
        ratings = [
            p_above.sum(axis=1),
            p_above.max(axis=1, initial=0),
            (p_above >= 0.5).sum(axis=1, dtype=np.int32),
        ]
        return pa.StructArray.from_arrays(ratings, ["severity", "p_toxic", "grade"])


def drop_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Keep only the rows whose text is more likely clean than toxic, leaving them unchanged."""
    return documents.filter(model.rate(col("text").cast("string"))["grade"] == 0)


def fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
    steps: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood on a binary feature matrix in COO format."""
    n_thresholds = grades.max(initial=0)
    # Parameterize the thresholds as the first value followed by log gaps to keep them ordered.
    weights = np.zeros(n_features)
    gaps = np.zeros(n_thresholds)
    optimizer = AdamOptimizer({"weights": weights, "gaps": gaps}, rate=0.1, steps=steps)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(gaps[:1], np.exp(gaps[1:])))

    for _ in range(steps if n_thresholds else 0):
        scores = np.bincount(rows, weights[columns], len(grades))
        cutpoints = np.r_[-np.inf, compute_thresholds(), np.inf]
        p_at_least = sigmoid(scores - cutpoints[grades])
        p_above = sigmoid(scores - cutpoints[grades + 1])
        # P(grade) = p_at_least * (1 - p_above) * (1 - exp(-width)), where width is the gap between its cutpoints.
        lower_error = sample_weights * (1 - p_at_least)
        upper_error = sample_weights * p_above
        d_cutpoints = np.bincount(grades, lower_error, len(cutpoints)) - np.bincount(
            grades + 1, upper_error, len(cutpoints)
        )
        d_gaps = np.cumsum(d_cutpoints[-2:0:-1])[::-1]
        widths = np.exp(gaps[1:])
        d_gaps[1:] = widths * (
            d_gaps[1:]
            + np.bincount(grades, sample_weights)[1:-1]
            * np.exp(-widths)
            / np.expm1(-widths)
        )
        d_weights = np.bincount(columns, (upper_error - lower_error)[rows], n_features)
        optimizer.step(
            {
                "weights": d_weights + LASSO * np.sign(weights) + RIDGE * weights,
                "gaps": d_gaps,
            }
        )
    return weights, compute_thresholds()


def _build_sparse_features(
    texts: pa.Array, features: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the binary feature matrix's COO row and column indices, and `features` (by default, all in `texts`)."""
    words = split_words(texts)
    hashes, word_indices = _hash_word_features(words.distinct)
    features = pc.unique(hashes).to_numpy() if features is None else features
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    columns, word_indices = columns[columns >= 0], word_indices[columns >= 0]
    columns = columns[np.argsort(word_indices, kind="stable")]
    feature_counts = np.bincount(word_indices, minlength=len(words.distinct))

    has_features = feature_counts.take(words.codes) > 0
    rows, codes = _distinct_pairs(
        parent_indices(words.lengths)[has_features], words.codes[has_features]
    )
    columns = columns.take(
        concat_ranges(lengths_to_offsets(feature_counts)[codes], feature_counts[codes])
    )
    return *_distinct_pairs(np.repeat(rows, feature_counts[codes]), columns), features


def _hash_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all term and prefix features, and the index of each feature's source word."""
    terms = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    terms, parents = pc.list_flatten(terms), pc.list_parent_indices(terms).to_numpy()
    hashes = []
    word_indices = []
    lengths = pc.utf8_length(terms).to_numpy()
    for stem_length in (None, *STEM_LENGTHS):
        term_indices = np.flatnonzero(lengths >= (stem_length or 1))
        encoded = pc.utf8_slice_codeunits(
            terms.take(term_indices), 0, stem_length
        ).dictionary_encode()
        hashes.append(
            hash_strings(encoded.dictionary, stem_length or 0)
            .view(np.int64)
            .take(encoded.indices.to_numpy())
        )
        word_indices.append(parents[term_indices])
    return np.concatenate(hashes), np.concatenate(word_indices)


def _distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | columns)
    pairs = pairs[changes(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _select_informative_features(sample_df: DataFrame) -> np.ndarray:
    """Return hashes of features whose documents exceed some grade at a significantly different rate than the sample."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            rows, columns, features = _build_sparse_features(batch["text"])
            grades = batch["label"].to_numpy()[rows]
            counts_above = {
                f"above_{k}": np.bincount(columns[grades > k], minlength=len(features))
                for k in base_rates
            }
            yield pa.record_batch(
                {"feature": features, "n": np.bincount(columns), **counts_above}
            )

    label_counts = dict(sample_df.groupBy("label").count().collect())
    base_rates = {
        grade: sum(count for label, count in label_counts.items() if label > grade)
        / sum(label_counts.values())
        for grade in sorted(label_counts)[:-1]
    }
    if not base_rates:
        return np.empty(0, np.int64)
    count_cols = ["n", *(f"above_{grade}" for grade in base_rates)]
    z_scores = (
        f"abs(above_{grade} - n * {p}D) / sqrt(n * {p * (1 - p)}D)"
        for grade, p in base_rates.items()
    )
    selected_df = (
        sample_df.mapInArrow(
            count_features,
            ", ".join(f"{name} bigint" for name in ("feature", *count_cols)),
        )
        .groupBy("feature")
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in count_cols}))
        .selectExpr("*", f"greatest(0, {', '.join(z_scores)}) AS deviation")
        .filter(f"n >= {MIN_DOCUMENTS} AND deviation >= {MIN_DEVIATION}")
        .select("feature")
    )
    return np.sort(selected_df.toArrow()["feature"].to_numpy())


def _infer_severity_grades(
    rows: np.ndarray, columns: np.ndarray, is_flagged: np.ndarray
) -> np.ndarray:
    """Derive three grades from a binary flag. A feature is strongly toxic if at least 90% of its documents are flagged."""
    if not is_flagged.any():
        return is_flagged.astype(np.int64)
    is_toxic_feature = np.bincount(columns, is_flagged[rows]) >= 0.9 * np.bincount(
        columns
    )
    n_toxic_features = np.bincount(rows, is_toxic_feature[columns], len(is_flagged))
    return is_flagged * (
        1 + (n_toxic_features > np.median(n_toxic_features[is_flagged]))
    )
