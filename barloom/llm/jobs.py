"""Corpus operators wrapped as `(spark, data_dir)` jobs with their production settings.

The data directory contains the Parquet tables `documents` (doc_id, text, ...), `labels` (doc_id, quality,
toxic), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text), each stored as
`{name}.parquet`.
"""

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.conversations import repair_conversations
from barloom.llm.documents import held_out, select_texts
from barloom.llm.embeddings import find_near_duplicate_vectors
from barloom.llm.language_model import score_corpus
from barloom.llm.license_templates import BASE_PHRASES
from barloom.llm.licenses import find_licenses
from barloom.llm.minhash import MinHash, cluster_near_duplicates
from barloom.llm.packing import pack_pieces
from barloom.llm.periodic_runs import collapse_runs
from barloom.llm.pieces import encode_pieces
from barloom.llm.quality import QualityNetwork
from barloom.llm.repeats import find_repeats
from barloom.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from barloom.llm.simhash import compute_fingerprints, find_hamming_neighbours
from barloom.llm.tokens import tokenize_into_pieces
from barloom.llm.toxicity import SeverityModel
from barloom.workspace import materialize

SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 90% of the corpus."""
    return score_corpus(read_table(spark, data_dir, "documents"), held_out(folds=10))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans as `kind:start:end`, with counts and a digest for the base rules.

    Base rule spans cover the whole match, so the span of an assignment starts at the variable name.
    """

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = '{rule.kind}'))) AS n_{rule.kind}"
        for rule in BASE_RULES
    )
    base_spans = f"filter(spans, span -> span.rule < {len(BASE_RULES)})"
    rules = [
        *(replace(rule, whole_match=rule.group > 0) for rule in BASE_RULES),
        *FORMAT_RULES,
    ]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans_sql(base_spans)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.95 and pick one representative per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ bytes, keeping them in their earliest document, and report removal statistics."""
    return find_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def fingerprint_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash, neighbour count within Hamming distance 3, and cluster."""
    fingerprints = compute_fingerprints(read_table(spark, data_dir, "documents"))
    return find_hamming_neighbours(materialize(fingerprints, "fingerprints"), radius=3)


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode back to the original text."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model_path)
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trips"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a classifier trained on an 80% split."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=5)
    network = QualityNetwork.train(
        documents, read_table(spark, data_dir, "labels").filter(f"NOT {is_held_out}")
    )
    texts = select_texts(documents, f"{is_held_out} AS held_out")
    scored = texts.select("doc_id", "held_out", network.score("text").alias("score"))
    return scored.selectExpr("*", f"int(score >= {QUALITY_THRESHOLD}D) AS predicted")


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `tokenize_into_pieces` with the byte-level BPE vocabulary and add an `ids_crc32` checksum."""
    pieces = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids")


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and a position within it."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by 85% similarity on five-word shingles and pick one representative per cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a three-grade severity model (clean, toxic, severe) on the documents and their `toxic` labels."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return SeverityModel.train(documents, labels, "toxic", split_flagged=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and whether it is more likely toxic than not.

    `labelled` marks documents that may be in the training set, so exclude them when evaluating the model.
    """
    labels = read_table(spark, data_dir, "labels").filter("int(toxic) >= 0")
    labelled_ids = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "true AS labelled"
    ).distinct()
    rating = severity_model(spark, data_dir).rate("text").alias("rating")
    scored = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", rating
    )
    joined = scored.join(labelled_ids, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "rating.*",
        "rating.grade > 0 AS toxic",
        "labelled IS TRUE AS labelled",
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more repeats spanning at least 24 words and return them with the collapsed text."""
    return collapse_runs(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes, with the best match's similarity as `score`.

    `n_base`, `first_word`, `last_word` and `base_labels` cover only the three most common phrases (`BASE_PHRASES`).
    """

    def format_labels_sql(spans_expr: str) -> str:
        return f"array_join(sort_array(array_distinct({spans_expr}.label)), ',')"

    matches = find_licenses(read_table(spark, data_dir, "documents"))
    return matches.selectExpr(
        "*", f"filter(spans, span -> span.template < {len(BASE_PHRASES)}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        f"{format_labels_sql('base')} AS base_labels",
        f"{format_labels_sql('spans')} AS labels",
        "coalesce(array_max(spans.similarity), 0) AS score",
    )


def well_formed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages after the minimum-cost edits that make user and assistant alternate."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))
