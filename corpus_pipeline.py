"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last preserve the input columns. `sf_dir` contains the `documents` and `labels` tables.
Every stage returns empty output for empty input and loads each text fully into one task, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.llm.jobs import (
    SEQUENCE_TOKENS,
    read_table,
    severity_model,
    build_training_pieces,
)
from barloom.llm.minhash import drop_near_duplicates
from barloom.llm.packing import pack_pieces
from barloom.llm.repeats import remove_repeats
from barloom.llm.secret_scan import redact_secrets
from barloom.llm.toxicity import drop_toxic
from barloom.workspace import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Each row is scored on its text alone, regardless of its id or any duplicates. Null and empty texts
    score the same as text with no model features. A probability of exactly 0.5 counts as toxic.
    """
    return drop_toxic(docs, severity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster, linked at 80% five-word shingle similarity.

    Null and empty texts never match and are kept, as are rows with a null id. For rows that share an
    id, only the maximum text is compared; one copy of each other text is kept.
    """
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, dropping rows left with no text.

    Null, empty and short texts are unchanged. Rows that share an id are not deduplicated against each
    other, and rows with a null id are ordered last.
    """
    return remove_repeats(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No documents are dropped.

    Null and empty texts are unchanged, duplicate rows are each redacted, and overlapping secrets share one marker.
    """
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids, sequence and position in that sequence.

    A null or empty text yields one piece containing only the end token. Duplicate rows are each packed.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
