"""Helpers for selecting document columns in operators and for sampling classifier training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from barloom.functions.expressions import to_aliased_columns, quote
from barloom.llm.batches import limit_arrow_batch_size


def select_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text` (null as empty) and any extra SQL expressions. Also calls `limit_arrow_batch_size`."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text", *extra_exprs
    )


def passthrough_struct(documents: DataFrame) -> str:
    """Build a `select_texts` expression that packs the non-text columns into a struct to avoid name collisions."""
    fields = (
        "text IS NOT NULL AS text" if name == "text" else quote(name)
        for name in documents.columns
    )
    return f"struct({', '.join(fields)}) AS original"


def replace_text(rows: DataFrame, text_expr: str, columns: Sequence[str]) -> DataFrame:
    """Unpack `passthrough_struct`, replacing `text` and recomputing `n_chars`. A null text stays null."""
    overrides = {
        "text": f"IF(original.text, {text_expr}, NULL)",
        "n_chars": f"IF(original.text, length({text_expr}), original.n_chars)",
    }
    return rows.selectExpr(
        *(
            f"{overrides.get(name, f'original.{quote(name)}')} AS {quote(name)}"
            for name in columns
        )
    )


def deduplicate_by_key(rows: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Deduplicate a two-column DataFrame, keeping the maximum value for each non-null key.

    Checks for duplicate keys first to avoid shuffling the values when the keys are already unique.
    """
    rows = rows.filter(f"{key_col} IS NOT NULL")
    if rows.groupBy(key_col).count().filter("count > 1").isEmpty():
        return rows
    return rows.groupBy(key_col).agg(F.max(value_col).alias(value_col))


def held_out(folds: int) -> str:
    """Return a SQL predicate that selects one in `folds` documents by id hash, plus those with a null id."""
    return f"coalesce(crc32(binary(string(doc_id))) % {folds} = 0, true)"


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash, returning `doc_id`, `text` and `label`.

    Null labels are ignored. If a document has multiple labels or texts, the maximum of each is used.
    """
    sampled_labels = (
        _max_label_per_document(labels, label_col)
        .join(
            select_texts(documents).select("doc_id").distinct(), "doc_id", "left_semi"
        )
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sampled = select_texts(documents).join(broadcast(sampled_labels), "doc_id")
    return sampled.groupBy("doc_id").agg(
        *to_aliased_columns(text="max(text)", label="max(label)")
    )


def sample_distinct_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Like `sample_labelled_documents`, but sample distinct texts, each keyed by its minimum labelled `doc_id`.

    Texts are deduplicated before sampling, so duplicates neither outweigh nor displace other texts.
    Each text gets the most frequent label among its duplicates, with ties going to the largest label.
    """
    texts = select_texts(documents)
    digest_expr = "unhex(sha2(text, 256))"
    sampled_labels = (
        texts.selectExpr("doc_id", f"{digest_expr} AS digest")
        .join(_max_label_per_document(labels, label_col), "doc_id")
        .groupBy("digest")
        .agg(
            *to_aliased_columns(
                doc_id="min(doc_id)", label="mode() WITHIN GROUP (ORDER BY label DESC)"
            )
        )
        .orderBy("digest")
        .limit(max_rows)
    )
    sampled = texts.join(broadcast(sampled_labels), "doc_id").filter(
        f"{digest_expr} = digest"
    )
    return sampled.select("doc_id", "text", "label").distinct()


def _max_label_per_document(labels: DataFrame, label_col: str) -> DataFrame:
    return (
        labels.select(
            col("doc_id").cast("bigint"), col(label_col).cast("int").alias("label")
        )
        .filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
