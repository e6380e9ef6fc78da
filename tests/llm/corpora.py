"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "von", "ß", "dri", "ña", "po", "el")

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "id block shard bucket leader tile chunk count weight original segment spans candidates redacted words hash "
    "length piece start ids score label held_out component_id kept kept_text n_bytes fingerprint place a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(40)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\r\n\x0b\x0c "),
    (1003, "One"),
    (1004, "one"),
    (1005, "ÄÖ Ü \x1c\x00 😀 漢字　x  \n\n  <|endoftext|> <s> it's  2024"),
    (1006, generate_text(1006, 40_000)),
    (1007, "a" * 60_000),
    (1008, "spam " * 12_000),
    (1009, "a" * 300 + " " + "spam " * 300),
    (1010, generate_text(1010, 50)),
    (1010, generate_text(1010, 50)),
    (1011, generate_text(1011, 50)),
    (1011, generate_text(1012, 50)),
    (None, generate_text(1010, 50)),
    (None, None),
    (-(2**63), generate_text(1013, 30)),
    (2**63 - 2, generate_text(1013, 30)),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus one column for each name in `COLLIDING_COLUMNS`."""
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def get_max_text_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return the lexicographically largest text for each non-null id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def find_connected_components(node_ids, edges) -> dict[int, int]:
    """Map each node id to its connected component using minimum-label propagation."""
    labels, edges = {node: node for node in node_ids}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
