"""SimHash fingerprints and their neighbours within a Hamming radius, in built-in functions alone.

After Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku, Jain
and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

import random
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barloom.arguments import ColumnNames, normalize_names
from barloom.functions.expressions import to_aliased_columns, quote
from barloom.llm.components import connected_components, with_component_id
from barloom.llm.sql import aggregate_by_key
from barloom.workspace import materialize

FINGERPRINT_BITS = 64
# After this many further splits a bucket's fingerprints differ in about eight bits, which bounds it.
MAX_SPLITS = 5


def compute_fingerprints(
    documents: DataFrame, keys: ColumnNames = "doc_id"
) -> DataFrame:
    """The `keys` and a 64-bit `fingerprint` of the `text`; equal texts get equal ones.

    The terms are the lower-cased words, each together with the next. Every occurrence votes for the
    bits of its hash with its length as weight, since longer words say more about a text. A bit is
    set if it wins the majority, so ties, null texts and texts without words give zeros. Rows with
    the same keys, null ones included, vote as one document. An empty table gives no rows, and a task
    holds all words of a text at a time.
    """
    aliases = {
        f"key_{place}": quote(key)
        for place, key in enumerate(normalize_names(keys, "keys"))
    }
    words = r"array_remove(split(lower(text), r'\s+'), '')"
    terms = (
        documents.select(*to_aliased_columns(**aliases, words=words))
        .selectExpr(
            *aliases,
            "inline_outer(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)",
        )
        .selectExpr(
            *aliases,
            "xxhash64(word, next) AS hash",
            "coalesce(octet_length(word), 0) + coalesce(octet_length(next), 0L) AS weight",
        )
    )
    # One sum counts the votes for two bits, in the halves of a word.
    half = FINGERPRINT_BITS // 2
    votes = {
        f"votes_{bit}": f"sum((shiftright(hash, {bit}) & {1 << half | 1}) * weight)"
        for bit in range(half)
    }
    tallies = [f"({name} & {(1 << half) - 1})" for name in votes] + [
        f"shiftright({name}, {half})" for name in votes
    ]
    bits = " | ".join(
        f"shiftleft(bigint(2 * {tally} > total), {bit})"
        for bit, tally in enumerate(tallies)
    )
    return (
        terms.groupBy(*aliases)
        .agg(*to_aliased_columns(total="sum(weight)", **votes))
        .selectExpr(
            *(f"{alias} AS {key}" for alias, key in aliases.items()),
            f"{bits} AS fingerprint",
        )
    )


def hamming_similarity(left: str, right: str) -> str:
    """A SQL expression for the share of bits on which two fingerprints agree; about 0.5 for unrelated texts."""
    return f"1D - bit_count({left} ^ {right}) / {FINGERPRINT_BITS}D"


def find_hamming_neighbours(
    prints: DataFrame, radius: int = 3, *, bucket_rows: int = 512
) -> DataFrame:
    """To each `doc_id` and `fingerprint`, add `n_near` and `component_id`.

    `n_near` counts the other rows whose fingerprint differs in at most `radius` bits, and
    `component_id` is the smallest id reachable by such steps. A null fingerprint is near nothing.
    """
    prints = prints.select("doc_id", "fingerprint")
    copies = prints.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    distinct = materialize(
        copies.agg(*to_aliased_columns(id="min(doc_id)", copies="count(*)")),
        "distinct-fingerprints",
    )
    pairs = materialize(
        _find_pairs_within_radius(distinct, radius, bucket_rows), "close-fingerprints"
    )
    ends = pairs.selectExpr(
        "stack(2, a.fingerprint, b.copies, b.fingerprint, a.copies) AS (fingerprint, n_found)"
    )
    counted = distinct.join(
        ends.groupBy("fingerprint").agg(*to_aliased_columns(n_found="sum(n_found)")),
        "fingerprint",
        "left",
    )
    classed = with_component_id(
        counted, connected_components(pairs.selectExpr("a.id AS one", "b.id AS other"))
    )
    return prints.join(
        materialize(classed, "fingerprint-classes"), "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(copies - 1, 0) + coalesce(n_found, 0) AS n_near",
        "coalesce(component_id, doc_id) AS component_id",
    )


def _table_masks(radius: int, depth: int) -> list[int]:
    """For each table, the bits of the blocks that its permutation puts first.

    Fingerprints within the radius differ in at most that many blocks, so they agree on the leading
    blocks of some table. Every depth cuts the bits into blocks in another way.
    """
    leading = 3 if depth == 0 else 1
    bits = random.Random(depth).sample(range(FINGERPRINT_BITS), FINGERPRINT_BITS)
    values = [1 << bit if bit < FINGERPRINT_BITS - 1 else -(1 << bit) for bit in bits]
    blocks = [
        sum(values[first :: radius + leading]) for first in range(radius + leading)
    ]
    return [sum(chosen) for chosen in combinations(blocks, leading)]


def _find_pairs_within_radius(
    distinct: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Each pair of rows within the radius exactly once, as the structs `a` and `b`.

    A bucket of more than `bucket_rows` is not joined with itself but searched again by further
    tables. `path` spells the tables that lead to a bucket, and a pair counts on its first path only.
    """
    rows = distinct.selectExpr("struct(*) AS a", "0L AS path", "0L AS prefix")
    bucket = ["path", "prefix"]
    difference = "(a.fingerprint ^ b.fingerprint)"
    first_path = "0L"
    found = []
    for depth in range(MAX_SPLITS + 1):
        masks = [f"bigint('{mask}')" for mask in _table_masks(radius, depth)]
        agreeing = " ".join(
            f"WHEN {difference} & {mask} = 0 THEN {place}"
            for place, mask in enumerate(masks)
        )
        first_path = f"({first_path}) * {len(masks)} + CASE {agreeing} END"
        rows = rows.selectExpr(
            "*", f"posexplode(array({', '.join(masks)})) AS (place, mask)"
        ).selectExpr(
            "a",
            f"path * {len(masks)} + place AS path",
            "prefix | (a.fingerprint & mask) AS prefix",
        )
        sizes = aggregate_by_key(rows, *bucket, count="count(*)").filter("count > 1")
        shared = materialize(rows.join(sizes, bucket), "fingerprint-buckets")
        is_small = expr(f"count <= {bucket_rows} OR {depth == MAX_SPLITS}")
        small = shared.filter(is_small).drop("count")
        rows = shared.filter(~is_small).drop("count")
        is_pair = f"a.fingerprint < b.fingerprint AND bit_count({difference}) <= {radius} AND path = {first_path}"
        found.append(
            small.join(small.withColumnRenamed("a", "b"), bucket)
            .filter(is_pair)
            .select("a", "b")
        )
        if rows.isEmpty():
            break
    return reduce(lambda pairs, more: pairs.union(more), found)
