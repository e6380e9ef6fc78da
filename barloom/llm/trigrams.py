"""Build a trigram inverted index and search it with Boolean queries derived from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Texts are indexed in lower
case, so the same query works for case-sensitive and case-insensitive patterns. Posting lists are
bitmaps: each row covers one `segment` of 64 consecutive ids, and intersection is a bitwise AND.
"""

import re
import warnings
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barloom.llm.documents import select_texts
from barloom.llm.sql import let

SEGMENT_EXPR = "shiftright(doc_id, 6)"
DOC_BIT_EXPR = "shiftleft(1L, int(doc_id & 63))"
MAX_EXACT_STRINGS = 32
SLICE_BYTES = 1024


@dataclass(frozen=True)
class Query:
    """A Boolean query that combines trigrams and subqueries with AND (`&`) or OR (`|`)."""

    operator: str
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def render(self, render_trigram: Callable[[str], str]) -> str:
        parts = sorted(
            (
                render_trigram(part)
                if isinstance(part, str)
                else part.render(render_trigram)
            )
            for part in self.parts
        )
        return f"({f' {self.operator} '.join(parts)})" if len(parts) > 1 else parts[0]


# Analysis result for a subpattern: the exact strings it matches, a query they all satisfy, or None if unknown.
MatchInfo = set[str] | Query | None


def build_trigram_query(pattern: str) -> Query | None:
    """Return a query that every text matching `pattern` satisfies, or None if no trigram is required.

    The pattern is parsed with Python's regex parser, so Java-specific syntax returns None.
    """
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern)
    except (re.error, FutureWarning):
        return None
    return _as_query(_analyze_sequence(parsed))


def build_index(documents: DataFrame) -> DataFrame:
    """Index all documents with a non-null id, returning `trigram` (three bytes), `segment` and the bitmap `docs`.

    Save the index to reuse it across searches. If left lazy, it computes only the postings a search
    needs, because Spark pushes the search predicate down below the aggregation.
    """
    slice_expr = f"transform(sequence(1, length(bytes), {SLICE_BYTES}), at -> substr(bytes, at, {SLICE_BYTES + 2}))"
    slices = let("bytes", "binary(lower(text))", slice_expr)
    return (
        select_texts(documents)
        .filter("doc_id IS NOT NULL AND text != ''")
        .selectExpr(
            f"{SEGMENT_EXPR} AS segment",
            f"{DOC_BIT_EXPR} AS bit",
            f"explode({slices}) AS slice",
        )
        .filter("length(slice) >= 3")
        .selectExpr("*", "explode(sequence(1, length(slice) - 2)) AS at")
        .groupBy(expr("substr(slice, at, 3) AS trigram"), "segment")
        .agg(expr("bit_or(bit) AS docs"))
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `segment` that has candidate documents, with a `candidates` array of one bitmap per query."""

    def postings_expr(trigram: str) -> str:
        return f"bit_or(IF(trigram = X'{trigram.encode().hex()}', docs, 0))"

    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    bitmaps = ", ".join(query.render(postings_expr) for query in queries)
    return (
        index.filter(
            col("trigram").isin([trigram.encode() for trigram in query_trigrams])
        )
        .groupBy("segment")
        .agg(expr(f"CAST(array({bitmaps}) AS array<bigint>) AS candidates"))
        .filter("exists(candidates, docs -> docs != 0)")
    )


def _combine_queries(
    operator: str, parts: Iterable[Query | str | None]
) -> Query | None:
    parts = frozenset(parts)
    known_parts = parts - {None}
    return (
        Query(operator, known_parts)
        if known_parts and (operator == "&" or known_parts == parts)
        else None
    )


def _as_query(known: MatchInfo) -> Query | None:
    if not isinstance(known, set):
        return known
    minimal_strings = (
        text for text in known if not any(other in text for other in known - {text})
    )
    return _combine_queries(
        "|",
        (
            _combine_queries("&", (text[i : i + 3] for i in range(len(text) - 2)))
            for text in minimal_strings
        ),
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> MatchInfo:
    """Take the cross product of adjacent nodes' exact strings, restarting when the set is too large or unknown."""
    exact_strings, conjuncts = {""}, []
    for match_info in (_analyze_node(*node) for node in nodes):
        if (
            isinstance(match_info, set)
            and len(exact_strings) * len(match_info) <= MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
        elif isinstance(match_info, set):
            exact_strings, conjuncts = match_info, [*conjuncts, exact_strings]
        else:
            exact_strings, conjuncts = {""}, [*conjuncts, exact_strings, match_info]
    return (
        _combine_queries("&", map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_alternation(branches: list[MatchInfo]) -> MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _combine_queries("|", map(_as_query, branches))


def _analyze_node(opcode: int, value) -> MatchInfo:
    match opcode:
        case syntax.LITERAL if value < 128:
            return {chr(value).lower()}
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if max_repeats <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence(list(body) * n)
                        for n in range(min_repeats, max_repeats + 1)
                    ]
                )
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return None
