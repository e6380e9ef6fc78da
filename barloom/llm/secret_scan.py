"""Finding and redacting credentials, in built-in functions alone.

Each rule's pattern is turned into a trigram query. The index names the documents that can match,
and only those meet the pattern. A rule that demands no trigram is run on every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.expressions import text
from barloom.llm.documents import passthrough_struct, select_texts, replace_text
from barloom.llm.sql import let, running
from barloom.llm.trigrams import (
    DOC_BIT_EXPR,
    SEGMENT_EXPR,
    build_index,
    search_index,
    build_trigram_query,
)
from barloom.partitioning import broadcast_if_small
from barloom.workspace import materialize

SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"
PAGE_CHARS = 1024


@dataclass(frozen=True)
class SecretRule:
    """The leftmost non-overlapping matches of `pattern` are secrets of this `kind`.

    The secret is the match's `group`, which must end where the match ends. Matches whose secret has
    fewer than `min_length` characters are dropped. A pattern must not match the empty string.
    A span covers the secret alone, or with `whole_match` also what the pattern matches before it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to a telling name, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The parts of a private key in PEM or OpenPGP armour. Its lines may be escaped, quoted, commented out or joined.
_KEY_LABEL = "[A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----"
_KEY_GAP = r"""(?:[\s"',>#*]|(?<=[\s"'])(?:\+|//)(?=[\s"'])|\\++(?!/)[rnt]?+)*+"""
_KEY_HEADER = r"(?:(?:Proc-Type|DEK-Info): *+[\w,-]++|(?:Version|Comment|Charset|Hash): [^\r\n\\]*+)"
_BASE64 = r"(?:[A-Za-z0-9+/]|\\++/)"
_KEY_END = f"{_KEY_GAP}-----END {_KEY_LABEL}"
_FULL_LINE = f"{_KEY_GAP}{_BASE64}{{32,}}+=*+"
_SHORT_LINE = f"{_KEY_GAP}(?:{_BASE64}|=)++"
# A mere mention of the first line is no key: full lines of base64 must follow, or else lines up to the last one.
_PRIVATE_KEY = (
    f"-----BEGIN {_KEY_LABEL}(?:{_KEY_GAP}{_KEY_HEADER})*+"
    f"(?:(?:{_FULL_LINE})++(?:(?:{_SHORT_LINE}){{0,2}}+{_KEY_END}|{_SHORT_LINE}(?<==))?"
    rf"|(?= *+[\r\n\\])(?:{_SHORT_LINE}(?! +\w))++{_KEY_END})"
)

# Publicly documented formats of keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer",
        r"(?i)authorization: *bearer +([A-Za-z0-9._~+/=-]+)",
        group=1,
        min_length=16,
    ),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Per input row its `doc_id` and `spans`, ordered by start and then by rule.

    A span has `start` and `end` (code points from 0, end exclusive), its `rule`'s place in `rules`
    and its `kind`. Spans of different rules may overlap. Null and empty texts have none. Repeated
    rows are each scanned, and rows without an id, which no index holds, meet every rule.
    `index` is a saved `build_index` of these documents, if there is one. An empty table gives no
    rows, and a task holds a text whole however long it is.
    """
    return _with_secret_spans(select_texts(documents), rules, index).select(
        "doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mark: str = "[REDACTED]"
) -> DataFrame:
    """All documents, with each secret, or overlapping group of them, replaced by `mark`."""
    found = _with_secret_spans(
        select_texts(documents, passthrough_struct(documents)), rules, None
    )
    redacted = found.selectExpr(
        "original",
        f"IF(size(spans) = 0, text, {_redacted_text_expr(mark)}) AS redacted",
    )
    return replace_text(redacted, "redacted", documents.columns)


def _with_secret_spans(
    texts: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    queries = {
        place: query
        for place, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    hits = materialize(
        search_index(
            build_index(texts) if index is None else index, [*queries.values()]
        ),
        "candidates",
    )
    is_candidate = {
        place: f"doc_id IS NULL OR candidates[{at}] & {DOC_BIT_EXPR} != 0"
        for at, place in enumerate(queries)
    }
    per_rule = (
        f"IF(coalesce({is_candidate.get(place, 'true')}, false) AND text RLIKE {text(rule.pattern)}, "
        f"{_rule_spans_expr(rule, place)}, array())"
        for place, rule in enumerate(rules)
    )
    return (
        texts.selectExpr("*", f"{SEGMENT_EXPR} AS segment")
        .join(broadcast_if_small(hits, hits.count()), "segment", "left")
        .selectExpr(
            *texts.columns,
            f"sort_array(CAST(concat({', '.join(per_rule)}) AS {SPANS_TYPE})) AS spans",
        )
    )


def _rule_spans_expr(rule: SecretRule, place: int) -> str:
    """The spans of one rule. A match ends where the lengths of all gaps and matches up to it add up."""
    pattern = text(rule.pattern)
    gaps = f"split(text, {pattern})"
    matches = f"regexp_extract_all(text, {pattern}, 0)"
    ends = running(
        f"zip_with({gaps}, {matches}, (gap, match) -> length(gap) + length(match))",
        "x + y",
    )
    span = f"struct(stop - length(secret) AS start, {place} AS rule, stop AS end, {text(rule.kind)} AS kind)"
    spans = f"zip_with({ends}, regexp_extract_all(text, {pattern}, {rule.group}), (stop, secret) -> {span})"
    is_long = f"span.end - span.start >= {rule.min_length}"
    if not rule.whole_match:
        return f"filter({spans}, span -> {is_long})"
    whole = "struct(span.end - length(match) AS start, span.rule AS rule, span.end AS end, span.kind AS kind)"
    return f"array_compact(zip_with({spans}, {matches}, (span, match) -> IF({is_long}, {whole}, NULL)))"


def _redacted_text_expr(mark: str) -> str:
    """The text without its `spans`. It is cut from pages, because `substr` walks a string from its start."""

    def between(start: str, end: str) -> str:
        first, last = (f"int({place} DIV {PAGE_CHARS})" for place in (start, end))
        covering = f"array_join(slice(pages, {first} + 1, {last} - {first} + 1), '')"
        return f"substr({covering}, {start} % {PAGE_CHARS} + 1, {end} - {start})"

    clear = (
        f"IF(span.start < done, '', {between('done', 'span.start')} || {text(mark)})"
    )
    piece = f"IF(span IS NULL, {between('done', 'length(text)')}, {clear})"
    done = running("concat(array(0), spans.end)", "greatest(x, y)")
    pages = f"regexp_extract_all(text, '(?s).{{1,{PAGE_CHARS}}}', 0)"
    return let(
        "pages",
        pages,
        f"array_join(zip_with(spans, {done}, (span, done) -> {piece}), '')",
    )
