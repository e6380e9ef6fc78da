"""Detect license text in documents using diagonal voting.

Each document's word k-grams are hashed and joined to an inverted index of the templates. Every hit
votes for a diagonal: its document position minus its template position. An exact match lies on one
diagonal, and each insertion or deletion shifts it to an adjacent one. Nearby diagonals are therefore
merged into bands, and bands with enough votes are verified by word-level alignment with the template.
Hits include their surrounding context, so full texts are read once and never shuffled.
"""

import string
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.expressions import to_aliased_columns, text
from barloom.llm.documents import select_texts
from barloom.llm.license_templates import TEMPLATES, WORD_PATTERN, LicenseTemplate
from barloom.partitioning import broadcast_if_small
from barloom.workspace import materialize

SPANS_TYPE = "array<struct<start: bigint, end: bigint, template: int, label: string, similarity: double>>"


class Span(NamedTuple):
    start: int
    end: int
    template: int
    label: str
    similarity: float


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    kgram_size: int = 3,
    context_words: int = 4,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the matching template `spans`, sorted by start, for each input row.

    A span has `start` and `end` (zero-based word offsets, end exclusive), `template` (an index into
    `templates`), the template's `label`, and `similarity` (1 - edit distance / template word count).
    All exact matches are reported. A fuzzy match is dropped if a more similar span covers more than
    half of it, because related licenses differ by only a word or two. A word more than `context_words`
    away from every k-gram that the match shares with its template counts as an edit.

    Null and empty texts have no words or spans, and empty input returns no rows. Ids may be null or
    duplicated: each row is matched on its own text, and identical texts are verified once. A task loads
    all words of a text at once, using about 20 bytes of memory per input byte.
    """
    if not templates or kgram_size < 1 or context_words < 0:
        raise ValueError(
            "a scan needs templates, a positive gram_words and context_words of at least 0"
        )
    if invalid_templates := [
        template.text for template in templates if template.min_votes(kgram_size) < 1
    ]:
        raise ValueError(
            f"too short or too tolerant to share {kgram_size} words with each occurrence: {invalid_templates}"
        )

    texts = select_texts(documents).selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    context_start = f"greatest(place - {context_words}, 0)"
    context_text = f"array_join(slice(words, {context_start} + 1, place - {context_start} + {kgram_size + context_words}), ' ')"
    # Keep each text's first k-gram even without a hit, so every input row appears in the output.
    hits = materialize(
        _explode_kgrams(texts, kgram_size)
        .join(_build_template_index(documents, templates, kgram_size), "gram", "left")
        .where("place = 0 OR targets IS NOT NULL")
        .selectExpr(
            "doc_id",
            "digest",
            "bigint(size(words)) AS n_words",
            "place",
            "targets",
            f"IF(targets IS NOT NULL, struct({context_start} AS start, {context_text} AS words), NULL) AS excerpt",
        ),
        "license-hits",
    )

    bands = _find_candidate_bands(
        _aggregate_diagonal_votes(hits), templates, kgram_size
    )
    candidates = bands.groupBy("digest").agg(
        *to_aliased_columns(bands="collect_list(struct(template, excerpts))")
    )
    schema = StructType.fromDDL(f"digest binary, spans {SPANS_TYPE}")
    verified = candidates.mapInArrow(
        partial(_verify_texts, tuple(templates), to_arrow_schema(schema)), schema
    )
    return (
        hits.where("place = 0")
        .join(verified, "digest", "left")
        .selectExpr("doc_id", "n_words", "coalesce(spans, array()) AS spans")
    )


def edit_distances(
    pattern: Sequence[str], words: Iterable[str | None], *, anchored: bool
) -> Iterator[int]:
    """Yield the minimum edit distance between `pattern` and a span ending at each word.

    Uses Myers' bit-vector algorithm (1999). Spans start at the first word if `anchored`, otherwise anywhere.
    """
    match_masks = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    distance = len(pattern)
    last_bit = len(pattern) - 1
    mask = (1 << len(pattern)) - 1
    vertical_pos, vertical_neg = mask, 0
    for word in words:
        match_mask = match_masks.get(word, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        distance += (horizontal_pos >> last_bit & 1) - (horizontal_neg >> last_bit & 1)
        horizontal_pos = horizontal_pos << 1 | anchored
        vertical_pos = (horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)) & mask
        vertical_neg = diagonal_zero & horizontal_pos & mask
        yield distance


def find_occurrences(
    template: LicenseTemplate, words: Sequence[str | None]
) -> Iterator[tuple[int, int, int]]:
    """Yield `(start, end, edits)` for all exact matches and the best non-overlapping fuzzy matches."""
    pattern = template.words
    is_covered = bytearray(len(words))
    end_distances = enumerate(edit_distances(pattern, words, anchored=False), 1)
    for edits, end in sorted(
        (edits, end) for end, edits in end_distances if edits <= template.max_edits
    ):
        start = end - len(pattern)
        if edits:
            if is_covered[end - 1]:
                continue
            reversed_words = reversed(words[max(start - edits, 0) : end])
            start = (
                end
                - 1
                - list(
                    edit_distances(pattern[::-1], reversed_words, anchored=True)
                ).index(edits)
            )
            if any(is_covered[start:end]):
                continue
        is_covered[start:end] = b"\x01" * (end - start)
        yield start, end, edits


def _explode_kgrams(texts: DataFrame, kgram_size: int) -> DataFrame:
    """Replace `text` with `words` and emit each k-gram's offset (`place`) and hash. Texts under k words get one row."""
    lowercase_expr = (
        f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    hash_args = ", ".join(
        f"get(words, place + {offset})" for offset in range(kgram_size)
    )
    return (
        texts.selectExpr(
            "* EXCEPT (text)",
            f"regexp_extract_all({lowercase_expr}, {text(WORD_PATTERN)}, 0) AS words",
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(0, greatest(size(words) - {kgram_size}, 0))) AS place",
        )
        .selectExpr("*", f"xxhash64({hash_args}) AS gram")
    )


def _build_template_index(
    documents: DataFrame, templates: Sequence[LicenseTemplate], kgram_size: int
) -> DataFrame:
    """Build an inverted index from each k-gram hash (`gram`) to its `targets`: (template index, word offset) pairs."""
    template_table = pa.table(
        {
            "template": pa.array(range(len(templates)), pa.int32()),
            "text": [t.text for t in templates],
        }
    )
    kgrams = _explode_kgrams(
        documents.sparkSession.createDataFrame(template_table), kgram_size
    )
    index = kgrams.groupBy("gram").agg(
        *to_aliased_columns(
            targets="collect_list(struct(template, place AS template_place))"
        )
    )
    return broadcast_if_small(index, sum(len(template.words) for template in templates))


def _aggregate_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Collect hit `excerpts` by text, template and diagonal. Each group has at most one per template word."""
    return (
        hits.selectExpr("digest", "place", "excerpt", "inline(targets)")
        .groupBy(
            "digest", "template", *to_aliased_columns(diagonal="place - template_place")
        )
        .agg(
            *to_aliased_columns(excerpts="collect_set(struct(place, excerpt)).excerpt")
        )
    )


def _find_candidate_bands(
    votes: DataFrame, templates: Sequence[LicenseTemplate], kgram_size: int
) -> DataFrame:
    """Merge diagonals at most `max_edits` apart into bands and keep those that reach the template's `min_votes`."""

    def template_lookup_sql(values: Iterable[int]) -> str:
        return f"array({', '.join(map(str, values))})[template]"

    window_clause = "OVER (PARTITION BY digest, template ORDER BY diagonal)"
    max_edits = template_lookup_sql(template.max_edits for template in templates)
    return (
        votes.repartition("digest")
        .selectExpr(
            "*",
            f"diagonal - lag(diagonal) {window_clause} > {max_edits} AS follows_gap",
        )
        .selectExpr("*", f"count_if(follows_gap) {window_clause} AS band")
        .groupBy("digest", "template", "band")
        .agg(*to_aliased_columns(excerpts="flatten(collect_list(excerpts))"))
        .where(
            f"size(excerpts) >= {template_lookup_sql(template.min_votes(kgram_size) for template in templates)}"
        )
    )


def _verify_texts(
    templates: Sequence[LicenseTemplate],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            _drop_dominated_spans(
                sorted(
                    {
                        span
                        for band in bands.as_py()
                        for span in _verify_band(templates, **band)
                    }
                )
            )
            for bands in batch["bands"]
        ]
        yield pa.record_batch([batch["digest"], spans], schema)


def _verify_band(
    templates: Sequence[LicenseTemplate], template: int, excerpts: list[dict]
) -> Iterator[Span]:
    words_by_pos = {}
    for excerpt in excerpts:
        words_by_pos.update(enumerate(excerpt["words"].split(" "), excerpt["start"]))
    offset = min(words_by_pos)
    license_template = templates[template]
    for start, end, edits in find_occurrences(
        license_template,
        [words_by_pos.get(pos) for pos in range(offset, max(words_by_pos) + 1)],
    ):
        yield Span(
            offset + start,
            offset + end,
            template,
            license_template.label,
            1 - edits / len(license_template.words),
        )


def _drop_dominated_spans(spans: list[Span]) -> list[Span]:
    starts = [span.start for span in spans]
    max_length = max((span.end - span.start for span in spans), default=0)

    def is_dominated(span: Span) -> bool:
        return any(
            other.similarity > span.similarity
            and 2 * (min(other.end, span.end) - max(other.start, span.start))
            > span.end - span.start
            for other in spans[
                bisect_left(starts, span.start - max_length) : bisect_left(
                    starts, span.end
                )
            ]
        )

    return [span for span in spans if span.similarity == 1 or not is_dominated(span)]
