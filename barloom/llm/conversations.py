"""Repair chat logs with minimum-cost edits so that user and assistant turns alternate.

Rows are shuffled once by conversation and sorted by turn. They then stream through the dynamic
program in `turn_taking`, which carries its state across Arrow batches. The last row can affect how
the first is repaired, so a conversation larger than one page is spilled to the shared folder with
one byte of backpointers per row. Only one byte per spilled page stays in memory.
"""

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.llm import turn_taking
from barloom.llm.batches import MEGABYTE, limit_arrow_batch_size
from barloom.llm.turn_taking import EditCosts, RepairPlanner
from barloom.sources.files import resolve_file_system
from barloom.workspace import generate_unique_path, qualify_path

PAGE_BYTES = 4 * MEGABYTE
# Estimated memory overhead per row, excluding its text.
ROW_BYTES = 256

FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
WHITE_SPACE = r"' \u0009\u000A\u000B\u000C\u000D'"


class Message(NamedTuple):
    """An input message. Ids and turns are strings because pandas would convert nullable integers to floats."""

    conv_id: str | None
    turn: str | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    conv_id: str | None
    step: int
    edit: str
    cost: int
    turn: str | None
    old_role: str | None
    role: str
    text: str
    fault: str | None


class RepairReport(NamedTuple):
    conv_id: str | None
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str
    repaired_sha256: str


class Page(NamedTuple):
    messages: list[Message]
    backpointers: bytearray


def plan_repairs(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Return the minimum-cost edits that make each conversation (`conv_id`, `turn`, `role`, `text`) well-formed.

    The result has one row per input row or insertion, numbered by a zero-based `step`. Each row has
    a `cost` and an `edit` code: D (delete), I (insert an empty message with a null `turn`), K (keep)
    or R (replace `old_role` with `role`). Cost ties go to the lexicographically smallest edit sequence.

    A row's `fault` is the first that applies: 'blank' (only ASCII whitespace), 'duplicate' (same role
    and text as an earlier row) or 'truncated' (does not end in `.`, `!` or `?`). Blank and duplicate
    rows are always deleted.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Null
    turns sort first, and equal turns are ordered by role and text. Empty input returns no rows. Each
    conversation, regardless of length, streams through a single task that buffers about `page_bytes`
    of it, or one message if that is larger.
    """
    return _cast_to_input_types(
        _compute_edits(conversations, costs, page_bytes), conversations
    )


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Apply `plan_repairs` and return `conv_id`, `step`, `role` and `text`. Deleted steps are omitted."""
    return (
        plan_repairs(conversations, costs, page_bytes)
        .where("edit != 'D'")
        .select("conv_id", "step", "role", "text")
    )


def report_repairs(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Summarize `plan_repairs` in one row per conversation, without an additional shuffle.

    `gaps` counts the missing turns between the first and the last. `blank`, `duplicate` and
    `truncated` count the rows with each fault, and `illegal` counts invalid role transitions between
    consecutive rows. `cost` is the total edit cost, `audit` is the concatenated edit codes, and
    `repaired_sha256` is the digest of the repaired messages formatted as `role:text` lines.
    """

    def summarize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reports = (
            _build_report(conv_id, edits)
            for conv_id, edits in _group_by_conversation(batches, Edit)
        )
        return _batch_into_frames(reports, "audit", page_bytes)

    return _cast_to_input_types(
        _compute_edits(conversations, costs, page_bytes).mapInPandas(
            summarize_partition, _fields(RepairReport)
        ),
        conversations,
    )


def _compute_edits(
    conversations: DataFrame, costs: EditCosts, page_bytes: int
) -> DataFrame:
    """Compute the `Edit` rows, keeping each conversation contiguous within one partition."""
    spark = conversations.sparkSession
    limit_arrow_batch_size(spark)
    fault_expr = """
        CASE WHEN last_character = '' THEN 'blank'
             WHEN copy > 1 THEN 'duplicate'
             WHEN last_character NOT IN ('.', '!', '?') THEN 'truncated'
        END"""
    messages = (
        conversations.selectExpr(
            "conv_id",
            "bigint(turn) AS turn",
            *(f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")),
        )
        .repartition("conv_id")
        # Detect duplicates by sorting; an in-memory set of seen messages would grow with the conversation.
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) AS copy",
        )
        .selectExpr(
            "*", f"right(trim(TRAILING {WHITE_SPACE} FROM text), 1) AS last_character"
        )
        .sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
        .selectExpr(
            "string(conv_id) AS conv_id",
            "string(turn) AS turn",
            "role",
            "text",
            f"{fault_expr} AS fault",
        )
    )
    spill_folder = qualify_path(
        spark, generate_unique_path(spark, "conversation-pages")
    )
    return messages.mapInPandas(
        partial(_repair_partition, costs, page_bytes, spill_folder), _fields(Edit)
    )


def _repair_partition(
    costs: EditCosts,
    page_bytes: int,
    spill_folder: str,
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    def generate_edits() -> Iterator[Edit]:
        planner = RepairPlanner(costs)
        for conv_id, messages in _group_by_conversation(batches, Message):
            with _SpillFile(spill_folder) as spill:
                yield from _path_to_edits(
                    conv_id,
                    _find_min_cost_path(messages, planner, page_bytes, spill),
                    costs,
                )

    return _batch_into_frames(generate_edits(), "text", page_bytes)


class _SpillFile(ExitStack):
    """A temporary file for one conversation's spilled pages, created on first write and deleted on exit."""

    SCHEMA = pa.schema(
        {
            **dict.fromkeys(Message._fields, pa.large_string()),
            "backpointers": pa.uint8(),
        }
    )

    def __init__(self, folder: str):
        super().__init__()
        self.folder, self.shortcuts = folder, bytearray()

    def add(self, page: Page) -> None:
        if not self.shortcuts:
            self.file_system, root = resolve_file_system(self.folder)
            self.file_system.create_dir(root)
            self.path = f"{root}/{uuid.uuid4().hex}.arrows"
            self.sink = self.file_system.open_output_stream(self.path)
            self.callback(self.file_system.delete_file, self.path)
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            self.writer = pa.ipc.new_stream(
                self.enter_context(self.sink), self.SCHEMA, options=options
            )
        self.writer.write_batch(
            pa.record_batch(
                [*zip(*page.messages), list(page.backpointers)], self.SCHEMA
            )
        )
        self.shortcuts.append(turn_taking.compose_backpointers(page.backpointers))

    def pages(self, last_page: Page) -> Iterator[Page]:
        """Yield the spilled pages one at a time in write order, followed by `last_page`."""
        if self.shortcuts:
            self.writer.close()
            self.sink.close()
            for batch in pa.ipc.open_stream(
                self.enter_context(self.file_system.open_input_stream(self.path))
            ):
                *columns, backpointers = batch.to_pydict().values()
                yield Page(list(map(Message, *columns)), bytearray(backpointers))
        yield last_page


def _find_min_cost_path(
    messages: Iterable[Message],
    planner: RepairPlanner,
    page_bytes: int,
    spill: _SpillFile,
) -> Iterator[tuple[str, Message | None]]:
    """Yield each edit code in order, with the message it applies to or is inserted before."""
    frontier = turn_taking.INITIAL_FRONTIER
    page = Page([], bytearray())
    buffered_bytes = 0
    for message in messages:
        if buffered_bytes >= page_bytes:
            spill.add(page)
            page, buffered_bytes = Page([], bytearray()), 0
        frontier, backpointers = planner.advance(
            frontier, message.role[:1], message.fault
        )
        page.messages.append(message)
        page.backpointers.append(backpointers)
        buffered_bytes += len(message.text) + ROW_BYTES

    last_state = planner.last_state(frontier)
    last_page_start_state = turn_taking.trace_back(page.backpointers, last_state)[0]
    page_end_states = [
        *turn_taking.trace_back(spill.shortcuts, last_page_start_state)[1:],
        last_state,
    ]
    for (rows, backpointers), end_state in zip(
        spill.pages(page), page_end_states, strict=True
    ):
        for message, (source, target) in zip(
            rows, pairwise(turn_taking.trace_back(backpointers, end_state))
        ):
            _, edit_codes = planner.moves(message.role[:1], message.fault)[source][
                target
            ]
            yield from ((edit_code, message) for edit_code in edit_codes)
    yield from (
        (edit_code, None) for edit_code in turn_taking.CLOSING_EDITS[last_state]
    )


def _path_to_edits(
    conv_id: str | None, path: Iterable[tuple[str, Message | None]], costs: EditCosts
) -> Iterator[Edit]:
    state = turn_taking.START
    for step, (edit_code, message) in enumerate(path):
        _, turn, old_role, text, fault = (
            (conv_id, None, None, "", None) if edit_code == "I" else message
        )
        role = turn_taking.EXPECTED_ROLE[state] if edit_code in "IR" else old_role
        yield Edit(
            conv_id,
            step,
            edit_code,
            costs.of(edit_code, fault),
            turn,
            old_role,
            role,
            text,
            fault,
        )
        state = turn_taking.get_next_state(state, edit_code, role[:1])


def _build_report(conv_id: str | None, edits: Iterable[Edit]) -> RepairReport:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_initial = None
    separator = ""
    for edit in edits:
        audit.append(ord(edit.edit))
        counts["cost"] += edit.cost
        counts[edit.fault] += 1
        if edit.edit != "D":
            digest.update(f"{separator}{edit.role}:{edit.text}".encode())
            separator = "\n"
        if edit.edit != "I":
            counts["illegal"] += (
                prev_initial is not None
                and (prev_initial, edit.old_role[:1]) not in VALID_ROLE_TRANSITIONS
            )
            prev_initial = edit.old_role[:1]
        if edit.turn is not None:
            counts["gaps"] += (
                0 if prev_turn is None else max(int(edit.turn) - prev_turn - 1, 0)
            )
            prev_turn = int(edit.turn)
    gaps = min(counts["gaps"], 2**63 - 1)
    fault_counts = (counts[fault] for fault in FAULT_TYPES)
    return RepairReport(
        conv_id,
        gaps,
        *fault_counts,
        counts["illegal"],
        counts["cost"],
        audit.decode(),
        digest.hexdigest(),
    )


def _group_by_conversation(
    batches: Iterable[pd.DataFrame], row_type: type
) -> Iterator[tuple[str | None, Iterator]]:
    """Group consecutive rows by `conv_id`, across batch boundaries."""
    rows = (
        row
        for batch in batches
        for row in map(row_type, *(batch[name].tolist() for name in row_type._fields))
    )
    return groupby(rows, attrgetter("conv_id"))


def _batch_into_frames(
    rows: Iterable[NamedTuple], longest_field: str, frame_bytes: int
) -> Iterator[pd.DataFrame]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(getattr(row, longest_field)) + ROW_BYTES
        if buffered_bytes >= frame_bytes:
            yield pd.DataFrame(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pd.DataFrame(buffer)


def _fields(row_type: type) -> str:
    field_types = row_type.__annotations__
    return ", ".join(
        f"{name} {'bigint' if field_type is int else 'string'}"
        for name, field_type in field_types.items()
    )


def _cast_to_input_types(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    types = {"conv_id": conversations.schema["conv_id"].dataType, "turn": "bigint"}
    return rows.withColumns(
        {
            name: rows[name].cast(dtype)
            for name, dtype in types.items()
            if name in rows.columns
        }
    )
