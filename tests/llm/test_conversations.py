"""Test conversation repair against an exhaustive edit search. All chat messages are synthetic."""

import hashlib
import heapq
import random
import re
import tracemalloc
from collections import defaultdict
from itertools import pairwise

import pandas as pd
import pytest

from barloom.llm.conversations import (
    Message,
    _repair_partition,
    plan_repairs,
    repair_conversations,
    report_repairs,
)
from barloom.llm.turn_taking import EditCosts
from tests.llm.corpora import sort_rows

WHITE_SPACE = " \t\n\x0b\x0c\r"


def make_conversations(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.selectExpr(
        "*",
        *(
            f"'x' AS {name}"
            for name in ("copy", "fault", "last_character", "step", "cost")
        ),
    )


def brute_force_repair(
    messages: list[tuple], costs: EditCosts
) -> tuple[int, str, list[str]]:
    """Search edit sequences by cost, breaking ties alphabetically, until one yields a valid role sequence."""
    queue, visited = [(0, "", 0, "", [])], set()
    while True:
        cost, edits, position, role_initials, lines = heapq.heappop(queue)
        if (position, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((position, role_initials))
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edits, lines
        candidates = [
            ("I", costs.insert, 0, role, "") for role in ("user", "assistant")
        ]
        for role, text, fault in messages[position : position + 1]:
            heapq.heappush(
                queue,
                (cost + costs.delete, edits + "D", position + 1, role_initials, lines),
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                candidates.append(("K", penalty, 1, role, text))
                candidates += [
                    ("R", penalty + costs.rerole, 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, n_consumed, role, text in candidates:
            repaired = role_initials + (role[:1] or "?"), [*lines, f"{role}:{text}"]
            heapq.heappush(
                queue,
                (cost + edit_cost, edits + edit, position + n_consumed, *repaired),
            )


def reference_reports(rows: list[tuple], costs: EditCosts = EditCosts()) -> list[tuple]:
    conversations, reports = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, messages = {turn for has_turn, turn, _, _ in conv_rows if has_turn}, []
        for _, _, role, text in sorted(conv_rows):
            faults = {
                "blank": not text.strip(WHITE_SPACE),
                "duplicate": (role, text) in [message[:2] for message in messages],
                "truncated": not text.strip(WHITE_SPACE).endswith((".", "!", "?")),
            }
            messages.append((role, text, next(filter(faults.get, faults), None)))
        fault_counts = [
            sum(fault == name for _, _, fault in messages) for name in faults
        ]
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, edits, lines = brute_force_repair(messages, costs)
        n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        reports.append(
            (
                conv_id,
                n_missing_turns,
                *fault_counts,
                n_invalid_transitions,
                cost,
                edits,
                digest,
            )
        )
    return reports


def generate_random_rows(n_conversations: int, max_messages: int) -> list[tuple]:
    rng, rows = random.Random(max_messages), []
    for conv_id in range(n_conversations):
        for _ in range(rng.randint(1, max_messages)):
            (role,) = rng.choices(
                ["user", "assistant", "system", "tool", "admin", "", None],
                [9, 9, 4, 1, 1, 1, 1],
            )
            content = f"line {rng.randrange(2 * max_messages)}"
            (text,) = rng.choices(
                [f"{content}.", f"{content}?\x0b\n", content, " \t", None],
                [12, 3, 3, 1, 1],
            )
            rows.append(
                (conv_id, rng.choice([None, *range(-2, 2 * max_messages)]), role, text)
            )
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(3, 4, 1, 0), EditCosts(1, 1, 1, 1)], ids=str
)
def test_repair_minimizes_cost_and_breaks_ties_alphabetically(
    spark, small_arrow_batches, costs
):
    rows = generate_random_rows(500, 9)
    assert sort_rows(
        report_repairs(make_conversations(spark, rows), costs)
    ) == sort_rows(reference_reports(rows, costs))


@pytest.mark.parametrize("page_bytes", [1, 2000])
def test_spilling_does_not_change_repairs(spark, small_arrow_batches, page_bytes):
    rows = generate_random_rows(8, 120)
    costs = EditCosts(insert=2)
    result_df = report_repairs(make_conversations(spark, rows), costs, page_bytes)
    assert sort_rows(result_df) == sort_rows(reference_reports(rows, costs))


def test_edit_plan_and_repaired_conversation(spark):
    roles_and_texts = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "Why"),
    ]
    df = make_conversations(
        spark,
        [(7, 10 * turn, *message) for turn, message in enumerate(roles_and_texts)],
    )
    costs = EditCosts(rerole=1, delete=9, insert=2, truncated=3)
    assert sort_rows(plan_repairs(df, costs)) == [
        (7, 0, "K", 0, 0, "system", "system", "Be brief.", None),
        (7, 1, "K", 0, 10, "user", "user", "Hi!", None),
        (7, 2, "D", 9, 20, "user", "user", "Hi!", "duplicate"),
        (7, 3, "I", 2, None, None, "assistant", "", None),
        (7, 4, "K", 0, 30, "user", "user", "Hello.", None),
        (7, 5, "R", 4, 40, "user", "assistant", "Why", "truncated"),
    ]
    expected = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hi!"),
        (7, 3, "assistant", "Hello."),
    ]
    assert sort_rows(repair_conversations(df)) == expected


def test_edge_case_rows(spark):
    rows = [
        (None, 0, "user", "Who?"),
        (None, 1, "assistant", "Nobody."),
        (2**63 - 1, None, "user", "ü😀." * 500_000),
        (2**63 - 1, 2**62 + 1, "assistant", "Far. "),
        (2**63 - 1, 2**62 + 3, "Assistant", "\x00."),
        (2**63 - 2, None, None, None),
        *[(5, 3, "user", "Again.")] * 30,
    ]
    assert sort_rows(report_repairs(make_conversations(spark, rows))) == sort_rows(
        reference_reports(rows)
    )
    assert report_repairs(make_conversations(spark, [])).isEmpty()


def test_rows_are_shuffled_once(spark, capsys):
    report_repairs(make_conversations(spark, [(1, 0, "user", "Hi.")])).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize(
    ("n_rows", "first_edits"), [(20_000, "KRKR"), (20_001, "DKRK")]
)
def test_large_conversation_is_optimized_globally_in_bounded_memory(
    tmp_path, n_rows, first_edits
):
    def generate_batches():
        for start in range(0, n_rows, 100):
            turns = range(start, min(start + 100, n_rows))
            yield pd.DataFrame(
                [
                    Message("1", str(turn), "user", f"{turn:01000}.", None)
                    for turn in turns
                ]
            )

    tracemalloc.start()
    output_batches = _repair_partition(
        EditCosts(), 100_000, f"file:{tmp_path}", generate_batches()
    )
    edits = "".join(next(output_batches)["edit"])
    assert len(list(tmp_path.iterdir())) == 1
    edits += "".join("".join(batch["edit"]) for batch in output_batches)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert edits.startswith(first_edits) and len(edits) == n_rows
    assert peak_bytes < n_rows * 1000 / 8 and not any(tmp_path.iterdir())


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
