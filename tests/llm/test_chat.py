"""Tests for chat window formatting, token budgets and lossless round trips. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from scorewarden.llm import chat, queries
from scorewarden.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir, collect_rows, read_table_rows


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
        }


def assert_round_trip(windows, rows):
    digests = queries.conversation_digests(windows)
    assert_native_plan(digests)
    assert_same_rows(
        digests.drop("formatted_chars", "n_windows"), list(expected_digests(rows))
    )


def test_later_windows_retain_system_turn_and_mask_repeated_assistant_turns(spark):
    turns = [
        ("system", "S"),
        ("user", "a"),
        ("assistant", "🙂"),
        ("user", "c"),
        ("assistant", "d"),
        ("tool", "e"),
    ]
    rows = [(1, 10 * i, role, text) for i, (role, text) in enumerate(turns)]
    windows = chat.format_windows(
        make_turns_df(spark, rows), chat.WindowBudget(max_tokens=13, history_turns=2)
    )
    assert [row[1:] for row in windows.sort("first_turn").collect()] == [
        (
            0,
            0,
            13,
            False,
            "<s>[SYS]S[/SYS][INST]a[/INST][RESP]🙂</s>[INST]c[/INST]",
            [(35, 1)],
        ),
        (
            4,
            3,
            13,
            False,
            "<s>[SYS]S[/SYS][RESP]🙂</s>[INST]c[/INST][RESP]d</s>",
            [(46, 1)],
        ),
        (
            5,
            3,
            13,
            False,
            "<s>[SYS]S[/SYS][INST]c[/INST][RESP]d</s>[ROLE]tool[TEXT]e[/TEXT]",
            [],
        ),
    ]


@pytest.mark.parametrize("segment_turns", [7, 1024])
def test_long_conversations_respect_token_budget_and_round_trip(
    spark, as_if_large, segment_turns
):
    rng = random.Random(0)
    rows = [(conv_id, 0, "system", "be brief") for conv_id in (1, 3)]
    for conv_id in (1, 2):
        for n in range(1, 200):
            rows.append(
                (
                    conv_id,
                    n,
                    ("assistant", "user")[n % 2],
                    f"{n} " * rng.choice([0, 3, 9, 20, 70]),
                )
            )
    budget = chat.WindowBudget(
        max_tokens=60, history_turns=3, history_tokens=25, segment_turns=segment_turns
    )
    windows = chat.format_windows(
        make_turns_df(spark, rng.sample(rows, len(rows))), budget
    )
    assert_round_trip(windows, rows)
    for window in collect_rows(chat.parse_windows(windows)):
        has_system = window["conv_id"] != 2
        assert window["text"].startswith("<s>[SYS]be brief[/SYS]") == has_system
        assert window["n_repeated"] <= has_system + budget.history_turns
        if window["n_tokens"] > budget.max_tokens:
            (oversized,) = [
                turn for turn in window["new_turns"] if turn["role"] != "system"
            ]
            assert (
                window["over_budget"]
                and window["n_repeated"] <= has_system
                and len(oversized["text"].split()) == 70
            )


def test_escaping_prevents_control_string_injection(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        *chat.ENTITIES.values(),
        *"&<[]>/s;\\$\n",
        "amp;",
        "lt;",
        "INST",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(600)]
    rows = [
        (n // 4, n, rng.choice(["user", "assistant", "system", text]), text)
        for n, text in enumerate(texts)
    ]
    assert_round_trip(
        chat.format_windows(
            make_turns_df(spark, rows), chat.WindowBudget(max_tokens=50)
        ),
        rows,
    )
    escaped = [
        row[0]
        for row in make_turns_df(spark, rows)
        .selectExpr(chat.escape_control_strings("text"))
        .collect()
    ]
    assert not [
        text for text in escaped for control in chat.CONTROL_STRINGS if control in text
    ]


def test_handles_edge_case_rows(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "assistant", "c"),
        (2, 0, "assistant", "c"),
    ]
    rows += [
        (2, None, "user", "last"),
        (2, -5, None, None),
        (None, 1, "user", "x"),
        (None, None, None, None),
    ]
    rows += [
        (3, 0, "system", "long " * 200_000),
        (3, 1, "assistant", "🙂" * 300_000),
        (3, 2, "user", "?"),
    ]
    assert_round_trip(chat.format_windows(make_turns_df(spark, rows)), rows)
    assert_round_trip(chat.format_windows(make_turns_df(spark, [])), [])


def test_conversations_table_round_trips(spark):
    data_dir = get_data_dir("sf0.01")
    rows = [tuple(row.values()) for row in read_table_rows(data_dir, "conversations")]
    assert_round_trip(queries.format_conversations(spark, data_dir), rows)
