"""Tests for chat windowing. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import length, lit, substr, transform

from feedlens.llm.chat import (
    TURN_OVERHEAD_TOKENS,
    build_chat_windows,
    conversation_digests,
)
from feedlens.sources.tables import literal_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS

ADVERSARIAL_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "\\",
    "<\\turn>",
    "<",
    "turn>",
    "\n",
    "$1",
    "%s",
    "😀",
]


def make_turns_df(spark, rows):
    turns = literal_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns.withColumns(dict.fromkeys(["tokens", "index", "origin"], lit("mine")))


def written(turns: list[tuple[str, str]]) -> str:
    return "".join(f"<turn>{role}<text>{text}</turn>" for role, text in turns)


def size(turns: list[tuple[str, str]]) -> int:
    return sum(len(text) + TURN_OVERHEAD_TOKENS for _, text in turns)


def compute_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def test_windows_match_hand_computed_example(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant"]
    turns = [(role, f"text {i}") for i, role in enumerate(roles)]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    windows = build_chat_windows(
        make_turns_df(spark, rows), 50, 10, count_tokens=length
    )
    loss_texts = transform(
        "loss_spans", lambda span: substr("text", span.start + 1, lit(6))
    )
    assert_rows_equal(
        windows.select("first_turn", "n_repeated", "n_tokens", "text", loss_texts),
        [
            (0, 0, 50, written(turns[:5]), ["text 2", "text 4"]),
            (5, 2, 40, written([turns[0], *turns[4:]]), ["text 6"]),
        ],
    )


@pytest.mark.parametrize(
    "budget, history_tokens, history_turns", [(120, 50, 3), (40, 0, 0)]
)
def test_windows_respect_token_budget_and_retain_system_turn(
    spark, budget, history_tokens, history_turns
):
    rng, conversations = random.Random(0), {}
    for conv_id, n_turns in enumerate([*range(1, 40), 3000]):
        roles = ["system"] * (conv_id % 2 == 0) + ["user", "assistant"] * n_turns
        lengths = rng.choices([0, 5, 12, 30, 70, 200], [3, 9, 9, 6, 2, 1], k=n_turns)
        conversations[conv_id] = [(role, "x" * n) for role, n in zip(roles, lengths)]
    rows = [
        (i, n << 30, *turn)
        for i, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    ]
    windows = build_chat_windows(
        make_turns_df(spark, rows), budget, history_tokens, history_turns, length
    )

    windows_by_conv = groupby(
        windows.orderBy("conv_id", "first_turn").collect(), lambda row: row.conv_id
    )
    for (_, conv_windows), turns in zip(
        windows_by_conv, conversations.values(), strict=True
    ):
        conv_windows = list(conv_windows)
        starts = [window.first_turn for window in conv_windows]
        assert starts[0] == 0 and (len(conv_windows) == 1 or size(turns) > budget)
        for window, start, end in zip(conv_windows, starts, [*starts[1:], len(turns)]):
            system = turns[:1] if start and turns[0][0] == "system" else []
            history = turns[start - window.n_repeated + len(system) : start]
            content = system + history + turns[start:end]
            assert window.text == written(content) and window.n_tokens == size(content)
            assert len(history) <= history_turns and size(history) <= history_tokens
            assert window.over_budget == (size(content) > budget)
            assert (
                not window.over_budget
                or sum(role != "system" for role, _ in content) <= 1
            )
            targets = [
                text for role, text in turns[start:end] if role == "assistant" and text
            ]
            assert [
                window.text[span.start : span.end] for span in window.loss_spans
            ] == targets


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=6)) for _ in range(300)),
    ]
    turns = [(rng.choice(["assistant", "assistant", text]), text) for text in texts]
    rows = [(i % 7, i, *turn) for i, turn in enumerate(turns)]
    actual = conversation_digests(
        build_chat_windows(make_turns_df(spark, rows), budget=100)
    )
    coalesced_turns = [(role or "", text or "") for role, text in turns]
    assert_rows_equal(
        actual.select(actual.columns[:5]),
        [compute_digests(n, coalesced_turns[n::7]) for n in range(7)],
    )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (-3, None, "a"),
        *((0, "assistant", text) for text in "bcc"),
        (None, "user", ""),
    ]
    turns = make_turns_df(spark, [(None, *row) for row in rows[::-1]])
    actual = conversation_digests(build_chat_windows(turns))
    expected = compute_digests(None, [(role or "", text) for _, role, text in rows])
    assert_rows_equal(actual.select(actual.columns[:5]), [expected])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        conversation_digests(build_chat_windows(make_turns_df(spark, []))), []
    )
