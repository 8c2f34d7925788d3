"""Test that chat windows fit the token budget and round-trip each turn and answer exactly once."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerwatch.llm import queries
from ledgerwatch.llm.chat_template import ChatTemplate
from ledgerwatch.llm.chat_windows import (
    WindowBudget,
    format_conversations,
    digest_windows,
)
from tests.llm.support import generate_words, table
from tests.llm.test_tokenizers import RANKS, reference_encoder
from tests.support import assert_rows

# All conversations in this module are synthetic.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = ["<s>", "</s>", "<sep>", "[INST]", "[/INST]"]
adversarial_text = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"<>/s\\[\né", "/s>", "INST]"])
).map("".join)


def expected_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_sha, loss_sha = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return conv_id, len(turns), full_sha, len(loss_text), loss_sha


@given(st.lists(st.tuples(adversarial_text, adversarial_text)))
def test_template_round_trips_turns_and_escapes_control_tokens(turns):
    assert TEMPLATE.parse("".join(TEMPLATE.render(*turn)[0] for turn in turns)) == turns
    assert not any(
        token in TEMPLATE.escape(text) for _, text in turns for token in CONTROL_TOKENS
    )


def test_preserves_plain_backslashes_and_rejects_ambiguous_templates():
    assert TEMPLATE.escape(r"a < b \alpha [x]") == r"a < b \alpha [x]"
    with pytest.raises(ValueError):
        ChatTemplate(start="<<")


def test_spans_repeat_system_turn_and_history_within_budget():
    roles = ["system", *["user", "assistant"] * 3]
    spans = WindowBudget(100, 30, 2).spans(roles, [10, 30, 25, 20, 30, 200, 5], 0, True)
    assert [(repeated, list(new)) for repeated, new in spans] == [
        ([], [0, 1, 2]),
        ([0, 2], [3, 4]),
        ([0], [5]),
        ([0], [6]),
    ]


def test_long_conversations_keep_context_across_section_boundaries(strained):
    rng = random.Random(0)
    encoder = reference_encoder()
    budget = WindowBudget(200, 80, 2, section_turns=16)
    conversations = {
        conv_id: [("system", "Be brief.")] * (conv_id % 2)
        + [
            (
                ("user", "assistant")[n % 2],
                " ".join(generate_words(n, rng.randrange(12))) + "</s>",
            )
            for n in range(length)
        ]
        for conv_id, length in enumerate([100, 300, 16, 15, 17, 31, 2])
    }
    rows = [
        (conv_id, n**3, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    windows = format_conversations(table(strained, TURNS_SCHEMA, rows), RANKS, budget)
    for window in windows.collect():
        turns, first_turn = conversations[window.conv_id], window.first_turn
        system_turns = turns[: window.conv_id % 2 * bool(first_turn)]
        history_len = window.repeated_turns - len(system_turns)
        window_turns = turns[first_turn - history_len : first_turn + window.new_turns]
        assert TEMPLATE.parse(window.text) == system_turns + window_turns
        assert bool(first_turn) <= history_len <= budget.history_turns
        assert (
            len(encoder.encode_ordinary(window.text))
            == window.n_tokens
            <= budget.tokens
        )
    actual = digest_windows(windows).drop("formatted_chars", "n_windows")
    assert_rows(
        actual,
        [expected_digests(*conversation) for conversation in conversations.items()],
    )


def test_handles_edge_case_rows(spark):
    long_text = "very long 😀 " * 100_000
    rows = [
        (1, None, "assistant", "last", "x"),
        (1, 0, None, None, "x"),
        (1, 1, "user", "tie", None),
        (1, 1, "assistant", "tie", "x"),
        (None, 0, "assistant", "", "x"),
        (None, 1, "tool", "no conversation", "x"),
        (2, 0, "assistant", long_text, "x"),
        *[(3, 0, "assistant", "again", "x")] * 300,
    ]
    turns = table(spark, f"{TURNS_SCHEMA}, section string", rows)
    assert_rows(
        queries.chat_digests(turns).drop("formatted_chars", "n_windows"),
        [
            expected_digests(
                1,
                [
                    ("", ""),
                    ("assistant", "tie"),
                    ("user", "tie"),
                    ("assistant", "last"),
                ],
            ),
            expected_digests(None, [("assistant", ""), ("tool", "no conversation")]),
            expected_digests(2, [("assistant", long_text)]),
            expected_digests(3, [("assistant", "again")] * 300),
        ],
    )
    assert_rows(
        format_conversations(turns, RANKS).filter("over_budget").select("conv_id"),
        [(2,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(queries.chat_digests(table(spark, TURNS_SCHEMA)), [])
