"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import create_documents_df
from tests.support import to_multiset
from waybill.llm.chat import (
    ChatTemplate,
    turns_to_events,
    format_chats,
    parse_formatted_chats,
)

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    *"<[/s>\\\n📦",
    "INST]",
    "assistant",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT)))
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(messages):
    text, spans = TEMPLATE.render(messages)
    assert TEMPLATE.parse(text) == messages
    assert [
        text.count(control) for control in ("<s>", "</s>", "[INST]", "[/INST]")
    ] == [len(messages)] * 4
    assistant_texts = [content for role, content in messages if role == "assistant"]
    assert [
        TEMPLATE.unescape(text[start:end]) for start, end in spans
    ] == assistant_texts


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_start="<<s>>")


def test_applies_out_of_order_events_by_sequence_number(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", "Wro"),
        (1, 1, 3, "delta", None, "ng"),
        (1, 0, 4, "edit", None, "Hello"),
        (1, 1, 5, "regenerate", None, None),
        (1, 1, 6, "delta", None, "Hi"),
        (1, 1, 7, "delta", None, "!"),
        (1, 1, 7, "delta", None, "!"),
        (1, 1, 8, "delta", None, "!"),
        (1, 1, 9, "thumbs up", None, "ignored"),
        (1, 2, 10, None, "user", "Oops"),
        (1, 2, 11, "delete", None, None),
        (2, 0, None, "delta", "assistant", "last"),
        (2, 0, 1, "delta", "assistant", "unopened, "),
    ]
    formatted_rows = (
        format_chats(create_documents_df(spark, events[::-1], EVENTS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert [row.text for row in formatted_rows] == [
        "<s>[INST]user[/INST]Hello</s><s>[INST]assistant[/INST]Hi!!</s>",
        "<s>[INST]assistant[/INST]unopened, last</s>",
    ]
    assert [
        row.text[start:end] for row in formatted_rows for start, end in row.loss_spans
    ] == ["Hi!!", "unopened, last"]


@pytest.mark.parametrize("turns_per_part", [7, 10**6])
def test_turns_round_trip_regardless_of_part_size(spark, turns_per_part):
    conversations = {
        1: [
            (turn, ["user", "assistant"][turn % 2], f"turn {turn} \\ </s>")
            for turn in range(-5, 500)
        ],
        2: [
            (0, None, "x" * 200_000),
            (0, "assistant", None),
            *[(1, "user", "a")] * 2,
            (None, "assistant", "é"),
        ],
        None: [(3, "system", "")],
    }

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )

    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted_df = format_chats(
        turns_to_events(create_documents_df(spark, rows, TURNS_SCHEMA)),
        turns_per_part=turns_per_part,
    )
    assert to_multiset(
        parse_formatted_chats(formatted_df).drop("formatted_chars")
    ) == to_multiset(build_expected_row(*item) for item in conversations.items())


def test_empty_event_log_returns_no_conversations(spark):
    assert parse_formatted_chats(
        format_chats(create_documents_df(spark, [], EVENTS_SCHEMA))
    ).isEmpty()
