"""Chat formatting. All conversations and templates here are made up for the tests."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tarnworks.llm.chat import format_chats, render_incrementally
from tarnworks.llm.chat_templates import (
    MARKED_TURNS,
    ChatTemplate,
    Turn,
    parse_marked,
    unescape_marked,
)
from tarnworks.llm.datasets import SCHEMAS
from tests.llm.made_up import LONG_TEXT

DELIMITER_FRAGMENTS = st.sampled_from(
    ["#", "### ", "</turn>", "\\", "\n", ": ", "0", "1", "é😀", "<", "/"]
)
ADVERSARIAL_TEXTS = st.lists(DELIMITER_FRAGMENTS).map("".join)
CONVERSATION = [
    Turn("user", "hi"),
    Turn("assistant", "[hm] yes"),
    Turn("user", "why"),
    Turn("assistant", "[oh] so"),
]


def get_loss_span_texts(text, spans):
    return [text[span.text_start : span.text_end] for span in spans if span.loss]


@given(
    st.lists(
        st.builds(Turn, st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
        min_size=1,
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection(turns):
    [(text, spans)] = render_incrementally(turns, MARKED_TURNS, ["assistant"])
    assert parse_marked(text) == turns
    assert text.count("</turn>") == text.count("###") == len(turns)
    assert list(map(unescape_marked, get_loss_span_texts(text, spans))) == [
        turn.text for turn in turns if turn.role == "assistant"
    ]
    assert [parse_marked(text[span.start : span.end]) for span in spans] == [
        [turn] for turn in turns
    ]


def test_span_offsets_handle_trimming_and_bos_eos_tokens():
    template = ChatTemplate(
        lambda turns: "<s>"
        + "".join(f"[{r}]{t.strip().upper()};" for r, t in turns)
        + "</s>"
    )
    [(text, spans)] = render_incrementally(
        [Turn("user", " a "), Turn("assistant", "b; ")], template, ["assistant"]
    )
    assert [text[span.start : span.end] for span in spans] == [
        "<s>[user]A;",
        "[assistant]B;;</s>",
    ]
    assert get_loss_span_texts(text, spans) == ["B;"]


def test_each_history_rewrite_starts_a_new_example(frame):
    def render_without_past_reasoning(turns):
        stripped_turns = [
            *(Turn(role, text.split("] ")[-1]) for role, text in turns[:-1]),
            turns[-1],
        ]
        return "".join(f"{role}:{text}\n" for role, text in stripped_turns)

    turns_df = frame(
        SCHEMAS["conversations"],
        *((1, turn_no, *turn) for turn_no, turn in enumerate(CONVERSATION)),
    )
    examples = sorted(
        format_chats(turns_df, ChatTemplate(render_without_past_reasoning)).collect(),
        key=lambda row: row.example,
    )
    assert [get_loss_span_texts(row.text, row.spans) for row in examples] == [
        ["[hm] yes"],
        ["[oh] so"],
    ]
    assert examples[1].text == render_without_past_reasoning(CONVERSATION)
    assert all(row.rewrites_history for row in examples)


def test_null_and_duplicate_turns_are_ordered_deterministically(frame):
    rows = [
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, None, None, None),
        (1, -1, "x", ""),
    ]
    turns_df = frame(
        SCHEMAS["conversations"], *rows, (None, 0, "assistant", LONG_TEXT)
    ).withColumn("part", lit("clash"))
    formatted = {
        row.conv_id: parse_marked(row.text) for row in format_chats(turns_df).collect()
    }
    expected_turns = [("", ""), ("x", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    assert formatted == {1: expected_turns, None: [("assistant", LONG_TEXT)]}
    assert format_chats(turns_df.limit(0)).count() == 0


def test_splits_long_conversation_into_bounded_parts_without_losing_turns(frame):
    rows = [(7, min(i, 90), "user", f"{i:03d}") for i in range(120)]
    parts = sorted(
        format_chats(frame(SCHEMAS["conversations"], *rows), turns_per_part=8).collect()
    )
    assert max(len(part.spans) for part in parts) == 8
    assert parse_marked("".join(part.text for part in parts)) == [
        row[2:] for row in rows
    ]
    assert not any(part.rewrites_history for part in parts)


def test_splits_by_turn_count_when_turn_numbers_are_sparse(frame):
    rows = [
        (conv_id, 1000 * n, "user", str(n))
        for conv_id, size in ((1, 3), (None, 10))
        for n in range(size)
    ]
    parts = format_chats(
        frame(SCHEMAS["conversations"], *rows), turns_per_part=4
    ).collect()
    texts = {
        (row.conv_id, row.part): "".join(turn.text for turn in parse_marked(row.text))
        for row in parts
    }
    assert texts == {
        (1, 0): "012",
        (None, 0): "0123",
        (None, 1): "4567",
        (None, 2): "89",
    }


def test_non_turnwise_templates_receive_the_full_conversation(frame):
    def render_with_truncation(turns):
        return (
            "<s>"
            + "".join(f"{role}:{text}\n" for role, text in turns[len(turns) >= 4 :])
            + "</s>"
        )

    turns_df = frame(
        SCHEMAS["conversations"],
        *((1, turn_no, *turn) for turn_no, turn in enumerate(CONVERSATION)),
    )
    examples = sorted(
        format_chats(
            turns_df, ChatTemplate(render_with_truncation), turns_per_part=2
        ).collect()
    )
    assert [row.text for row in examples] == [
        render_with_truncation(CONVERSATION[:3]),
        render_with_truncation(CONVERSATION),
    ]
    assert all(row.rewrites_history for row in examples)
    with pytest.raises(PythonException, match="declared turnwise"):
        format_chats(
            turns_df, ChatTemplate(render_with_truncation, turnwise=True)
        ).collect()
