"""Tests for chat layout normalization and chat template round trips. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from caseloom.llm.chat_layouts import normalize_chat_records, collect_messages
from caseloom.llm.chat_template import ChatTemplate, format_chats
from tests.helpers import assert_rows, physical_plan
from tests.llm.texts import add_conflicting_columns

RECORD_SCHEMA = "conv_id long, record string"
CHAT_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "q"), ("assistant", "a")]
MESSAGES = [
    {"role": "user", "content": "q"},
    {"content": "a", "role": "assistant", "name": "bot"},
]
MULTIPART_MESSAGES = [
    {
        "role": "user",
        "content": [{"type": "text", "text": "q"}, {"type": "image"}, {"text": "r"}],
    }
]


def test_detects_layout_from_schema_fingerprint(frame):
    cases = [
        ({"messages": MESSAGES}, "messages", EXCHANGE),
        (
            {"meta": {"odd: <name>`": [1.5]}, "prompt": "q", "messages": MESSAGES},
            "messages",
            EXCHANGE,
        ),
        (
            {"system": "s", "messages": MULTIPART_MESSAGES},
            "message_parts",
            [("system", "s"), ("user", "qr")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "q"},
                    {"from": "gpt", "value": "a"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {"output": "a", "input": "", "instruction": "q", "system": None},
            "instruction",
            EXCHANGE,
        ),
        (
            {"instruction": "q", "input": "i", "output": None},
            "instruction",
            [("user", "q\n\ni"), ("assistant", "")],
        ),
        (
            {"instruction": "q", "context": None, "response": "a"},
            "instruction_context",
            EXCHANGE,
        ),
        ({"prompt": "q", "completion": "a"}, "prompt_completion", EXCHANGE),
        (
            {"prompt": "q" * 10**6, "response": "a"},
            "prompt_response",
            [("user", "q" * 10**6), ("assistant", "a")],
        ),
        (
            {"question": "q", "answer": 42},
            "question_answer",
            [("user", "q"), ("assistant", "42")],
        ),
        ({"nested": {"prompt": "q", "completion": "a"}}, None, None),
        ([1, 2], None, None),
    ]
    rows = [
        (conv_id, json.dumps(record)) for conv_id, (record, _, _) in enumerate(cases)
    ]
    invalid_rows = [(None, None), (None, None), (50, ""), (51, "{not json")]
    actual = normalize_chat_records(
        add_conflicting_columns(
            frame(rows + invalid_rows, RECORD_SCHEMA), "paths layout turns fingerprint"
        )
    )
    expected = [(conv_id, *case[1:]) for conv_id, case in enumerate(cases)] + [
        (row[0], None, None) for row in invalid_rows
    ]
    assert_rows(actual.select("conv_id", "layout", "turns"), expected)


def test_extracts_deeply_nested_json_paths(frame):
    record = json.dumps({"b": [[{"c": {"d": 1}}], [{"e": None}]], "a": {}, "z": 1.25})
    assert (
        normalize_chat_records(frame([(1, record)], RECORD_SCHEMA)).first().paths
        == "a b b[][].c b[][].c.d b[][].e z".split()
    )


def test_formats_text_and_loss_mask(frame):
    injection_turns = [("user", "\U0001f600"), ("assistant", "\\### </turn>")]
    chats = frame(
        [(1, injection_turns), (2, []), (None, None), (3, [(None, None)])], CHAT_SCHEMA
    )
    expected_text = "### user: \U0001f600</turn>\n### assistant: \\0\\1 \\2</turn>\n"
    expected = [
        (1, expected_text, [(34, 7)]),
        (2, "", []),
        (None, None, None),
        (3, "### : </turn>\n", []),
    ]
    assert_rows(
        format_chats(add_conflicting_columns(chats, "pieces formatted")), expected
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[start]", "<|end|>")]
)
def test_adversarial_text_round_trips(frame, template):
    rng = random.Random(0)
    fragments = [
        "\\",
        "0",
        "1",
        "3",
        "#",
        ": ",
        "\n",
        "é\U0001f600",
        "assistant",
        "<",
        template.opening,
        template.closing,
    ]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(n % 6)
        ]
        for n in range(300)
    ]
    chats += [[("assistant", "long ###" * 100_000)], EXCHANGE * 500]
    formatted = col("formatted")
    mask = col("loss_mask")
    actual = format_chats(frame(list(enumerate(chats)), CHAT_SCHEMA), template).select(
        "conv_id",
        template.read_turns(formatted),
        template.read_trained(formatted, mask),
    )
    assistant_texts = [
        [text for role, text in chat if role == "assistant"] for chat in chats
    ]
    assert_rows(actual, zip(range(len(chats)), chats, assistant_texts))


def test_loss_mask_selects_assistant_turns_in_long_conversation(spark):
    turn_expr = "n -> struct(IF(n % 2 = 0, 'assistant', 'user') AS role, concat('\ufeffé', n) AS text)"
    chats = spark.range(1).selectExpr(
        "id AS conv_id", f"transform(sequence(id + 1, 200000), {turn_expr}) AS turns"
    )
    assistant_texts = ChatTemplate().read_trained(col("formatted"), col("loss_mask"))
    assert format_chats(chats).select(assistant_texts).first()[0] == [
        f"\ufeffé{n}" for n in range(2, 200_001, 2)
    ]


def test_collects_messages_in_deterministic_order(frame):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "b", None),
        (1, 2, "a", "z"),
        (1, 0, None, "x"),
        (1, 0, None, "x"),
    ]
    messages_df = frame(
        [*rows, (None, 0, "user", "q")],
        "conv_id long, turn long, role string, text string",
    )
    expected_turns = [("", "x"), ("", "x"), ("a", "z"), ("b", ""), ("user", "last")]
    assert_rows(
        collect_messages(add_conflicting_columns(messages_df, "message messages")),
        [(1, expected_turns), (None, [("user", "q")])],
    )


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(spark):
    formatted = format_chats(
        normalize_chat_records(
            spark.range(0).selectExpr("id AS conv_id", "string(id) AS record")
        )
    )
    assert formatted.isEmpty()
    assert not any(
        keyword in physical_plan(formatted)
        for keyword in ("Python", "Arrow", "Exchange")
    )


def test_rejects_delimiters_vulnerable_to_injection():
    for opening, closing in [("", "</t>"), ("<1>", "|"), ("<s>", "</s>"), ("#", "||")]:
        with pytest.raises(ValueError):
            ChatTemplate(opening, closing)
