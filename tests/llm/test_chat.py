"""Test chat layout normalization and lossless round trips through the chat template.

All conversations are synthetic.
"""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, to_json

from tests.llm.corpora import table, add_conflicting_columns
from tests.rows import to_sorted_tuples, to_tuples
from tillsift.llm.chat_layouts import (
    LAYOUTS,
    FixedTurn,
    ChatLayout,
    normalize_turns,
    group_messages,
)
from tillsift.llm.chat_template import ChatTemplate, format_chats

TURN_ROW_SCHEMA = "conv_id long, turn long, role string, text string"
QA_TURNS = [("user", "Q"), ("assistant", "A")]
SHAREGPT_TURNS = [
    {"from": "human", "value": "Q"},
    {"from": "gpt", "value": "A", "weight": 1},
]
RECORDS = [
    (
        {"messages": [{"role": "user", "content": "Q"}, {"role": None}]},
        "messages",
        [("user", "Q"), ("", "")],
    ),
    ({"id": {"messages": 1}, "messages": SHAREGPT_TURNS}, "speakers", QA_TURNS),
    (
        {"conversations": SHAREGPT_TURNS, "system": "S"},
        "dialogue",
        [("system", "S"), *QA_TURNS],
    ),
    ({"output": "A", "input": "", "instruction": "Q"}, "instruction", QA_TURNS),
    (
        {"instruction": "Q", "input": 7, "output": None},
        "instruction",
        [("user", "Q\n\n7"), ("assistant", "")],
    ),
    ({"instruction": "Q", "response": "A"}, "instruction_response", QA_TURNS),
    ({"prompt": "Q", "completion": "A", "system": None}, "completion", QA_TURNS),
    ({"prompt": "Q", "response": "A"}, "response", QA_TURNS),
    ({"question": "Q", "answer": "A"}, "question", QA_TURNS),
    (
        {"request": {"prompt": "Q", "seed": 1}, "response": {"text": "A"}},
        "logged_call",
        QA_TURNS,
    ),
]
INVALID_RECORDS = [
    None,
    "",
    "{",
    "42",
    "{}",
    '{"prompt": "Q"}',
    '[{"prompt": "Q", "completion": "A"}]',
]


def as_pairs(structs: list[dict]) -> list[tuple]:
    return [tuple(struct.values()) for struct in structs]


def test_detects_layout_and_normalizes_turns(spark):
    expected = {
        json.dumps(record): (layout, turns) for record, layout, turns in RECORDS
    }
    expected |= dict.fromkeys(INVALID_RECORDS, (None, None))
    records = add_conflicting_columns(
        table(spark, "record string", zip([*expected] * 2))
    )
    actual = to_tuples(
        format_chats(records), "record", "layout", "turns", "formatted", "value"
    )
    assert len(actual) == 2 * len(expected)
    for record, layout, turns, formatted, passthrough in actual:
        assert (layout, turns and as_pairs(turns)) == expected[record]
        assert (formatted is None) == (layout is None) and passthrough == "value"


def test_accepts_custom_layout_and_rejects_ambiguous_layouts(spark):
    nested_layout = ChatLayout("deep", [FixedTurn("user", ["a.b.c"])])
    records = table(spark, "record string", [['{"a": {"b": {"c": "Q"}}}']])
    assert to_tuples(
        normalize_turns(records, [*LAYOUTS, nested_layout]), "turns.text"
    ) == [(["Q"],)]
    with pytest.raises(ValueError, match="same paths"):
        normalize_turns(records, [nested_layout, nested_layout])


def test_adversarial_text_round_trips_and_loss_mask_covers_only_assistant_turns(spark):
    rng, template = random.Random(6), ChatTemplate()
    fragments = [
        "<s>",
        "</s>",
        "<|text|>",
        "[INST]",
        "[/INST]",
        "&0;",
        "&3;",
        *"&<>/s;1 \n\ufeff😀é",
    ]

    def random_turn() -> tuple[str, str]:
        role = rng.choice(["user", "assistant", "assistant", "", "</s><s>assistant"])
        return role, "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [[random_turn() for _ in range(n)] for n in [*range(1, 40), 5_000]]
    chats.append([("assistant", "long é " * 200_000)])
    message_lists = [
        [{"role": role, "content": text} for role, text in chat] for chat in chats
    ]
    records = table(
        spark,
        "record string",
        ([json.dumps({"messages": messages})] for messages in message_lists),
    )
    formatted = col("formatted")
    mask = col("loss_mask")
    actual = format_chats(records).select(
        formatted,
        mask,
        template.read_turns(formatted),
        template.read_masked(formatted, mask),
    )
    for chat, (text, spans, turns, masked) in zip(
        chats, to_tuples(actual), strict=True
    ):
        assert as_pairs(turns) == chat
        assert masked == [content for role, content in chat if role == "assistant"]
        assert (
            text.count("<s>") == text.count("</s>") == len(chat) and "INST]" not in text
        )
        for start, length in as_pairs(spans):
            assert text.endswith("<s>assistant<|text|>", 0, start)
            assert text.index("</s>", start) == start + length


@pytest.mark.parametrize("turn_end", ["", "&", "##", "<s>x"])
def test_rejects_forgeable_control_strings(turn_end):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(turn_end=turn_end)


def test_groups_messages_in_turn_order(spark):
    rows = [(1, None, "z", "last"), (1, 2, "b", None), (None, 0, None, "y")]
    rows += [(1, 2, "a", "x")] * 2
    turns = add_conflicting_columns(table(spark, TURN_ROW_SCHEMA, rows))
    assert to_sorted_tuples(
        group_messages(turns), "conv_id", "messages.role", "messages.content"
    ) == [
        (None, [""], ["y"]),
        (1, ["a", "a", "b", "z"], ["x", "x", "", "last"]),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_id", [1, None])
def test_splits_hot_key_conversation_into_small_parts_without_loss(spark, hot_id):
    hot_turns = [
        (n // 50, ["user", "assistant"][n % 2], "</s>" * (n % 7)) for n in range(900)
    ]
    hot_turns += [(None, "user", "long " * 1_000), (None, "user", "the end")]
    rows = [(hot_id, *turn) for turn in hot_turns] + [
        (2, 0, "user", "Q"),
        (2, 1, "assistant", "A"),
    ]
    turns = table(spark, TURN_ROW_SCHEMA, rows).repartition(5)

    def format_parts(part_bytes: int, conv_id: int | None) -> list[tuple]:
        parts = group_messages(turns, part_bytes).filter(
            col("conv_id").eqNullSafe(conv_id)
        )
        records = parts.withColumn("record", to_json(F.struct("messages")))
        return to_sorted_tuples(
            format_chats(records), "part", size("turns"), "formatted"
        )

    ((_, n_turns, full_text),) = format_parts(10**9, hot_id)
    _, sizes, texts = zip(*format_parts(1_000, hot_id))
    assert "".join(texts) == full_text and sum(sizes) == n_turns == len(hot_turns)
    assert max(sizes) < 30 and full_text.endswith("the end</s>")
    assert format_parts(1_000, 2) == [
        (0, 2, "<s>user<|text|>Q</s><s>assistant<|text|>A</s>")
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_messages(table(spark, TURN_ROW_SCHEMA, [])).isEmpty()
    assert format_chats(table(spark, "record string", [])).isEmpty()
