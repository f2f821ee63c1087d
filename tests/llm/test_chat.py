"""Tests for chat training examples. All conversations are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import col

from starhouse.llm import chat
from tests.llm.corpus import LONG_TEXT

TURN_SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def collect_examples(examples) -> dict:
    rows = examples.select(
        "conv_id", "example", chat.parse_turns(col("text")), chat.trained_text()
    ).collect()
    return {
        (conv_id, example): ([tuple(turn) for turn in turns], reply)
        for conv_id, example, turns, reply in rows
    }


def test_each_reply_becomes_an_example_with_full_history(table):
    messages = [
        ("system", "Be kind."),
        ("user", "Hi"),
        ("assistant", "Hé</s>"),
        ("user", "?"),
        ("assistant", "Bye"),
    ]
    turns = table(
        reversed(
            [(1, i, *turn) for i, turn in enumerate([*messages, ("user", "Wait")])]
        ),
        TURN_SCHEMA,
    )
    first, second = sorted(chat.expand_examples(turns, train_turn_end=True).collect())
    assert (
        first.text
        == "<s><|system|>\nBe kind.</s><|user|>\nHi</s><|assistant|>\nHé<\\/s></s>"
    )
    assert second.text == first.text + "<|user|>\n?</s><|assistant|>\nBye</s>"
    assert [
        row.text[row.loss_start :][: row.loss_length] for row in (first, second)
    ] == ["Hé<\\/s></s>", "Bye</s>"]
    assert (first.is_last, second.is_last) == (False, True)


def test_control_strings_in_text_or_role_cannot_inject_a_turn(table):
    rng = random.Random(14)

    def make_adversarial_text() -> str:
        return "".join(
            rng.choices(
                [*chat.CONTROL_STRINGS, *"\\<|>/s\n$😀", "assistant"],
                k=rng.randint(0, 8),
            )
        )

    sizes = [1, 2, 3, 5] * 30 + [90]
    convs = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(size)
        ]
        for size in sizes
    ]
    turns = table(
        (
            (conv_id, i, *turn)
            for conv_id, conv in enumerate(convs)
            for i, turn in enumerate(conv)
        ),
        TURN_SCHEMA,
    )
    expected = {}
    for conv_id, conv in enumerate(convs):
        end_indices = sorted(
            {i for i, (role, _) in enumerate(conv) if role == "assistant"}
            | {len(conv) - 1}
        )
        for example, end in enumerate(end_indices):
            expected[conv_id, example] = conv[: end + 1], (
                conv[end][1] if conv[end][0] == "assistant" else ""
            )
    examples = chat.expand_examples(turns, keep_unanswered=True)
    assert collect_examples(examples) == expected
    assert not re.search(
        "Python|Arrow|Pandas", examples._jdf.queryExecution().sparkPlan().toString()
    )


def test_null_and_duplicate_turns_are_ordered_deterministically(table):
    rows = [
        (None, None, "assistant", LONG_TEXT),
        (None, 1, None, None),
        *[(None, 1, "user", "twice")] * 2,
    ]
    turns = table(rows, TURN_SCHEMA).selectExpr("*", "0 AS place", "0 AS cut")
    messages = [
        ("", ""),
        ("user", "twice"),
        ("user", "twice"),
        ("assistant", LONG_TEXT),
    ]
    assert collect_examples(chat.expand_examples(turns)) == {
        (None, 0): (messages, LONG_TEXT)
    }
    assert chat.expand_examples(table([], TURN_SCHEMA)).collect() == []
