"""All conversations in this file are synthetic test data."""

import hashlib
import random

from tests.llm.made_up import table, uses_python_udf
from vitalake.llm import chat

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(turns: list[tuple[str, str]]) -> tuple[int, str, int, str]:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [(1, 2, "assistant", "😀 </turn>"), (1, 3, "assistant", "Yes")]
    rows += [(1, 0, "user", "Hi"), (1, 1, "user", "a < b")]
    formatted_df = chat.format_conversations(table(spark, rows, TURNS_SCHEMA))
    [row] = formatted_df.collect()
    assert (
        row.text
        == "<turn>user<text>Hi<text>a < b</turn>\n<turn>assistant<text>😀 <\\/turn><text>Yes</turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "😀 <\\/turn>",
        "Yes",
    ]
    assert not uses_python_udf(formatted_df)


def test_part_size_is_bounded_with_duplicate_turn_numbers_and_rows(spark, as_if_large):
    messages = [("assistant", "same")] * 47 + [
        ("user", f"question {i:03}") for i in range(96)
    ]
    turns_df = table(
        spark,
        [(conv_id, 0, *turn) for conv_id in (None, 1) for turn in reversed(messages)],
        TURNS_SCHEMA,
    )
    formatted_df = chat.format_conversations(turns_df, turns_per_part=10)
    actual = formatted_df.select(
        "conv_id", "part", "is_whole", chat.parse_turns("text").alias("turns")
    ).collect()
    assert {row[:3]: row.turns for row in actual} == {
        (conv_id, part, False): messages[10 * part : 10 * part + 10]
        for conv_id in (None, 1)
        for part in range(15)
    }
    assert not uses_python_udf(formatted_df)


def test_turn_number_gaps_do_not_split_conversation(spark):
    rows = [
        (1, -(2**63), "user", "a"),
        (1, 10**12, "user", "b"),
        (1, None, "user", "c"),
    ]
    [row] = chat.format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert (row.part, row.is_whole, row.text) == (
        0,
        True,
        "<turn>user<text>a<text>b<text>c</turn>\n",
    )
