"""Tests for threading messages by their quoted text. All messages are synthetic."""

from __future__ import annotations

import random
import textwrap

from tests.llm.support import generate_random_text
from wardmart.llm.frames import settings
from wardmart.llm.quotations import build_conversations, split_by_quote_level
from wardmart.operators.hot_keys import HOT_KEY_THRESHOLD_SETTING


def build_conversations_by_id(spark, rows) -> dict:
    messages_df = spark.createDataFrame(
        rows, "message_id long, sent long, role string, text string"
    )
    result = build_conversations(
        messages_df.selectExpr("*", "0 AS turn", "1 AS reply_to", "2 AS level")
    ).collect()
    assert len(result) == len({row[0] for row in rows} - {None})
    return {row.message_id: row for row in result}


def format_quoted_reply(text: str) -> str:
    return "On Monday, somebody wrote:\n" + textwrap.indent(
        text, "> ", lambda line: True
    )


def test_splits_quote_levels_with_mixed_markers():
    text = "Kim wrote:\r\n> Ash wrote:\n>> Deep\n> > down.\n>\n> First?\nYes.\n> Second?\n\n"
    text += "No, a > b. As I wrote:\nnever."
    assert split_by_quote_level(text) == {
        0: "Yes.\n\nNo, a > b. As I wrote:\nnever.",
        1: "First?\n\nSecond?",
        2: "Deep\ndown.",
    }


def test_reconstructs_random_reply_trees(spark):
    rng = random.Random(6)
    ids = rng.sample(range(10**6), 150)
    rows = []
    expected = {}
    sentences_by_id = {}
    replied_to_ids = set()
    for sent, message_id in enumerate(ids):
        parent_id = (
            None
            if sent % 50 == 0
            else ids[sent - 1] if rng.random() < 0.8 else rng.choice(ids[:sent])
        )
        sentences_by_id[message_id] = [
            f"{generate_random_text(rng, 9)}." for _ in range(3)
        ] + ["Thanks."]
        text = body = " ".join(sentences_by_id[message_id])
        if parent_id is None:
            expected[message_id] = (message_id, message_id, 0, None, body)
        else:
            excerpt = " ".join(sentences_by_id[parent_id][rng.randrange(3) :]).upper()
            text = f"{format_quoted_reply(textwrap.fill(excerpt, 30))}\n\n{body}"
            thread_id, conversation_id, turn, *_ = expected[parent_id]
            position = (
                (message_id, 0)
                if parent_id in replied_to_ids
                else (conversation_id, turn + 1)
            )
            expected[message_id] = (thread_id, *position, parent_id, body)
            replied_to_ids.add(parent_id)
        rows.append((message_id, sent, "user", text))
    with settings(spark, {HOT_KEY_THRESHOLD_SETTING: "50"}):
        actual = build_conversations_by_id(spark, rows)
    assert {
        message_id: (*row[:3], row.reply_to, row.text)
        for message_id, row in actual.items()
    } == expected


def test_disambiguates_parents_by_nested_quotes_and_handles_edge_cases(spark):
    tea_reply, cake_reply = (
        f"Yes please.\n{format_quoted_reply(question)}"
        for question in ("Tea?", "Cake?")
    )
    long_text = " ".join(f"Sentence {i}." for i in range(20_000))
    rows = [(1, None, None, "Tea?"), (2, 2, "user", "Cake?")]
    rows += [(3, 3, "assistant", tea_reply), (4, 3, "assistant", cake_reply)]
    rows += [(5, 5, "user", f"Here.\n{format_quoted_reply(tea_reply)}")]
    rows += [
        (
            6,
            6,
            "user",
            format_quoted_reply(f"Never archived.\n{format_quoted_reply('Cake?')}"),
        )
    ]
    rows += [
        (7, 7, "user", None),
        (8, 8, "user", "> Me.\nMe."),
        (9, 9, "user", long_text),
        (10, 10, "user", format_quoted_reply(long_text)),
    ]
    actual = build_conversations_by_id(
        spark, [*rows, rows[2], (None, 0, "user", "Tea?")]
    )
    assert {
        message_id: row.reply_to for message_id, row in actual.items() if row.reply_to
    } == {3: 1, 4: 2, 5: 3, 6: 2, 10: 9}
    assert actual[1].chat == "<|im_start|>user\nTea?<|im_end|>\n"
    assert [actual[message_id].text for message_id in (5, 6, 7, 9)] == [
        "Here.",
        "",
        "",
        long_text,
    ]


def test_orders_by_timestamp_and_keeps_earliest_duplicate(spark):
    rows = [(9, "2026-01-01", "Tea?"), (8, "2026-01-02", "Cake?")]
    rows += [
        (7, "2026-01-03", f"{format_quoted_reply('Tea?')}\nYes."),
        (7, "2026-01-04", f"{format_quoted_reply('Cake?')}\nNo."),
    ]
    rows += [
        (
            6,
            "2026-01-05",
            format_quoted_reply("Tea? Nobody ever said this longer part."),
        )
    ]
    messages_df = spark.createDataFrame(
        rows, "message_id long, day string, text string"
    )
    result_df = build_conversations(
        messages_df.selectExpr(
            "*", "timestamp(day) AS sent", "'user' AS role", "0 AS passages"
        )
    )
    actual = sorted(
        map(tuple, result_df.select("message_id", "reply_to", "text").collect())
    )
    assert actual == [
        (6, None, ""),
        (7, 9, "Yes."),
        (8, None, "Cake?"),
        (9, None, "Tea?"),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert build_conversations_by_id(spark, []) == {}
