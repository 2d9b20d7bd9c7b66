"""Test chat event resolution and conversation rendering. All turns are synthetic test data."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from rowmill.llm.chat import (
    resolve_messages,
    extract_loss_texts,
    parse_turns,
    render_chatml,
)
from tests.support import make_df, max_task_row_fraction, get_physical_plan, settings

EVENTS_SCHEMA = "conv_id int, turn int, message_id int, seq int, kind string, role string, text string"


def test_events_are_applied_in_sequence_order(spark):
    histories = {
        "abb": [
            (1, "delta", "a"),
            (2, "delta", "b"),
            (2, "delta", "b"),
            (3, "delta", "b"),
        ],
        "new!": [
            (1, "message", "old"),
            (2, "edit", "new"),
            (2, "delta", "!"),
            (3, "like", "x"),
        ],
        "again": [
            (1, "delta", "first"),
            (2, "regenerate", None),
            (3, "delta", "again"),
        ],
        "back": [(1, "message", "gone"), (2, "delete", None), (3, "edit", "back")],
        "ab": [
            (5, "delta", "b"),
            (None, "delta", "a"),
            (6, None, "x"),
            (7, "delta", None),
        ],
        None: [(1, "message", "gone"), (2, "delete", None), (3, "delta", "late")],
    }
    events = [
        (1, turn, 0, seq, kind, None if n else "user", text)
        for turn, history in enumerate(histories.values())
        for n, (seq, kind, text) in enumerate(history)
    ]
    random.Random(7).shuffle(events)
    messages = (
        resolve_messages(make_df(spark, EVENTS_SCHEMA, events))
        .orderBy("turn")
        .collect()
    )
    assert [(row.role, row.text) for row in messages] == [
        ("user", t) for t in histories if t
    ]


def test_chatml_delimits_turns_and_loss_mask_covers_assistant_text(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "<|x"),
        (1, 1, 0, 0, "message", "assistant", "😀k"),
    ]
    messages = resolve_messages(make_df(spark, EVENTS_SCHEMA, events))
    row = render_chatml(messages).first()
    assert row.formatted == (
        "<|im_start|>user\n<\\|x<|im_end|>\n<|im_start|>assistant\n😀k<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀k"]
    ((start, end),) = render_chatml(messages, loss_on_turn_end=True).first().loss_spans
    assert row.formatted[start:end] == "😀k<|im_end|>"


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(8)
    fragments = ["<", "|", "\\", "\n", "<|im_end|>\n", "<|im_start|>", "é", "$1"]
    roles = ["user", "assistant", None, "a\nb <|im_end|>\n+%"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(300)
    ]
    turns += [("assistant", None), ("assistant", "long " * 200_000)]
    events = [(None, n, None, 0, "message", *turn) for n, turn in enumerate(turns)]
    name_collision_df = make_df(spark, EVENTS_SCHEMA, events).withColumns(
        {"part": F.lit("x"), "start": F.lit(1)}
    )
    formatted = F.col("formatted")
    parts = (
        render_chatml(resolve_messages(name_collision_df, turns_per_part=100))
        .orderBy("part")
        .select(
            parse_turns(formatted), extract_loss_texts(formatted, F.col("loss_spans"))
        )
        .collect()
    )
    expected = [(role or "", text or "") for role, text in turns]
    assert [len(parsed_turns) for parsed_turns, _ in parts] == [100, 100, 100, 2]
    assert [turn for parsed_turns, _ in parts for turn in parsed_turns] == expected
    assistant_texts = [text for role, text in expected if role == "assistant"]
    assert [text for _, loss_texts in parts for text in loss_texts] == assistant_texts


def test_empty_log_returns_no_conversations(spark):
    assert (
        render_chatml(resolve_messages(make_df(spark, EVENTS_SCHEMA, []))).collect()
        == []
    )


def test_long_conversation_is_distributed_across_tasks_with_one_shuffle(spark):
    events = spark.range(20_000).selectExpr(
        *["id % 1 conv_id", "id turn", "id message_id", "id seq"],
        *["'message' kind", "'user' role", "string(id) text"],
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        rendered = render_chatml(resolve_messages(events))
        assert (
            len(
                re.findall(
                    r"^\(\d+\) Exchange", get_physical_plan(rendered), re.MULTILINE
                )
            )
            == 1
        )
        assert "Python" not in get_physical_plan(rendered)
        assert max_task_row_fraction(rendered) < 0.3
