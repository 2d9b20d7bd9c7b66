"""Reconstruct conversations from a chat event log and render them for training.

Uses only built-in expressions. The log is shuffled once, by conversation and part, and both
message resolution and rendering reuse that partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowmill.llm.support.frames import text_or_empty

# The ChatML turn markers.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_REPLACING_KINDS = ("message", "edit", "regenerate", "delete")
_PART_KEY = ("conv_id", "part")
_MESSAGE_KEY = (*_PART_KEY, "turn", "message_id")


def escape_control_tokens(text: Column) -> Column:
    r"""Escape `<|` so that no control tokens remain: `<|` becomes `<\|`, `<\|` becomes `<\\|`, etc."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_control_tokens(text: Column) -> Column:
    """Reverse `escape_control_tokens`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def resolve_messages(events_df: DataFrame, *, turns_per_part: int = 256) -> DataFrame:
    """Return the final `role` and `text` per `conv_id`, `part`, `turn` and `message_id`.

    Each event identifies its message by `conv_id`, `turn` and `message_id`, and has `seq`, `kind`,
    `role` and `text` columns. A message's events are applied in `seq` order:

    - `message`, `edit` and `regenerate` overwrite the text;
    - `delta` appends to the text;
    - `delete` removes the message until a later event overwrites its text.

    The last non-null role is used. Turn numbers are bucketed into parts of `turns_per_part`, so
    even a very long conversation is distributed across tasks and rendered in rows of bounded size.

    Null texts and roles default to empty strings. Events with an unknown or null kind are ignored,
    as are extra columns. Duplicate events are applied once. A null `seq` sorts first; ties on `seq`
    put deltas last, then sort by kind, text and role. Null ids are valid keys, and messages with a
    null turn go into a null part.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be positive, not {turns_per_part}")
    is_replacement = F.col("kind").isin(*_REPLACING_KINDS)
    message_window = Window.partitionBy(*_MESSAGE_KEY)
    ordered_window = message_window.orderBy(
        "seq", ~is_replacement, "kind", "text", "role"
    )
    last_replacement = F.max(F.when(is_replacement, F.struct("event_no", "kind"))).over(
        message_window
    )
    is_current = F.col("event_no") >= F.coalesce("start.event_no", F.lit(0))
    text_chunks = F.collect_list(F.when(is_current, F.struct("event_no", "text")))
    last_role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("event_no")))
    return (
        events_df.filter(is_replacement | (F.col("kind") == "delta"))
        .select("conv_id", "turn", "message_id", "seq", "kind", "role", "text")
        .withColumn("part", F.floor(F.col("turn") / turns_per_part))
        .withColumn("text", text_or_empty("text"))
        .repartition(*_PART_KEY)
        .distinct()
        .withColumn("event_no", F.row_number().over(ordered_window))
        .withColumn("start", last_replacement)
        .filter(~F.col("start.kind").eqNullSafe("delete"))
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.coalesce(last_role, F.lit("")).alias("role"),
            F.array_join(F.sort_array(text_chunks)["text"], "").alias("text"),
        )
    )


def render_chatml(
    messages_df: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    loss_on_turn_end: bool = False,
) -> DataFrame:
    """Render `resolve_messages` output as ChatML, one `formatted` string per `conv_id` and `part`.

    A full conversation is its parts in order, with the null part last. Turns are ordered by `turn`,
    then `message_id`. Text is escaped with `escape_control_tokens` and roles are percent-encoded,
    so neither can inject a turn.

    `loss_spans` is the loss mask: the `start` and `end` offsets, in code points, of each message
    text whose role is in `loss_roles`. Spans include the end marker if `loss_on_turn_end` is set.
    """
    header = F.concat(
        F.lit(TURN_START), F.url_encode(text_or_empty("role")), F.lit("\n")
    )
    footer = f"{TURN_END}\n"
    turns_df = messages_df.select(
        *_MESSAGE_KEY,
        F.col("role").isin(*loss_roles).alias("has_loss"),
        F.length(header).alias("head_chars"),
        F.concat(
            header, escape_control_tokens(text_or_empty("text")), F.lit(footer)
        ).alias("text"),
    )
    cumulative_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("turn", "message_id", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end_offset = F.col("turn_end")
    span = F.struct(
        (end_offset - F.length("text") + F.col("head_chars")).alias("start"),
        (end_offset - len(footer) + (len(TURN_END) if loss_on_turn_end else 0)).alias(
            "end"
        ),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(end_offset, "text")))
    return (
        turns_df.withColumn("turn_end", F.sum(F.length("text")).over(cumulative_window))
        .groupBy(*_PART_KEY)
        .agg(
            F.array_join(sorted_turns["text"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("has_loss"), span))).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse rendered ChatML back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        return F.struct(
            F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1))).alias("role"),
            unescape_control_tokens(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, f"{re.escape(TURN_END)}\n"), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each span of a loss mask."""

    def extract_span(span: Column) -> Column:
        return unescape_control_tokens(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.transform(loss_spans, extract_span)
