"""Reconstruct conversations from chat event logs and render them for training with a loss mask.

An event log has one row per event:

* ``conv_id``, ``turn`` and ``message_id`` identify a message; ``message_id`` distinguishes messages within a turn;
* ``seq`` orders the events of a message, nulls first;
* ``kind`` is ``create``, ``edit`` or ``regenerate`` (the message is reset to ``text``), ``delta`` (``text``
  is appended) or ``delete``;
* ``role`` only needs to be set once per message.

Conversations are partitioned into parts of consecutive turns, which spreads very long conversations across
tasks to limit skew. The log is shuffled once, and everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
)

from cardlens.llm.batches import text_or_empty
from cardlens.llm.spans import span, span_texts

CREATE, EDIT, REGENERATE, DELTA, DELETE = KINDS = (
    "create",
    "edit",
    "regenerate",
    "delta",
    "delete",
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256

_PART_KEYS = ["conv_id", "part"]
_MESSAGE_KEYS = [*_PART_KEYS, "turn", "message_id"]


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Build an event log with one ``create`` event per row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Every row becomes a separate message, including duplicate rows.
    """
    return turns.select(
        "conv_id",
        "turn",
        monotonically_increasing_id().alias("message_id"),
        lit(0).alias("seq"),
        lit(CREATE).alias("kind"),
        "role",
        "text",
    )


def part_of_turn(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that contains each row's ``turn``."""
    return floor(col("turn") / turns_per_part)


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each message's final state: ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``.

    A message consists of its latest create, edit or regenerate event plus any later deltas, with the latest
    non-null role. Deleted messages are dropped unless recreated later. Duplicate events are applied once, and
    events with a null or unknown kind are ignored. Ties on ``seq`` are broken by ``KINDS`` order, then by text.
    A null text or role becomes an empty string, and rows with a null ``conv_id`` form one conversation.
    """
    kind_rank = array_position(lit(list(KINDS)), col("kind")) - 1
    last_reset = F.max(when(col("rank") != KINDS.index(DELTA), col("step"))).over(
        Window.partitionBy(*_MESSAGE_KEYS)
    )
    active_step = when(
        col("last_start").isNull() | (col("step") >= col("last_start")), col("step")
    )
    return (
        events.where(col("kind").isin(*KINDS))
        .withColumns(
            {
                "part": part_of_turn(turns_per_part),
                "rank": kind_rank,
                "text": text_or_empty(),
            }
        )
        .select(*_MESSAGE_KEYS, "role", "seq", "rank", "text")
        .repartition(*_PART_KEYS)
        .withColumn("step", struct("seq", "rank", "text"))
        .withColumn("last_start", last_reset)
        .select(*_MESSAGE_KEYS, "role", "seq", "rank", active_step.alias("step"))
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            F.max(when(col("role").isNotNull(), struct("seq", "rank", "role")))[
                "role"
            ].alias("role"),
            sort_array(collect_set("step")).alias("steps"),
        )
        .where(col("steps")[0]["rank"] != KINDS.index(DELETE))
        .select(
            *_MESSAGE_KEYS,
            text_or_empty("role").alias("role"),
            array_join("steps.text", "").alias("text"),
        )
    )


def render_transcripts(
    messages: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Render one row per conversation part: ``conv_id``, ``part``, ``transcript`` and ``loss_spans``.

    Each turn is rendered as ``<|im_start|>``, the URL-encoded role, a newline, the escaped text, ``<|im_end|>``
    and a newline. Messages are ordered by turn, then by role and text. Concatenating the parts in order gives
    the full conversation; null turns form the null part, which comes last. ``loss_spans`` cover only the message
    texts of ``trained_role``, as code point offsets into the part's transcript.
    """
    sort_cols = ["turn", "role", "text"]
    running_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rendered = concat(
        lit(TURN_START), url_encode("role"), lit("\n"), "body", lit(TURN_END)
    )
    loss_span = span(col("body_end") - length("body"), col("body_end"))
    return (
        messages.select(
            *_MESSAGE_KEYS, "role", "text", escape(col("text")).alias("body")
        )
        .withColumn(
            "body_end", F.sum(length(rendered)).over(running_window) - len(TURN_END)
        )
        .groupBy(*_PART_KEYS)
        .agg(
            sort_array(
                collect_list(struct("body_end", rendered.alias("rendered")))
            ).alias("turns"),
            sort_array(
                collect_list(when(col("role") == trained_role, loss_span))
            ).alias("loss_spans"),
        )
        .select(
            *_PART_KEYS,
            array_join("turns.rendered", "").alias("transcript"),
            "loss_spans",
        )
    )


def read_turns(transcript: Column) -> Column:
    """Parse a transcript into the ``role`` and ``text`` of each turn, exactly as they were before rendering."""
    pattern = rf"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    pairs = transform(
        regexp_extract_all(transcript, lit(pattern), 1),
        lambda turn: split(turn, "\n", 2),
    )
    return transform(
        pairs,
        lambda pair: struct(
            url_decode(pair[0]).alias("role"), unescape(pair[1]).alias("text")
        ),
    )


def read_loss_texts(transcript: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span."""
    return transform(span_texts(transcript, loss_spans), unescape)


def escape(text: Column) -> Column:
    r"""Escape special tokens: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")
