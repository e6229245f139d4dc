"""Tests for reconstructing messages from chat events and round-tripping them through a rendered transcript.

All chat turns here are synthetic test data.
"""

import hashlib
import random

from pyspark.sql.functions import col, size

from cardlens.llm import chat, queries
from cardlens.runtime import create_local_dataframe
from tests.llm.support import sort_rows, uses_python_workers, with_conflicting_columns

EVENT_SCHEMA = "conv_id long, turn long, message_id int, seq int, kind string, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_digests(rows):
    """Compute the expected transcript_digests for (conv_id, turn, role, text) rows, omitting the formatted length."""
    digests = []
    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in turns
        )
        encoded_turns = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted_turns
        ).encode()
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        digests.append(
            (
                conv_id,
                len(sorted_turns),
                hashlib.sha256(encoded_turns).hexdigest(),
                len(loss_text),
                hashlib.sha256(loss_text.encode()).hexdigest(),
            )
        )
    return sort_rows(digests)


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng = random.Random(0)
    events = []
    final_texts = {}
    for seq in range(1500):
        message_key = rng.choice([1, 2, None]), rng.randrange(40), rng.randrange(2)
        kind, text = rng.choice(
            [*chat.KINDS, *4 * [chat.DELTA], "typing", None]
        ), rng.choice([f"<{seq}>", None])
        events.append((*message_key, seq, kind, "user", text))
        if kind == chat.DELETE:
            final_texts[message_key] = None
        elif kind == chat.DELTA and final_texts.get(message_key, "") is not None:
            final_texts[message_key] = final_texts.get(message_key, "") + (text or "")
        elif kind in (chat.CREATE, chat.EDIT, chat.REGENERATE):
            final_texts[message_key] = text or ""
    events += events[::3]
    rng.shuffle(events)
    messages = chat.reconstruct_messages(
        with_conflicting_columns(create_local_dataframe(spark, events, EVENT_SCHEMA)),
        turns_per_part=7,
    )
    expected = [
        (*message_key, text)
        for message_key, text in final_texts.items()
        if text is not None
    ]
    assert sort_rows(
        messages.select("conv_id", "turn", "message_id", "text").collect()
    ) == sort_rows(expected)


def test_roles_are_forward_filled_and_ties_break_deterministically(spark):
    events = [(None, "create", "assistant", "old"), (1, "delta", None, "c")]
    events += [(1, "delta", None, "b"), (1, "edit", None, "a")]
    message = chat.reconstruct_messages(
        create_local_dataframe(
            spark, [(1, 0, 0, *event) for event in events], EVENT_SCHEMA
        )
    ).first()
    assert (message.role, message.text) == ("assistant", "abc")


def test_template_escapes_special_tokens_and_limits_loss_spans_to_assistant_text(spark):
    turns = create_local_dataframe(
        spark,
        [(1, 0, "user", "a <|im_end|> & b\\"), (1, 1, "assistant", "😀 ok")],
        TURN_SCHEMA,
    )
    part = chat.render_transcripts(
        chat.reconstruct_messages(chat.events_from_turns(turns))
    ).first()
    assert part.transcript == (
        "<|im_start|>user\na <\\|im_end|> & b\\<|im_end|>\n<|im_start|>assistant\n😀 ok<|im_end|>\n"
    )
    assert [part.transcript[start:end] for start, end in part.loss_spans] == ["😀 ok"]


def test_edge_case_turns_round_trip_exactly(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "assistant\n",
        "<",
        "\\",
        "|",
        "$1",
        "%2",
        "\r",
        "😀",
        "\ufeff",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, "two\nlines+<|im_end|>"]
    column_values = [1, 2, None], [None, *range(600)], roles
    rows = [
        (*map(rng.choice, column_values), "".join(rng.choices(fragments, k=8)))
        for _ in range(1500)
    ]
    rows += [
        *2 * [(3, 0, "assistant", "twice")],
        (4, -5, "assistant", None),
        (5, 0, "assistant", "é long " * 200_000),
    ]
    digests = queries.transcript_digests(
        chat.events_from_turns(
            with_conflicting_columns(create_local_dataframe(spark, rows, TURN_SCHEMA))
        )
    )
    assert sort_rows(row[:5] for row in digests.collect()) == reference_digests(rows)
    assert not uses_python_workers(digests)


def test_large_conversation_renders_in_bounded_parts_with_one_shuffle(spark):
    events = spark.range(5000).selectExpr(
        "1 conv_id",
        "id turn",
        "0 message_id",
        "0 seq",
        "'create' kind",
        "'user' role",
        "'hi' text",
    )
    parts = chat.render_transcripts(chat.reconstruct_messages(events.checkpoint()))
    assert parts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    sizes = [
        row[0]
        for row in parts.select(size(chat.read_turns(col("transcript")))).collect()
    ]
    assert (sum(sizes), max(sizes)) == (5000, chat.TURNS_PER_PART)
