"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm.chat import ChatTemplate, format_conversations
from starmart.llm.queries import compute_chat_digests
from tests.comparison import make_df
from tests.llm.corpora import sort_rows

FRAGMENTS = [
    "\\",
    "<",
    "/",
    "turn>",
    "<turn>",
    "</turn>",
    "<text>",
    "<\\/turn>",
    "\n",
    "é",
    "🙂",
    "ok",
    "\x00",
]


def make_turns_df(spark, rows: list[tuple]):
    turns_df = make_df(
        spark, "conv_id bigint, turn bigint, role string, text string", *rows
    )
    return turns_df.withColumns({"part": F.lit("extra"), "loss_spans": F.lit("extra")})


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaped_text_round_trips_and_contains_no_delimiters(text):
    template = ChatTemplate()
    (escaped,) = template.escape(pa.array([text])).to_pylist()
    assert template.unescape(escaped) == text and not any(
        delimiter in escaped for delimiter in template.marks
    )


def test_formats_conversation_with_expected_text_and_loss_spans(spark):
    rows = [
        (1, 7, "assistant", "é</turn>"),
        (1, 2, "user", "hi"),
        (1, None, "assistant", None),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows)).collect()
    assert (
        row.text
        == "<turn>user<text>hi</turn><turn>assistant<text>é<\\/turn></turn><turn>assistant<text></turn>"
    )
    assert (row.part, row.n_parts, list(map(tuple, row.loss_spans))) == (
        0,
        1,
        [(46, 55), (83, 83)],
    )


@pytest.mark.parametrize(
    ("template", "turns_per_part"),
    [(ChatTemplate(), 4096), (ChatTemplate("[a]", "[b]", "[c]"), 50)],
)
def test_formatted_conversations_round_trip(spark, template, turns_per_part):
    rng = Random(1)
    roles = ["user", "assistant", "assistant", None, "<text>[b]\\"]
    rows = [
        (
            conv_id,
            rng.choice([*range(40), None]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=n % 6)),
        )
        for n, conv_id in enumerate(
            [*range(100), *range(100), *[5] * 300, *[None] * 60]
        )
    ]
    rows += [
        *rows[:20],
        (200, 0, "assistant", None),
        (201, 0, "assistant", "long " * 600_000),
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))

    def build_expected_row(conv_id: int | None, turns: list[tuple]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        return (
            conv_id,
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    digests_df = compute_chat_digests(
        make_turns_df(spark, rows), template, turns_per_part
    ).drop("formatted_chars")
    assert sort_rows(digests_df.collect()) == sort_rows(
        build_expected_row(*pair) for pair in conversations.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_chat_digests(make_turns_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks", ["### <b> <c>", "<a> <a>x <c>", "<\\a> <b> <c>", "< [b [c"]
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks.split())
