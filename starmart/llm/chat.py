"""Vectorized chat template formatting on Arrow buffers.

A formatted turn has five segments: opening delimiter, role, separator, text and closing delimiter.
For each batch of turns, NumPy computes the segment lengths, their cumulative offsets and the
destination of every byte, then scatters the bytes into one Arrow buffer without string concatenation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    Batches,
    group_ids_from_starts,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
    rebatch_by_group,
)
from starmart.llm.corpus import settle
from starmart.operators.joins import skew_join
from starmart.operators.ordering import add_running_totals

_FORMATTED_SCHEMA = "conv_id bigint, part bigint, n_parts bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters and the roles whose text contributes to the training loss.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any delimiter, so content can never be mistaken for a delimiter in the output.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {delimiter[:1] for delimiter in self.marks}
        if any(
            len(delimiter) < 2 or "\\" in delimiter or first_chars & set(delimiter[1:])
            for delimiter in self.marks
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and a first one that none repeats."
            )
        if any(left.startswith(right) for left, right in permutations(self.marks, 2)):
            raise ValueError("No control string may start with another.")

    @property
    def marks(self) -> tuple[str, str, str]:
        """The delimiters in the order they appear in a turn."""
        return self.opening, self.separator, self.closing

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and delimiters in each text."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for delimiter in self.marks:
            texts = pc.replace_substring(
                texts, delimiter, f"{delimiter[0]}\\{delimiter[1:]}"
            )
        return texts

    def unescape(self, text: str) -> str:
        """Restore an escaped role or text to its original value."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        turns = (
            turn.removeprefix(self.opening).split(self.separator)
            for turn in formatted.split(self.closing)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one ``text`` per conversation.

    ``loss_spans`` holds the half-open code point ranges of the trained roles' texts. To bound row
    size and task memory, a conversation with more than ``turns_per_part`` turns is split into
    ``n_parts`` rows. Concatenating their texts in ``part`` order gives the full conversation.

    Rows are ordered by turn (nulls last), with ties broken by role and then text. Duplicate rows are
    preserved. A null role or text is treated as empty, and rows with a null id form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    normalised_turns = turns.selectExpr(
        "CAST(conv_id AS bigint) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    sort_keys = [F.asc_nulls_last("turn"), "role", "text"]
    partitioned_turns = _assign_parts(
        normalised_turns, sort_keys, turns_per_part
    ).repartition("conv_id", "part")
    sorted_turns = partitioned_turns.sortWithinPartitions(
        "conv_id", "part", *sort_keys
    ).drop("turn")
    return sorted_turns.mapInArrow(
        partial(_format_batches, template), _FORMATTED_SCHEMA
    )


def _assign_parts(turns: DataFrame, sort_keys: list, turns_per_part: int) -> DataFrame:
    keyed_turns = turns.withColumn("conversation", F.struct("conv_id"))
    oversized_keys = settle(
        keyed_turns.groupBy("conversation")
        .count()
        .filter(F.col("count") > turns_per_part)
        .drop("count")
    )
    single_part_exprs = (*turns.columns, "0L AS part", "1L AS n_parts")
    if oversized_keys.isEmpty():
        return turns.selectExpr(*single_part_exprs)
    ranked_turns = add_running_totals(
        skew_join(keyed_turns, oversized_keys, "conversation", "semi"),
        sort_keys,
        {"n": "1"},
        ["conversation"],
    )
    split_turns = ranked_turns.selectExpr(
        *turns.columns,
        f"n_before DIV {turns_per_part} AS part",
        f"ceil(n_total / {turns_per_part}) AS n_parts",
    )
    return (
        skew_join(keyed_turns, oversized_keys, "conversation", "anti")
        .selectExpr(*single_part_exprs)
        .unionByName(split_turns)
    )


def _format_batches(
    template: ChatTemplate, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for turns, group_starts in rebatch_by_group(
        rebatch_by_bytes(batches), ["conv_id", "part"]
    ):
        opening, separator, closing = (
            pa.repeat(delimiter, turns.num_rows) for delimiter in template.marks
        )
        segments = [
            opening,
            template.escape(turns["role"]),
            separator,
            template.escape(turns["text"]),
            closing,
        ]
        is_trained_role = pc.is_in(
            turns["role"], pa.array(template.trained_roles, turns["role"].type)
        )
        spans = _compute_loss_spans(
            segments, group_starts, is_trained_role.to_numpy(zero_copy_only=False)
        )
        metadata = turns.select(["conv_id", "part", "n_parts"]).take(group_starts)
        yield metadata.append_column(
            "text", _concat_segments(segments, group_starts)
        ).append_column("loss_spans", spans)


def _concat_segments(segments: list[pa.Array], group_starts: np.ndarray) -> pa.Array:
    """Concatenate the segments of each turn into one string per conversation."""
    lengths = np.column_stack(
        [pc.binary_length(segment).to_numpy() for segment in segments]
    )
    offsets = lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for index, segment in enumerate(segments):
        output[
            concat_ranges(offsets[index : -1 : len(segments)], lengths[:, index])
        ] = _get_text_bytes(segment)
    conversation_offsets = offsets[np.append(group_starts * len(segments), -1)].astype(
        np.int32
    )
    return pa.StringArray.from_buffers(
        len(group_starts), pa.py_buffer(conversation_offsets), buffer
    )


def _get_text_bytes(texts: pa.Array) -> np.ndarray:
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end]


def _compute_loss_spans(
    segments: list[pa.Array], group_starts: np.ndarray, is_trained_role: np.ndarray
) -> pa.Array:
    """Return the start and end code point offsets of the trained roles' texts in each conversation."""
    lengths = np.column_stack(
        [pc.utf8_length(segment).to_numpy() for segment in segments]
    )
    offsets = lengths_to_offsets(lengths.ravel())[:-1].reshape(lengths.shape)
    conversation_offsets = offsets[group_starts, 0][
        group_ids_from_starts(group_starts, len(is_trained_role))
    ]
    *_, span_starts, span_ends = (offsets - conversation_offsets[:, None])[
        is_trained_role
    ].T
    spans = pa.StructArray.from_arrays(
        [pa.array(span_starts), pa.array(span_ends)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_trained_role)[np.append(group_starts, -1)], spans
    )
