"""Format conversations as ChatML training text using vectorised byte operations.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Offsets are computed from the segment lengths, and each column is scattered into a single buffer
that backs the Arrow result. This avoids building a string per turn.

Roles and texts are escaped to prevent special token injection: wherever ``<`` is followed by zero
or more backslashes and ``|``, one extra backslash is inserted. Parsing removes it.
"""

import re
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.llm import arrays
from hoopmart.llm.corpus import map_batches, text_or_empty
from hoopmart.operators.joins import join_dimension, sized, union_by_name

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

# Conversations are split into parts by turn number, then into pieces of about PIECE_BYTES each.
TURNS_PER_PART = 256
PIECE_BYTES = 2**23

_FORMATTED_SCHEMA = (
    "conv_id long, part long, piece long, text string, "
    "loss_spans array<struct<start long, end long>>"
)
_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)


def format_conversations(
    turns_df: DataFrame,
    part_turns: int = TURNS_PER_PART,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows into training ``text`` with ``loss_spans``.

    The spans are the UTF-8 byte offsets of the assistant's messages. A typical conversation yields
    one row. A long one yields several, produced by different tasks, to be concatenated in order of
    ``part`` (nulls last) and ``piece``.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are kept as
    separate turns. Other columns are ignored, and empty input yields empty output.
    """
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        _part_index(part_turns).alias("part"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sort_cols = [F.asc_nulls_last("turn"), "role", "text"]
    window = Window.partitionBy("conv_id", "part").orderBy(*sort_cols)
    turn_bytes = (
        F.octet_length("text") + F.octet_length("role") + len(TURN_START + TURN_END)
    )
    byte_offset = (
        F.sum(turn_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    pieces_df = normalized_df.withColumn("piece", F.floor(byte_offset / piece_bytes))
    sorted_df = pieces_df.sortWithinPartitions("conv_id", "part", *sort_cols)
    return map_batches(sorted_df, _format_batches, _FORMATTED_SCHEMA)


def parse_conversation(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text back into the original ``(role, text)`` pairs."""
    *raw_turns, _ = formatted_text.split(TURN_END)
    turns = (turn.removeprefix(TURN_START).partition("\n") for turn in raw_turns)
    return [(_unescape_role(role), unescape(text)) for role, _, text in turns]


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def audit_formatting(
    turns_df: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Round-trip conversations through formatting to verify their content and loss masks.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role, newline, text and
    newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and
    ``formatted_chars``. SHA-256 is sequential, so the parts of a long conversation are shuffled to
    one partition and hashed in order. Other conversations are audited without that extra shuffle.
    """
    keyed_df = turns_df.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("key")
    )
    long_keys_df = keyed_df.filter(~_part_index(part_turns).eqNullSafe(0)).selectExpr(
        "key", "true AS is_long"
    )
    flagged_df = join_dimension(
        keyed_df,
        sized(long_keys_df.distinct(), "long-conversations"),
        ["key"],
        optional=True,
    )
    short_df = format_conversations(flagged_df.filter("is_long IS NULL"), part_turns)
    long_df = (
        format_conversations(flagged_df.filter("is_long IS TRUE"), part_turns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("part"), "piece")
    )
    return union_by_name(
        map_batches(df, _audit_batches, _SUMMARY_SCHEMA) for df in (short_df, long_df)
    )


def _part_index(part_turns: int) -> Column:
    return F.floor(F.col("turn") / part_turns)


def _format_batches(batches: arrays.Batches) -> Iterator[Sequence]:
    keys = ["conv_id", "part", "piece"]
    for batch, group_offsets in arrays.iter_group_batches(
        arrays.slice_batches(batches), keys
    ):
        start, newline, end = (
            pa.repeat(m, len(batch)) for m in (TURN_START, "\n", TURN_END)
        )
        columns = [
            start,
            _escape_role(batch["role"]),
            newline,
            _escape(batch["text"]),
            end,
        ]
        col_buffers = [arrays.to_byte_buffer(column) for column in columns]
        lengths = np.stack(
            [np.diff(col_offsets) for _, col_offsets in col_buffers], axis=1
        )
        offsets = arrays.lengths_to_offsets(lengths.ravel())
        segment_starts = offsets[:-1].reshape(lengths.shape)

        buffer = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
        for col_index, (data, _) in enumerate(col_buffers):
            buffer[
                arrays.concat_ranges(
                    segment_starts[:, col_index], lengths[:, col_index]
                )
            ] = data

        piece_offsets = offsets[len(columns) * group_offsets]
        loss_rows = np.flatnonzero(pc.equal(batch["role"], TRAINED_ROLE))
        span_bounds = (
            segment_starts[loss_rows, -2:]
            - piece_offsets[arrays.find_segment_indices(group_offsets, loss_rows), None]
        )
        spans = pa.StructArray.from_arrays(list(span_bounds.T), ["start", "end"])
        yield [
            *batch.select(keys).take(group_offsets[:-1]).columns,
            arrays.to_string_array(buffer, piece_offsets),
            arrays.to_list_array(spans, np.searchsorted(loss_rows, group_offsets)),
        ]


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*\|)", r"<\\\1")


def _escape_role(roles: pa.Array) -> pa.Array:
    """Escape roles, percent-encoding embedded newlines because a newline terminates the role."""
    return _escape(
        pc.replace_substring(pc.replace_substring(roles, "%", "%25"), "\n", "%0A")
    )


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _audit_batches(batches: arrays.Batches) -> Iterator[Sequence]:
    pieces = (
        piece for batch in arrays.slice_batches(batches) for piece in batch.to_pylist()
    )
    conversations = groupby(pieces, itemgetter("conv_id"))
    summaries = (
        (conv_id, *_summarize_conversation(group)) for conv_id, group in conversations
    )
    for summary_batch in batched(summaries, 10_000):
        yield [list(column) for column in zip(*summary_batch)]


def _summarize_conversation(pieces: Iterator[dict]) -> tuple:
    n_turns = loss_chars = formatted_chars = 0
    turns_digest, loss_digest = sha256(), sha256()
    for piece in pieces:
        turns, data = parse_conversation(piece["text"]), piece["text"].encode()
        spans = piece["loss_spans"]
        loss_text = "".join(
            unescape(data[span["start"] : span["end"]].decode()) for span in spans
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(piece["text"])
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
