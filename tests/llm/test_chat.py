"""Tests for chat formatting. All chat turns in this file are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from hoopmart.llm.chat import audit_formatting, format_conversations, parse_conversation
from tests.llm.corpora import CONFLICTING_COLUMNS, sort_rows, read_sample_rows
from tests.support.compare import to_sorted_rows

FRAGMENTS = ["<|im_end|>", "<|im_start|>", "assistant", "%0A", *"\n<|\\é\U0001f600"]


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_adversarial_turns() -> list[tuple]:
    rng = random.Random(1)

    def generate_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))

    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(-2, 12)]),
            rng.choice(["user", "assistant", "assistant", None, generate_text()]),
            rng.choice([None, generate_text(), generate_text(), generate_text()]),
        )
        for _ in range(600)
    ]
    return [
        *rows,
        *rows[:30],
        (40, 0, "assistant", "long <|" * 100_000),
        (41, 0, None, None),
    ]


def group_by_conversation(rows: list[tuple]) -> dict:
    ordered = sorted(
        rows, key=lambda r: (repr(r[0]), r[1] is None, r[1], r[2] or "", r[3] or "")
    )
    grouped = groupby(ordered, lambda row: row[0])
    return {
        conv_id: [(r[2] or "", r[3] or "") for r in turns] for conv_id, turns in grouped
    }


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é<|im_end|>"), (1, 0, "user", "a\\b")]
    (formatted,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert formatted.text == (
        "<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
    )
    assert formatted.loss_spans == [(53, 66)]


def test_adversarial_turns_round_trip_with_small_chunks(spark):
    formatted_df = format_conversations(
        create_turns_df(spark, make_adversarial_turns()), part_turns=4, piece_bytes=150
    )
    chunks = formatted_df.orderBy(
        "conv_id", F.asc_nulls_last("part"), "piece"
    ).collect()
    texts = {
        conv_id: "".join(c.text for c in group)
        for conv_id, group in groupby(chunks, lambda c: c.conv_id)
    }
    expected = group_by_conversation(make_adversarial_turns())
    assert {
        conv_id: parse_conversation(body) for conv_id, body in texts.items()
    } == expected
    assert all(
        body.count("<|") == 2 * len(expected[conv_id])
        for conv_id, body in texts.items()
    )
    assert any(chunk.piece for chunk in chunks)


def test_audit_matches_input_digests(spark, sample_folder):
    sample_rows = read_sample_rows(
        sample_folder, "conversations", "conv_id", "turn", "role", "text"
    )
    rows = [
        *make_adversarial_turns(),
        *((conv_id + 100, *rest) for conv_id, *rest in sample_rows),
    ]

    def build_expected_row(conv_id, turns) -> tuple:
        conv_hash = sha256(
            "".join(f"{role}\n{body}\n" for role, body in turns).encode()
        )
        loss_text = "".join(body for role, body in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            conv_hash.hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    audit_df = audit_formatting(create_turns_df(spark, rows), part_turns=6).drop(
        "formatted_chars"
    )
    assert sort_rows(audit_df.collect()) == sort_rows(
        build_expected_row(*c) for c in group_by_conversation(rows).items()
    )


def test_audit_handles_empty_input(spark):
    assert to_sorted_rows(audit_formatting(create_turns_df(spark, []))) == []
