"""Tests for chat formatting. All chat turns defined here are synthetic."""

import hashlib
import random

import pytest

from driftwell.llm.chat_format import audit_transcripts, format_conversations
from driftwell.sources.tables import load_table
from tests.helpers import assert_rows, get_executed_plan, records, table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t or 0, role or "", text or "")
            for c, t, role, text in rows
            if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def format_and_audit(turns, **options):
    return audit_transcripts(format_conversations(turns, **options)).drop(
        "formatted_chars"
    )


def test_sample_conversations_round_trip_without_python_udfs(spark, sample_dir):
    result = format_and_audit(load_table(spark, sample_dir, "conversations"))
    assert_rows(
        result,
        compute_expected_digests(
            [tuple(row.values()) for row in table(sample_dir, "conversations")]
        ),
    )
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Pandas", "Arrow")
    )


@pytest.mark.parametrize("turns_per_part", [1, 3, 256])
def test_merges_consecutive_turns_with_same_role(spark, turns_per_part):
    rows = [
        (1, 3, "assistant", "</s>🙂"),
        (1, 0, "user", "a < [b]"),
        (1, 2, "assistant", "c"),
        (1, 1, "user", None),
    ]
    (row,) = records(
        format_conversations(
            create_df(spark, rows, TURNS_SCHEMA), turns_per_part=turns_per_part
        )
    )
    assert row["formatted"] == (
        "<s><|start|>user<|text|>a < [b]<|turn|><|end|>\n<|start|>assistant<|text|>c<|turn|><\\/s>🙂<|end|></s>"
    )
    assert [
        row["formatted"][span["start"] :][: span["length"]]
        for span in row["loss_spans"]
    ] == ["c", "<\\/s>🙂"]


def test_special_tokens_in_texts_and_roles_are_escaped_reversibly(spark):
    rng = random.Random(9)
    fragments = [
        *"<[\\|>\n$\ufeff",
        *"s> </s> <s> [INST] [/INST] <|end|> <|start|> <|turn|> <|text|>".split(),
    ]
    roles = ["user", "assistant", "assistant", "<|text|>", "assistant<", None]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)]
    rows = [(i % 60, i // 60, rng.choice(roles), text) for i, text in enumerate(texts)]
    transcripts = format_conversations(
        create_df(spark, rows, TURNS_SCHEMA), turns_per_part=4
    )
    assert_rows(
        audit_transcripts(transcripts).drop("formatted_chars"),
        compute_expected_digests(rows),
    )
    for row in records(transcripts):
        assert [
            row["formatted"].count(token)
            for token in ("<s>", "</s>", "[INST]", "[/INST]")
        ] == [1, 1, 0, 0]


def test_handles_edge_case_rows_and_long_conversation(spark):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (2, None, None, None),
    ]
    rows += [
        (2, -300, "user", "early"),
        (2, -1, "tool", "x"),
        (2, 2**62, "assistant", "late"),
        (2, 5, "user", "y"),
    ]
    rows += [
        (3, i, ("user", "assistant", "assistant")[i % 3], f"turn {i}")
        for i in range(20_000)
    ]
    assert_rows(
        format_and_audit(
            create_df(
                spark, rows, TURNS_SCHEMA, clashing=["part", "piece", "formatted"]
            )
        ),
        compute_expected_digests(rows),
    )


def test_preserves_many_turns_with_same_turn_number(spark):
    rows = [
        (1, 7, ("user", "assistant")[i % 2], f"turn {i % 40_000}")
        for i in range(60_000)
    ]
    assert_rows(
        format_and_audit(create_df(spark, rows, TURNS_SCHEMA)),
        compute_expected_digests(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(format_and_audit(create_df(spark, [], TURNS_SCHEMA)), [])
