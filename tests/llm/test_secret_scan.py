"""Tests for secret detection and redaction. All credentials in this file are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pytest

from driftwell.llm import queries
from driftwell.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.helpers import assert_rows, records, table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df

KEY_ALPHABETS = [
    string.ascii_letters + string.digits + "+/",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
]
HIGH_ENTROPY_TOKEN = "q7Zp2LxV9mKd4RtY8wNc3HbF6sJg"


def scan(text, scanner=None):
    return [
        (kind, text[start:end])
        for kind, start, end in (scanner or SecretScanner()).spans(pa.array([text]))[0]
    ]


def find_known_pattern_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m) for m in re.finditer(assignment_pattern, text) if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def test_spans_match_regex_reference_and_clean_documents_have_no_findings(
    spark, sample_dir
):
    results_by_id = {
        row["doc_id"]: row
        for row in records(queries.document_secrets(spark, sample_dir))
    }
    for document in table(sample_dir, "documents"):
        row, spans = results_by_id[document["doc_id"]], find_known_pattern_spans(
            document["text"]
        )
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = Counter(span[0] for span in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(span_strings)
    assert any(row["spans"] for row in results_by_id.values())


def test_detects_known_patterns_in_random_text():
    rng = random.Random(3)
    fragments = [
        "Token",
        "ſecret",
        "API_KEY",
        "=",
        ": ",
        "'",
        " ",
        "é🙂",
        "AKIA",
        "ABCD1234",
        "0123abcd",
        "x-y.z",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(3_000)]
    for text, spans in zip(texts, SecretScanner().spans(pa.array(texts))):
        assert [
            span for span in spans if not span[0].startswith("entropy")
        ] == find_known_pattern_spans(text)


def test_incremental_entropy_matches_per_window_calculation():
    text = "".join(random.Random(4).choices("aaabbcdefg", k=2_000))
    windows = [Counter(text[i : i + 20]) for i in range(1_981)]
    expected = [
        -sum(n / 20 * math.log2(n / 20) for n in counts.values()) for counts in windows
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


@pytest.mark.parametrize("alphabet", KEY_ALPHABETS)
def test_high_recall_on_random_keys_without_known_pattern(alphabet):
    rng = random.Random(5)
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    assert (
        sum([secret for _, secret in scan(f"use {key}.")] == [key] for key in keys)
        >= 290
    )


def test_sliding_window_detects_key_inside_low_entropy_padding():
    padded = "A" * 200 + HIGH_ENTROPY_TOKEN + "A" * 200
    assert scan(f"é {padded} é") == [("entropy_base64", padded)]


@pytest.mark.parametrize(
    "harmless",
    [
        "abcdefghijklmnopqrstuvwxyz",
        "quickBrownFoxJumpsOverLazyDog",
        "/blog/2021/quick-brown-fox-jumps-over-lazy-dogs",
        "sha512-" + HIGH_ENTROPY_TOKEN,
        HIGH_ENTROPY_TOKEN + "EXAMPLE",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert scan(harmless, SecretScanner(allow_list=())) and not scan(harmless)


def test_allow_list_does_not_suppress_known_patterns():
    assert scan("secret=example_example") == [("assign", "secret=example_example")]


def test_handles_edge_case_rows_and_secret_after_long_text(spark):
    long_text = "🙂 " * 400_000
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text + HIGH_ENTROPY_TOKEN)]
    result = find_secrets(
        create_df(spark, rows, clashing=["secrets", "result"])
    ).selectExpr("doc_id", "secrets.start")
    expected_starts = [
        (i, [span[1] for span in find_known_pattern_spans(text or "")])
        for i, text in rows[:-1]
    ]
    assert_rows(result, [*expected_starts, (None, [len(long_text)])])
    assert find_secrets(create_df(spark, [])).count() == 0


def test_overlapping_findings_are_merged_into_one_redaction(spark):
    rows = [
        (1, f"é password=00112233445566778899aa and {HIGH_ENTROPY_TOKEN}!"),
        (2, "nothing here"),
        (3, None),
    ]
    redacted = redact_secrets(create_df(spark, rows)).select("doc_id", "redacted")
    assert_rows(redacted, [(1, "é [REDACTED] and [REDACTED]!"), (2, None), (3, None)])
