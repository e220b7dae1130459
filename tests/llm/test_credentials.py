"""Tests for secret detection. All credentials, hosts and usernames in this file are fake."""

import random
import re
from hashlib import sha256

from hoopmart.llm import jobs
from hoopmart.llm.credentials import find_secrets
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    create_documents_df,
    sort_rows,
    read_sample_rows,
)
from tests.support.compare import to_sorted_rows
from tests.support.inspection import get_executed_plan

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET = "Made/Up0" * 5
HEX_SECRET = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_high_confidence_spans(body: str | None) -> list[tuple]:
    body = body or ""
    assignments = re.finditer(ASSIGNMENT_PATTERN, body, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", body)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", body) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = sorted(
        find_secrets(create_documents_df(spark, enumerate(texts)), **options).collect()
    )
    return [
        [(f.kind, texts[doc_id][f.start : f.end]) for f in findings]
        for doc_id, findings in rows
    ]


def test_high_confidence_findings_match_regex_reference(spark):
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "to\u212aen",
        "=",
        ": ",
        " ",
        '"',
        "abc",
        "\n\n",
    ]
    fragments += [
        "\U0001f600",
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:19],
        HEX_SECRET[:12],
        HEX_SECRET[:23],
        "user=me",
        "token=token = ",
    ]
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_DOCS,
        *((n, "".join(rng.choices(fragments, k=30))) for n in range(500)),
        (7, HEX_SECRET),
        (7, HEX_SECRET),
    ]
    results = find_secrets(create_documents_df(spark, rows)).collect()
    actual = [
        (doc_id, [f[:3] for f in findings if f.strong]) for doc_id, findings in results
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_high_confidence_spans(body)) for doc_id, body in rows
    )


def test_job_counts_and_hashes_high_confidence_findings(spark, sample_folder):
    def summarize_findings(body: str) -> tuple:
        spans = find_high_confidence_spans(body)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return *counts, sha256(serialized.encode()).hexdigest()

    result_df = jobs.secret_findings(spark, sample_folder)
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    assert to_sorted_rows(result_df.drop("spans")) == sorted(
        (doc_id, *summarize_findings(body)) for doc_id, body in rows
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_low_confidence_findings_require_nearby_complementary_match(spark):
    assert collect_findings(
        spark,
        [
            f"the checksum is {FAKE_SECRET}",
            "user: ada, see https://db.example.org/a",
            f"pwd=hunter22 {FAKE_SECRET}",
            f"é\U0001f600 {FAKE_ACCESS_KEY}\n{FAKE_SECRET}",
            "host=db.example.org; user=ada; pwd=hunter22",
            f"user=ada\n \n{FAKE_SECRET}",
            f"[one]\nuser=ada\n[two]\n{FAKE_SECRET}",
            f"login: ada secret: {FAKE_SECRET}",
        ],
    ) == [
        [],
        [],
        [],
        [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_SECRET)],
        [
            ("host", "host=db.example.org"),
            ("account", "user=ada"),
            ("passphrase", "pwd=hunter22"),
        ],
        [],
        [],
        [("account", "login: ada"), ("assign", f"secret: {FAKE_SECRET}")],
    ]


def test_max_distance_is_exact_at_any_offset(spark):
    cases = [
        (" " * offset + first + " " * distance + second, distance)
        for offset in range(0, 21, 3)
        for distance in (10, 19, 20, 21, 39)
        for first, second in (("user=ada", "pwd=1234"), ("pwd=1234", "user=ada"))
    ]
    findings = collect_findings(spark, [body for body, _ in cases], reach=20)
    assert [len(spans) for spans in findings] == [
        2 * (distance <= 20) for _, distance in cases
    ]


def test_secret_longer_than_max_distance_pairs_with_next_line(spark):
    long_secret = FAKE_SECRET * 30
    assert collect_findings(
        spark, [f"{long_secret}\nuser=ada", f"{long_secret}\n\nuser=ada"]
    ) == [
        [("opaque", long_secret), ("account", "user=ada")],
        [],
    ]


def test_reports_all_findings_in_large_credential_dump(spark):
    assert len(collect_findings(spark, ["user=ada pwd=1234\n" * 20_000])[0]) == 40_000


def test_handles_empty_corpus(spark):
    assert collect_findings(spark, []) == []
