"""Tests for PII detection and redaction. All addresses, numbers and keys in this file are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql.functions import col

from filmlake.llm import pii, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    uses_python_udf,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import values, write_rows


def digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def passes_luhn_check(span: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(digits(span)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span: 13 <= len(digits(span)) <= 19 and passes_luhn_check(span),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 9 <= len(digits(span)) <= 15),
}


def reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_documents_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_find_personal_data_matches_reference_regexes(spark, data_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"..@@+-- _(é😀\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "4111",
        "1111 1111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *(doc["text"] for doc in read_table_rows(data_dir, "documents")),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "found": "clash"}
        for doc_id, text in enumerate(texts)
    ]
    write_rows(
        tmp_path / "documents.parquet", "doc_id long, text string, found string", rows
    )
    result_df = queries.find_personal_data(spark, str(tmp_path))
    actual = result_df.collect()
    assert len(actual) == len(texts) and not uses_python_udf(result_df)
    for row in actual:
        expected = reference_spans(texts[row.doc_id])
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_RULES
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )


def test_find_spans_validates_checksums_and_scores_by_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.7)],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "Visa: 4111 1111 1111 1111": [("card", 1.0)],
        "Visa: 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "1.2.3.4 is the server": [("ip", 1.0)],
        "SSN 123-45-6789": [("ssn", 0.7)],
        "part 123-45-6789": [],
        "SSN 666-45-6789": [],
        "call (202) 555-0143": [("local_phone", 0.6)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        'api_key = "made0up0for0this0test0only"': [("secret", 0.6)],
        'monkey = "made0up0for0this0test0only"': [],
    }
    actual = (
        make_documents_df(spark, expected).select(pii.find_spans(col("text"))).collect()
    )
    assert (
        dict(
            zip(
                expected,
                ([(span.kind, span.score) for span in row[0]] for row in actual),
            )
        )
        == expected
    )


def test_redact_replaces_only_detected_spans(spark):
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 ann@example.org\ufeff or 10.0.0.1": "😀 [EMAIL]\ufeff or [IP]",
        "x@10.0.0.1.example.org, then +4222222222222 ends": "[EMAIL], then [PHONE] ends",
        "BE68 5390 0754 7034 BIC TESTBEBB": "[IBAN] BIC TESTBEBB",
        "AT611904300234573201 EUR 20": "[IBAN] EUR 20",
        "ES91 2100 0418 4502 0005 1332 GB82 WEST 1234 5698 7654 32 BIC": "[IBAN] [IBAN] BIC",
        "é a@b.cd " * 30_000: "é [EMAIL] " * 30_000,
        "7" * 300_000: "7" * 300_000,
        "1 " * 100_000 + "a." * 100_000 + "@": "1 " * 100_000 + "a." * 100_000 + "@",
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, expected), "kind", "start", "ordered"
    )
    redacted_df = pii.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes and not uses_python_udf(redacted_df)
    assert [
        text == expected_text
        for text, expected_text in zip(
            values(redacted_df, "text", by="doc_id"), expected.values()
        )
    ] == [True] * len(expected)
    assert pii.redact(docs_df.limit(0)).collect() == []
