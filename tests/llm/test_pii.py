"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from creditroll.llm import pii
from creditroll.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, create_documents_df
from tests.support import get_query_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.fit_detector(generate_synthetic_examples(spark))


def run_redaction(spark, detector, texts):
    redacted = collect_by_doc_id(
        pii.redact_pii(create_documents_df(spark, list(texts)), detector), "text"
    )
    return {text: redacted[doc_id] for doc_id, text in enumerate(texts)}


def test_base_spans_match_reference_without_python_udf_or_shuffle(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *" .-+@_()\n1a🎬é",
        "00",
        "256",
        "10.0.0.1",
        "x@y.de",
        "4111 1111 1111 1111",
        "+49 30 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1_500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0000000000001.2.3.4",
        "+1 (202) 555-0143",
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = pii.pii_spans(spark, str(tmp_path))
    assert "Python" not in get_query_plan(result) and "Exchange" not in get_query_plan(
        result
    )
    for row, text in zip(sorted(result.collect()), texts, strict=True):
        base_spans = find_reference_spans(text)
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans


def test_model_detects_pii_missed_by_base_rules(spark, detector):
    expected = {
        "🎬 +1 (314) 555-0132 4242424242424242 \ufeffend": "🎬 <PHONE> <CARD> \ufeffend",
        "Her phone is 2025550143 now": "Her phone is <PHONE> now",
        "ring (202) 555-0188 tomorrow": "ring <PHONE> tomorrow",
        "ask jo.doe [at] example [dot] org first": "ask <EMAIL> first",
        "He was born 12/05/1981, they say": "He was born <BIRTH_DATE>, they say",
        "on file: 078-05-1120.": "on file: <NATIONAL_ID>.",
        "pay to BE68 5390 0754 7034 soon": "pay to <IBAN> soon",
        "seen at 2001:db8::8a2e:370:7334 once": "seen at <IP> once",
        "db_password=Hunter22x9 is set": "db_password=<SECRET> is set",
    }
    assert run_redaction(spark, detector, expected) == expected


def test_non_pii_numbers_and_edge_case_texts_are_unchanged(spark, detector):
    texts = [
        "Your order 2025550143 left on 12/05/2021 at 10:30:15.",
        "Apache License, Version 2.0, build 10.0.19045.300",
        "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 of 1998-2004",
        "ISBN 978-3-16-148410-0 costs 1.299,00 and weighs 4242424242424241 g",
        "Warning: something happened",
        *EDGE_CASE_TEXTS,
    ]
    assert run_redaction(spark, detector, texts) == dict(zip(texts, texts))


def test_precision_and_recall_on_unseen_examples(spark, detector):
    unseen = generate_synthetic_examples(spark, variants=8).subtract(
        generate_synthetic_examples(spark)
    )
    rows = pii.find_pii(unseen, detector, "found").collect()
    recall_hits = [
        any(span.start <= start and end <= span.end for span in row.found)
        for row in rows
        for _, start, end in row.spans
    ]
    precision_hits = [
        span[:3] in row.spans for row in rows for span in row.found if not span.is_base
    ]
    assert sum(recall_hits) > 0.97 * len(recall_hits) > 200
    assert sum(precision_hits) > 0.97 * len(precision_hits) > 200


def test_handles_overlaps_long_runs_and_many_spans(spark, detector):
    long_runs = " ".join(
        ["a" * 200_000, "7" * 200_000, "1 " * 100_000, "x." * 100_000, "@"]
    )
    expected = {
        "via 10.0.0.1@example.com now": "via <EMAIL> now",
        "at +49 30 1234567@example.com now": "at <PHONE><EMAIL> now",
        long_runs: long_runs,
        "é a@example.com " * 20_000: "é <EMAIL> " * 20_000,
    }
    assert list(run_redaction(spark, detector, expected).values()) == list(
        expected.values()
    )


def test_handles_duplicate_rows_column_conflicts_and_empty_input(spark, detector):
    conflicting_columns = dict.fromkeys(["spans", "candidates", "found"], F.lit(1))
    docs = create_documents_df(
        spark, ["a@example.com"] * 2, ids=[None, None]
    ).withColumns(conflicting_columns)
    expected = (None, "<EMAIL>", "en", "web", 7, 1, 1, 1)
    assert pii.redact_pii(docs, detector).collect() == [expected] * 2
    assert pii.redact_pii(create_documents_df(spark, []), detector).collect() == []
