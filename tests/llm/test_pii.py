"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
from hashlib import sha256

from paywarden.llm import plans
from paywarden.llm.pii import find_pii, redact_pii
from tests.llm import brute_force
from tests.llm.corpora import documents, read_rows
from tests.support import collect_records, collect_sorted_tuples

CARD = "4111 1111 1111 1111"


def detect_spans(spark, texts):
    records = collect_records(find_pii(documents(spark, list(enumerate(texts)))))
    return [row["spans"] for row in sorted(records, key=lambda row: row["doc_id"])]


def mask_texts(spark, texts):
    return [
        text
        for _, text in collect_sorted_tuples(
            redact_pii(documents(spark, list(enumerate(texts)))), "doc_id", "text"
        )
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    fragments = [
        *"a1.@+ -_()é😀\n",
        "a@b.c",
        "1.2",
        "255.",
        "256",
        "007",
        CARD,
        "+49 30 123456",
        "9" * 12,
        "1.2.3.4",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(2000)),
    ]
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in spans if span["base"]]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == list(map(brute_force.find_base_pii_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    expected = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "GB83 WEST 1234 5698 7654 32": [],
        f"Visa {CARD}": [("card", 1.0)],
        "Visa 4111 1111 1111 1112": [],
        "378282246310005": [],
        "Amex: 378282246310005": [("card", 0.6)],
        "123-45-6789": [],
        "123-45-6789 is my SSN": [("ssn", 0.6)],
        "version 1.2.3.4": [("ip", 0.3)],
        "call 555-010-0199": [("phone", 0.6)],
    }
    actual = [
        [(span["kind"], span["score"]) for span in spans]
        for spans in detect_spans(spark, list(expected))
    ]
    assert dict(zip(expected, actual)) == expected


def test_redacts_only_detected_spans(spark):
    expected = {
        None: None,
        "": "",
        "Version 2.0, é": "Version 2.0, é",
        "\ufeff😀 ann@mail.test\ufeff é 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff é [IP]",
        "10.0.0.1@mail.test!": "[EMAIL]!",
        f"+1 (555) 010-0199 {CARD}.": "[PHONE] [CARD].",
    }
    assert mask_texts(spark, list(expected)) == list(expected.values())


def test_iban_match_excludes_trailing_word_resembling_a_group(spark):
    formatted_ibans = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "ES91 2100 0418 4502 0005 1332",
        "PL61 1090 1014 0000 0712 1981 2874",
        "DE89 3704 0044 0532 0130 00",
        "NO93 8601 1117 947",
    ]
    ibans = [*formatted_ibans, *(iban.replace(" ", "") for iban in formatted_ibans)]
    suffixes = ["", " BIC ABCDEFGH", " EUR 20", " 2024"]
    texts = [iban + suffix for iban in ibans for suffix in suffixes]
    assert mask_texts(spark, [*texts, " ".join(ibans)]) == [
        *(f"[IBAN]{suffix}" for _ in ibans for suffix in suffixes),
        " ".join(["[IBAN]"] * len(ibans)),
    ]


def test_long_texts_avoid_stack_overflow_and_quadratic_runtime(spark):
    non_pii_texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "+1" + "(" * 300_000,
    ]
    assert mask_texts(
        spark, [*non_pii_texts, "a@b" + ".c" * 100_000, "é a@b.c " * 20_000]
    ) == [*non_pii_texts, "[EMAIL]", "é [EMAIL] " * 20_000]


def test_preserves_rows_and_columns(spark):
    input_df = documents(spark, [(1, "a@b.c"), (1, "a@b.c"), (None, None)])
    assert redact_pii(input_df).columns == input_df.columns
    assert collect_sorted_tuples(redact_pii(input_df), "doc_id", "text") == [
        (None, None),
        (1, "[EMAIL]"),
        (1, "[EMAIL]"),
    ]
    assert find_pii(documents(spark, [])).isEmpty()


def test_plan_reports_base_spans_without_python_udfs(spark, sample_dir, capsys):
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        spans = brute_force.find_base_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    report_df = plans.pii_report(spark, sample_dir)
    assert collect_sorted_tuples(report_df.drop("spans")) == sorted(expected)
    report_df.explain()
    assert not {"ArrowEvalPython", "BatchEvalPython", "MapInArrow"} & set(
        capsys.readouterr().out.split()
    )
