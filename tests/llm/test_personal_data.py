"""All addresses and numbers in this file are synthetic test data."""

import hashlib
import random
import re

from postlens.llm import plans
from postlens.llm.personal_data import (
    CORE_RECOGNIZERS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows
from tests.support import get_physical_plan, rows_of


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19
        and passes_luhn_check(extract_digits(v)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_spans_by_id(found):
    return [
        (doc_id, [(s["kind"], s["start"], s["end"]) for s in spans])
        for doc_id, spans in rows_of(found)
    ]


def test_core_recognizers_match_reference_on_fuzzed_text(spark):
    rng = random.Random(0)
    fragments = [
        *"@@..+-- ()a_🙂\x01\n10",
        "25",
        "256",
        "4111",
        "1111 ",
        "a@b.c",
        "1.2.3.4",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(1_500)]
    rows += [
        (-n, f"+{n} 4111 1111 1111 111{n} 00000000001.2.3.0{n}") for n in range(1, 10)
    ]
    spans_df = find_personal_data(documents(spark, rows), CORE_RECOGNIZERS)
    assert collect_spans_by_id(spans_df) == sorted(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )


def test_detection_validates_checksums_and_scores_by_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 BIC": [("iban", 0.9)],
        "pay DE88 3704 0044 0532 0130 00 BIC": [],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "4111-1111-1111-1111": [("card", 0.8)],
        "4111-1111-1111-1112": [],
        "Order 4111 1111 1111 1111": [("card", 0.6)],
        "version 10.2.3.4": [("ip", 0.5)],
        "10.2.3.4 is the SERVER": [("ip", 1.0)],
        "SSN: 219-09-9999": [("ssn", 0.85)],
        "part 219-09-9999, SSN 666-09-9999": [("ssn", 0.65)],
        "invoice 219-09-9999": [],
        "12345678Z but not 12345678A": [("dni", 0.55)],
        "routing 123456780": [("routing", 0.65)],
        "routing 123456781": [],
        "123456780 or 202-555-0143": [],
        "Téléphone: (202) 555-0143": [("local_phone", 0.65)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
    }
    detections = rows_of(find_personal_data(documents(spark, enumerate(cases))))
    scores = [
        [(span["kind"], span["score"]) for span in spans] for _, spans in detections
    ]
    assert dict(zip(cases, scores)) == cases


def test_handles_edge_cases_long_runs_and_many_spans(spark):
    repeated_emails = "é a@b.cd " * 20_000
    rows = [
        *EDGE_CASE_ROWS,
        (20, "1 " * 200_000),
        (21, "a" * 200_000 + " @"),
        (22, repeated_emails),
    ]
    expected = {
        22: [
            ("email", offset + 2, offset + 8)
            for offset in range(0, len(repeated_emails), 9)
        ]
    }
    assert collect_spans_by_id(find_personal_data(documents(spark, rows))) == sorted(
        (doc_id, expected.get(doc_id, [])) for doc_id, _ in normalize_rows(rows)
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, "🙂 me@10.2.3.4\ufeffand a@b.cd"),
        (2, None),
        (3, "clean"),
        (None, "a@b.cd"),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_personal_data(docs_df, "_", CORE_RECOGNIZERS)
    assert redacted_df.columns == docs_df.columns
    assert rows_of(redacted_df, "doc_id", "text") == [
        (1, "🙂 _\ufeffand _"),
        (2, None),
        (3, "clean"),
    ]


def test_scans_sample_data_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_rows
):
    report_df = plans.scan_personal_data(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
    for (doc_id, text), row in zip(
        sorted(sample_rows), rows_of(report_df), strict=True
    ):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row[-1].startswith(serialized_spans)


def test_handles_empty_input(no_docs):
    assert find_personal_data(no_docs, CORE_RECOGNIZERS).count() == 0
