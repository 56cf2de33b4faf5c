"""All addresses, numbers and keys in this file are synthetic or are published test values."""

import hashlib
import random
import re
from collections import Counter

from grantscope.llm import jobs
from grantscope.llm.pii import CORE_RECOGNIZERS, detect_pii, redact
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support.results import to_multiset, get_physical_plan

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (i % 2 + 1), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def found_plainly(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts, **options):
    detections = (
        detect_pii(create_documents_df(spark, enumerate(texts)), **options)
        .toArrow()
        .sort_by("doc_id")
    )
    return detections["spans"].to_pylist()


def test_core_recognizers_match_reference_detectors(spark):
    rng = random.Random(3)
    fragments = [
        *"@@..-+ ()_é🙂\n",
        "a@b.c",
        "x",
        "10.0.0.1",
        "256",
        "007",
        CARD_NUMBER,
        "+1 555 0100 22",
        " order ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(600)),
    ]
    detections = detect_spans(spark, texts, recognizers=CORE_RECOGNIZERS)
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in row]
        for row in detections
    ]
    assert actual == list(map(found_plainly, texts))
    assert {span["kind"] for row in detections for span in row} == set(
        REFERENCE_DETECTORS
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        f"it is {CARD_NUMBER}": [("card", 0.85)],
        f"my VISA is {CARD_NUMBER}": [("card", 1.0)],
        f"order {CARD_NUMBER}": [("card", 0.6)],
        "my card is 4111 1111 1111 1112": [],
        "to GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.9)],
        "iban GB82 WEST 1234 5698 7654 33": [],
        "SSN: 123-45-6789": [("ssn", 0.75)],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "(202) 555-0143 is my phone": [("telephone", 0.75)],
        "saxophone 202-555-0143": [],
        f"phone{' ' * 40}202-555-0143": [],
        'token = "0123456789abcdef0123456789abcdef"': [("secret", 0.65)],
        "commit 0123456789abcdef0123456789abcdef": [],
    }
    assert [
        [(span["kind"], span["score"]) for span in row]
        for row in detect_spans(spark, cases)
    ] == list(cases.values())


def test_redacts_overlapping_spans_once_and_preserves_other_text(spark):
    cases = [
        (1, f"é🙂 a@b.example,10.0.0.1\n{CARD_NUMBER}", "é🙂 [EMAIL],[IP]\n[CARD]"),
        (
            2,
            "to root@10.0.0.1.example or +1.202.55.143 22 then",
            "to [EMAIL] or [PHONE] then",
        ),
        *[(None, "a@b.example", "[EMAIL]")] * 2,
        *((3, text, text) for text in EDGE_CASE_TEXTS),
    ]
    redacted_df = redact(create_documents_df(spark, [case[:2] for case in cases]))
    assert to_multiset(redacted_df) == to_multiset(
        create_documents_df(spark, [case[::2] for case in cases])
    )
    assert "Python" not in get_physical_plan(redacted_df)


def test_redaction_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 300_000,
    ]
    texts = [*long_runs, "a@" + "b." * 100_000 + "c", "é a@b.example" * 20_000]
    redacted = (
        redact(create_documents_df(spark, enumerate(texts)))
        .toArrow()
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert redacted == [*long_runs, "[EMAIL]", "é [EMAIL]" * 20_000]


def test_empty_input_returns_no_spans(spark):
    assert detect_spans(spark, []) == []


def test_redacts_spans_at_any_offset_in_multibyte_text(spark):
    texts = [
        f"{'é🙂 ' * 200:.{size}} a@b.example {'é' * size} 10.0.0.1{'é' * size}"
        for size in range(240, 270)
    ]
    redacted = (
        redact(create_documents_df(spark, enumerate(texts)))
        .toArrow()
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert redacted == [
        text.replace("a@b.example", "[EMAIL]").replace("10.0.0.1", "[IP]")
        for text in texts
    ]


def test_pii_job_counts_digests_and_spans_match_reference(spark, tmp_path):
    rng = random.Random(8)
    iban = "GB82 WEST 1234 5698 7654 32"
    fragments = [
        *"@.-+ (é🙂\n",
        "a@b.c",
        "10.0.0.1",
        "256",
        CARD_NUMBER,
        "+1 555 0100 22",
        f",{iban},",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "10.0.0.1@b.c",
        *("".join(rng.choices(fragments, k=15)) for _ in range(200)),
    ]
    records = [*enumerate(texts), *[(None, texts[-1])] * 2]
    create_documents_df(spark, records).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def format_spans(spans):
        return ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )

    def build_expected_report(text):
        core_spans = found_plainly(text)
        iban_spans = [
            ("iban", *match.span()) for match in re.finditer(iban, text or "")
        ]
        counts = (
            sum(span[0] == kind for span in core_spans) for kind in REFERENCE_DETECTORS
        )
        return (
            *counts,
            hashlib.sha256(format_spans(core_spans).encode()).hexdigest(),
            format_spans(core_spans + iban_spans),
        )

    expected = Counter(
        (doc_id, *build_expected_report(text)) for doc_id, text in records
    )
    assert to_multiset(jobs.report_personal_data(spark, tmp_path)) == expected
