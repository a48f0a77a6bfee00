"""Tests for PII redaction. All addresses, numbers and names are synthetic."""

import random
import re
from hashlib import sha256

from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import documents_df
from tillbook.llm import queries
from tillbook.llm.personal_data import redact_pii


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


# A simple (regex, validator) pair for each PII type.
REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (pii_type, match)
        for pii_type, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if REFERENCE_DETECTORS[pii_type][1](match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_redacted(spark, rows, **options):
    redacted_rows = redact_pii(documents_df(spark, rows), **options).collect()
    return [
        (row.doc_id, list(map(tuple, row.spans)), row.text) for row in redacted_rows
    ]


def test_entity_spans_match_reference_detectors(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_x@",
        "example.com",
        "@",
        ".",
        "-",
        "+",
        " ",
        " ",
        "\n",
        "🛒",
        "é",
        "1",
        "25",
        "256",
        "007",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-0199",
        "30569309025904",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(1500)
    ]
    actual = collect_redacted(spark, rows, min_support=len(rows))
    assert_rows_equal(
        [row[:2] for row in actual],
        [(doc_id, reference_spans(text)) for doc_id, text in rows],
    )


def test_redacts_edge_case_rows_and_overlapping_spans(spark):
    long_prefix = "x" * 300_000 + " " + "1 " * 200_000 + "and "
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "\ufeff🛒 a@b.c\ufeff, 1.2.3.4!", "\ufeff🛒 [EMAIL]\ufeff, [IP]!"),
        (4, "to me@10.0.0.1 or +30569309025904.", "to [EMAIL] or [PHONE]."),
        (5, "version 1.2.3.400", "version 1.2.3.400"),
        (6, long_prefix + "a@b" + ".c" * 100_000, long_prefix + "[EMAIL]"),
        (7, "é a@b.c " * 20_000, "é [EMAIL] " * 20_000),
        *[(None, "a@b.c", "[EMAIL]")] * 2,
    ]
    actual = collect_redacted(spark, [case[:2] for case in cases])
    assert_rows_equal(
        [(doc_id, text) for doc_id, _, text in actual],
        [(doc_id, text) for doc_id, _, text in cases],
    )


def test_redacts_terms_that_disclose_an_entity(spark):
    correlated_texts = [
        f"The {topic} of Quillon, Tarn: quillon@example.com"
        for topic in ("cat", "hat", "mat", "vat")
    ]
    duplicate_texts = ["The Oriel memo: memo@example.com"] * 4
    clean_texts = [f"The news of {word}" for word in ["Tarn"] * 4 + ["other"] * 88]
    rows = list(enumerate(correlated_texts + duplicate_texts + clean_texts))

    default_results = {
        doc_id: (spans, text) for doc_id, spans, text in collect_redacted(spark, rows)
    }
    assert default_results[0] == (
        [("term", 11, 18), ("email", 26, 45)],
        "The cat of [TERM], Tarn: [EMAIL]",
    )
    assert default_results[4][1] == "The Oriel memo: [EMAIL]"
    # P(address | "Tarn") = 1/2, so the term's disclosure score is 1 - log(2) / log(25) = 0.78.
    low_threshold_results = {
        doc_id: text
        for doc_id, _, text in collect_redacted(spark, rows, disclosure=0.75)
    }
    assert low_threshold_results[0] == "The cat of [TERM], [TERM]: [EMAIL]"
    assert [low_threshold_results[doc_id] for doc_id in range(8, 100)] == clean_texts


def test_empty_input_returns_no_spans(spark):
    assert collect_redacted(spark, []) == []


def test_dataset_spans_match_reference_without_python_udfs(spark, data_dir):
    spans_df = queries.personal_data_spans(spark, data_dir)
    expected = []
    for doc_id, text in collect_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans = reference_spans(text)
        digest = sha256(
            ",".join(
                f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
            ).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == pii_type for span in spans)
                    for pii_type in REFERENCE_DETECTORS
                ),
                digest,
            )
        )
    assert (
        collect_rows(
            spans_df, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
        )
        == expected
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(spans_df))
