"""Tests for PII detection and redaction. All personal data is synthetic."""

import random
import re

import pytest

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows, collect_rows
from tripgauge.llm.pii import sanitise


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        13 <= len(luhn_terms) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def entity_spans(spans):
    return sorted(
        (s["kind"], s["start"], s["end"]) for s in spans if s["kind"] != "term"
    )


def test_pii_spans_match_reference_patterns_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        "😀",
        "1.2",
        "0",
        "255",
        "256",
        "0000007",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4222222222222",
        "+1 (555) 010-9999",
        "10.0.0.1",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)]
    rows = with_edge_case_rows(["a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.2.3.4", *texts])
    actual = collect_rows(sanitise(documents(spark, rows)))
    assert_rows(
        [(doc_id, entity_spans(spans)) for doc_id, spans, _ in actual],
        [(doc_id, sorted(reference_spans(text))) for doc_id, text in rows],
    )


def test_identifying_terms_are_generalised_or_redacted(spark):
    pii_texts = [
        f"\ufeff😀 the Zwillfeather of Marrowby: quill@mail.test, {n}" for n in range(3)
    ]
    clean_texts = [f"the market of {generate_text(n, 5)} mail test" for n in range(40)]
    duplicate_texts = ["the Onlyhere has 10.0.0.1"] * 4
    overlapping_pii_text = "+4222222222222 the end"
    long_text = (
        f"{'a' * 300_000} {'1 ' * 100_000}@ {'7' * 300_000}." + " b@c.de" * 20_000
    )
    texts = [
        *pii_texts,
        *clean_texts,
        *duplicate_texts,
        overlapping_pii_text,
        long_text,
        None,
    ]
    results_by_id = {
        row[0]: row[1:]
        for row in collect_rows(sanitise(documents(spark, enumerate(texts))))
    }

    assert [span["kind"] for span in results_by_id[0][0]] == ["term", "term", "email"]
    assert [results_by_id[n][1] for n in range(len(texts))] == [
        *(f"\ufeff😀 the [TERM] of mar*: [EMAIL], {n}" for n in range(3)),
        *clean_texts,
        *["the [TERM] [TERM] [IP]"] * 4,
        "[PHONE] the [TERM]",
        long_text.replace("b@c.de", "[EMAIL]").replace("a" * 300_000, "[TERM]"),
        "",
    ]


@pytest.mark.parametrize("clean_texts", [1, 300])
def test_redacts_single_occurrence_entity_and_its_identifying_name(spark, clean_texts):
    padding = "is at " * 500
    # The names, addresses and numbers are synthetic test data.
    cases = [
        ("Quillon is at q@mail.test", "[TERM] is at [EMAIL]"),
        ("Brannoch is at +1 (555) 010-9999", "[TERM] is at [PHONE]"),
        ("Vexley is at 4111 1111 1111 1111", "[TERM] is at [CARD]"),
        (f"Oskarn {padding}10.0.0.1", f"[TERM] {padding}[IP]"),
        *[("Nobody is at home", "Nobody is at home")] * clean_texts,
    ]
    result_df = sanitise(documents(spark, enumerate(text for text, _ in cases)))
    assert_rows(
        result_df.select("doc_id", "sanitised"),
        enumerate(expected for _, expected in cases),
    )
