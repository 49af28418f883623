import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows, make_df, collect_rows
from tripgauge.llm.binomial import lower_tail_p_value
from tripgauge.llm.quality import drop_rejected, evaluate_documents

LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_signals(text):
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_low_quality_text(seed):
    """Generate synthetic text with a high symbol-to-word ratio."""
    return generate_text(seed, 60).replace(" ", "### ")


def test_lower_tail_p_value_matches_exact_binomial_tail(spark):
    cases = [
        (0, 1),
        (0, 86),
        (1, 21),
        (3, 200),
        (21, 500),
        (430, 10_000),
        (5, 100),
        (9, 9),
    ]
    p_value = lower_tail_p_value(col("k"), col("n"), 0.05)
    for k, n, actual in collect_rows(
        make_df(spark, "k bigint, n bigint", cases).select("*", p_value)
    ):
        exact_tail = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(
            float(exact_tail) if 20 * k < n else 1.0, rel=1e-8
        )


def test_only_base_check_applies_without_labels(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        generate_text(3, 50),
        generate_text(4, 49),
        half_repeated,
        "a a a a",
        "a b c a b c",
        "x\n \nx\n \nX|",
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            generate_low_quality_text(5),
            generate_text(6, 40_000),
            "to be " * 40_000,
        ]
    )
    docs = documents(spark, [(*row, None) for row in rows], ", lang string")
    result_df = evaluate_documents(docs, make_df(spark, LABELS_SCHEMA, [])).select(
        "doc_id", *BASE_SIGNAL_COLUMNS, "kept"
    )
    expected = [(doc_id, *reference_base_signals(text)) for doc_id, text in rows]
    assert_rows(result_df, [(*row, not row[-1]) for row in expected])


def test_thresholds_apply_only_when_validated_on_holdout(spark):
    # Good documents in the "code" stratum often look low quality, and "rare" has too few labels.
    strata = ["en"] * 400 + [None] * 300 + ["code"] * 200 + ["rare"] * 30
    low_quality_ids = {n for n in range(len(strata)) if n % 5 == 0}
    good_outlier_ids = {
        n for n, stratum in enumerate(strata) if stratum == "code" and n % 5 == 1
    }
    rows = [
        (
            n,
            (
                generate_low_quality_text(n)
                if n in low_quality_ids | good_outlier_ids
                else generate_text(n, 60)
            ),
            stratum,
        )
        for n, stratum in enumerate(strata)
    ]
    label_rows = [(n, int(n not in low_quality_ids)) for n in range(50, len(rows))]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*label_rows, (None, 1), (1, None), (51, 0), label_rows[3]],
    )
    docs = documents(spark, [*rows, rows[1]], ", lang string")

    accepted = drop_rejected(docs, labels_df)
    assert accepted.columns == docs.columns
    accepted = Counter(doc_id for (doc_id,) in collect_rows(accepted.select("doc_id")))
    rejected_ids = set(range(len(rows))) - set(accepted)
    assert accepted[1] == 2
    assert {n for n in rejected_ids if strata[n] != "code"} == {
        n for n in low_quality_ids if n < 700
    }
    assert len(rejected_ids & good_outlier_ids) <= 0.05 * 160
