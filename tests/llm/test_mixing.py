import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows, evaluate_column, collect_rows
from tripgauge.llm.mixing import (
    Margin,
    Mixture,
    flag_sampled_documents,
    keyword_topic,
    sample_mixture,
)

EXTRA_COLUMNS_DDL = ", source string, lang string, genre string"


def shares(rows, margin, weight_col):
    token_counts = Counter()
    for row in rows:
        token_counts[row.cell[margin]] += row.n_tokens * row[weight_col]
    return {
        value: count / token_counts.total()
        for value, count in token_counts.items()
        if count
    }


def test_sample_matches_all_three_target_marginals(spark):
    rng, rows = random.Random(0), []
    for n in range(12_000):
        source = rng.choice(["web"] * 6 + ["books"] * 2 + ["news"] * 2 + ["spam"])
        lang = rng.choice(["en"] * (6 if source == "web" else 2) + ["fr", None])
        rows.append((n, "word " * rng.randint(5, 30), source, lang, rng.choice("aab")))
    source_targets = {"web": 0.5, "books": 0.3, "news": 0.2}
    margins = [
        Margin("source", shares=source_targets),
        Margin("lang"),
        Margin("genre", exponent=0),
    ]
    docs = documents(spark, rows, EXTRA_COLUMNS_DDL)
    mixture = Mixture(margins, token_share=0.25)
    flagged_rows = (
        flag_sampled_documents(docs, mixture).withColumn("one", lit(1)).collect()
    )

    lang_weights = {
        lang: share**0.5 for lang, share in shares(flagged_rows, "lang", "one").items()
    }
    lang_targets = {
        lang: weight / sum(lang_weights.values())
        for lang, weight in lang_weights.items()
    }
    targets = {
        "source": source_targets,
        "lang": lang_targets,
        "genre": {"a": 0.5, "b": 0.5},
    }
    for margin, target in targets.items():
        assert shares(flagged_rows, margin, "probability") == pytest.approx(
            target, abs=0.002
        )
        assert shares(flagged_rows, margin, "sampled") == pytest.approx(
            target, abs=0.03
        )
    expected_tokens = sum(row.n_tokens * row.probability for row in flagged_rows)
    assert expected_tokens == pytest.approx(
        sum(row.n_tokens for row in flagged_rows) / 4, rel=0.002
    )

    sampled_df = sample_mixture(docs.repartition(2), mixture)
    assert sampled_df.columns == docs.columns
    assert_rows(
        sampled_df.select("doc_id"),
        [(row.doc_id,) for row in flagged_rows if row.sampled],
    )


def test_rare_strata_are_fully_sampled_and_edge_case_rows_use_stratum_probability(
    spark,
):
    rows = [
        (1, "word " * 99_990, "large", None, None),
        (None, None, "large", None, None),
    ]
    rows += [(2, "five words and no more", None, None, None)] * 2 + [
        (3, "", "mute", None, None)
    ]
    mixture = Mixture([Margin("source", exponent=0)], token_share=0.5)
    flagged_df = flag_sampled_documents(
        documents(spark, rows, EXTRA_COLUMNS_DDL), mixture
    )
    expected_probability = 25_000 / 99_990
    assert_rows(
        flagged_df.select("doc_id", "n_tokens", "probability"),
        [
            (1, 99_990, expected_probability),
            (None, 0, expected_probability),
            (2, 5, 1.0),
            (2, 5, 1.0),
            (3, 0, 0.0),
        ],
    )
    assert (
        collect_rows(flagged_df.where("doc_id = 2").select("sampled")) == [(True,)] * 2
    )


def test_texts_with_the_same_keyword_share_a_topic(spark):
    texts = [
        "Gardens, gardens and orchards",
        "the the the GARDENS",
        "orchards",
        *EDGE_CASE_TEXTS,
    ]
    first_topic, same_topic, other_topic, *edge_case_topics = evaluate_column(
        spark, keyword_topic(col("x"), 10**6), "string", texts
    )
    assert first_topic == same_topic != other_topic
    assert set(edge_case_topics) == {None}
