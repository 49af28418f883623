"""Tests for the operators on skewed synthetic data whose hot keys span several salt buckets."""

import pytest

from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, make_df
from tripgauge.llm.components import connected_components
from tripgauge.llm.embedding_dedup import group_by_embedding
from tripgauge.llm.line_dedup import drop_duplicate_lines
from tripgauge.llm.mixing import Margin, Mixture, flag_sampled_documents
from tripgauge.llm.pii import sanitise
from tripgauge.llm.quality import QualityPolicy, drop_rejected
from tripgauge.llm.simhash import drop_near_duplicates
from tripgauge.llm.suffix_dedup import remove_duplicate_substrings
from tripgauge.operators import skew

HOT, OTHERS = range(40), range(40, 120)


@pytest.fixture(autouse=True)
def narrow_lanes(monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_PROBE", 1)
    monkeypatch.setattr(skew, "_ROWS_PER_LANE", 2)


def make_skewed_corpus(spark, make_hot_text):
    rows = [
        *((n, make_hot_text(n)) for n in HOT),
        *((n, generate_text(n, 30)) for n in OTHERS),
    ]
    return documents(spark, rows)


def test_simhash_dedup_keeps_one_document_from_hot_cluster(spark):
    deduplicated_df = drop_near_duplicates(
        make_skewed_corpus(spark, lambda n: generate_text(0, 30))
    )
    assert_rows(deduplicated_df.select("doc_id"), [(n,) for n in [0, *OTHERS]])


def test_line_dedup_keeps_one_occurrence_of_hot_line(spark):
    result_df = drop_duplicate_lines(
        make_skewed_corpus(spark, lambda n: f"{n}\n{generate_text(0, 30)}")
    )
    modified_df = result_df.where("n_dropped > 0").select("doc_id", "text")
    assert_rows(modified_df, [(n, str(n)) for n in HOT[:-1]])


def test_substring_dedup_removes_all_occurrences_of_hot_substring(spark):
    result_df = remove_duplicate_substrings(
        make_skewed_corpus(spark, lambda n: chr(48 + n) + generate_text(0, 80))
    )
    assert_rows(
        result_df.selectExpr("doc_id", "string(kept)"),
        [
            *((n, chr(48 + n)) for n in HOT),
            *((n, generate_text(n, 30)) for n in OTHERS),
        ],
    )


def test_sanitise_redacts_hot_entity_and_its_identifying_term(spark):
    result_df = sanitise(
        make_skewed_corpus(spark, lambda n: f"Zwillfeather 10.0.0.1 #{min(n, 20)}")
    )
    redacted_df = result_df.where("size(spans) > 0").select("doc_id", "sanitised")
    assert_rows(redacted_df, [(n, f"[TERM] [IP] #{min(n, 20)}") for n in HOT])


def test_duplicate_embeddings_are_grouped_regardless_of_signed_zeros(spark):
    duplicate_rows = [(n, [1.0, [0.0, -0.0][n % 2]], 0) for n in HOT]
    rows = [*duplicate_rows, *((n, [0.0, 1.0], n) for n in OTHERS)]
    embeddings_df = make_df(
        spark, "vec_id bigint, embedding array<float>, label int", rows
    )
    groups_df = group_by_embedding(embeddings_df)
    assert_rows(
        groups_df,
        [*((n, 39, 0, n == 0) for n in HOT), *((n, 0, n, True) for n in OTHERS)],
    )


@pytest.mark.parametrize("large", ["web", None])
def test_sampling_probability_is_assigned_to_all_documents_in_hot_source(spark, large):
    rows = [(n, "two words", "books" if n in HOT else large) for n in [*HOT, *OTHERS]]
    uniform_mixture = Mixture([Margin("source", exponent=0)], token_share=0.5)
    flagged_df = flag_sampled_documents(
        documents(spark, rows, ", source string"), uniform_mixture
    )
    assert_rows(
        flagged_df.selectExpr("doc_id", "round(probability, 6)"),
        [*((n, 0.75) for n in HOT), *((n, 0.375) for n in OTHERS)],
    )


@pytest.mark.parametrize("stratum", ["en", None])
def test_quality_thresholds_apply_to_all_documents_in_hot_stratum(spark, stratum):
    rows = [
        (n, generate_text(n, 60) + " " + "#" * 900 * (n in HOT), stratum)
        for n in [*HOT, *OTHERS]
    ]
    labels_df = make_df(
        spark, "doc_id bigint, quality int", [(n, int(n in OTHERS)) for n, *_ in rows]
    )
    policy = QualityPolicy(max_false_rejection=0.2)
    accepted_df = drop_rejected(
        documents(spark, rows, ", lang string"), labels_df, policy
    )
    assert_rows(accepted_df.select("doc_id"), [(n,) for n in OTHERS])


def test_connected_components_labels_star_graph_with_min_node_id(spark):
    star_edges = [(50, n) for n in range(100) if n != 50]
    edges_df = make_df(spark, "a bigint, b bigint", star_edges).repartition(6)
    assert_rows(
        connected_components(edges_df, edges_per_task=40),
        [(n, 0) for n in range(1, 100)],
    )
