"""Tests for the LLM jobs on sample and empty tables."""

import html
import re
import struct
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.test_embedding_dedup import reference_embedding_groups
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_pii import REFERENCE_PII_PATTERNS, reference_spans
from tests.llm.test_quality import BASE_SIGNAL_COLUMNS, reference_base_signals
from tests.llm.test_simhash import reference_simhash_groups
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.llm.test_tokens import load_reference_tokenizer
from tests.support import assert_rows, collect_rows
from tripgauge import cli, llm
from tripgauge.llm import queries
from tripgauge.llm.sql import LINE_DEDUPLICATED_TEXTS

JOBS = cli.find_jobs(llm)


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def table(folder, name, *columns):
    return collect_rows(
        pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


def test_simhash_dedup_returns_hex_fingerprints(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_simhash_groups(texts)
    ]
    assert_rows(queries.simhash_dedup(spark, sample_dir), expected)


def test_suffix_dedup_removes_duplicate_substrings(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            num_spans,
            digest(retained_bytes),
        )
        for doc_id, num_bytes, num_spans, retained_bytes in reference_suffix_dedup(
            texts, 200
        )
    ]
    assert_rows(queries.suffix_dedup(spark, sample_dir), expected)


def test_quality_rules_separate_low_and_high_quality_documents(spark, training_dir):
    result_df = queries.quality_rules(spark, training_dir)
    texts = table(training_dir, "documents", "doc_id", "text")
    assert_rows(
        result_df.select("doc_id", *BASE_SIGNAL_COLUMNS),
        [(doc_id, *reference_base_signals(text)) for doc_id, text in texts],
    )
    quality_by_doc_id = dict(table(training_dir, "labels", "doc_id", "quality"))
    rejected_rows = collect_rows(
        result_df.where("not kept and not base_failed").select("doc_id")
    )
    rejected_labels = [quality_by_doc_id.get(doc_id) for (doc_id,) in rejected_rows]
    assert rejected_labels.count(0) >= 10 and rejected_labels.count(1) <= 3


def test_html_extraction_returns_article_text(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    pages = table(sample_dir, "pages", "page_id", "url", "html")
    expected = [(page_id, url, *extract_article(page)) for page_id, url, page in pages]
    assert_rows(queries.html_extraction(spark, sample_dir), expected)


def test_embedding_dedup_matches_brute_force(spark, sample_dir):
    vectors = table(sample_dir, "embeddings", "vec_id", "embedding", "label")
    assert_rows(
        queries.embedding_dedup(spark, sample_dir), reference_embedding_groups(vectors)
    )


def test_pii_spans_are_ordered_by_type_and_start_offset(spark, sample_dir, texts):
    actual = {
        doc_id: fields
        for doc_id, *fields in collect_rows(queries.pii_sanitisation(spark, sample_dir))
    }
    for doc_id, text in texts:
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PII_PATTERNS
        ]
        assert actual[doc_id][:-1] == [*counts, digest(serialized_spans)]
        assert actual[doc_id][-1].startswith(serialized_spans) and bool(
            actual[doc_id][-1]
        ) == bool(serialized_spans)


def test_line_dedup_matches_reference_and_duckdb(spark, sample_dir, texts):
    expected = [
        (doc_id, *counts, digest(deduped_text))
        for doc_id, deduped_text, *counts in reference_line_dedup(texts, max)
    ]
    actual = collect_rows(queries.line_dedup(spark, sample_dir))
    assert_rows(actual, expected)
    relation = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    assert_rows(actual, relation.query("documents", LINE_DEDUPLICATED_TEXTS).fetchall())


def test_bpe_round_trip_matches_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = load_reference_tokenizer(queries.BPE_FILE)

    def compute_expected(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), digest(packed_ids), digest(tokenizer.decode(ids, False))

    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert_rows(
        result_df, [(doc_id, *compute_expected(text)) for doc_id, text in texts]
    )


def test_cli_exposes_all_ten_jobs():
    assert len(JOBS) == 10
    assert (
        cli.build_parser(llm).parse_args(["line_dedup", "in"]).job is queries.line_dedup
    )


@pytest.mark.parametrize("name", JOBS)
def test_jobs_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert_rows(JOBS[name](spark, empty_dir), [])
