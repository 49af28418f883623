import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows, collect_rows

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars bigint"
BOILERPLATE_LINE = "This line stands in many documents, and is long enough to go."


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, sample_dir, name, stage):
    edge_case_rows = with_edge_case_rows(
        [generate_text(1, 60), generate_text(2, 50_000)]
    )
    rows = [
        (*row, [None, "en"][n % 2], [None, "a", "b"][n % 3], None)
        for n, row in enumerate(edge_case_rows)
    ]
    docs = documents(spark, rows, EXTRA_COLUMNS_DDL)
    result_df = stage(spark, docs, sample_dir)
    if name == "bpe_encoding":
        assert_rows(result_df.select("doc_id"), [row[:1] for row in rows])
    else:
        assert result_df.dtypes == docs.dtypes
        assert set() < set(collect_rows(result_df)) <= set(collect_rows(docs))


def test_line_dedup_recomputes_n_chars(spark, sample_dir):
    docs = documents(
        spark,
        [(n, f"é{n}\n{BOILERPLATE_LINE}", "en", "a", 64) for n in range(5)],
        EXTRA_COLUMNS_DDL,
    )
    result_df = corpus_pipeline.line_dedup(spark, docs, sample_dir).select(
        "text", "n_chars"
    )
    assert_rows(
        result_df, [*((f"é{n}", 2) for n in range(4)), (f"é4\n{BOILERPLATE_LINE}", 64)]
    )


def test_pipeline_tokenizes_filtered_deduplicated_sample(spark, sample_dir):
    result = collect_rows(
        corpus_pipeline.run(spark, sample_dir).select("n_tokens", "decoded")
    )
    assert 30 < len(result) == len(set(result)) < 150
    assert min(n_tokens for n_tokens, _ in result) > 20


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, sample_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert_rows(stage(spark, documents(spark, [], EXTRA_COLUMNS_DDL), sample_dir), [])
