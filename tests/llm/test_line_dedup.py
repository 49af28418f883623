from collections import defaultdict

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpus import documents, generate_text, with_edge_case_rows
from tests.support import assert_rows
from tripgauge.llm.bloom import might_contain, build_duplicate_filter
from tripgauge.llm.line_dedup import drop_duplicate_lines


def reference_line_dedup(rows, select_canonical_id):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalise(line)]
        return (
            len(normalise(line)) < 40
            or len(doc_ids) < 5
            or doc_id == select_canonical_id(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_merged_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    hashes_df = spark.range(0, 41_000, numPartitions=5).select(
        xxhash64(col("id") % 40_000)
    )
    duplicate_filter = build_duplicate_filter(
        hashes_df, lambda batch: batch[0].to_numpy().view("u8"), 41_000, 4096
    )
    hashes = hashes_df.toArrow()[0].to_numpy().view("u8")
    assert duplicate_filter.nbytes == 4096
    assert might_contain(duplicate_filter, hashes[:1000]).all()
    assert might_contain(duplicate_filter, hashes[1000:40_000]).mean() < 0.01


@pytest.mark.parametrize(
    ("keep", "first_of", "filter_bytes"),
    [("largest", max, 2**20), ("smallest", min, 8)],
)
def test_drops_duplicate_lines_regardless_of_bloom_filter_size(
    spark, keep, first_of, filter_bytes
):
    line_in_five_docs = "é" * 40
    line_in_four_docs = "four " * 10
    short_line = "é" * 39
    mixed_case_line = "Mixed Case " * 5
    texts = [
        "\n".join(
            [
                generate_text(n, 9),
                line_in_five_docs * (n < 5),
                line_in_four_docs * (n < 4),
                short_line,
                f" {mixed_case_line}\r",
                "",
            ]
        )
        for n in range(7)
    ]
    texts += [
        mixed_case_line.upper(),
        f"{mixed_case_line}\n{mixed_case_line}",
        "É" * 40,
    ]
    texts.insert(
        3,
        "\n".join(
            mixed_case_line if n % 2 else generate_text(n + 100, 9)
            for n in range(20_000)
        ),
    )
    rows = [*with_edge_case_rows(texts), (None, mixed_case_line)]
    docs = documents(spark, rows)
    result_df = drop_duplicate_lines(docs, keep=keep, max_filter_bytes=filter_bytes)
    assert result_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    result_df = result_df.select("doc_id", "text", "n_lines", "n_dropped")
    assert_rows(result_df, reference_line_dedup(rows, first_of))
