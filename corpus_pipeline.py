"""Build a filtered, deduplicated, balanced and tokenized training corpus from raw documents.

Every stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages except the last preserve the input schema, including any extra columns.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tripgauge.llm.bpe import encode_and_decode
from tripgauge.llm.frames import materialise
from tripgauge.llm.line_dedup import drop_duplicate_lines
from tripgauge.llm.mixing import balanced_mixture, sample_mixture
from tripgauge.llm.quality import drop_rejected
from tripgauge.llm.queries import BPE_FILE, read_corpus_table
from tripgauge.llm.simhash import drop_near_duplicates
from tripgauge.llm.vocabularies import vocabulary_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_rejected(docs, read_corpus_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute ``n_chars`` for modified rows.

    No rows are dropped, even if their text becomes empty.
    """
    packed_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("rest.n_chars"))
    updated_row = (
        col("rest").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        drop_duplicate_lines(packed_df).select(updated_row.alias("row")).select("row.*")
    )


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts all count as duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic. Null is its own category."""
    return sample_mixture(docs, balanced_mixture())


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded``.

    Null text is treated as an empty string.
    """
    return encode_and_decode(docs, vocabulary_path(BPE_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
