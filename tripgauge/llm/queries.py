"""Jobs that run each corpus operator on a directory of tables, returning one row per input row.

Texts and token ids are reported as digests, which makes runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tripgauge.llm.bpe import encode_and_decode
from tripgauge.llm.embedding_dedup import group_by_embedding
from tripgauge.llm.frames import text_or_empty
from tripgauge.llm.html_text import extract_main_text
from tripgauge.llm.line_dedup import drop_duplicate_lines
from tripgauge.llm.mixing import balanced_mixture, flag_sampled_documents
from tripgauge.llm.pii import TERM_KIND, sanitise
from tripgauge.llm.pii_patterns import PII_PATTERNS
from tripgauge.llm.quality import evaluate_documents
from tripgauge.llm.simhash import group_by_simhash
from tripgauge.llm.suffix_dedup import remove_duplicate_substrings
from tripgauge.llm.token_counts import count_tokens, unigram_pieces
from tripgauge.llm.vocabularies import vocabulary_path

BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and flag, balanced by source, language, topic."""
    flagged = flag_sampled_documents(
        read_corpus_table(spark, data_dir), balanced_mixture()
    )
    return flagged.select("doc_id", "cell.*", "n_tokens", "probability", "sampled")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    groups = group_by_simhash(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing duplicate substrings of 200 bytes or more."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and result, with cutoffs calibrated on the labels."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return evaluate_documents(read_corpus_table(spark, data_dir), labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate group among vectors with the same label."""
    return group_by_embedding(read_corpus_table(spark, data_dir, "embeddings"))


def pii_sanitisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans in each document that contain PII or terms that could re-identify it."""
    kinds = [kind.name for kind in PII_PATTERNS]
    return sanitise(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(_format_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(concat_ws(",", *map(_format_spans, kinds)), 256).alias("base_sha256"),
        concat_ws(",", *map(_format_spans, [*kinds, TERM_KIND])).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document for appearing in five or more documents."""
    return drop_duplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using unigram segmentation."""
    pieces = unigram_pieces(spark, vocabulary_path(SENTENCEPIECE_FILE, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, data_dir), pieces)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with BPE and decode it again."""
    path = vocabulary_path(BPE_FILE, tokenizer_dir)
    return encode_and_decode(read_corpus_table(spark, data_dir), path).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(kind: str) -> Column:
    spans = F.filter("spans", lambda span: span["kind"] == kind)
    return transform(
        spans, lambda span: concat_ws(":", lit(kind), span.start, span.end)
    )
