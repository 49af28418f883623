"""Redact PII and the terms that could be used to re-identify it.

The protected entities are the values that `pii_patterns` finds. Masking one is not enough if a
co-occurring term rarely appears anywhere else. Using document frequencies over the whole corpus,
an entity c has information content ``IC(c) = -log P(c)``, of which a term t discloses
``PMI(c, t) = log(P(c | t) / P(c))``. In documents that mention c, a term that discloses too large
a share is generalised to its prefix, or fully masked if even that might disclose too much.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    explode,
    format_string,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from tripgauge.functions.columns import evaluate_once
from tripgauge.llm.frames import matches, materialise, text_or_empty
from tripgauge.llm.pii_patterns import find_mentions, contains_pii, locate_matches
from tripgauge.operators.skew import salted_lookup_join, aggregate_for_skew_join

TERM_KIND = "term"

_TERM_PATTERN = r"\p{L}[\p{L}\p{M}]*+"
_STEM_LENGTH = 3
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


def sanitise(docs: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Return one row per document: ``doc_id``, ``spans`` and the ``sanitised`` text.

    A span has ``start``, exclusive ``end`` (in code points) and ``kind``: email, ip, card, phone
    or term. A term is masked if it discloses more than ``max_disclosure`` of an entity's
    information content, regardless of its position and even if no other text mentions that
    entity. Each duplicate counts as a document. Entities become ``[EMAIL]`` and so on, and terms
    become ``abc*`` or ``[TERM]``.

    Documents without an entity are unchanged, and null text is treated as empty. Spans of
    different kinds may overlap. Duplicate rows each get a result, regardless of ``doc_id``. Other
    columns are ignored.
    """
    if not 0 < max_disclosure < 1:
        raise ValueError("max_disclosure is a share between 0 and 1")
    corpus = docs.select("doc_id", text_or_empty().alias("text"))
    digest = unhex(sha2("text", 256))
    texts = materialise(
        corpus.where(contains_pii(col("text")))
        .groupBy("text")
        .agg(count("*").alias("copies"))
        .withColumns({"text_id": monotonically_increasing_id(), "digest": digest})
    )
    mentions = materialise(find_mentions(texts))
    frequencies = materialise(
        corpus.select(_explode_distinct_terms())
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    limit = _DisclosureLimit(corpus.count(), max_disclosure)
    terms = materialise(_find_disclosive_terms(texts, mentions, frequencies, limit))

    redacted = texts.join(_build_edits(texts, mentions, terms), "text_id").select(
        "digest",
        transform("edits", lambda edit: edit.dropFields("hidden_to", "mask")).alias(
            "spans"
        ),
        _apply_edits(col("text"), col("edits")).alias("sanitised"),
    )
    return salted_lookup_join(
        corpus.withColumn("digest", digest), redacted, ["digest"], "left"
    ).select(
        "doc_id",
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
        coalesce("sanitised", "text").alias("sanitised"),
    )


@dataclass(frozen=True)
class _DisclosureLimit:
    documents: int
    share: float

    def exceeded(self, cooccurrences: Column, doc_freq_col: str) -> Column:
        """Check ``PMI > share * IC``, given the co-occurrence count and term document frequency.

        To discount chance co-occurrences, ``P(c | t)`` is smoothed towards ``P(c)``. The weight is
        the largest at which a term seen only with the entity still exceeds the limit, for any
        corpus size.
        """
        prior = col("with_entity") / max(1, self.documents)
        weight = (1 - self.share) / self.share
        posterior = (cooccurrences + weight * prior) / (col(doc_freq_col) + weight)
        return posterior > F.pow(prior, 1 - self.share)

    def within_reach(self, doc_freq_col: str) -> Column:
        """Check whether the limit is exceeded at the maximum possible co-occurrence count."""
        return self.exceeded(least("with_entity", doc_freq_col), doc_freq_col)


def _explode_distinct_terms() -> Column:
    terms = transform(
        array_distinct(matches(col("text"), _TERM_PATTERN)), lambda term: lower(term)
    )
    return explode(array_distinct(terms)).alias("term")


def _collect_entities_per_text(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Collect each text's ``entities`` with their document frequencies.

    Entities mentioned in exactly the same texts have the same statistics and are merged, so that
    a long address list does not multiply the number of entity-term pairs.
    """
    value = regexp_replace(lower("match"), r"(?<=[0-9])[\x20()-]++(?=[0-9])", "")
    distinct_mentions = materialise(
        mentions.select("text_id", "kind", value.alias("value"))
        .distinct()
        .join(texts.select("text_id", "copies"), "text_id")
    )
    entities = aggregate_for_skew_join(
        distinct_mentions,
        ["kind", "value"],
        bit_xor(xxhash64("text_id")).alias("entity"),
        F.sum("copies").alias("with_entity"),
    )
    return (
        salted_lookup_join(distinct_mentions, entities, ["kind", "value"])
        .groupBy("text_id")
        .agg(collect_set(struct("entity", "with_entity")).alias("entities"))
    )


def _find_disclosive_terms(
    texts: DataFrame,
    mentions: DataFrame,
    frequencies: DataFrame,
    limit: _DisclosureLimit,
) -> DataFrame:
    """Return the ``text_id``, ``term`` and replacement ``mask`` for each term to redact."""
    text_entities = materialise(
        texts.join(_collect_entities_per_text(texts, mentions), "text_id")
    )
    text_terms = text_entities.select(
        "text_id", "copies", "entities", _explode_distinct_terms()
    )
    candidates = materialise(
        salted_lookup_join(text_terms, frequencies, ["term"])
        .select("text_id", "copies", "term", "with_term", inline("entities"))
        .where(limit.within_reach("with_term"))
    )
    pair_counts = aggregate_for_skew_join(
        candidates,
        ["entity", "term", "with_entity", "with_term"],
        F.sum("copies").alias("together"),
    )
    disclosive = pair_counts.where(limit.exceeded(col("together"), "with_term"))

    # A stem's document frequency is at least that of its most common term, bounding its disclosure.
    stem = left("term", lit(_STEM_LENGTH))
    stems = aggregate_for_skew_join(
        frequencies.withColumn("stem", stem),
        ["stem"],
        F.max("with_term").alias("with_stem"),
    )
    is_stem_unsafe = bool_or(limit.within_reach("with_stem"))
    mask = when(is_stem_unsafe, f"[{TERM_KIND.upper()}]").otherwise(
        concat(stem, lit("*"))
    )
    stemmed = salted_lookup_join(
        materialise(disclosive.withColumn("stem", stem)), stems, ["stem"]
    )
    return (
        salted_lookup_join(
            candidates,
            stemmed.select("entity", "term", "with_stem"),
            ["entity", "term"],
        )
        .groupBy("text_id", "term")
        .agg(mask.alias("mask"))
    )


def _build_edits(texts: DataFrame, mentions: DataFrame, terms: DataFrame) -> DataFrame:
    """Return sorted spans per text, each with its mask and the maximum end of preceding spans."""
    term_spans = (
        locate_matches(texts.join(terms, "text_id", "left_semi"), _TERM_PATTERN)
        .withColumn("term", lower("match"))
        .join(terms, ["text_id", "term"])
        .select("text_id", "start", "end", lit(TERM_KIND).alias("kind"), "mask")
    )
    entity_spans = mentions.select(
        "text_id",
        "start",
        "end",
        "kind",
        format_string("[%s]", upper("kind")).alias("mask"),
    )
    span_window = Window.partitionBy("text_id").orderBy("start", "end", "kind")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    is_entity = col("kind") != TERM_KIND
    max_entity_end = F.max(when(is_entity, col("end")).otherwise(0)).over(
        Window.partitionBy("text_id").orderBy("start")
    )
    edit = struct("start", "end", "kind", "hidden_to", "mask")
    return (
        entity_spans.union(term_spans)
        .withColumn("needed", is_entity | (col("end") > max_entity_end))
        .where("needed")
        .withColumn("hidden_to", coalesce(F.max("end").over(preceding_window), lit(0)))
        .groupBy("text_id")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Replace spans with their masks, slicing UTF-32 to avoid rescanning for each offset."""

    def redact(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def render_edit(edit: Column) -> Column:
            segment = concat(slice_text(edit["hidden_to"], edit["start"]), edit["mask"])
            return when(edit["end"] > edit["hidden_to"], segment)

        suffix = slice_text(array_max(edits["end"]), length(text))
        return concat_ws("", transform(edits, render_edit), suffix)

    return evaluate_once(encode(text, "UTF-32"), redact)
