"""Regex patterns for detecting PII, and helpers for locating their matches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exists,
    forall,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    split,
    struct,
    substr,
    when,
    zip_with,
)

from tripgauge.functions.columns import evaluate_once
from tripgauge.llm.frames import matches


@dataclass(frozen=True)
class PiiPattern:
    """A PII regex whose matches must also pass ``is_valid``.

    ``telltale`` is a substring present in every match, used to prefilter texts.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    telltale: str = ""


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, from_end: Column) -> Column:
            weighted = substr(digits, -from_end, lit(1)).cast("int") * (
                2 - from_end % 2
            )
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(13, 19), checksum % 10 == 0)

    return evaluate_once(_extract_digits(match), passes_luhn)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect the matches. They prevent quadratic
# backtracking and stack overflows on very long runs of letters or digits.
PII_PATTERNS = (
    PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        "@",
    ),
    PiiPattern(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        ".",
    ),
    PiiPattern("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    PiiPattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, "+"),
)


def contains_pii(text: Column) -> Column:
    conditions = (
        text.contains(kind.telltale)
        & exists(matches(text, kind.pattern), kind.is_valid)
        for kind in PII_PATTERNS
    )
    return reduce(or_, conditions)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return all valid PII matches, with the `locate_matches` columns plus ``kind``."""
    mentions_by_kind = (
        locate_matches(texts.where(col("text").contains(kind.telltale)), kind.pattern)
        .where(kind.is_valid(col("match")))
        .withColumn("kind", lit(kind.name))
        for kind in PII_PATTERNS
    )
    return reduce(DataFrame.union, mentions_by_kind)


def locate_matches(texts: DataFrame, pattern: str) -> DataFrame:
    """Return ``text_id``, ``match``, ``start`` and exclusive ``end`` (in code points) per match.

    No built-in function returns all match offsets, so they are computed as running sums over the
    lengths of the matches and the gaps between them.
    """
    text = col("text")
    segments = zip_with(
        split(text, pattern),
        matches(text, pattern),
        lambda gap, match: struct(length(gap).alias("gap"), match.alias("match")),
    )
    match_window = Window.partitionBy("text_id").orderBy("number")
    end = F.sum(col("gap") + length("match")).over(match_window).cast("int")
    return (
        texts.select("text_id", posexplode(segments).alias("number", "piece"))
        .select("text_id", "number", "piece.*")
        .dropna()
        .withColumn("end", end)
        .select(
            "text_id", "match", (col("end") - length("match")).alias("start"), "end"
        )
    )
