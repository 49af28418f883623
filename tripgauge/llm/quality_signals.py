"""Counts that tell prose from junk, computed within each row by built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tripgauge.functions.columns import evaluate_once
from tripgauge.llm.frames import WORD_CHAR_PATTERN, text_or_empty, words

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


def compute_text_signals(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """The ``carried`` columns and these counts of each text, all zero for a null or empty one.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_capitals``;
    ``n_lines`` with a word; ``n_dup_lines``, those equal to an earlier one; and
    ``n_repeat_words``, the words in three-word windows that occur more than once.
    """
    text = text_or_empty()
    split = docs.select(
        *carried,
        text.alias("text"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    return split.select(
        *split.columns[: len(carried)],
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Sorting brings equal windows together, so long texts cost n log n."""
    starts = sequence(lit(0), size(tokens) - _WINDOW_WORDS)

    def positions(start: Column) -> list[Column]:
        return [start + offset for offset in range(_WINDOW_WORDS)]

    def window(start: Column) -> Column:
        return concat_ws(" ", *(get(tokens, position) for position in positions(start)))

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, rank: Column) -> Column:
            before, after = (get(ordered, rank + step)["0"] for step in (-1, 1))
            return entry["0"].isin(before, after)

        twins = F.filter(ordered, has_twin)
        spans = transform(twins, lambda entry: array(*positions(entry["1"])))
        return size(array_distinct(flatten(spans)))

    ordered = sort_array(arrays_zip(transform(starts, window), starts))
    return when(
        size(tokens) > _WINDOW_WORDS, evaluate_once(ordered, covered)
    ).otherwise(0)
