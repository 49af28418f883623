"""Sample a corpus to match target token shares across several properties at once.

Documents are aggregated into cells, one per combination of property values. Iterative
proportional fitting (raking) then scales the cell weights to each property's targets in turn.
A cell's weight, capped at 1, is the sampling probability of each of its documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    xxhash64,
)

from tripgauge.functions.columns import evaluate_once
from tripgauge.llm.frames import (
    ROW_KEY,
    filter_by_row_keys,
    keyed,
    matches,
    row_key,
    materialise,
    text_or_empty,
    words,
)
from tripgauge.operators.skew import salted_lookup_join

_SWEEPS_PER_PASS = 3
# Keeps weights finite when a value's target exceeds the tokens available in the corpus.
_MAX_WEIGHT = 1e6


@dataclass(frozen=True, eq=False)
class Margin:
    """A document property and the target share of sampled tokens for each of its values.

    ``value`` defaults to the column ``name`` and is compared as a string. ``shares`` are relative;
    unlisted values, including null, get a share of zero. Without ``shares``, each value, including
    null, gets a share proportional to its token count raised to ``exponent``: 1 preserves the
    corpus distribution and 0 makes it uniform.
    """

    name: str
    value: Column | None = None
    shares: Mapping[str, float] | None = None
    exponent: float = 0.5

    def __post_init__(self) -> None:
        if self.shares is not None and min(self.shares.values(), default=-1) < 0:
            raise ValueError(f"the shares of {self.name} must not be empty or negative")

    def text(self) -> Column:
        return (col(self.name) if self.value is None else self.value).cast("string")


@dataclass(frozen=True, eq=False)
class Mixture:
    """Target margins for a sample containing ``token_share`` of the corpus's tokens.

    ``tokens`` gives a document's size and defaults to its word count. Raking stops when no
    probability has a relative change above ``tolerance``, or with a warning after ``max_sweeps``.
    """

    margins: Sequence[Margin]
    token_share: float = 0.5
    tokens: Column | None = None
    seed: int = 0
    tolerance: float = 0.002
    max_sweeps: int = 30

    def __post_init__(self) -> None:
        if not (self.margins and 0 < self.token_share <= 1 and self.max_sweeps > 0):
            raise ValueError(
                "need a margin, a sweep and a token share above 0 and at most 1"
            )


def balanced_mixture(topics: int = 8) -> Mixture:
    """Return a mixture of half the tokens that upweights small sources, languages and topics."""
    topic = Margin("topic", keyword_topic(text_or_empty(), topics), exponent=0.8)
    return Mixture(
        [Margin("source", exponent=0.5), Margin("lang", exponent=0.8), topic]
    )


def keyword_topic(text: Column, topics: Column) -> Column:
    """Return the hash bucket of a text's keyword, as a topic for corpora without topic labels.

    The keyword is the most frequent word of six or more letters, with ties broken by hash.
    Returns null if the text has no such word.
    """

    def most_frequent(sorted_hashes: Column) -> Column:
        def is_run_start(pos: Column) -> Column:
            return ~get(sorted_hashes, pos).eqNullSafe(get(sorted_hashes, pos - 1))

        def get_longest_run_hash(run_starts: Column) -> Column:
            runs = transform(
                run_starts,
                lambda pos, i: struct(get(run_starts, i + 1) - pos, pos.alias("at")),
            )
            return get(sorted_hashes, array_max(runs)["at"])

        positions = sequence(lit(0), size(sorted_hashes))
        return evaluate_once(F.filter(positions, is_run_start), get_longest_run_hash)

    hashes = transform(matches(lower(text), r"\p{L}{6,}"), lambda word: xxhash64(word))
    return pmod(evaluate_once(sort_array(hashes), most_frequent), lit(topics))


def flag_sampled_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per document: ``doc_id``, ``cell`` (a struct of the margin values),
    ``n_tokens``, ``probability`` and ``sampled``.

    Sampling is without replacement, so a value whose target exceeds its available tokens is
    included in full and the sample is smaller than requested. Selection uses a hash of the seed,
    id and text, so it is deterministic and duplicate rows get the same result. Null and empty
    texts have no tokens and use their cell's probability; a cell without tokens has probability
    0. Other columns are ignored.
    """
    return _compute_sample_flags(docs, mixture).drop(*ROW_KEY)


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows sampled by `flag_sampled_documents`, with all their columns."""
    return filter_by_row_keys(
        keyed(docs, *_margin_input_columns(mixture)),
        _compute_sample_flags(docs, mixture).where("sampled"),
    )


def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Fit a ``probability`` per ``cell``, given one row per ``cell`` with positive ``tokens``."""
    fitted = _with_targets(cells, mixture).withColumn(
        "weight", lit(float(mixture.token_share))
    )
    probability = least("weight", lit(1.0))
    not_converged = (
        F.abs(probability - col("previous")) > mixture.tolerance * probability
    )
    for sweep in range(1, mixture.max_sweeps + 1):
        fitted = fitted.withColumn("previous", probability)
        for index, margin in enumerate(mixture.margins):
            expected = F.sum(probability * col("tokens")).over(_margin_window(margin))
            scale = coalesce(try_divide(col("targets")[index], expected), lit(0.0))
            weight = least(col("weight") * scale, lit(_MAX_WEIGHT))
            fitted = fitted.withColumn("weight", weight)
        if sweep % _SWEEPS_PER_PASS == 0 or sweep == mixture.max_sweeps:
            fitted = materialise(fitted)
            if fitted.where(not_converged).isEmpty():
                break
    else:
        warnings.warn(
            f"raking has not settled after {mixture.max_sweeps} sweeps", stacklevel=2
        )
    return fitted.select("cell", probability.alias("probability"))


def _compute_sample_flags(docs: DataFrame, mixture: Mixture) -> DataFrame:
    tokens = size(words(text_or_empty())) if mixture.tokens is None else mixture.tokens
    variate = (
        shiftrightunsigned(xxhash64(lit(mixture.seed), "doc_id", "text"), 11) / 2**53
    )
    profiles = materialise(
        docs.select(
            *row_key(*_margin_input_columns(mixture)),
            "doc_id",
            struct(*(m.text().alias(m.name) for m in mixture.margins)).alias("cell"),
            greatest(tokens.cast("bigint"), lit(0)).alias("n_tokens"),
            variate.alias("lot"),
        )
    )
    cells = (
        profiles.groupBy("cell")
        .agg(F.sum("n_tokens").alias("tokens"))
        .where("tokens > 0")
    )
    probability = coalesce("probability", lit(0.0))
    return salted_lookup_join(
        profiles, rake(materialise(cells), mixture), ["cell"], "left"
    ).select(
        *ROW_KEY,
        "doc_id",
        "cell",
        "n_tokens",
        probability.alias("probability"),
        (col("lot") < probability).alias("sampled"),
    )


def _with_targets(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``targets``: for each margin, the target token count for the cell's value."""
    targets = []
    for margin in mixture.margins:
        value = col("cell")[margin.name]
        value_totals = cells.groupBy(value.alias("value")).agg(
            F.sum("tokens").alias("tokens")
        )
        share_sum = F.sum(_target_share(margin, col("value"), col("tokens")))
        total_tokens, total_shares = value_totals.agg(
            F.sum("tokens"), share_sum
        ).first()
        per_share = (
            mixture.token_share * total_tokens / total_shares if total_shares else 0.0
        )
        targets.append(
            per_share
            * _target_share(margin, value, F.sum("tokens").over(_margin_window(margin)))
        )
    return cells.withColumn("targets", array(*targets))


def _target_share(margin: Margin, value: Column, tokens: Column) -> Column:
    if margin.shares is None:
        return F.pow(tokens, float(margin.exponent))
    share_map = map_from_arrays(
        lit(list(map(str, margin.shares))),
        lit(list(map(float, margin.shares.values()))),
    )
    return coalesce(try_element_at(share_map, value), lit(0.0))


def _margin_window(margin: Margin) -> Window:
    return Window.partitionBy(col("cell")[margin.name])


def _margin_input_columns(mixture: Mixture) -> list[str]:
    return [margin.name for margin in mixture.margins if margin.value is None]
