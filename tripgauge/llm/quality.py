"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Labelled documents are split into tuning and holdout sets by a hash of their id. The tuning set
determines, for each rule, the cutoff that best separates good documents from bad. The cutoffs are
then relaxed together over a fixed grid of slack values. Each value is tested per stratum on the
holdout set, using an exact binomial test of the null hypothesis that the false rejection rate
exceeds the limit. Each stratum uses the smallest slack that passes.

The significance level is divided among the strata (Bonferroni correction). Within a stratum the
rejected sets are nested, so going from loose to strict is a fixed-sequence test and needs no
further correction.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lead,
    lit,
    map_from_arrays,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tripgauge.llm.binomial import lower_tail_p_value
from tripgauge.llm.frames import (
    ROW_KEY,
    filter_by_row_keys,
    keyed,
    row_key,
    materialise,
)
from tripgauge.llm.quality_signals import compute_text_signals
from tripgauge.operators.skew import salted_lookup_join

DEFAULT_RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
}

_CUTOFF_STEPS = 200
_SLACK_STEPS = 50


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the quality rules and their calibration.

    With probability ``confidence``, the rules reject at most ``max_false_rejection`` of the good
    documents that pass the base check, simultaneously for all values of the column ``stratum``.

    Each rule is a SQL expression over the `compute_text_signals` columns that gives a score from
    0 (best) to 1 (worst).
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    tuning_percent: int = 25
    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Mapping[str, str] = field(default_factory=DEFAULT_RULES.copy)

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.rules
        ):
            raise ValueError(
                "need a rule, a rate between 0 and 1 and a confidence over one half"
            )


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``stratum``, the `compute_text_signals` columns,
    ``base_failed``, ``cutoffs`` by rule, ``failed_rules`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 is good). A stratum with too few labels to
    validate any cutoff has null ``cutoffs`` and gets only the base check, which null and empty
    texts fail. Null is a separate stratum. Null labels and ids are excluded from tuning and
    calibration, conflicting labels count as good, and duplicate rows count once but each get a
    result. A score equal to its cutoff passes. Other columns are ignored.
    """
    return _apply_quality_rules(docs, labels, policy).drop(*ROW_KEY)


def drop_rejected(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all their columns."""
    return filter_by_row_keys(
        keyed(docs, policy.stratum),
        _apply_quality_rules(docs, labels, policy).where("kept"),
    )


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    base_failed = (col("n_words") < policy.min_words) | (
        100 * col("n_repeat_words") > policy.max_repeat_percent * col("n_words")
    )
    passthrough_cols = [
        "doc_id",
        col(policy.stratum).alias("stratum"),
        *row_key(policy.stratum),
    ]
    signals = materialise(compute_text_signals(docs, *passthrough_cols)).withColumn(
        "base_failed", base_failed
    )

    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(col("quality") == 1).alias("good")).dropna()
    )
    labelled = signals.where("not base_failed").distinct().join(doc_labels, "doc_id")
    is_tuning = pmod(xxhash64("doc_id"), lit(100)) < policy.tuning_percent
    tuned_cutoffs = _tune_cutoffs(labelled.where(is_tuning), policy.rules)
    slack = _calibrate_slack(
        labelled.where(~is_tuning & col("good")), tuned_cutoffs, policy
    )

    cutoffs = {
        name: _relax_cutoff(cutoff, col("slack"))
        for name, cutoff in tuned_cutoffs.items()
    }
    cutoff_map = map_from_arrays(lit(list(cutoffs)), array(*cutoffs.values()))
    failed = [
        when(expr(policy.rules[name]) > limit, name) for name, limit in cutoffs.items()
    ]
    return (
        salted_lookup_join(
            signals.select("*", _stratum_key()), slack, ["stratum_key"], "left"
        )
        .withColumn("cutoffs", when(col("slack").isNotNull(), cutoff_map))
        .withColumn("failed_rules", array_compact(array(*failed)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("stratum_key", "slack")
    )


def _tune_cutoffs(tuning_set: DataFrame, rules: Mapping[str, str]) -> dict[str, float]:
    """Return each rule's cutoff: the midpoint of the score gap that minimises misclassifications.

    A rule that would reject no more bad documents than good ones gets cutoff 1, which all pass.
    """
    buckets = [ceil(expr(score) * _CUTOFF_STEPS) for score in rules.values()]
    rule_buckets = explode(map_from_arrays(lit(list(rules)), array(*buckets)))
    histogram = (
        tuning_set.select(rule_buckets.alias("rule", "step"), "good")
        .dropna()
        .groupBy("rule", "step")
        .agg(F.sum(when(col("good"), -1).otherwise(1)).alias("gain"))
    )
    score_window = Window.partitionBy("rule").orderBy(desc("step"))
    midpoint = (col("step") - 1 + lead("step").over(score_window)) / (2 * _CUTOFF_STEPS)
    best_cutoffs = (
        histogram.select(
            "rule",
            F.sum("gain").over(score_window).alias("gain"),
            midpoint.alias("cutoff"),
        )
        .where("gain > 0 and cutoff is not null")
        .groupBy("rule")
        .agg(F.max(struct("gain", "cutoff"))["cutoff"])
    )
    return dict.fromkeys(rules, 1.0) | dict(map(tuple, best_cutoffs.collect()))


def _calibrate_slack(
    good_docs: DataFrame, tuned_cutoffs: dict[str, float], policy: QualityPolicy
) -> DataFrame:
    """Return the smallest slack per stratum that passes the holdout false rejection test."""
    slack_grid = explode(lit([step / _SLACK_STEPS for step in range(_SLACK_STEPS)]))
    violations = [
        expr(policy.rules[name]) > _relax_cutoff(cutoff, col("slack"))
        for name, cutoff in tuned_cutoffs.items()
    ]
    trials = materialise(
        good_docs.withColumn("slack", slack_grid)
        .groupBy("stratum", "slack")
        .agg(
            count("*").alias("good"),
            count_if(greatest(lit(False), *violations)).alias("rejected"),
        )
    )
    n_strata = max(1, trials.where("slack = 0").count())
    p_value = lower_tail_p_value(
        col("rejected"), col("good"), policy.max_false_rejection
    )
    return materialise(
        trials.where(p_value <= (1 - policy.confidence) / n_strata)
        .groupBy(_stratum_key())
        .agg(F.min("slack").alias("slack"))
    )


def _stratum_key() -> Column:
    """Wrap the stratum in a struct to make a null-safe join key."""
    return struct("stratum").alias("stratum_key")


def _relax_cutoff(cutoff: float, slack: Column) -> Column:
    return cutoff + (1 - cutoff) * slack
