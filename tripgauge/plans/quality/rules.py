"""Data quality jobs: per-rule metrics, warnings and quarantine of rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tripgauge.functions.estimates import error_seconds
from tripgauge.functions.predicates import all_present, positive, is_between
from tripgauge.functions.times import MINUTE, floor_time, utc_date
from tripgauge.operators.pairing import pair_events
from tripgauge.operators.quality import (
    WARN,
    Rule,
    all_violations,
    count_rules,
    first_violation,
)
from tripgauge.operators.skew import HotKeys
from tripgauge.plans.inputs import START_COLUMNS, RideInputs, deliveries
from tripgauge.plans.quality.reconcile import count_pairs_by_rule
from tripgauge.plans.rides import (
    PAIR_COLUMNS,
    RIDE_PAIRING,
    SILVER,
    apply_steps,
    compute_steps,
    labelled_events,
    join_batch_pairs,
    ride_event_log,
    scoring_steps,
    window_rule,
)
from tripgauge.plans.totals import bias_windows, compute_totals
from tripgauge.session import cached, materialize
from tripgauge.sources.files import Source
from tripgauge.streaming.event_log import END_RUN, START_RUN, EventLog
from tripgauge.streaming.sinks import refresh_table
from tripgauge.tables.merge import append_partition
from tripgauge.tables.table import StreamTable, VersionedTable

_ACCEPTED_COMMENT = "Pairs that pass all rules"


def expectation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the checked, failed and kept rows for each of the five quality rules.

    The four drop rules apply to the pairs in sequence. The warning rule checks all bias windows.
    """
    inputs = RideInputs(spark, data_dir)
    starts = inputs.starts.read()
    ends = inputs.ends.read()
    hot_ids = HotKeys.find(starts, ends, RIDE_PAIRING.key)

    def aggregate_hot_keys(starts: DataFrame, ends: DataFrame) -> DataFrame:
        counts = count_pairs_by_rule(starts, ends, hot_ids).drop("ride_id")
        return counts.unionByName(
            compute_totals(starts, ends, hot_ids), allowMissingColumns=True
        )

    metrics = materialize(
        hot_ids.route(starts, ends, _counts_and_totals_by_joining, aggregate_hot_keys)
    )
    drop_counts = metrics.agg(_aggregate_drop_rule_counts())
    warning_counts = count_rules(
        bias_windows(metrics.where("rides > 0")), [window_rule()]
    )
    return drop_counts.select(inline("lines")).unionByName(warning_counts)


def refresh_with_rule_log(
    starts: Source, ends: Source, accepted: VersionedTable, log: VersionedTable
) -> None:
    """Append the new pairs that pass all rules, and log each rule's counts per landing date.

    Each table gets one partition per run and uses the run number as its version. This makes the
    writes idempotent: a crash at any point neither loses nor duplicates counts.
    """
    event_log = ride_event_log(starts, ends, log, date=utc_date("landed_ts"))
    accepted.bind_to(log)
    run_no = event_log.append()
    pairs = event_log.pairs_after(accepted.version or 0, ordered=True)
    append_partition(
        accepted, apply_steps(pairs, scoring_steps()).select(*PAIR_COLUMNS), run_no
    )
    append_partition(log, _count_pairs_after_run(event_log, log.version or 0), run_no)


def expectation_counts_per_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the accepted pairs, and log daily checked and failed counts for each drop rule.

    A pair is assigned to the UTC date on which its last-arriving event landed. Without an
    ``output_dir`` to resume from, the history is replayed with one refresh per day.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    accepted = VersionedTable(
        warehouse, "accepted", _ACCEPTED_COMMENT, SILVER, "run_no"
    )
    log = VersionedTable(
        warehouse, "rule_log", "Rule counts per refresh", partition_by="run_no"
    )
    for sources in deliveries(
        warehouse, bool(output_dir), starts=inputs.starts, ends=inputs.ends
    ):
        refresh_with_rule_log(**sources, accepted=accepted, log=log)
    return (
        log.read()
        .groupBy("delivery_date", "rule_name")
        .agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
    )


def start_warning_rules() -> list[Rule]:
    max_duration_mins = RIDE_PAIRING.max_gap // MINUTE
    return [
        Rule("all_present", all_present(*START_COLUMNS), WARN),
        Rule("positive_estimate", positive("estimate_mins"), WARN),
        Rule(
            "estimate_in_range", is_between("estimate_mins", 0, max_duration_mins), WARN
        ),
    ]


def warn_on_raw_starts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Validate the start stream against rules that report violations but keep every row.

    Each row lists the rules it violates in ``failed_rules``, and the table's rule counts record the
    number of violations per rule.
    """
    inputs = RideInputs(spark, data_dir)
    rules = rules or start_warning_rules()
    table = StreamTable(
        inputs.warehouse(output_dir), "checked_starts", "Starts and their warnings"
    )
    failed_rules = all_violations(rules).alias("failed_rules")
    checked_starts = table.follow(inputs.starts).select(*START_COLUMNS, failed_rules)
    refresh_table(checked_starts, table, rules)
    return table.read()


def quarantine_rejected_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all pairs into accepted and rejected tables.

    Returns the rejected pairs, each with the first rule it failed.
    """
    inputs = RideInputs(spark, data_dir)
    warehouse = inputs.warehouse(output_dir)
    accepted = VersionedTable(warehouse, "accepted_rides", _ACCEPTED_COMMENT, SILVER)
    rejected = VersionedTable(
        warehouse, "rejected_rides", "Pairs with the first rule they fail"
    )

    steps = scoring_steps()
    rule_name = first_violation([step.rule for step in steps]).alias("rule_name")
    pairs = compute_steps(join_batch_pairs(inputs, ordered=False), steps)
    with cached(pairs.select(*PAIR_COLUMNS, rule_name)) as checked_pairs:
        accepted.publish(
            checked_pairs.where(col("rule_name").isNull()).drop("rule_name")
        )
        rejected.publish(checked_pairs.where(col("rule_name").isNotNull()))
    return rejected.read()


def _counts_and_totals_by_joining(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Compute the ``count_pairs_by_rule`` counts and the scored ride totals in a single join."""
    steps = scoring_steps()
    pass_conditions = list(accumulate((~step.rule.violated for step in steps), and_))
    error = when(pass_conditions[-1], error_seconds("estimate_mins", "duration_s"))
    return (
        compute_steps(pair_events(*labelled_events(starts, ends), RIDE_PAIRING), steps)
        .groupBy("city", floor_time("end_ts", MINUTE).alias("end_ts"))
        .agg(
            count("*").alias("pairs"),
            *(
                count_if(cond).alias(step.rule.name)
                for step, cond in zip(steps, pass_conditions)
            ),
            count(error).alias("rides"),
            F.sum(error).alias("error_sum"),
        )
    )


def _aggregate_drop_rule_counts() -> Column:
    """Aggregate ``count_pairs_by_rule`` output into a ``lines`` array, one struct per drop rule."""
    rules = [step.rule for step in scoring_steps()]
    totals = [
        zeroifnull(F.sum(name)) for name in ("pairs", *(rule.name for rule in rules))
    ]
    rule_counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.action).alias("action"),
            checked_count.alias("checked"),
            (checked_count - passed_count).alias("failed"),
            passed_count.alias("kept"),
        )
        for rule, checked_count, passed_count in zip(rules, totals, totals[1:])
    ]
    return array(*rule_counts).alias("lines")


def _count_pairs_after_run(event_log: EventLog, run_no: int) -> DataFrame:
    """Return rule counts for pairs completed after ``run_no``, for each date with a new event."""
    starts, ends = event_log.events_near(run_no)
    counts = count_pairs_by_rule(
        starts.withColumn("start_new", col(START_RUN) > run_no),
        ends.withColumn("end_new", col(END_RUN) > run_no),
        HotKeys.find(starts, ends, RIDE_PAIRING.key),
        by_start=["start_date", "start_new"],
        by_end=["end_date", "end_new"],
    )
    new_starts, new_ends = event_log.events_after(run_no)
    dates = new_starts.select("start_date").union(new_ends.select("end_date"))
    return (
        counts.where("start_new or end_new")
        .unionByName(dates, allowMissingColumns=True)
        .groupBy(greatest("start_date", "end_date").alias("delivery_date"))
        .agg(_aggregate_drop_rule_counts())
        .select("delivery_date", inline("lines"))
    )
