"""Feature table registration, primary key validation and freshness checks for the bias windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from tripgauge.functions.times import DAY, MINUTE, period_index, period_start
from tripgauge.operators.keys import find_key_violations
from tripgauge.operators.running import max_before
from tripgauge.plans.bias.batch import backfill_windows
from tripgauge.plans.inputs import RideInputs
from tripgauge.plans.rides import BIAS_DESCRIPTION, BIAS_WINDOW, WINDOW_KEY
from tripgauge.plans.totals import bias_windows, scored_totals
from tripgauge.session import materialize, create_report_df
from tripgauge.tables.catalog import (
    FEATURE_DESCRIPTION_PROPERTY,
    FEATURE_KEYS_PROPERTY,
    InvalidKeyError,
    TableDescription,
    create_external_table,
    describe_table,
    register_features,
)

# A plausible but invalid primary key for the windows: it is duplicated across cities.
TIME_ONLY_KEY = ("window_end",)

_ATTEMPT_SCHEMA = (
    "primary_keys string, row_count bigint, distinct_keys bigint, repeated_keys bigint, "
    "null_key_rows bigint, registered boolean, description string"
)
_REQUEST_SCHEMA = (
    "table_name string, primary_keys string, row_count bigint, null_key_rows bigint, "
    "repeated_keys bigint, outcome string, stored_keys string, stored_description string"
)

# Candidate primary keys for the input tables. Some are expected to be rejected.
INPUT_REQUESTS = (
    "cities:city",
    "cities:market",
    "ride_starts:ride_id",
    "ride_starts:window_end",
    "start_messages:shard,sequence_no",
    "window_bias_gold:window_end",
)


def register_bias_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Register the bias windows as a feature table with a unique, non-null primary key.

    The windows are backfilled unless ``table`` names a catalog table that contains them. Tries the
    window end alone as the key, then the composite key with the city. Returns each attempt's
    validation results and the description stored in the catalog if it succeeded.
    """
    inputs = RideInputs(spark, data_dir)
    table = table or backfill_windows(inputs, inputs.warehouse(output_dir)).name
    attempts = [
        _try_register_key(spark, table, keys) for keys in (TIME_ONLY_KEY, WINDOW_KEY)
    ]
    return create_report_df(spark, attempts, _ATTEMPT_SCHEMA)


def register_existing_tables(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    requests: Sequence[str] = INPUT_REQUESTS,
    description: str | None = None,
) -> DataFrame:
    """Register catalog tables as feature tables by name, without rewriting their data.

    Each request has the form ``table:column,column``. If ``namespace`` is omitted, the input tables
    are registered in a new one. Returns each request's ``outcome`` and the final catalog metadata.
    """
    namespace = namespace or _register_input_tables(RideInputs(spark, data_dir))
    results = []
    for request in requests:
        name, _, keys = request.partition(":")
        table = f"`{namespace}`.`{name}`"
        result = _request_registration(
            spark, table, keys.split(","), description or f"keyed by {keys}"
        )
        results.append((table, {"table_name": name, "primary_keys": keys} | result))
    report = [row | _get_registration(spark, table) for table, row in results]
    return create_report_df(spark, report, _REQUEST_SCHEMA)


def feature_key_violations(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = TIME_ONLY_KEY
) -> DataFrame:
    """Return duplicate keys in the bias windows, with the bias range a lookup could return."""
    windows = bias_windows(scored_totals(RideInputs(spark, data_dir)))
    bias_range = F.min("bias").alias("min_bias"), F.max("bias").alias("max_bias")
    return find_key_violations(windows, keys, *bias_range)


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the latest bias and the longest gap for every city in the cities table.

    Age is relative to the last minute in which a scored ride ended in any city. Window coverage is
    derived from each city's ride end minutes, so the windows themselves are not computed.
    """
    inputs = RideInputs(spark, data_dir)
    end_minute = period_index("end_ts", MINUTE).alias("minute")
    active_minutes = materialize(
        scored_totals(inputs).select("city", end_minute).distinct()
    )
    latest_minute = lit(active_minutes.agg(F.max("minute")).first()[0]).cast("bigint")

    minute = col("minute")
    coverage_end = least(minute + BIAS_WINDOW.panes, latest_minute)
    spans = active_minutes.where(minute < latest_minute).withColumn(
        "covers_to", coverage_end
    )
    spans = max_before(
        spans, ["city"], "minute", "covers_to", "covered_to", DAY // MINUTE
    )
    per_city = spans.groupBy("city").agg(
        F.sum(col("covers_to") - greatest(minute, "covered_to")).alias("window_count"),
        period_start(F.max("covers_to"), MINUTE).alias("newest_window_end"),
        (latest_minute - F.max("covers_to")).alias("age_mins"),
        F.max(greatest(minute - col("covered_to"), lit(0))).alias("longest_gap_mins"),
    )
    cities = inputs.cities.read().select("city")
    return cities.join(per_city, "city", "left").fillna({"window_count": 0})


def _try_register_key(spark: SparkSession, table: str, keys: Sequence[str]) -> dict:
    try:
        report = register_features(spark, table, keys, BIAS_DESCRIPTION)
        description = describe_table(spark, table).properties[
            FEATURE_DESCRIPTION_PROPERTY
        ]
    except InvalidKeyError as error:
        report, description = error.report, None
    outcome = {"registered": report.is_valid, "description": description}
    return {"primary_keys": ",".join(keys)} | asdict(report) | outcome


def _register_input_tables(inputs: RideInputs) -> str:
    """Register three inputs as external tables in a new namespace and return its name."""
    warehouse = inputs.warehouse()
    sources = {
        "cities": inputs.cities,
        "ride_starts": inputs.starts,
        "start_messages": inputs.start_messages,
    }
    for name, source in sources.items():
        metadata = TableDescription(
            source.identity, "An input table", {"origin": "input"}, []
        )
        create_external_table(
            warehouse.spark,
            warehouse.qualify(name),
            source.schema,
            source.file_format,
            metadata,
        )
    return warehouse.namespace


def _request_registration(
    spark: SparkSession, table: str, keys: Sequence[str], description: str
) -> dict:
    if not spark.catalog.tableExists(table):
        return {"outcome": "no_table"}
    if not set(keys) <= set(spark.table(table).columns):
        return {"outcome": "no_column"}
    try:
        report, outcome = (
            register_features(spark, table, keys, description),
            "registered",
        )
    except InvalidKeyError as error:
        report = error.report
        outcome = "null_key" if report.null_key_rows else "repeated_key"
    return asdict(report) | {"outcome": outcome}


def _get_registration(spark: SparkSession, table: str) -> dict:
    properties = (
        describe_table(spark, table).properties
        if spark.catalog.tableExists(table)
        else {}
    )
    return {
        "stored_keys": properties.get(FEATURE_KEYS_PROPERTY),
        "stored_description": properties.get(FEATURE_DESCRIPTION_PROPERTY),
    }
