"""DuckDB common table expressions (CTEs) for pairs, scored rides, windows and parsed messages.

Each job group's ``sql`` module uses these to build reference queries, written for clarity rather
than performance. The tests compare job output against those queries.
"""


def to_utc(column: str) -> str:
    """Return SQL that converts ``column`` to a UTC timestamp, regardless of DuckDB's time zone."""
    return f"make_timestamp(epoch_us({column}))"


RAW_EVENTS = f"""
starts AS (
    SELECT ride_id, {to_utc("start_ts")} AS start_ts, estimate_mins, city,
           {to_utc("landed_ts")} AS landed_ts
    FROM ride_starts),
ends AS (
    SELECT ride_id, {to_utc("end_ts")} AS end_ts, {to_utc("landed_ts")} AS landed_ts FROM ride_ends)"""


def folded(column: str) -> str:
    return f"lower(regexp_replace(trim({column}, ' '), ' +', ' ', 'g'))"


def build_scoring_ctes(
    unit_seconds: int = 60, starts: str = "starts", ends: str = "ends"
) -> str:
    """Build the CTEs ``pairs``, ``scored``, ``window_rides``, ``windows`` and ``closed_windows``."""
    return f"""
pairs AS (
    SELECT ride_id, start_ts, end_ts, estimate_mins, city,
           least(s.landed_ts, e.landed_ts) AS first_landed_ts,
           greatest(s.landed_ts, e.landed_ts) AS arrival_ts,
           epoch_us(start_ts) // 1000000 AS start_epoch,
           epoch_us(end_ts) // 1000000 AS end_epoch,
           end_epoch - start_epoch AS duration_s,
           estimate_mins::BIGINT * {unit_seconds} - duration_s AS error_s,
           CASE WHEN estimate_mins IS NULL OR city IS NULL THEN 0
                WHEN duration_s <= 0 THEN 1
                WHEN abs(error_s) > 60 * {unit_seconds} THEN 3
                ELSE 4 END AS rules_passed
    FROM {starts} s JOIN {ends} e USING (ride_id)
    WHERE end_ts <= start_ts + INTERVAL 1 HOUR),
scored AS (SELECT * FROM pairs WHERE rules_passed = 4),
window_rides AS (
    SELECT *, date_trunc('minute', end_ts) + to_minutes(unnest(range(1, 31))) AS window_end
    FROM scored),
windows AS (
    SELECT city, window_end, count(*) AS rides,
           sum(error_s)::DOUBLE / ({unit_seconds} * count(*)) AS bias
    FROM window_rides GROUP BY city, window_end),
closed_windows AS (SELECT * FROM windows WHERE window_end <= (SELECT max(end_ts) FROM scored))"""


RIDES = f"{RAW_EVENTS}, {build_scoring_ctes()}"
UNCONVERTED_RIDES = f"{RAW_EVENTS}, {build_scoring_ctes(unit_seconds=1)}"

# One delivery per arrival date. A ride is late for any window closed by an earlier delivery.
DELIVERIES = f"""{RIDES},
deliveries AS (
    SELECT delivery_date,
           (SELECT max(end_ts) FROM scored WHERE arrival_ts::DATE < delivery_date) AS mark_before,
           (SELECT max(end_ts) FROM scored WHERE arrival_ts::DATE <= delivery_date) AS mark_after
    FROM (SELECT landed_ts::DATE AS delivery_date FROM starts
          UNION SELECT landed_ts::DATE FROM ends)),
delivered_rides AS (
    SELECT *, coalesce(window_end <= mark_before, false) AS late
    FROM window_rides JOIN deliveries ON arrival_ts::DATE = delivery_date),
served_windows AS (
    SELECT city, window_end, count(*) AS rides, avg(error_s) / 60 AS bias
    FROM delivered_rides
    WHERE NOT late AND window_end <= (SELECT max(end_ts) FROM scored)
    GROUP BY city, window_end)"""


def _json_integer_sql(field: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(object, '{field}') IN ('BIGINT', 'UBIGINT')
               THEN try_cast(object ->> '{field}' AS {sql_type}) END"""


def _json_timestamp_sql(field: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?"
    offset_pattern = r"(Z|[+-]\d\d(:?\d\d)?)"
    text = f"(object ->> '{field}')"
    text_with_offset = rf"""CASE WHEN regexp_full_match({text}, '{datetime_pattern}') THEN {text} || 'Z'
                 WHEN regexp_full_match({text}, '{datetime_pattern}{offset_pattern}') THEN {text} END"""
    return to_utc(f"try_cast({text_with_offset} AS TIMESTAMPTZ)")


def _parse_messages_sql(feed: str, table: str, fields: dict[str, str]) -> str:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
    type_checks = ", ".join(
        f"CASE WHEN {name} IS NULL AND json_type(object, '{name}') <> 'NULL' THEN '{name}' END"
        for name in sorted(fields)
    )
    return f"""
    SELECT *, {select_list}, nullif(concat_ws(',', {type_checks}), '') AS bad_fields,
           CASE WHEN text IS NULL THEN 'encoding'
                WHEN regexp_full_match(text, '\\s*') THEN 'blank'
                WHEN object IS NULL THEN 'not_object'
                WHEN bad_fields IS NOT NULL THEN 'field_type' END AS reason,
           coalesce(reason <> 'blank', false) AS is_malformed
    FROM (SELECT '{feed}' AS feed, sequence_no, shard, partition_key, data,
                 {to_utc("arrival_ts")} AS landed_ts, try(decode(data)) AS text,
                 CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
          FROM {table})"""


_START_FIELDS = {
    "start_ts": _json_timestamp_sql("start_ts"),
    "ride_id": _json_integer_sql("ride_id", "BIGINT"),
    "estimate_mins": _json_integer_sql("estimate_mins", "INTEGER"),
    "city": "object ->> 'city'",
}
_END_FIELDS = {
    "end_ts": _json_timestamp_sql("end_ts"),
    "ride_id": _json_integer_sql("ride_id", "BIGINT"),
}

MESSAGES = f"""
parsed_starts AS ({_parse_messages_sql("starts", "start_messages", _START_FIELDS)}),
parsed_ends AS ({_parse_messages_sql("ends", "end_messages", _END_FIELDS)}),
parsed AS (SELECT * FROM parsed_starts UNION ALL BY NAME SELECT * FROM parsed_ends)"""
