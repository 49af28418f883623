"""DuckDB reference queries that compute the expected output of the feed jobs for tests."""

from tripgauge.plans.rides_sql import MESSAGES, RAW_EVENTS

LANDED_STARTS = f"""
WITH {MESSAGES}
SELECT start_ts, ride_id, estimate_mins, city FROM parsed_starts WHERE NOT is_malformed"""

LANDED_ENDS = (
    f"WITH {MESSAGES} SELECT end_ts, ride_id FROM parsed_ends WHERE text IS NOT NULL"
)

BLOCKED_SHARDS = f"""
WITH {MESSAGES},
marked AS (
    SELECT *, min(sequence_no) FILTER (is_malformed) OVER (PARTITION BY shard) AS first_bad
    FROM parsed_starts)
SELECT shard, count(*) AS messages, count(*) FILTER (is_malformed) AS malformed,
       min(first_bad) AS first_bad_sequence_no,
       count(*) FILTER (first_bad IS NULL OR sequence_no < first_bad) AS clean_messages,
       bool_or(is_malformed) AS blocked
FROM marked GROUP BY shard"""

ENDS_BY_RUN = f"""
WITH {MESSAGES}
SELECT sequence_no, if(landed_ts < TIMESTAMP '2025-03-11 12:00:00', 1, 2) AS run_no, end_ts, ride_id
FROM parsed_ends WHERE text IS NOT NULL"""

ROWS_AROUND_REPLAY = f"""
WITH {MESSAGES}
SELECT feed, shard, count(*) AS messages,
       count(*) FILTER (if(feed = 'starts', NOT is_malformed, text IS NOT NULL)) AS rows_before,
       rows_before AS rows_after
FROM parsed GROUP BY feed, shard"""

MERGED_STARTS = f"""
WITH {MESSAGES}, {RAW_EVENTS}
SELECT *, false AS inserted FROM starts
UNION ALL
SELECT ride_id, start_ts, estimate_mins, city, min(landed_ts), true
FROM parsed_starts m
WHERE reason IS NULL AND NOT EXISTS (
    SELECT 1 FROM starts s
    WHERE s.ride_id IS NOT DISTINCT FROM m.ride_id AND s.start_ts IS NOT DISTINCT FROM m.start_ts
      AND s.estimate_mins IS NOT DISTINCT FROM m.estimate_mins
      AND s.city IS NOT DISTINCT FROM m.city)
GROUP BY ride_id, start_ts, estimate_mins, city"""

LANDING_AUDIT = f"""
WITH {MESSAGES}, {RAW_EVENTS},
sent AS (
    SELECT row(ride_id, start_ts, estimate_mins, city) AS event, count(*) AS n,
           date_trunc('hour', min(landed_ts)) AS arrival_hour
    FROM parsed_starts WHERE reason IS NULL GROUP BY event),
landed AS (
    SELECT row(ride_id, start_ts, estimate_mins, city) AS event, count(*) AS n
    FROM starts GROUP BY event)
SELECT arrival_hour, count(*) AS events, count(*) - count(landed.n) AS missing_events,
       sum(greatest(landed.n - sent.n, 0))::BIGINT AS surplus_rows
FROM sent LEFT JOIN landed ON sent.event IS NOT DISTINCT FROM landed.event
GROUP BY arrival_hour"""

WRITTEN_STARTS = f"""
WITH {RAW_EVENTS}
SELECT 'partitionkey' AS partition_key, start_ts, ride_id, estimate_mins, city FROM starts"""

BAD_MESSAGES = f"""
WITH {MESSAGES}
SELECT feed, sequence_no, reason, bad_fields, octet_length(data) AS data_bytes
FROM parsed WHERE reason IS NOT NULL"""

ENDS_WITH_QUOTED_IDS = f"""
WITH {MESSAGES},
quoted AS (
    SELECT *, CASE WHEN json_type(object, 'ride_id') = 'VARCHAR'
                    AND regexp_full_match(object ->> 'ride_id', ' *[+-]?[0-9]+ *')
                   THEN try_cast(object ->> 'ride_id' AS BIGINT) END AS quoted_id
    FROM parsed_ends WHERE object IS NOT NULL)
SELECT sequence_no, end_ts, coalesce(ride_id, quoted_id) AS ride_id,
       quoted_id IS NOT NULL AS recovered
FROM quoted"""

PAYLOAD_FIELDS = f"""
WITH {MESSAGES},
names AS (SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM parsed),
fields AS (
    SELECT *, json_type(object, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS kind
    FROM names)
SELECT feed, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS messages, min(landed_ts) AS first_seen, max(landed_ts) AS last_seen,
       if(feed = 'starts', field_name IN ('start_ts', 'ride_id', 'estimate_mins', 'city'),
          field_name IN ('end_ts', 'ride_id')) AS declared
FROM fields GROUP BY ALL"""

SHARD_LOAD = f"""
WITH {MESSAGES},
per_key AS (
    SELECT feed, shard, date_trunc('hour', landed_ts) AS arrival_hour, partition_key,
           count(*) AS n, sum(octet_length(data)) AS size
    FROM parsed GROUP BY ALL)
SELECT feed, shard, arrival_hour, sum(n)::BIGINT AS messages, sum(size)::BIGINT AS data_bytes,
       count(*) AS distinct_keys, first(partition_key ORDER BY n DESC, partition_key) AS top_key,
       max(n) AS top_key_messages,
       sum(n) / sum(sum(n)) OVER (PARTITION BY feed, arrival_hour) AS feed_share
FROM per_key GROUP BY feed, shard, arrival_hour"""

GENERATED_ENDS = """
SELECT i::VARCHAR AS ride_id,
       TIMESTAMP '2023-01-02 00:09:10' + to_minutes(5 * (i % 420191)) AS end_ts
FROM (SELECT row_number() OVER () - 1 AS i FROM ride_ends)"""

EVENTS_LANDED_AS_ORC = f"""
WITH {MESSAGES}
SELECT feed, 'landing' AS table_namespace, 'orc' AS table_format,
       coalesce(start_ts, end_ts) AS event_ts, ride_id, estimate_mins, city
FROM parsed WHERE if(feed = 'starts', NOT is_malformed, text IS NOT NULL)"""

UNCHANGED_EVENTS = f"""
WITH {RAW_EVENTS}
SELECT 'starts' AS feed, start_ts AS event_ts, ride_id, estimate_mins, city FROM starts
UNION ALL SELECT 'ends', end_ts, ride_id, NULL, NULL FROM ends"""
