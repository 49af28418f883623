"""DuckDB reference queries that the tests use to verify the data quality jobs."""

from tripgauge.plans.rides_sql import DELIVERIES, RAW_EVENTS, RIDES, folded

_DROP_RULES = """
rules(rule_name, position) AS (
    VALUES ('null_columns', 0), ('timestamps_in_order', 1), ('valid_ride_length', 2),
           ('reasonable_difference', 3))"""

_EVENTS = f"""{RAW_EVENTS},
events AS (
    SELECT 'ride_starts' AS source, ride_id, start_ts AS event_ts, landed_ts FROM starts
    UNION ALL SELECT 'ride_ends', ride_id, end_ts, landed_ts FROM ends)"""

RULE_COUNTS = f"""
WITH {RIDES}, {_DROP_RULES}
SELECT rule_name, 'drop' AS action,
       (SELECT count(*) FROM pairs WHERE rules_passed >= position) AS checked,
       (SELECT count(*) FROM pairs WHERE rules_passed = position) AS failed,
       (SELECT count(*) FROM pairs WHERE rules_passed > position) AS kept
FROM rules
UNION ALL SELECT 'null_value', 'warn', count(*), 0, count(*) FROM windows"""

RULE_COUNTS_BY_DELIVERY = f"""
WITH {DELIVERIES}, {_DROP_RULES}
SELECT delivery_date, rule_name, count(*) FILTER (rules_passed >= position) AS checked,
       count(*) FILTER (rules_passed = position) AS failed
FROM (SELECT delivery_date, unnest((SELECT list(rules) FROM rules), recursive := true)
      FROM deliveries)
LEFT JOIN pairs ON arrival_ts::DATE = delivery_date
GROUP BY delivery_date, rule_name"""

START_WARNINGS = f"""
WITH {RAW_EVENTS}
SELECT ride_id, start_ts, estimate_mins, city, concat_ws(',',
    if(ride_id IS NULL OR start_ts IS NULL OR estimate_mins IS NULL OR city IS NULL,
       'all_present', NULL),
    if(estimate_mins > 0, NULL, 'positive_estimate'),
    if(estimate_mins BETWEEN 0 AND 60, NULL, 'estimate_in_range')) AS failed_rules
FROM starts"""

REJECTED_PAIRS = f"""
WITH {RIDES}, {_DROP_RULES}
SELECT start_ts, end_ts, ride_id, estimate_mins, city, rule_name
FROM pairs JOIN rules ON rules_passed = position"""

RIDE_OUTCOMES = f"""
WITH {RIDES}, {_DROP_RULES},
furthest AS (
    SELECT ride_id, max(rules_passed) AS position, count(*) FILTER (rules_passed = 4) AS passed
    FROM pairs GROUP BY ride_id)
SELECT ride_id, coalesce(s.n, 0) AS start_rows, coalesce(e.n, 0) AS end_rows,
       coalesce(passed, 0) AS scored_pairs,
       CASE WHEN s.n IS NULL THEN 'no_start' WHEN e.n IS NULL THEN 'no_end'
            WHEN passed IS NULL THEN 'no_pair' ELSE coalesce(rule_name, 'scored') END AS outcome
FROM (SELECT ride_id, count(*) AS n FROM starts GROUP BY ride_id) s
FULL JOIN (SELECT ride_id, count(*) AS n FROM ends GROUP BY ride_id) e USING (ride_id)
LEFT JOIN furthest USING (ride_id)
LEFT JOIN rules USING (position)
WHERE ride_id IS NOT NULL"""

DUPLICATE_IDS = f"""
WITH {RIDES}
SELECT ride_id, coalesce(s.n, 0) AS start_rows, coalesce(s.kinds, 0) AS distinct_starts,
       coalesce(e.n, 0) AS end_rows, coalesce(e.kinds, 0) AS distinct_ends,
       greatest(s.kinds, e.kinds) > 1 AS conflicting, coalesce(p.n, 0) AS pairs
FROM (SELECT ride_id, count(*) AS n, count(DISTINCT row(start_ts, estimate_mins, city)) AS kinds
      FROM starts GROUP BY ride_id) s
FULL JOIN (SELECT ride_id, count(*) AS n, count(DISTINCT row(end_ts)) AS kinds
           FROM ends GROUP BY ride_id) e USING (ride_id)
LEFT JOIN (SELECT ride_id, count(*) AS n FROM pairs GROUP BY ride_id) p USING (ride_id)
WHERE ride_id IS NOT NULL AND greatest(s.n, e.n) > 1"""

JOIN_BOUND_SWEEP = f"""
WITH {RAW_EVENTS},
candidates AS (
    SELECT city, start_ts, end_ts, unnest([15, 30, 60, 120, 240]) AS bound_mins,
           epoch_us(end_ts) // 1000000 - epoch_us(start_ts) // 1000000 AS duration_s,
           estimate_mins::BIGINT * 60 - duration_s AS error_s
    FROM starts JOIN ends USING (ride_id)
    WHERE city IS NOT NULL AND estimate_mins IS NOT NULL AND duration_s > 0),
judged AS (
    SELECT *, end_ts <= start_ts + to_minutes(bound_mins) AS is_paired,
           is_paired AND abs(error_s) <= 3600 AS is_scored
    FROM candidates)
SELECT city, bound_mins, count(*) AS candidates, count(*) FILTER (is_paired) AS paired,
       count(*) FILTER (is_scored) AS scored, avg(error_s) FILTER (is_scored) / 60 AS bias
FROM judged GROUP BY city, bound_mins"""

DISTINCT_STARTS = f"""
WITH {RAW_EVENTS}
SELECT ride_id, start_ts, estimate_mins, city, min(landed_ts)::DATE AS delivery_date
FROM starts WHERE ride_id IS NOT NULL GROUP BY ALL"""

UNFINISHED_RIDES = f"""
WITH {RAW_EVENTS},
marks AS (
    SELECT max(start_ts) AS latest FROM starts WHERE ride_id IS NOT NULL
    UNION ALL SELECT max(end_ts) FROM ends WHERE ride_id IS NOT NULL)
SELECT ride_id, start_ts, estimate_mins, city, start_ts + INTERVAL 1 HOUR AS deadline
FROM starts s
WHERE ride_id IS NOT NULL
  AND deadline + INTERVAL 10 SECOND < (SELECT if(count(latest) = 2, min(latest), NULL) FROM marks)
  AND NOT EXISTS (
      SELECT 1 FROM ends e
      WHERE e.ride_id = s.ride_id AND end_ts BETWEEN start_ts AND start_ts + INTERVAL 1 HOUR)"""

RAW_TABLE_PROFILE = f"""
WITH {_EVENTS}
SELECT source, landed_ts::DATE AS landed_date, count(*) AS row_count,
       count(*) - count(ride_id) AS null_ids, count(*) - count(event_ts) AS null_times,
       count(DISTINCT ride_id) AS distinct_rides,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM events GROUP BY source, landed_date"""

CITY_SPELLINGS = f"""
WITH spellings AS (
    SELECT city AS spelling, count(*) AS start_rows
    FROM ride_starts WHERE city IS NOT NULL GROUP BY city)
SELECT spelling, start_rows,
       CASE WHEN bool_or(city = spelling) THEN 'exact'
            WHEN count(city) > 0 THEN 'folded' ELSE 'none' END AS match_kind,
       if(bool_or(city = spelling), spelling, min(city)) AS listed_city
FROM spellings LEFT JOIN cities ON {folded("spelling")} = {folded("city")}
GROUP BY spelling, start_rows"""

ARRIVAL_LAGS = f"""
WITH {_EVENTS},
lags AS (
    SELECT source, date_trunc('hour', landed_ts) AS landed_hour,
           epoch_us(landed_ts) // 1000000 - epoch_us(event_ts) // 1000000 AS lag_s
    FROM events WHERE event_ts IS NOT NULL)
SELECT source, landed_hour, count(*) AS row_count,
       count(*) FILTER (lag_s < 0) AS early_rows, count(*) FILTER (lag_s > 10) AS late_rows,
       list(lag_s ORDER BY lag_s)[(count(*) * 50 + 99) // 100] AS p50_lag_s,
       list(lag_s ORDER BY lag_s)[(count(*) * 99 + 99) // 100] AS p99_lag_s,
       max(lag_s) AS max_lag_s
FROM lags GROUP BY source, landed_hour"""

WINDOWS_WITH_LATE_RIDES = f"""
WITH {DELIVERIES}
SELECT city, window_end, count(*) AS rides, avg(error_s) / 60 AS bias,
       count(*) FILTER (NOT late) AS served_rides,
       avg(error_s) FILTER (NOT late) / 60 AS served_bias
FROM delivered_rides GROUP BY city, window_end HAVING bool_or(late)"""

DELAY_SWEEP = f"""
WITH {RIDES},
marked AS (
    SELECT city, end_ts, max(end_ts) OVER (
        ORDER BY arrival_ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS mark
    FROM scored),
misses AS (
    SELECT *, len([i FOR i IN range(1, 31)
                   IF date_trunc('minute', end_ts) + to_minutes(i) <= mark - to_seconds(delay_s)])
              AS missed
    FROM (SELECT *, unnest([0, 10, 60, 300, 1800, 3600]) AS delay_s FROM marked))
SELECT city, delay_s, count(*) AS rides, count(*) FILTER (missed BETWEEN 1 AND 29) AS partly_lost,
       count(*) FILTER (missed = 30) AS fully_lost, sum(missed)::BIGINT AS missed_windows
FROM misses GROUP BY city, delay_s"""

LATE_EVENTS_BY_DELAY = f"""
WITH {_EVENTS},
marked AS (
    SELECT source, event_ts,
           max(event_ts) FILTER (source = 'ride_starts') OVER earlier AS start_mark,
           max(event_ts) FILTER (source = 'ride_ends') OVER earlier AS end_mark
    FROM events WHERE ride_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW earlier AS (ORDER BY landed_ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP))
SELECT source, delay_s, count(*) AS events,
       count(*) FILTER (event_ts + to_seconds(delay_s) <= start_mark
                        AND event_ts + to_seconds(delay_s) <= end_mark) AS late_events,
       late_events / events AS late_share
FROM (SELECT *, unnest([10, 60, 600, 3600, 21600, 86400]) AS delay_s FROM marked)
GROUP BY source, delay_s"""
