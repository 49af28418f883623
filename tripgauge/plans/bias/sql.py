"""DuckDB reference queries that give the expected results of the bias jobs in tests."""

from tripgauge.plans.rides_sql import (
    DELIVERIES,
    MESSAGES,
    RAW_EVENTS,
    RIDES,
    UNCONVERTED_RIDES,
    folded,
    build_scoring_ctes,
)

_PAIR_COLUMNS = "start_ts, end_ts, ride_id, estimate_mins, city"
_RIDE_COLUMNS = (
    "end_ts, end_epoch, start_epoch, duration_s, estimate_mins, ride_id, city"
)
_LATEST_BIAS_COLUMNS = "city, arg_max(bias, window_end) AS bias"

COMPLETE_PAIRS = (
    f"WITH {RIDES} SELECT {_PAIR_COLUMNS} FROM pairs WHERE rules_passed >= 1"
)

ORDERED_PAIRS = (
    f"WITH {RIDES} SELECT {_PAIR_COLUMNS} FROM pairs WHERE end_ts >= start_ts"
)

PAIRS_BY_DELIVERY = f"""
WITH {RIDES} SELECT {_PAIR_COLUMNS}, arrival_ts::DATE AS delivery_date FROM pairs WHERE rules_passed >= 1"""

RIDE_EPOCHS = f"""
WITH {RIDES}
SELECT end_ts, end_epoch, start_epoch, estimate_mins, ride_id, city
FROM pairs WHERE rules_passed >= 2"""

RIDE_DURATIONS = (
    f"WITH {RIDES} SELECT {_RIDE_COLUMNS} FROM pairs WHERE rules_passed >= 3"
)

RIDE_ERRORS = (
    f"WITH {RIDES} SELECT {_RIDE_COLUMNS}, error_s / 60 AS error_mins FROM scored"
)

UNCONVERTED_RIDE_ERRORS = (
    f"WITH {UNCONVERTED_RIDES} SELECT {_RIDE_COLUMNS}, error_s AS error FROM scored"
)

ALL_WINDOWS = f"WITH {RIDES} SELECT * FROM windows"

UNCONVERTED_WINDOWS = f"WITH {UNCONVERTED_RIDES} SELECT * FROM windows"

WINDOWS_BY_LISTED_CITY = f"""
WITH {RAW_EVENTS},
renamed AS (
    SELECT * REPLACE (coalesce(
        (SELECT c.city FROM cities c WHERE c.city = s.city),
        (SELECT min(c.city) FROM cities c WHERE {folded("c.city")} = {folded("s.city")}),
        s.city) AS city)
    FROM starts s),
{build_scoring_ctes(starts="renamed")}
SELECT * FROM windows"""

CLOSED_WINDOWS = f"WITH {RIDES} SELECT city, bias, window_end FROM closed_windows"

CLOSED_WINDOWS_OF_FEEDS = f"""
WITH {MESSAGES},
clean_starts AS (SELECT * FROM parsed_starts WHERE reason IS NULL),
{build_scoring_ctes(starts="clean_starts", ends="parsed_ends")}
SELECT city, window_end, bias FROM closed_windows"""

SERVED_WINDOWS = f"WITH {DELIVERIES} SELECT * FROM served_windows"

DEDUPLICATED_WINDOWS = f"""
WITH {RAW_EVENTS},
first_starts AS (
    SELECT * FROM starts WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ride_id ORDER BY landed_ts, start_ts, estimate_mins, city) = 1),
first_ends AS (
    SELECT * FROM ends WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY landed_ts, end_ts) = 1),
{build_scoring_ctes(starts="first_starts", ends="first_ends")}
SELECT * FROM windows"""

MERGED_WINDOWS = f"""
WITH {RIDES}
SELECT city, window_end, count(*) AS rides, avg(error_s) / 60 AS bias,
       CASE WHEN min(arrival_ts) >= TIMESTAMP '2025-03-10' THEN 'inserted'
            WHEN max(arrival_ts) >= TIMESTAMP '2025-03-10' THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM window_rides GROUP BY city, window_end"""

LATEST_BIAS = f"WITH {RIDES} SELECT {_LATEST_BIAS_COLUMNS} FROM windows GROUP BY city"

LATEST_CLOSED_BIAS = (
    f"WITH {RIDES} SELECT {_LATEST_BIAS_COLUMNS} FROM closed_windows GROUP BY city"
)

LATEST_CLOSED_UNCONVERTED_BIAS = f"""
WITH {UNCONVERTED_RIDES} SELECT {_LATEST_BIAS_COLUMNS} FROM closed_windows GROUP BY city"""

LATEST_BIAS_BY_DELIVERY = f"""
WITH {DELIVERIES}
SELECT delivery_date, {_LATEST_BIAS_COLUMNS}
FROM deliveries JOIN served_windows ON window_end <= mark_after
GROUP BY delivery_date, city"""

CITY_TOTALS = f"""
WITH {RIDES}
SELECT city, rides, coalesce(window_count, 0) AS closed_windows, bias
FROM (SELECT city, count(*) AS rides FROM scored GROUP BY city)
LEFT JOIN (SELECT {_LATEST_BIAS_COLUMNS}, count(*) AS window_count FROM closed_windows GROUP BY city)
USING (city)"""

# Feed messages use an infinite landing time as a sentinel to distinguish them from historical
# rows after pairing.
WINDOWS_OF_HISTORY_AND_FEEDS = f"""
WITH {MESSAGES}, {RAW_EVENTS},
all_starts AS (
    SELECT * FROM starts
    UNION ALL
    SELECT ride_id, start_ts, estimate_mins, city, 'infinity'::TIMESTAMP
    FROM parsed_starts ANTI JOIN starts USING (ride_id, start_ts, estimate_mins, city)),
all_ends AS (
    SELECT * FROM ends
    UNION ALL
    SELECT ride_id, end_ts, 'infinity'::TIMESTAMP
    FROM parsed_ends ANTI JOIN ends USING (ride_id, end_ts)),
{build_scoring_ctes(starts="all_starts", ends="all_ends")}
SELECT city, window_end, count(*) AS rides, avg(error_s) / 60 AS bias,
       count(*) FILTER (isfinite(first_landed_ts) AND isinf(arrival_ts)) AS bridged_rides
FROM window_rides GROUP BY city, window_end"""

STORED_RULE_COUNTS = f"""
WITH {RIDES},
rules(table_name, rule_name, position) AS (
    VALUES ('paired', 'null_columns', 0), ('epochs', 'timestamps_in_order', 1),
           ('durations', 'valid_ride_length', 2), ('errors', 'reasonable_difference', 3))
SELECT table_name, rule_name, 'drop' AS action,
       (SELECT count(*) FROM pairs WHERE rules_passed >= position) AS checked,
       (SELECT count(*) FROM pairs WHERE rules_passed = position) AS failed,
       (SELECT count(*) FROM pairs WHERE rules_passed > position) AS stored_rows
FROM rules
UNION ALL SELECT 'window_bias', 'null_value', 'warn', count(*), 0, count(*) FROM closed_windows"""
