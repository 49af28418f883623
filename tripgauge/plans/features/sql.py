"""DuckDB reference queries that compute the expected results for the feature job tests."""

from tripgauge.plans.rides_sql import MESSAGES, RIDES

SHARED_WINDOW_ENDS = f"""
WITH {RIDES}
SELECT window_end, count(*) AS row_count, min(bias) AS min_bias, max(bias) AS max_bias
FROM windows GROUP BY window_end HAVING count(*) > 1"""

FRESHNESS = f"""
WITH {RIDES},
gaps AS (
    SELECT *, lag(window_end) OVER (PARTITION BY city ORDER BY window_end) AS previous_end
    FROM closed_windows)
SELECT city, count(window_end) AS window_count, max(window_end) AS newest_window_end,
       date_sub('minute', max(window_end), (SELECT max(end_ts) FROM scored)) AS age_mins,
       CASE WHEN count(window_end) > 0
            THEN coalesce(max(date_sub('minute', previous_end, window_end)) - 1, 0)
       END AS longest_gap_mins
FROM cities LEFT JOIN gaps USING (city) GROUP BY city"""

BIAS_BY_HORIZON = f"""
WITH {RIDES},
aged AS (SELECT *, unnest(range(5, 125, 5)) AS age FROM scored)
SELECT city, time_bucket(INTERVAL 5 MINUTE, end_ts) + to_minutes(age) AS window_end,
       count(*) FILTER (age <= 5) AS rides_5, avg(error_s) FILTER (age <= 5) / 60 AS bias_5,
       count(*) FILTER (age <= 30) AS rides_30, avg(error_s) FILTER (age <= 30) / 60 AS bias_30,
       count(*) AS rides_120, avg(error_s) / 60 AS bias_120
FROM aged GROUP BY city, window_end"""

WINDOW_ERROR_STATS = f"""
WITH {RIDES}
SELECT city, window_end, count(*) AS rides,
       avg(error_s) / 60 AS bias, avg(abs(error_s)) / 60 AS mae,
       sqrt(avg(error_s * error_s)) / 60 AS rmse, min(error_s) / 60 AS min_error,
       max(error_s) / 60 AS max_error, avg((error_s < 0)::INTEGER) AS overrun_share
FROM window_rides GROUP BY city, window_end"""

RIDES_IN_PROGRESS = f"""
WITH {RIDES}
SELECT city, minute_ts, count(*) AS active_rides,
       count(*) FILTER (start_ts + to_minutes(estimate_mins) < minute_ts) AS overdue_rides
FROM (SELECT *, date_trunc('minute', start_ts) + to_minutes(unnest(range(61))) AS minute_ts
      FROM scored)
WHERE start_ts <= minute_ts AND minute_ts < end_ts
GROUP BY city, minute_ts"""

BIAS_AT_START = f"""
WITH {RIDES}
SELECT ride_id, start_ts, estimate_mins, s.city, window_end, bias
FROM starts s ASOF LEFT JOIN windows w ON s.city = w.city AND start_ts >= window_end"""

DENSE_SERIES = f"""
WITH {RIDES},
times AS (
    SELECT [t FOR t IN generate_series(time_bucket(INTERVAL 5 MINUTE, min(landed_ts)),
                                       max(landed_ts), INTERVAL 5 MINUTE)
            IF t >= min(landed_ts)] AS series
    FROM ends),
grid AS (SELECT city, unnest((SELECT series FROM times)) AS as_of FROM cities)
SELECT g.city, as_of, bias, date_sub('minute', window_end, as_of) AS age_mins
FROM grid g ASOF LEFT JOIN windows w ON g.city = w.city AND as_of >= window_end"""

CORRECTION_BACKTEST = f"""
WITH {RIDES}
SELECT s.city, count(*) AS rides, count(bias) AS corrected_rides, avg(abs(error_s / 60)) AS raw_mae,
       avg(abs(error_s / 60 - coalesce(bias, 0))) AS corrected_mae
FROM scored s LEFT JOIN windows w ON s.city = w.city AND window_end = date_trunc('minute', start_ts)
GROUP BY s.city"""

CORRECTED_ESTIMATES = f"""
WITH {RIDES}, {MESSAGES}
SELECT sequence_no, city, estimate_mins, bias, estimate_mins - coalesce(bias, 0) AS corrected_mins
FROM parsed_starts
LEFT JOIN (SELECT city, arg_max(bias, window_end) AS bias FROM windows GROUP BY city) USING (city)
WHERE city IS NOT NULL AND estimate_mins IS NOT NULL"""

BIAS_ALERTS = f"""
WITH {RIDES},
breaches AS (
    SELECT *,
           window_end - to_minutes(row_number() OVER (PARTITION BY city ORDER BY window_end)) AS run
    FROM closed_windows WHERE rides >= 3 AND abs(bias) > 5)
SELECT city, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS window_count, max(abs(bias)) AS peak_abs_bias
FROM breaches GROUP BY city, run"""

DECAYED_BIAS = f"""
WITH {RIDES},
weighted AS (
    SELECT *, pow(0.5, (max(epoch_us(end_ts)) OVER (PARTITION BY city) - epoch_us(end_ts)) / 1.8e9)
              AS weight
    FROM scored)
SELECT city, count(*) AS rides, max(end_ts) AS last_end_ts, sum(weight) AS total_weight,
       sum(weight * error_s / 60) / sum(weight) AS decayed_bias
FROM weighted GROUP BY city"""
