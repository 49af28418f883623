"""DuckDB reference queries that the tests use to verify the reports."""

from tripgauge.plans.rides_sql import RIDES

BIAS_ROLLUP = f"""
WITH {RIDES},
placed AS (
    SELECT coalesce(market, 'unassigned') AS market, city, end_ts::DATE AS end_date, error_s
    FROM scored LEFT JOIN cities USING (city))
SELECT CASE grouping(market, city, end_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'city' WHEN 3 THEN 'market' ELSE 'total' END AS level,
       market, city, end_date, count(*) AS rides, avg(error_s) / 60 AS bias,
       avg(abs(error_s)) / 60 AS mae
FROM placed GROUP BY ROLLUP (market, city, end_date) HAVING count(*) > 0"""

BIAS_BY_LOCAL_HOUR = f"""
WITH {RIDES}
SELECT city, hour(start_ts + to_minutes(utc_offset_mins))::INTEGER AS local_hour, count(*) AS rides,
       avg(error_s) / 60 AS bias, median(error_s) / 60 AS median_error,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS ride_share
FROM scored JOIN cities USING (city)
WHERE utc_offset_mins IS NOT NULL GROUP BY city, local_hour"""

MOST_BIASED_CITIES = f"""
WITH {RIDES}
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY abs(bias) DESC, rides DESC, city)::INT
           AS place,
       city, rides, bias
FROM windows QUALIFY place <= 3"""

ERROR_QUANTILES = f"""
WITH {RIDES}
SELECT city, rides, errors[(rides * 5 + 99) // 100] AS p05_error_s,
       errors[(rides * 50 + 99) // 100] AS p50_error_s,
       errors[(rides * 95 + 99) // 100] AS p95_error_s
FROM (SELECT city, count(*) AS rides, list(error_s ORDER BY error_s) AS errors
      FROM scored GROUP BY city)"""

ERROR_DRIFT = f"""
WITH {RIDES},
days AS (
    SELECT city, end_ts::DATE AS end_date, count(*) AS rides, avg(error_s) / 60 AS bias,
           list(error_s) AS errors
    FROM scored GROUP BY city, end_date),
steps AS (
    SELECT city, end_date, unnest(errors) AS error_s, 1 AS today FROM days
    UNION ALL SELECT city, end_date + 1, unnest(errors), 0 FROM days),
counted AS (
    SELECT city, end_date,
           sum(today) OVER up_to AS today_count, sum(1 - today) OVER up_to AS before_count
    FROM steps WINDOW up_to AS (PARTITION BY city, end_date ORDER BY error_s))
SELECT d.city, d.end_date, d.rides, p.rides AS previous_rides, d.bias, p.bias AS previous_bias,
       max(abs(today_count / d.rides - before_count / p.rides)) AS distance
FROM days d
JOIN days p ON p.city = d.city AND p.end_date = d.end_date - 1
JOIN counted c ON c.city = d.city AND c.end_date = d.end_date
GROUP BY ALL"""

CALIBRATION_LINES = f"""
WITH {RIDES}
SELECT city, count(*) AS rides,
       if(count(DISTINCT estimate_mins) > 1,
          regr_slope(duration_s / 60, estimate_mins), NULL) AS slope,
       avg(duration_s / 60) - slope * avg(estimate_mins) AS intercept,
       if(slope IS NOT NULL AND count(DISTINCT duration_s) > 1,
          corr(duration_s, estimate_mins) ** 2, NULL) AS r_squared
FROM scored GROUP BY city"""
