"""DuckDB reference queries for the models' held-out rows, excluding the prediction columns."""

from tripgauge.plans.rides_sql import RIDES

_START = "ride_id, start_ts, estimate_mins, city"
_CUTOFF = "TIMESTAMP '2025-03-10'"

HELD_OUT_DURATIONS = f"""
WITH {RIDES} SELECT {_START}, duration_s FROM scored WHERE start_ts >= {_CUTOFF}"""

HELD_OUT_OVERRUNS = f"""
WITH {RIDES} SELECT {_START}, error_s < -300 AS overran FROM scored WHERE start_ts >= {_CUTOFF}"""

FORECAST_WINDOWS = f"""
WITH {RIDES}
SELECT w.city, w.window_end, w.bias, coalesce(p.bias, 0) AS previous_bias
FROM windows w
LEFT JOIN windows p ON p.city = w.city AND p.window_end = w.window_end - INTERVAL 30 MINUTE
WHERE w.window_end > {_CUTOFF} AND minute(w.window_end) IN (0, 30)"""
