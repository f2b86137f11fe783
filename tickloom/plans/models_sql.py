"""DuckDB SQL for the reference data used to evaluate the trained models."""

from tickloom.plans.common_sql import BARS, time_bucket

SESSION_VOLUMES = f"""
WITH {BARS}
SELECT symbol, (hour(bar_time) * 60 + minute(bar_time)) // 15 AS clock, volume
FROM bars WHERE volume > 0 AND clock BETWEEN 58 AND 83
"""

HELD_OUT_DIRECTIONS = f"""
WITH {BARS},
bins AS (
    SELECT symbol, {time_bucket("bar_time")} AS start, avg(close_price) AS mean, arg_max(close_price, bar_time) AS last
    FROM priced GROUP BY ALL
)
SELECT b.mean - a.mean > 1e-6 AS went_up, a.last - a.mean > 1e-6 AS called_up
FROM bins a JOIN bins b ON a.symbol = b.symbol AND b.start = a.start + INTERVAL 15 MINUTE
WHERE a.start >= '2024-12-19' ORDER BY a.symbol, a.start
"""
