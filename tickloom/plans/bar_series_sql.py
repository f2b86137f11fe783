"""DuckDB reference SQL for the bar series queries."""

from tickloom.plans.common_sql import BARS, RETURNS, time_bucket

_MEANS = """count(bar_time) AS bars, avg(open_price) AS mean_open, avg(high_price) AS mean_high,
    avg(low_price) AS mean_low, avg(close_price) AS mean_close, avg(volume) AS mean_volume, avg(sr) AS mean_sr"""

SIMPLE_RETURNS = f"""
WITH {RETURNS}
SELECT symbol, bar_time, close_price, previous_close, sr FROM returns
"""

QUARTER_HOUR_MEANS = f"""
WITH {RETURNS},
means AS (SELECT symbol, bin_start, {_MEANS} FROM grid LEFT JOIN returns USING (symbol, bin_start) GROUP BY ALL)
SELECT symbol, bin_start, bars, coalesce(COLUMNS('mean_.*'), 0) FROM means
"""

HOURLY_MEANS = f"""
WITH {RETURNS}
SELECT symbol, bar_day, hour(bar_time)::INTEGER AS hour_of_day, {_MEANS} FROM returns GROUP BY ALL
"""

FORWARD_FILLED_CLOSES = f"""
WITH {BARS},
grid AS (
    SELECT symbol, unnest(generate_series({time_bucket("min(bar_time)")}, max(bar_time), INTERVAL 15 MINUTE))
        AS bin_start
    FROM priced GROUP BY symbol, bar_day
)
SELECT grid.symbol, bin_start, close_price, bar_time AS close_time, bar_time < bin_start AS carried
FROM grid ASOF JOIN priced ON grid.symbol = priced.symbol AND bin_start + INTERVAL 15 MINUTE > bar_time
"""

DAILY_BARS = f"""
WITH {BARS},
moves AS (
    SELECT *, close_price / lag(close_price) OVER (PARTITION BY symbol, bar_day ORDER BY bar_time) - 1 AS sr
    FROM priced
),
days AS (
    SELECT symbol, bar_day, count(*) AS bars, arg_min(open_price, bar_time) AS open_price,
        max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, bar_time) AS close_price,
        sum(volume)::BIGINT AS volume, sqrt(sum(sr * sr)) AS realised_volatility
    FROM moves GROUP BY symbol, bar_day
)
SELECT * EXCLUDE (realised_volatility),
    close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY bar_day) - 1 AS daily_return,
    realised_volatility
FROM days
"""

ROLLING_STATISTICS = f"""
WITH {BARS}
SELECT symbol, bar_time, avg(close_price) OVER short AS mean_15m, avg(close_price) OVER long AS mean_60m,
    count(*) OVER long AS bars_60m, min(close_price) OVER long AS low_60m, max(close_price) OVER long AS high_60m
FROM priced
WINDOW short AS (PARTITION BY symbol ORDER BY bar_time RANGE INTERVAL 14 MINUTE PRECEDING),
    long AS (PARTITION BY symbol ORDER BY bar_time RANGE INTERVAL 59 MINUTE PRECEDING)
"""

DRAWDOWNS = f"""
WITH {BARS},
falls AS (
    SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY bar_time) AS peak,
        (peak - close_price) / peak AS fall
    FROM priced
),
troughs AS (FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, bar_time) = 1)
SELECT t.symbol, t.fall AS drawdown,
    min(b.bar_time) FILTER (t.fall > 0 AND b.close_price = t.peak) AS peak_time,
    min(t.bar_time) FILTER (t.fall > 0) AS trough_time,
    min(b.bar_time) FILTER (t.fall > 0 AND b.close_price >= t.peak AND b.bar_time > t.bar_time) AS recovered_time
FROM troughs t JOIN priced b USING (symbol) GROUP BY ALL
"""

ORDERED_CLOSES = (
    f"WITH {BARS} SELECT symbol, close_price FROM priced ORDER BY symbol, bar_time"
)
