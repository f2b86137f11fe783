"""DuckDB reference SQL for the two-day regression queries."""

from tickloom.plans.bar_history_sql import LOADED_BARS
from tickloom.plans.common_sql import (
    RETURNS,
    TRADES,
    time_bucket,
    linear_fit_aggregates,
    build_return_ctes,
)

_BINS = """
    bins AS (
        SELECT symbol, bar_day, bin_start, coalesce(avg(sr), 0) AS x, coalesce(avg(close_price), 0) AS y,
            (row_number() OVER (PARTITION BY symbol, bar_day ORDER BY bin_start))::INTEGER AS pair_no
        FROM grid LEFT JOIN returns USING (symbol, bar_day, bin_start) GROUP BY symbol, bar_day, bin_start
    ),
    successive_days AS (
        SELECT symbol, bar_day AS target_day,
            lag(bar_day) OVER (PARTITION BY symbol ORDER BY bar_day) AS predictor_day
        FROM bins GROUP BY symbol, bar_day
    )"""

NUMBERED_BINS = f"{RETURNS}, {_BINS}"

# Requires a preceding `days` CTE with the symbol, predictor_day and target_day of each model.
MODEL_FIT_CTES = f"""
    sides AS (
        SELECT days.*, pair_no, bin_start AS x_bin, x FROM days
        JOIN bins ON bins.symbol = days.symbol AND bar_day = predictor_day
        UNION ALL BY NAME
        SELECT days.*, pair_no, bin_start AS y_bin, y FROM days
        LEFT JOIN bins ON bins.symbol = days.symbol AND bar_day = target_day
    ),
    pairs AS (
        SELECT symbol, predictor_day, target_day, pair_no,
            max(x_bin) AS x_bin, max(x) AS x, max(y_bin) AS y_bin, max(y) AS y
        FROM sides GROUP BY ALL
    ),
    models AS (
        SELECT symbol, predictor_day, target_day, count(x)::INTEGER AS x_bins, count(y)::INTEGER AS y_bins,
            {linear_fit_aggregates("count(x) = count(y)")},
            CASE WHEN x_bins = 0 OR y_bins = 0 THEN 'missing_day' WHEN x_bins <> y_bins THEN 'unequal_days'
                WHEN slope IS NULL THEN 'degenerate' ELSE 'ok' END AS status
        FROM pairs GROUP BY symbol, predictor_day, target_day
    )"""

_TWO_DAY_MODEL_CTES = f"""{_BINS},
    days AS (SELECT DISTINCT symbol, DATE '2024-12-19' AS predictor_day, DATE '2024-12-20' AS target_day FROM bars),
    {MODEL_FIT_CTES}"""

TIME_OF_DAY_MEANS = f"""
    clock_means AS (
        SELECT symbol, bar_time::DATE AS bar_day, {time_bucket("bar_time")}::TIMESTAMP::TIME AS clock,
            avg(sr) AS mean_sr, avg(close_price) AS mean_close
        FROM all_returns GROUP BY ALL
    )"""

_TIME_OF_DAY_MODEL_CTES = f"""{TIME_OF_DAY_MEANS},
    pairs AS (
        SELECT symbol, a.mean_sr AS x, b.mean_close AS y FROM clock_means a JOIN clock_means b USING (symbol, clock)
        WHERE a.bar_day = '2024-12-19' AND b.bar_day = '2024-12-20' AND x IS NOT NULL AND y IS NOT NULL
    ),
    models AS (
        SELECT symbol, count(x)::INTEGER AS pairs, {linear_fit_aggregates()}
        FROM (SELECT DISTINCT symbol FROM all_returns) LEFT JOIN pairs USING (symbol) GROUP BY symbol
    )"""

DAY_PAIR_MODELS = f"""
WITH {RETURNS}, {_TWO_DAY_MODEL_CTES}
SELECT symbol, status, x_bins, y_bins, intercept, slope, r_squared FROM models
"""

MODELS_FROM_RESPONSES = f"""
WITH minute_bars AS (SELECT *, NULL AS pulled_at FROM ({LOADED_BARS})) FROM ({DAY_PAIR_MODELS})
"""

NEWEST_FIRST_MODELS = f"""
WITH {build_return_ctes("DESC")}, {_TWO_DAY_MODEL_CTES}
SELECT symbol, status, x_bins, y_bins, intercept, slope, r_squared FROM models
"""

PAIRED_BINS = f"""
WITH {RETURNS}, {_TWO_DAY_MODEL_CTES}
SELECT symbol, pair_no, x_bin, x, y_bin, y FROM pairs WHERE pair_no IS NOT NULL
"""

FITTED_VALUES = f"""
WITH {RETURNS}, {_TWO_DAY_MODEL_CTES}
SELECT symbol, pair_no, y_bin, x, y, intercept + slope * x AS fitted, y - fitted AS residual
FROM pairs JOIN models USING (symbol) WHERE status = 'ok'
"""

CONSECUTIVE_DAY_MODELS = f"""
WITH {NUMBERED_BINS}, days AS (FROM successive_days WHERE predictor_day IS NOT NULL), {MODEL_FIT_CTES}
SELECT symbol, target_day, predictor_day, x_bins, y_bins, intercept, slope, r_squared FROM models
"""

TIME_OF_DAY_MODELS = f"WITH {RETURNS}, {_TIME_OF_DAY_MODEL_CTES} FROM models"

TOPIC_TRADE_MODELS = f"""
WITH {TRADES},
closes AS (
    SELECT ticker AS symbol, date_trunc('minute', date_time) AS bar_time,
        last(price ORDER BY date_time, price) AS close_price
    FROM trades WHERE price > 0 AND date_time IS NOT NULL GROUP BY ALL
),
all_returns AS (
    SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY bar_time) AS previous_close,
        (close_price - previous_close) / previous_close AS sr
    FROM closes
),
{_TIME_OF_DAY_MODEL_CTES}
SELECT symbol AS ticker, pairs, intercept, slope, r_squared FROM models
"""

WALK_FORWARD_ERRORS = f"""
WITH {RETURNS}, {TIME_OF_DAY_MEANS},
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY bar_day) AS day_no FROM clock_means),
pairs AS (
    SELECT symbol, b.day_no, b.bar_day, a.mean_sr AS x, a.mean_close AS naive, b.mean_close AS y
    FROM numbered a JOIN numbered b USING (symbol, clock)
    WHERE b.day_no = a.day_no + 1 AND x IS NOT NULL AND y IS NOT NULL
),
models AS (SELECT symbol, pairs.day_no + 1 AS day_no, {linear_fit_aggregates()} FROM pairs GROUP BY symbol, pairs.day_no)
SELECT symbol, bar_day AS test_day, count(*)::INTEGER AS points,
    sqrt(avg((intercept + slope * x - y) ** 2)) AS model_rmse, sqrt(avg((naive - y) ** 2)) AS naive_rmse,
    avg(abs(intercept + slope * x - y)) AS model_mae, avg(abs(naive - y)) AS naive_mae
FROM pairs JOIN models USING (symbol, day_no) WHERE slope IS NOT NULL AND naive IS NOT NULL GROUP BY ALL
"""
