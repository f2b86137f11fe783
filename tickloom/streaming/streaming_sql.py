"""DuckDB SQL batch equivalents of the streaming queries, computing their final results over the full input."""

from tickloom.plans.common_sql import (
    BARS,
    DOCUMENT_COLUMNS,
    RETURNS,
    TRADES,
    DEDUPLICATED_TRADES,
    VALID_TRADES,
    time_bucket,
    linear_fit_aggregates,
    build_trade_ctes,
)
from tickloom.plans.regression_sql import (
    TIME_OF_DAY_MEANS,
    MODEL_FIT_CTES,
    NUMBERED_BINS,
)

FORWARDED_FRAMES = """
SELECT DISTINCT session_id, seq_no, topic, message, strlen(message)::INTEGER AS payload_bytes
FROM feed_messages JOIN feed_sessions USING (session_id)
WHERE NOT contains(message, 'authorized') AND received_at < started_at + INTERVAL 30 SECOND
"""

INGESTED_DOCUMENTS = f"""
WITH {TRADES}
SELECT {DOCUMENT_COLUMNS} FROM trades WHERE date_time::DATE = '2024-12-19'
"""

DOCUMENTS_FROM_FEED = f"""
WITH published AS (SELECT encode(message) AS payload FROM ({FORWARDED_FRAMES})), {build_trade_ctes("published")}
SELECT {DOCUMENT_COLUMNS} FROM trades WHERE date_time::DATE = '2024-12-19'
"""

TRADES_BY_ARRIVAL_DAY = f"""
WITH {TRADES}
SELECT appended_at::DATE AS arrival_day, ticker,
    count(*) FILTER (date_time::DATE = appended_at::DATE) AS indexed, count(*) - indexed AS set_aside,
    coalesce(sum(trade_size) FILTER (date_time::DATE = appended_at::DATE), 0)::BIGINT AS indexed_shares
FROM trades GROUP BY arrival_day, ticker
"""

UNIQUE_TRADES = f"""
WITH {TRADES}
SELECT DISTINCT ticker, trade_id, price, exchange_id, trade_size, date_time FROM trades WHERE date_time IS NOT NULL
"""

CURRENT_TRADES = f"""
WITH {TRADES}
SELECT channel, trade_id, epoch_nanos, ticker, price, exchange_id, trade_size, appended_at
FROM trades WHERE channel IS NOT NULL AND trade_id IS NOT NULL AND date_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY channel, trade_id, epoch_nanos
    ORDER BY appended_at DESC, topic DESC, partition_no DESC, record_offset DESC
) = 1
"""

PRICE_ALERTS = f"""
WITH {DEDUPLICATED_TRADES}, {BARS},
dated AS (SELECT *, date_trunc('day', date_time) AS day_start FROM trades WHERE date_time IS NOT NULL)
SELECT topic, partition_no, record_offset, ticker, date_time, price, close_price AS reference_close,
    CASE WHEN price > 1.05::DOUBLE * close_price THEN 'up'
        WHEN price < 0.95::DOUBLE * close_price THEN 'down' END AS direction
FROM dated ASOF JOIN priced ON ticker = symbol AND day_start > bar_time WHERE direction IS NOT NULL
"""

TRADE_MEANS = f"""
WITH {TRADES}
SELECT ticker, {time_bucket("date_time")} AS bin_start, count(*) AS trades,
    avg(price) AS mean_price, avg(trade_size) AS mean_size
FROM trades WHERE date_time IS NOT NULL GROUP BY ALL
"""

TOPIC_HEALTH = f"""
WITH {TRADES}
SELECT topic, {time_bucket("appended_at")} AS bin_start, count(*) AS records,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    coalesce(max(octet_length(payload)), 0)::INTEGER AS largest_bytes, count(*) FILTER (NOT complete) AS dropped
FROM fields GROUP BY ALL
"""

SLIDING_VWAP = f"""
WITH {VALID_TRADES},
windows AS (SELECT *, {time_bucket("date_time", 5)} - to_minutes(unnest([0, 5, 10])) AS window_start FROM valid)
SELECT ticker, window_start, count(*) AS trades, sum(trade_size)::BIGINT AS shares,
    sum(price * trade_size) / sum(trade_size) AS vwap
FROM windows GROUP BY ALL
"""

PRICE_BOARD = f"""
WITH {VALID_TRADES}
SELECT ticker, doc_id AS last_doc_id, date_time AS last_time, price AS last_price,
    lead(price) OVER newest_first AS previous_price,
    CASE WHEN price > previous_price THEN 'up' WHEN price < previous_price THEN 'down'
        WHEN price = previous_price THEN 'flat' END AS tick,
    count(*) OVER (PARTITION BY ticker) AS trades
FROM valid
WINDOW newest_first AS (PARTITION BY ticker ORDER BY date_time DESC, doc_id DESC)
QUALIFY row_number() OVER newest_first = 1
"""

TRADING_BURSTS = """
WITH paused AS (
    SELECT *, date_time > lag(date_time) OVER (PARTITION BY ticker ORDER BY date_time) + INTERVAL 60 SECOND AS opens
    FROM indexed_trades
),
numbered AS (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY ticker ORDER BY date_time) AS burst_no FROM paused)
SELECT ticker, min(date_time) AS burst_start, max(date_time) AS burst_end, count(*) AS trades,
    coalesce(sum(trade_size), 0)::BIGINT AS shares
FROM numbered GROUP BY ticker, burst_no
"""

MATCHED_PROBES = """
SELECT s.run_id, seq_no, min(read_at) AS first_read_at,
    epoch_us(min(read_at)) - epoch_us(min(sent_at)) AS latency_us, min(read_at) IS NULL AS timed_out
FROM probe_sends s LEFT JOIN probe_reads r
    ON s.topic = r.topic AND s.partition_no = r.partition_no AND s.record_offset = r.record_offset
    AND read_at BETWEEN sent_at AND sent_at + INTERVAL 30 SECOND
WHERE s.partition_no IS NOT NULL AND s.record_offset IS NOT NULL GROUP BY ALL
"""

CURRENT_RETURNS = f"""
WITH {RETURNS}
SELECT symbol, bar_time, pull_id, close_price, sr FROM all_returns
"""

LATEST_MODELS = f"""
WITH {NUMBERED_BINS},
days AS (
    SELECT symbol, max(predictor_day) AS predictor_day, max(target_day) AS target_day
    FROM (SELECT DISTINCT symbol FROM bars) LEFT JOIN successive_days USING (symbol) GROUP BY symbol
),
{MODEL_FIT_CTES}
SELECT symbol, predictor_day, target_day, status, x_bins, y_bins, intercept, slope, r_squared FROM models
"""

LIVE_MINUTE_BARS = f"""
WITH {TRADES},
valid AS (SELECT * FROM trades WHERE price > 0 AND trade_size > 0 AND date_time IS NOT NULL)
SELECT ticker AS symbol, date_trunc('minute', date_time) AS bar_time,
    first(price ORDER BY date_time, price) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY date_time, price) AS close_price, sum(trade_size)::BIGINT AS volume, count(*) AS trades
FROM valid GROUP BY ALL
"""

FORECAST_VS_ACTUALS = f"""
WITH {RETURNS}, {TIME_OF_DAY_MEANS}, {TRADES},
pairs AS (
    SELECT symbol, a.mean_sr AS x, b.mean_close AS y FROM clock_means a JOIN clock_means b USING (symbol, clock)
    WHERE a.bar_day = '2024-12-18' AND b.bar_day = '2024-12-19' AND x IS NOT NULL AND y IS NOT NULL
),
models AS (SELECT symbol, {linear_fit_aggregates()} FROM pairs GROUP BY symbol),
forecasts AS (
    SELECT symbol, (DATE '2024-12-20' + clock)::TIMESTAMPTZ AS bin_start, intercept + slope * mean_sr AS predicted
    FROM clock_means JOIN models USING (symbol) WHERE bar_day = '2024-12-19' AND predicted IS NOT NULL
),
closes AS (
    SELECT ticker AS symbol, date_trunc('minute', date_time) AS bar_time, last(price ORDER BY date_time, price) AS price
    FROM trades WHERE trades.price > 0 AND date_time::DATE = '2024-12-20' GROUP BY ALL
),
actuals AS (
    SELECT symbol, {time_bucket("bar_time")} AS bin_start, count(*) AS closed, avg(price) AS actual
    FROM closes GROUP BY ALL
)
SELECT symbol, bin_start, predicted, coalesce(closed, 0)::INTEGER AS minutes, actual,
    actual - predicted AS forecast_error
FROM forecasts FULL JOIN actuals USING (symbol, bin_start)
"""
