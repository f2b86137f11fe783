"""DuckDB reference SQL for the indexed-trade queries."""

from tickloom.plans.common_sql import BARS, VALID_TRADES, time_bucket

MINUTE_BARS_FROM_TRADES = f"""
WITH {VALID_TRADES}
SELECT ticker AS symbol, date_trunc('minute', date_time) AS bar_time,
    first(price ORDER BY date_time, doc_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY date_time, doc_id) AS close_price, sum(trade_size)::BIGINT AS volume, count(*) AS trades
FROM valid GROUP BY ALL
"""

DAILY_SUMMARY = f"""
WITH {VALID_TRADES},
weighted AS (
    SELECT *, epoch_us(lead(date_time) OVER (PARTITION BY ticker, trade_day ORDER BY date_time, doc_id))
        - epoch_us(date_time) AS weight
    FROM valid
)
SELECT ticker, trade_day, count(*) AS trades, sum(trade_size)::BIGINT AS shares,
    sum(price * trade_size) AS turnover, turnover / shares AS vwap,
    sum(price * weight) / nullif(sum(weight), 0) AS twap, count(DISTINCT exchange_id) AS exchanges,
    first(doc_id ORDER BY trade_size DESC, doc_id) AS largest_doc_id
FROM weighted GROUP BY ticker, trade_day
"""

EXCHANGE_SHARES = """
WITH sized AS (FROM indexed_trades WHERE trade_size > 0 AND exchange_id IS NOT NULL),
scoped AS (
    SELECT 'ticker' AS scope, ticker, exchange_id, trade_size FROM sized
    UNION ALL SELECT 'market', '', exchange_id, trade_size FROM sized
),
volumes AS (
    SELECT scope, ticker, exchange_id, count(*) AS trades, sum(trade_size)::BIGINT AS shares FROM scoped GROUP BY ALL
)
SELECT *, shares / sum(shares) OVER (PARTITION BY scope, ticker) AS volume_share,
    (row_number() OVER (PARTITION BY scope, ticker ORDER BY shares DESC, exchange_id))::INTEGER AS rank_no
FROM volumes
"""

VOLUME_LEADERS = """
WITH volumes AS (
    SELECT date_time::DATE AS trade_day, ticker, sum(trade_size)::BIGINT AS shares, count(*) AS trades
    FROM indexed_trades WHERE trade_size > 0 GROUP BY ALL
),
ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY trade_day) AS day_no,
        (row_number() OVER (PARTITION BY trade_day ORDER BY shares DESC, ticker))::INTEGER AS rank_no
    FROM volumes
)
SELECT a.trade_day, a.rank_no, a.ticker, a.shares, a.trades, b.rank_no AS previous_rank
FROM ranked a LEFT JOIN ranked b ON a.ticker = b.ticker AND a.day_no = b.day_no + 1 WHERE a.rank_no <= 10
"""

TRADE_BAR_RECONCILIATION = f"""
WITH {BARS},
usable AS (
    SELECT symbol AS ticker, bar_day AS trade_day, bar_time, low_price, high_price
    FROM bars WHERE 0 < low_price AND low_price <= high_price
),
trades AS (
    SELECT ticker, date_time::DATE AS trade_day, date_trunc('minute', date_time) AS bar_time, price::DOUBLE AS price
    FROM indexed_trades WHERE price IS NOT NULL
),
classed AS (
    SELECT ticker, trade_day, CASE WHEN low_price IS NULL THEN 'none' WHEN price < low_price - 0.005 THEN 'below'
        WHEN price > high_price + 0.005 THEN 'above' ELSE 'within' END AS kind
    FROM trades LEFT JOIN usable USING (ticker, trade_day, bar_time)
),
idle AS (SELECT ticker, trade_day, count(*) AS bars FROM usable ANTI JOIN trades USING (ticker, bar_time) GROUP BY ALL)
SELECT ticker, trade_day, count(*) AS trades, count(*) FILTER (kind = 'none') AS without_bar,
    count(*) FILTER (kind = 'below') AS below_low, count(*) FILTER (kind = 'above') AS above_high,
    count(*) FILTER (kind = 'within') AS in_range, coalesce(max(idle.bars), 0) AS bars_without_trades
FROM classed LEFT JOIN idle USING (ticker, trade_day) GROUP BY ALL
"""

PRIOR_CLOSES = f"""
WITH {BARS}
SELECT doc_id, bar_time, close_price AS prior_close, price::DOUBLE / close_price AS price_ratio
FROM indexed_trades ASOF LEFT JOIN priced ON ticker = symbol AND date_time >= bar_time + INTERVAL 1 MINUTE
"""

DAYS_WITH_MISSING_BARS = f"""
WITH {VALID_TRADES}, {BARS},
traded AS (SELECT *, date_trunc('minute', date_time) AS minute FROM valid)
SELECT ticker, trade_day, count(DISTINCT minute) AS minutes, min(minute) AS first_minute,
    max(minute) AS last_minute, sum(trade_size)::BIGINT AS shares
FROM traded ANTI JOIN priced ON ticker = symbol AND minute = bar_time GROUP BY ticker, trade_day
"""

PRICES_AND_SIZES = f"""
WITH {VALID_TRADES}
SELECT ticker, list(price) AS prices, list(trade_size) AS sizes FROM valid GROUP BY ticker ORDER BY ticker
"""

ORDER_FLOW = f"""
WITH {VALID_TRADES},
ticks AS (
    SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY ticker ORDER BY date_time, doc_id)), 0) AS tick
    FROM valid
),
sided AS (
    SELECT *, last_value(tick IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date_time, doc_id) AS side FROM ticks
)
SELECT ticker, {time_bucket("date_time")} AS bin_start, count(*) AS trades,
    sum(if(side = 1, trade_size, 0))::BIGINT AS buy_shares, sum(if(side = -1, trade_size, 0))::BIGINT AS sell_shares,
    sum(if(side IS NULL, trade_size, 0))::BIGINT AS unsigned_shares,
    (buy_shares - sell_shares) / nullif(buy_shares + sell_shares, 0) AS imbalance
FROM sided GROUP BY ticker, bin_start
"""
