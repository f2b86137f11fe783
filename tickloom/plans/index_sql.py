"""DuckDB reference SQL for the index queries."""

from tickloom.plans.common_sql import (
    CONTENT_COLUMNS,
    DOCUMENT_COLUMNS,
    TRADES,
    DEDUPLICATED_TRADES,
)

BACKFILLED_DAYS = f"""
WITH {DEDUPLICATED_TRADES},
final AS (
    SELECT {CONTENT_COLUMNS}, true AS rebuilt FROM trades WHERE date_time::DATE BETWEEN '2024-12-18' AND '2024-12-19'
    UNION ALL
    SELECT {CONTENT_COLUMNS}, false FROM indexed_trades WHERE date_time::DATE NOT BETWEEN '2024-12-18' AND '2024-12-19'
)
SELECT date_time::DATE AS trade_day, ticker, rebuilt, count(*) AS documents,
    coalesce(sum(trade_size), 0)::BIGINT AS shares, min(date_time) AS first_time, max(date_time) AS last_time
FROM final GROUP BY ALL
"""

INSERTED_DOCUMENTS = f"""
WITH {TRADES}
SELECT {DOCUMENT_COLUMNS} FROM trades WHERE date_time IS NOT NULL
EXCEPT
SELECT {DOCUMENT_COLUMNS} FROM indexed_trades
"""

TOPIC_INDEX_RECONCILIATION = f"""
WITH {DEDUPLICATED_TRADES},
wanted AS (SELECT {CONTENT_COLUMNS} FROM trades WHERE date_time IS NOT NULL),
present AS (SELECT {CONTENT_COLUMNS} FROM indexed_trades),
compared AS (
    SELECT *, 'matched' AS kind FROM (FROM wanted INTERSECT ALL FROM present)
    UNION ALL SELECT *, 'missing' FROM (FROM wanted EXCEPT ALL FROM present)
    UNION ALL SELECT *, 'surplus' FROM (FROM present EXCEPT ALL FROM wanted)
)
SELECT ticker, date_time::DATE AS trade_day, count(*) FILTER (kind = 'matched') AS matched,
    count(*) FILTER (kind = 'missing') AS missing, count(*) FILTER (kind = 'surplus') AS surplus
FROM compared GROUP BY ALL
"""

COMPACTED_INDEX = """
SELECT min(doc_id) AS doc_id, ticker, price, exchange_id, trade_size, date_time, count(*) AS copies
FROM indexed_trades GROUP BY ALL
"""

TICKER_HITS = r"""
WITH terms AS (
    SELECT DISTINCT substr(channel, 3) AS term
    FROM (SELECT unnest(streams) AS channel FROM feed_sessions) WHERE starts_with(channel, 'T.')
),
words AS (
    SELECT DISTINCT doc_id, date_time, lower(unnest(regexp_extract_all(ticker, '[\p{L}\p{Nd}]+'))) AS word
    FROM indexed_trades
)
SELECT term, count(doc_id) AS text_hits,
    (SELECT count(*) FROM indexed_trades WHERE ticker = term AND length(ticker) <= 256) AS keyword_hits,
    last(doc_id ORDER BY date_time, doc_id) AS newest_doc_id
FROM terms LEFT JOIN words ON word = lower(term) GROUP BY term
"""

EXACT_DISTINCT_COUNTS = """
SELECT grain, date_trunc(grain, date_time)::DATE AS period_start, count(*) AS documents,
    count(DISTINCT (ticker, price, exchange_id, trade_size, date_time)) AS distinct_trades,
    count(DISTINCT ticker) AS distinct_tickers
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM indexed_trades)
GROUP BY ALL ORDER BY grain, period_start
"""

PUBLISHABLE_DOCUMENTS = """
SELECT doc_id, ticker, price, exchange_id, trade_size, epoch_us(date_time) AS micros FROM indexed_trades
WHERE COLUMNS(*) IS NOT NULL AND abs(epoch_us(date_time)) <= 9223372036854775 ORDER BY doc_id
"""

ARCHIVED_DAYS = """
SELECT date_time::DATE AS trade_day, ticker,
    CASE WHEN DATE '2024-12-19' - date_time::DATE > 15 THEN DATE '2024-12-19'
        WHEN DATE '2024-12-20' - date_time::DATE > 15 THEN DATE '2024-12-20' END AS archived_on,
    count(*) AS documents, coalesce(sum(trade_size), 0)::BIGINT AS shares,
    min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id
FROM indexed_trades GROUP BY ALL
"""
