"""DuckDB reference SQL for the topic queries."""

from tickloom.plans.common_sql import TRADES, DEDUPLICATED_TRADES, field, parse_integer

_CONDITIONS = f"""
    coded AS (
        SELECT *, CASE WHEN json_type(doc, '$.data.c') = 'ARRAY' THEN
            [{parse_integer("code")} FOR code IN json_extract_string(doc, '$.data.c[*]')] END AS codes
        FROM fields
    ),
    conditioned AS (SELECT *, CASE WHEN list_count(codes) = len(codes) THEN codes END AS conditions FROM coded)"""

PARSED_TRADES = f"""
WITH {TRADES}
SELECT topic, partition_no, record_offset, appended_at, ticker, price, exchange_id, trade_size, date_time
FROM trades
"""

DECODED_MESSAGES = f"""
WITH {DEDUPLICATED_TRADES}, {_CONDITIONS}
SELECT topic, partition_no, record_offset, channel, ticker, trade_id, price, exchange_id, trade_size,
    epoch_nanos, conditions, {parse_integer(field("z"))} AS tape,
    {parse_integer("json_extract_string(doc, '$.loop')")} AS replay_no
FROM conditioned WHERE {field("ev")} = 'T'
"""

_MISSING_KEYS = ", ".join(
    f"CASE WHEN {field(key)} IS NULL THEN '{key}' END" for key in "Tpxst"
)

QUARANTINED_RECORDS = f"""
WITH {DEDUPLICATED_TRADES},
checked AS (
    SELECT *, concat_ws(',', {_MISSING_KEYS}) AS absent_keys,
        concat_ws(',', if(price IS NULL, 'p', NULL), if(exchange_id IS NULL, 'x', NULL),
            if(trade_size IS NULL, 's', NULL), if(epoch_nanos IS NULL, 't', NULL)) AS unfit_keys,
        CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN doc IS NULL THEN 'not_json_object'
            WHEN NOT complete THEN 'missing_field'
            WHEN unfit_keys <> '' THEN 'bad_value' END AS reason
    FROM fields
)
SELECT topic, partition_no, record_offset, reason,
    CASE reason WHEN 'missing_field' THEN absent_keys WHEN 'bad_value' THEN unfit_keys END AS bad_fields,
    octet_length(payload)::INTEGER AS payload_bytes
FROM checked WHERE reason IS NOT NULL
"""

FIELD_PROFILE = f"""
WITH {DEDUPLICATED_TRADES},
members AS (
    SELECT appended_at, unnest(json_keys(doc)) AS field_path, unnest(json_type(doc, '$.*')) AS kind FROM messages
    UNION ALL
    SELECT appended_at, 'data.' || unnest(json_keys(doc, '$.data')), unnest(json_type(doc, '$.data.*'))
    FROM messages
)
SELECT field_path,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS records, min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM members GROUP BY ALL
"""

CONDITION_COUNTS = f"""
WITH {DEDUPLICATED_TRADES}, {_CONDITIONS},
listed AS (
    SELECT ticker, trade_size, unnest(list_distinct(conditions)) AS condition_code
    FROM conditioned WHERE json_type(doc, '$.data.T') = 'VARCHAR'
)
SELECT ticker, condition_code, count(*) AS trades, coalesce(sum(trade_size), 0)::BIGINT AS shares
FROM listed GROUP BY ALL
"""

LATE_TRADES = f"""
WITH {DEDUPLICATED_TRADES},
measured AS (
    SELECT *, epoch_us(max(date_time) OVER (PARTITION BY topic, partition_no ORDER BY record_offset))
        - epoch_us(date_time) AS lateness
    FROM trades WHERE date_time IS NOT NULL
)
SELECT topic, partition_no, appended_at::DATE AS arrival_day, count(*) AS trades,
    count(*) FILTER (lateness > 0) AS late,
    count(*) FILTER (lateness > 60_000_000) AS over_minute,
    count(*) FILTER (lateness > 3_600_000_000) AS over_hour,
    max(lateness) AS max_lateness_us,
    count(*) FILTER (date_time::DATE <> appended_at::DATE) AS other_day
FROM measured GROUP BY ALL
"""

PARTITION_OFFSET_RANGES = """
SELECT topic, partition_no, count(DISTINCT record_offset) AS records,
    count(*) - count(DISTINCT record_offset) AS repeated_rows,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    arg_max(appended_at, record_offset) AS last_appended_at,
    hex(arg_max_null(payload, record_offset)) AS last_payload_hex
FROM topic_records GROUP BY ALL
"""

OFFSET_GAPS = """
SELECT topic, partition_no, lag(record_offset) OVER offsets + 1 AS gap_start, record_offset - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing, lag(appended_at) OVER offsets AS before_at, appended_at AS after_at
FROM topic_records
WINDOW offsets AS (PARTITION BY topic, partition_no ORDER BY record_offset)
QUALIFY missing > 0
"""

IDLE_PERIODS = """
SELECT topic, lag(appended_at) OVER (PARTITION BY topic ORDER BY appended_at) AS idle_from,
    appended_at AS idle_until, epoch_us(appended_at) - epoch_us(idle_from) AS idle_us
FROM topic_records QUALIFY idle_us > 30_000_000
"""

PRICE_CORRECTIONS = f"""
WITH {TRADES},
histories AS (
    SELECT channel, trade_id, epoch_nanos, list(appended_at ORDER BY appended_at) AS times,
        list(price ORDER BY appended_at, topic, partition_no, record_offset) AS sent,
        count(DISTINCT [price]) AS prices
    FROM trades WHERE channel IS NOT NULL AND trade_id IS NOT NULL AND epoch_nanos IS NOT NULL GROUP BY ALL
)
SELECT channel, trade_id, epoch_nanos, prices, sent[1] AS first_price, sent[-1] AS current_price,
    times[1] AS published_at, times[list_position(sent, sent[-1])] AS current_price_at
FROM histories WHERE prices > 1
"""

HOURLY_DELAYS = f"""
WITH {TRADES}
SELECT topic, date_trunc('hour', appended_at) AS hour_start, list(epoch_us(appended_at) - epoch_us(date_time)) AS delays
FROM trades WHERE date_time IS NOT NULL GROUP BY ALL ORDER BY topic, hour_start
"""
