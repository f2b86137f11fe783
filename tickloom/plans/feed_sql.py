"""DuckDB reference SQL for the feed queries."""

from tickloom.plans.common_sql import json_object_or_null

SUBSCRIBED_FRAMES = f"""
WITH frames AS (SELECT DISTINCT *, {json_object_or_null("message")} AS doc FROM feed_messages)
SELECT session_id, seq_no, json_extract_string(doc, '$.stream') AS channel, received_at
FROM frames JOIN feed_sessions USING (session_id)
WHERE json_type(doc, '$.stream') = 'VARCHAR' AND list_contains(streams, channel)
"""

SESSION_SUMMARY = """
WITH frames AS (
    SELECT *, CASE WHEN contains(message, 'authorized') THEN 'control'
        WHEN received_at >= started_at + INTERVAL 30 SECOND THEN 'overdue'
        WHEN message IS NOT NULL THEN 'forwarded' END AS kind
    FROM feed_sessions LEFT JOIN (SELECT DISTINCT * FROM feed_messages) USING (session_id)
)
SELECT session_id, topic,
    count(*) FILTER (kind = 'control') AS control_frames,
    count(*) FILTER (kind = 'overdue') AS overdue_frames,
    count(*) FILTER (kind = 'forwarded') AS forwarded_frames,
    coalesce(sum(strlen(message)) FILTER (kind = 'forwarded'), 0)::BIGINT AS forwarded_bytes,
    coalesce(bool_or(contains(message, 'unauthorized')), false) AS refused,
    max(received_at) AS last_received_at
FROM frames GROUP BY ALL
"""

CHANNEL_COVERAGE = """
WITH subscriptions AS (SELECT DISTINCT session_id, started_at, unnest(streams) AS channel FROM feed_sessions),
dated AS (
    SELECT channel, started_at, started_at + INTERVAL 30 SECOND AS ends_at,
        unnest(list_distinct([started_at::DATE, (ends_at - INTERVAL 1 MICROSECOND)::DATE])) AS day
    FROM subscriptions WHERE channel IS NOT NULL
),
changes AS (
    SELECT channel, day, epoch_us(greatest(started_at, day::TIMESTAMPTZ)) AS moment, 1 AS change FROM dated
    UNION ALL
    SELECT channel, day, epoch_us(least(ends_at, (day + 1)::TIMESTAMPTZ)), -1 FROM dated
),
levels AS (
    SELECT *, sum(change) OVER sweep AS listening, lead(moment) OVER sweep - moment AS duration
    FROM changes WINDOW sweep AS (PARTITION BY channel, day ORDER BY moment)
)
SELECT channel, day, count(*) FILTER (change = 1) AS sessions,
    sum(least(listening, 1) * duration)::BIGINT AS covered_us,
    sum(greatest(listening - 1, 0) * duration)::BIGINT AS redundant_us
FROM levels GROUP BY channel, day
"""
