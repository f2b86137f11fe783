"""DuckDB reference SQL for the broker health check queries."""

ROUND_TRIP_VERDICTS = """
WITH sends AS (
    SELECT run_id, count(*) AS sent, count(record_offset) AS acked,
        arg_max_null(record_offset, seq_no) AS last_sent_offset
    FROM (SELECT DISTINCT * FROM probe_sends) GROUP BY run_id
),
reads AS (
    SELECT run_id, count(DISTINCT record_offset) AS offsets, max(record_offset) AS max_read_offset
    FROM probe_reads GROUP BY run_id
)
SELECT run_id, sent, acked, last_sent_offset, coalesce(offsets, 0) AS offsets_read, max_read_offset,
    acked = 100 AS all_delivered, coalesce(last_sent_offset = max_read_offset, false) AS offsets_agree,
    all_delivered AND offsets_agree AS passed
FROM sends LEFT JOIN reads USING (run_id)
"""

PARTITION_AUDIT = """
WITH sent AS (
    SELECT DISTINCT run_id, topic, partition_no, record_offset, record_offset AS sent_offset
    FROM probe_sends WHERE partition_no IS NOT NULL AND record_offset IS NOT NULL
),
seen AS (SELECT DISTINCT run_id, topic, partition_no, record_offset, record_offset AS read_offset FROM probe_reads)
SELECT run_id, topic, partition_no, count(sent_offset) AS offsets_sent, count(read_offset) AS offsets_read,
    max(sent_offset) AS max_sent_offset, max(read_offset) AS max_read_offset,
    count(*) FILTER (read_offset IS NULL) AS unread, count(*) FILTER (sent_offset IS NULL) AS unexpected,
    coalesce(max(sent_offset) = max(read_offset), false) AS ends_agree
FROM sent FULL JOIN seen USING (run_id, topic, partition_no, record_offset) GROUP BY ALL
"""

DELIVERY_OUTCOMES = """
WITH sends AS (SELECT DISTINCT * FROM probe_sends), reads AS (SELECT DISTINCT * FROM probe_reads),
traced AS (
    SELECT s.run_id, s.seq_no, s.topic, s.message, count(r.run_id) AS read_count,
        CASE WHEN bool_or(s.partition_no IS NULL OR s.record_offset IS NULL) THEN 'unacknowledged'
            WHEN count(r.run_id) = 0 THEN 'lost'
            WHEN count(*) FILTER (r.message = s.message) = 0 THEN 'altered'
            WHEN count(*) FILTER (r.message = s.message AND r.run_id = s.run_id) = 0 THEN 'other_run'
            ELSE 'delivered' END AS outcome
    FROM sends s LEFT JOIN reads r USING (topic, partition_no, record_offset)
    GROUP BY s.run_id, s.seq_no, s.topic, s.message
)
SELECT run_id, seq_no, outcome, read_count, (
    SELECT count(DISTINCT (r.partition_no, r.record_offset)) FROM reads r
    WHERE r.run_id = t.run_id AND r.topic = t.topic AND r.message = t.message
) AS stored_copies
FROM traced t
"""

LAG_HISTORY = """
WITH sends AS (FROM probe_sends WHERE partition_no IS NOT NULL AND record_offset IS NOT NULL),
minutes AS (
    SELECT topic, partition_no, date_trunc('minute', sent_at) AS minute_start FROM sends
    UNION SELECT topic, partition_no, date_trunc('minute', read_at) FROM probe_reads
),
progress AS (
    SELECT m.*, max(record_offset) AS read_offset FROM minutes m LEFT JOIN probe_reads r
        ON m.topic = r.topic AND m.partition_no = r.partition_no AND date_trunc('minute', read_at) <= minute_start
    GROUP BY ALL
)
SELECT p.topic, p.partition_no, minute_start, max(record_offset) AS sent_offset, read_offset,
    count(DISTINCT record_offset) FILTER (record_offset > read_offset OR read_offset IS NULL) AS lag_records,
    min(sent_at) FILTER (record_offset > read_offset OR read_offset IS NULL) AS oldest_waiting_at
FROM progress p LEFT JOIN sends s
    ON p.topic = s.topic AND p.partition_no = s.partition_no AND date_trunc('minute', sent_at) <= minute_start
GROUP BY p.topic, p.partition_no, minute_start, read_offset
"""
