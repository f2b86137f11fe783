"""Publish feed frames as topic records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.feed import CUTOFF_SECONDS, FRAME_KEY, forwarded_records
from tickloom.sources.broker import broker_writer
from tickloom.sources.datasets import FEED_MESSAGES, FEED_SESSIONS, Dataset
from tickloom.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    run_stream,
    run_to_completion,
)
from tickloom.streaming.sinks import DeduplicatedLog, append_stream

PUBLISHED_RECORDS = Dataset(
    "published_records",
    {
        "session_id": "bigint",
        "seq_no": "int",
        "appended_at": "timestamp",
        "topic": "string",
        "payload": "binary",
    },
)
_TOPIC_LOG = DeduplicatedLog(
    PUBLISHED_RECORDS.schema,
    key=FRAME_KEY,
    time="appended_at",
    split_by=["topic_folder"],
)


def _topic_folder() -> Column:
    """Return the topic name if it is path-safe, otherwise ``<sanitized prefix>~<SHA-256 of the full name>``."""
    sanitized = F.substring(F.regexp_replace("topic", r"[^\w.-]", "_"), 1, 100)
    is_path_safe = (sanitized == F.col("topic")) & (sanitized != "")
    return F.when(is_path_safe, sanitized).otherwise(
        F.concat_ws("~", sanitized, F.sha2("topic", 256))
    )


def forward_feed(
    spark: SparkSession,
    frames: str,
    sessions: str,
    target: str,
    progress: str,
    cutoff_seconds: float = CUTOFF_SECONDS,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Publish each session's frames to its stored topic exactly once, up to its cutoff and excluding login replies.

    Consumers can stream from ``target`` for all topics, or from its ``topic_folder=<topic>`` partition for one.
    Names that are not path-safe are sanitized and suffixed with ``~`` and their SHA-256. Sessions are reloaded
    for every batch, and a session must be registered before its frames arrive.
    """

    def to_topic_records(batch_df: DataFrame) -> DataFrame:
        records = forwarded_records(
            batch_df, FEED_SESSIONS.read(spark, sessions), cutoff_seconds
        )
        return records.withColumnRenamed("received_at", "appended_at").withColumn(
            "topic_folder", _topic_folder()
        )

    stream = FEED_MESSAGES.stream(spark, frames, pace.files_per_batch)
    return append_stream(
        stream, to_topic_records, _TOPIC_LOG, target, progress, pace
    ).select(*PUBLISHED_RECORDS.types)


def relay_to_broker(
    spark: SparkSession,
    source: str,
    broker: str,
    progress: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> None:
    """Forward stored topic records to a broker without message keys. Delivery is at-least-once."""
    run_stream(
        broker_writer(
            PUBLISHED_RECORDS.stream(spark, source, pace.files_per_batch), broker
        ),
        progress,
        pace,
    )


def forward_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward the feed and return the published records with their payloads decoded as text."""
    records = run_to_completion(
        forward_feed, spark, data_dir, FEED_MESSAGES, FEED_SESSIONS
    )
    payload = F.col("payload")
    return records.select(
        *FRAME_KEY,
        "topic",
        payload.cast("string").alias("message"),
        F.length(payload).alias("payload_bytes")
    )
