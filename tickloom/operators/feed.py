"""Forwarding filters, subscription filters and metrics for the feed frames received by producer sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    time_bucket,
    time_bucket_start,
    utc_day,
)
from tickloom.functions.json_text import keep_if_json_string, with_json_object
from tickloom.functions.numbers import null_to_false, sum_or_zero
from tickloom.operators.joins import lookup_join

FRAME_KEY = ["session_id", "seq_no"]
CUTOFF_SECONDS = 30

# Substrings that identify the feed's login replies. LOGIN_REPLY also matches refused logins.
LOGIN_REPLY = "authorized"
REFUSED_LOGIN = "unauthorized"


def _is_control() -> Column:
    return F.col("message").contains(LOGIN_REPLY)


def _is_overdue(cutoff_seconds: float) -> Column:
    return (
        micros_between("started_at", "received_at")
        >= cutoff_seconds * MICROS_PER_SECOND
    )


def forwarded_records(
    frames: DataFrame, sessions: DataFrame, cutoff_seconds: float = CUTOFF_SECONDS
) -> DataFrame:
    """Return the frames to publish, each with its session's ``topic`` and its message as a UTF-8 ``payload``.

    A session forwards everything except login replies until its cutoff; validation is left to the consumer.
    Frames that were ingested twice are not deduplicated.
    """
    return (
        lookup_join(frames.filter(~_is_control()), sessions, ["session_id"], "inner")
        .filter(~_is_overdue(cutoff_seconds))
        .select(
            *FRAME_KEY,
            "received_at",
            "topic",
            F.col("message").cast("binary").alias("payload"),
        )
    )


def subscribed_frames(frames: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the frames whose ``channel`` exactly matches one of their session's subscriptions."""
    message = F.col("message")
    channel = keep_if_json_string(F.col("parsed.stream"), message, "stream")
    return (
        with_json_object(frames, "parsed", message, "struct<stream: string>")
        .select(*FRAME_KEY, channel.alias("channel"), "received_at")
        .distinct()
        .join(sessions, "session_id")
        .filter(F.array_contains("streams", F.col("channel")))
        .select(*FRAME_KEY, "channel", "received_at")
    )


def session_summary(
    frames: DataFrame, sessions: DataFrame, cutoff_seconds: float = CUTOFF_SECONDS
) -> DataFrame:
    """Count each session's control, overdue and forwarded frames, and flag refused logins."""
    frame_metrics = frames.select(
        *FRAME_KEY,
        "received_at",
        _is_control().alias("control"),
        F.col("message").contains(REFUSED_LOGIN).alias("refusal"),
        F.octet_length("message").alias("bytes"),
    ).distinct()
    is_control = F.col("control")
    is_overdue = _is_overdue(cutoff_seconds)
    is_forwarded = ~is_control & ~is_overdue
    counts = {
        "control_frames": F.count_if(is_control),
        "overdue_frames": F.count_if(~is_control & is_overdue),
        "forwarded_frames": F.count_if(is_forwarded),
        "forwarded_bytes": sum_or_zero(F.when(is_forwarded, F.col("bytes"))),
    }
    session_metrics = (
        lookup_join(frame_metrics, sessions, ["session_id"], "inner")
        .groupBy("session_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.bool_or("refusal").alias("refused"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return (
        sessions.select("session_id", "topic")
        .join(session_metrics, "session_id", "left")
        .fillna(0, subset=list(counts))
        .withColumn("refused", null_to_false(F.col("refused")))
    )


def channel_coverage(
    sessions: DataFrame, cutoff_seconds: int = CUTOFF_SECONDS
) -> DataFrame:
    """Compute, per channel and day, the time covered by any session and the redundant time from overlaps.

    Trades outside the covered time never reach a topic, and trades during an overlap are duplicated.
    A session that runs past midnight is split across both days.
    """
    ends_at = add_seconds("started_at", cutoff_seconds)
    day = F.col("day")
    intervals = (
        sessions.select(
            F.explode(F.array_distinct(F.array_compact("streams"))).alias("channel"),
            "started_at",
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(time_bucket("started_at", DAY), time_bucket(ends_at, DAY))
            ),
        )
        .withColumn("start", F.greatest("started_at", time_bucket_start(day, DAY)))
        .withColumn("end", F.least(ends_at, time_bucket_start(day + 1, DAY)))
        .filter(F.col("start") < F.col("end"))
    )
    # Sessions that start within one cutoff period of each other overlap, so merge them before the shuffle.
    merged = intervals.groupBy(
        "channel", "day", F.floor(F.unix_seconds("started_at") / cutoff_seconds)
    ).agg(
        F.count("*").alias("sessions"),
        F.sum(micros_between("start", "end")).alias("listened"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    previous_end = F.lag("end").over(
        Window.partitionBy("channel", "day").orderBy("end")
    )
    return (
        merged.withColumn(
            "covered", micros_between(F.greatest("start", previous_end), "end")
        )
        .groupBy("channel", "day")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("covered").alias("covered_us"),
            F.sum(F.col("listened") - F.col("covered")).alias("redundant_us"),
        )
        .withColumn("day", utc_day(time_bucket_start(day, DAY)))
    )
