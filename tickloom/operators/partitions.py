"""Topic partition metrics: offset ranges, offset gaps, idle periods and late-arriving trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    bin_start,
    micros_between,
    time_bucket,
    utc_day,
)
from tickloom.operators.messages import RECORD_KEY, deduplicate_records
from tickloom.operators.ordered import with_max_before
from tickloom.operators.sketches import quantiles

PARTITION = ["topic", "partition_no"]
OFFSETS_PER_BLOCK = 1 << 14
# A consumer times out after this long without a record.
IDLE_SECONDS = 30


def _with_max_at_lower_offsets(
    records: DataFrame, name: str, value: Column
) -> DataFrame:
    block = F.call_function("div", F.col("record_offset"), F.lit(OFFSETS_PER_BLOCK))
    return with_max_before(records, name, value, PARTITION, ["record_offset"], block)


def partition_extents(records: DataFrame) -> DataFrame:
    """Return each partition's record count, offset range and last record, from which a consumer would resume.

    Uses two aggregations to keep payloads out of the shuffle that counts distinct offsets.
    """
    counts = (
        records.groupBy(*RECORD_KEY)
        .count()
        .groupBy(*PARTITION)
        .agg(
            F.count("*").alias("records"),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
        )
    )
    last_record = F.max_by(F.struct("appended_at", "payload"), "record_offset")
    last_records = records.groupBy(*PARTITION).agg(
        last_record["appended_at"].alias("last_appended_at"),
        F.hex(last_record["payload"]).alias("last_payload_hex"),
    )
    return counts.join(last_records, PARTITION)


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records of a partition, with the append times on either side."""
    with_previous = _with_max_at_lower_offsets(
        deduplicate_records(records, "appended_at"),
        "before",
        F.struct("record_offset", "appended_at"),
    )
    gap_start = F.col("before.record_offset") + 1
    gap_end = F.col("record_offset") - 1
    return with_previous.filter(gap_start <= gap_end).select(
        *PARTITION,
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing"),
        F.col("before.appended_at").alias("before_at"),
        F.col("appended_at").alias("after_at"),
    )


def idle_periods(records: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Find gaps longer than ``idle_seconds`` between consecutive records of a topic, across all its partitions."""
    # No such gap fits inside a bucket of `idle_seconds`, so only each bucket's first and last timestamps are needed.
    buckets = (
        records.groupBy("topic", F.floor(F.unix_seconds("appended_at") / idle_seconds))
        .agg(
            F.min("appended_at").alias("idle_until"), F.max("appended_at").alias("last")
        )
        .select("topic", "idle_until", "last")
    )
    gaps = with_max_before(
        buckets,
        "idle_from",
        F.col("last"),
        ["topic"],
        ["last"],
        time_bucket("last", DAY),
    )
    idle_us = micros_between("idle_from", "idle_until")
    return gaps.filter(idle_us > idle_seconds * MICROS_PER_SECOND).select(
        "topic", "idle_from", "idle_until", idle_us.alias("idle_us")
    )


def lateness_report(trades: DataFrame) -> DataFrame:
    """Count late trades (older than one at a lower offset) and measure their lateness per partition and arrival day.

    ``other_day`` counts the trades that a filter on the arrival day would miss.
    """
    with_max_event_time = _with_max_at_lower_offsets(
        deduplicate_records(trades, "appended_at", "date_time"),
        "newest_before",
        F.col("date_time"),
    )
    lateness_us = F.greatest(micros_between("date_time", "newest_before"), F.lit(0))
    return with_max_event_time.groupBy(
        *PARTITION, utc_day("appended_at").alias("arrival_day")
    ).agg(
        F.count("*").alias("trades"),
        F.count_if(lateness_us > 0).alias("late"),
        F.count_if(lateness_us > 60 * MICROS_PER_SECOND).alias("over_minute"),
        F.count_if(lateness_us > 3600 * MICROS_PER_SECOND).alias("over_hour"),
        F.max(lateness_us).alias("max_lateness_us"),
        F.count_if(utc_day("date_time") != utc_day("appended_at")).alias("other_day"),
    )


def delay_percentiles(trades: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of the trade-to-broker delay, per topic and hour."""
    delay_us = micros_between("date_time", "appended_at")
    return trades.groupBy(
        "topic", bin_start("appended_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("trades"),
        *quantiles(delay_us, p50_delay_us=0.5, p95_delay_us=0.95, p99_delay_us=0.99),
        F.max(delay_us).alias("max_delay_us"),
    )
