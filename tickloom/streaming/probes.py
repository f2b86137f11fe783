"""Run the broker health check as a streaming job that matches probe sends to reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import micros_between, add_seconds, utc_day
from tickloom.operators.joins import null_safe_semi_join
from tickloom.operators.messages import RECORD_KEY
from tickloom.operators.probes import (
    SEND_KEY,
    TIMEOUT_SECONDS,
    first_reads,
    is_acknowledged,
)
from tickloom.sources.datasets import PROBE_READS, PROBE_SENDS
from tickloom.sources.tables import Batch, Table
from tickloom.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    for_each_batch,
    run_to_completion,
)
from tickloom.streaming.sinks import (
    HOUR_PARTITION_COLUMN,
    upsert_rows,
    make_key_lookup,
    with_hour_partition,
)


def _union_probe_events(sends: DataFrame, reads: DataFrame) -> DataFrame:
    send_events = sends.filter(is_acknowledged()).select(
        *RECORD_KEY, F.col("sent_at").alias("at"), *SEND_KEY
    )
    read_events = reads.select(*RECORD_KEY, F.col("read_at").alias("at"))
    return send_events.unionByName(read_events, allowMissingColumns=True).withColumn(
        "day", utc_day("at")
    )


def _union_candidate_events(
    new_events: DataFrame, events: Table, timeout_seconds: int
) -> DataFrame:
    """Union new events with stored events that share a record key, reading only days within the timeout window."""
    if not events.exists:
        return new_events
    candidate_days = F.sequence(
        *[
            utc_day(add_seconds("at", shift))
            for shift in (-timeout_seconds, timeout_seconds)
        ]
    )
    stored_events = events.read(
        events.partitions_of(new_events.select(F.explode(candidate_days).alias("day")))
    )
    return new_events.unionByName(
        null_safe_semi_join(
            stored_events, new_events.select(RECORD_KEY).distinct(), RECORD_KEY
        )
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate to one row per send with its earliest matching read, latency and timeout flag."""
    metrics = {
        "latency_us": micros_between("sent_at", "first_read_at"),
        "timed_out": F.col("first_read_at").isNull(),
    }
    sends = matches.groupBy(*SEND_KEY, "sent_at").agg(
        F.min("first_read_at").alias("first_read_at")
    )
    return with_hour_partition(sends.withColumns(metrics), "sent_at")


def match_probes(
    spark: SparkSession,
    sends: str,
    reads: str,
    target: str,
    progress: str,
    timeout_seconds: int = TIMEOUT_SECONDS,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert each acknowledged send's first read or timeout into the ``verdicts`` table under ``target``.

    Every send gets a result immediately, which is updated if a matching read arrives later. Sends and reads are
    stored in the ``events`` table, where each batch looks up only its own record keys. Results are partitioned by
    hour, and a partition is rewritten only if one of its results changes. Replaying a batch changes neither table.
    """
    events = Table(spark, f"{target}/events", "day")
    results = Table(spark, f"{target}/verdicts", HOUR_PARTITION_COLUMN)

    def process_batch(new_events: DataFrame, batch: Batch | None) -> None:
        if batch and events.has_applied(batch):
            return
        matches = first_reads(
            _union_candidate_events(new_events, events, timeout_seconds),
            timeout_seconds,
        )
        upsert_rows(
            results,
            with_hour_partition(matches, "sent_at"),
            make_key_lookup(results, SEND_KEY),
            _aggregate_matches,
        )
        events.append(new_events, batch)

    stream = _union_probe_events(
        PROBE_SENDS.stream(spark, sends, pace.files_per_batch),
        PROBE_READS.stream(spark, reads, pace.files_per_batch),
    )
    for_each_batch(stream, process_batch, progress, pace)
    return results.read()


def stream_match_probe_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all probe events and return the result for each acknowledged send."""
    return run_to_completion(
        match_probes, spark, data_dir, PROBE_SENDS, PROBE_READS
    ).drop("sent_at", HOUR_PARTITION_COLUMN)
