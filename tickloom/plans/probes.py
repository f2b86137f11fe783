"""Broker health checks based on probe messages."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import lag, probes
from tickloom.operators.probes import MESSAGES_PER_RUN
from tickloom.sources import synthetic
from tickloom.sources.broker import is_broker, publish, read_topics
from tickloom.sources.datasets import PROBE_READS, PROBE_SENDS
from tickloom.sources.tables import write_table
from tickloom.sources.workspace import new_scratch_path


def publish_probes(
    spark: SparkSession, target: str, topic: str, count: int = MESSAGES_PER_RUN
) -> None:
    """Publish the numbered probe messages for one broker health check."""
    publish(synthetic.generate_probe_messages(spark, topic, count), target)


def check_broker(
    spark: SparkSession,
    sends: str,
    reads: str,
    target: str,
    expected: int = MESSAGES_PER_RUN,
) -> DataFrame:
    """Write a pass/fail result for each health check run. Failed runs are recorded as rows and do not raise."""
    results = probes.round_trip_verdicts(
        PROBE_SENDS.read(spark, sends), PROBE_READS.read(spark, reads), expected
    )
    return write_table(results, target)


def track_consumer_lag(
    spark: SparkSession, sends: str, reads: str, target: str
) -> DataFrame:
    """Write the probe consumer group's lag history per partition. ``sends`` may also point to broker topics."""
    if is_broker(sends):
        sent_records = read_topics(spark, sends).withColumnRenamed(
            "appended_at", "sent_at"
        )
    else:
        sent_records = PROBE_SENDS.read(spark, sends)
    return write_table(
        lag.lag_history(sent_records, PROBE_READS.read(spark, reads)), target
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag and the oldest unread record's timestamp per partition and minute."""
    return track_consumer_lag(
        spark,
        PROBE_SENDS.path(data_dir),
        PROBE_READS.path(data_dir),
        new_scratch_path(spark, "lag"),
    )


def broker_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round-trip check result for each run."""
    target = new_scratch_path(spark, "verdicts")
    return check_broker(
        spark, PROBE_SENDS.path(data_dir), PROBE_READS.path(data_dir), target
    )


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare produced and consumed offsets per run and partition."""
    return probes.partition_audit(
        PROBE_SENDS.load(spark, data_dir), PROBE_READS.load(spark, data_dir)
    )


def probe_delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery outcome of each probe message."""
    return probes.delivery_outcomes(
        PROBE_SENDS.load(spark, data_dir), PROBE_READS.load(spark, data_dir)
    )
