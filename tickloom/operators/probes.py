"""Broker health checks: each run sends numbered test messages to a topic and reads the topic back."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MICROS_PER_SECOND, micros_between
from tickloom.functions.numbers import null_to_false
from tickloom.operators.joins import lookup_join
from tickloom.operators.messages import RECORD_KEY
from tickloom.operators.ordered import with_max_before
from tickloom.operators.skew import split_hot_keys
from tickloom.sources.workspace import checkpointed

SEND_KEY = ["run_id", "seq_no"]
MESSAGES_PER_RUN = 100
TIMEOUT_SECONDS = 30
MICROS_PER_BLOCK = 10_000


def is_acknowledged() -> Column:
    """Return whether the broker acknowledged the message with a partition and offset."""
    return F.col("partition_no").isNotNull() & F.col("record_offset").isNotNull()


def round_trip_verdicts(
    sends: DataFrame, reads: DataFrame, expected_count: int = MESSAGES_PER_RUN
) -> DataFrame:
    """Check that each run had ``expected_count`` acknowledgements and its last sent offset is the highest one read.

    Offsets are pooled across partitions, which can fail a healthy run on a multi-partition topic;
    ``partition_audit`` distinguishes such runs from real failures.
    """
    send_stats = (
        sends.select(*SEND_KEY, "record_offset")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("sent"),
            F.count("record_offset").alias("acked"),
            F.max_by("record_offset", "seq_no").alias("last_sent_offset"),
        )
    )
    read_stats = reads.groupBy("run_id").agg(
        F.count_distinct("record_offset").alias("offsets_read"),
        F.max("record_offset").alias("max_read_offset"),
    )
    all_delivered = F.col("acked") == expected_count
    offsets_agree = null_to_false(F.col("last_sent_offset") == F.col("max_read_offset"))
    checks = {
        "all_delivered": all_delivered,
        "offsets_agree": offsets_agree,
        "passed": all_delivered & offsets_agree,
    }
    return (
        send_stats.join(read_stats, "run_id", "left")
        .fillna(0, subset=["offsets_read"])
        .withColumns(checks)
    )


def partition_audit(sends: DataFrame, reads: DataFrame) -> DataFrame:
    """Reconcile sent and read offsets per run and partition."""
    was_sent = F.col("sent")
    was_read = F.col("read")
    offset = F.col("record_offset")
    offsets = (
        sends.filter(is_acknowledged())
        .select("run_id", *RECORD_KEY, F.lit(True).alias("sent"))
        .unionByName(reads.select("run_id", *RECORD_KEY, F.lit(False).alias("sent")))
        .groupBy("run_id", *RECORD_KEY)
        .agg(F.bool_or(was_sent).alias("sent"), F.bool_or(~was_sent).alias("read"))
    )
    return (
        offsets.groupBy("run_id", "topic", "partition_no")
        .agg(
            F.count_if(was_sent).alias("offsets_sent"),
            F.count_if(was_read).alias("offsets_read"),
            F.max(F.when(was_sent, offset)).alias("max_sent_offset"),
            F.max(F.when(was_read, offset)).alias("max_read_offset"),
            F.count_if(~was_read).alias("unread"),
            F.count_if(~was_sent).alias("unexpected"),
        )
        .withColumn(
            "ends_agree",
            null_to_false(F.col("max_sent_offset") == F.col("max_read_offset")),
        )
    )


def _is_read_with(keys: list[str]) -> Column:
    """Return whether an event is a read with non-null ``keys``. Unlike joins, windows treat null keys as equal."""
    return reduce(and_, [F.col(key).isNotNull() for key in keys], ~F.col("is_send"))


def _with_read_sums(
    cold_df: DataFrame, hot_df: DataFrame, value: Column, sum_keys: dict[str, list[str]]
) -> DataFrame:
    """For each send, sum ``value`` over matching reads. ``sum_keys`` maps each output column to its match keys.

    Cold keys are summed with windows, which share one sort if each key list is a prefix of the previous one.
    Hot-key reads are aggregated separately and joined back, smallest table first. Null keys never match, and the
    sum is null if no reads match.
    """
    for name, keys in sum_keys.items():
        cold_df = cold_df.withColumn(
            name,
            F.sum(F.when(_is_read_with(keys), value)).over(Window.partitionBy(*keys)),
        )
    hot_sends = hot_df.filter("is_send")
    hot_reads = hot_df.filter(~F.col("is_send"))
    for name, keys in reversed(sum_keys.items()):
        hot_sends = lookup_join(
            hot_sends, hot_reads.groupBy(*keys).agg(F.sum(value).alias(name)), keys
        )
    return cold_df.unionByName(hot_sends).unionByName(
        hot_reads, allowMissingColumns=True
    )


def _traced_by_record(events: DataFrame) -> DataFrame:
    """Return one row per send, with its record's read counts, and one read row per run, record and message."""
    message_key = [*RECORD_KEY, "message"]
    reader_key = [*message_key, "run_id"]
    row_key = [*reader_key, "is_send", "seq_no"]
    cold_df, hot_df = split_hot_keys(events, RECORD_KEY)
    # The last dense rank is the number of distinct reads. Unlike a groupBy, this shares its sort with the window sums.
    window = Window.partitionBy(*row_key).orderBy("read_at")
    cold_df = (
        cold_df.repartition(*RECORD_KEY)
        .withColumns(
            {
                "reads": F.dense_rank().over(window),
                "is_last": F.lead("is_send").over(window).isNull(),
            }
        )
        .filter("is_last")
        .select(*row_key, "reads")
    )
    hot_df = checkpointed(
        hot_df.distinct().groupBy(*row_key).agg(F.count("*").alias("reads"))
    )
    sum_keys = {
        "own_reads": reader_key,
        "intact_reads": message_key,
        "read_count": RECORD_KEY,
    }
    return _with_read_sums(cold_df, hot_df, F.col("reads"), sum_keys)


def delivery_outcomes(sends: DataFrame, reads: DataFrame) -> DataFrame:
    """Return each test message's delivery outcome, its read count, and the number of stored copies its run found.

    Sends and reads are matched twice: by record, then by run and message. Sends are never joined to individual reads.
    """
    sent = sends.drop("sent_at").withColumn("is_send", F.lit(True))
    traced = _traced_by_record(
        sent.unionByName(
            reads.withColumn("is_send", F.lit(False)), allowMissingColumns=True
        )
    )
    outcome = (
        F.when(~is_acknowledged(), "unacknowledged")
        .when(F.col("read_count").isNull(), "lost")
        .when(F.col("intact_reads").isNull(), "altered")
        .when(F.col("own_reads").isNull(), "other_run")
        .otherwise("delivered")
    )
    copy_key = ["run_id", "topic", "message"]
    classified = checkpointed(
        traced.select(
            *copy_key, "is_send", "seq_no", outcome.alias("outcome"), "read_count"
        )
    )
    cold_df, hot_df = split_hot_keys(classified, copy_key)
    with_copy_counts = _with_read_sums(
        cold_df, hot_df, F.lit(1), {"stored_copies": copy_key}
    )
    return (
        with_copy_counts.filter("is_send")
        .select(*SEND_KEY, "outcome", "read_count", "stored_copies")
        .fillna(0)
    )


def _matched_sends(
    events: DataFrame, timeout_seconds: int, block: Column | None
) -> DataFrame:
    """Return the sends in ``events`` with ``first_read_at``, the record's next read time if within the timeout."""
    with_next_read = with_max_before(
        events,
        name="next_read",
        value=F.when(_is_read_with(RECORD_KEY), F.col("earliness")),
        keys=RECORD_KEY,
        order=["earliness", "is_send"],
        block=block,
    )
    # Recover the timestamps from `earliness` (negated epoch microseconds) to keep `at` out of the shuffle.
    sent_at = F.timestamp_micros(-F.col("earliness"))
    read_at = F.timestamp_micros(-F.col("next_read"))
    on_time = micros_between(sent_at, read_at) <= timeout_seconds * MICROS_PER_SECOND
    return with_next_read.filter("is_send").withColumns(
        {"sent_at": sent_at, "first_read_at": F.when(on_time, read_at)}
    )


def first_reads(events: DataFrame, timeout_seconds: int = TIMEOUT_SECONDS) -> DataFrame:
    """Match each send with the first read of its record within the timeout, both bounds inclusive.

    ``events`` is the union of sends and reads, with the record key, the timestamp ``at``, and the send key (null
    for reads). Scanning each record's events in reverse time order finds the next read without joining every send
    to every read. For hot keys, distinct timestamps are scanned in blocks and the matches joined back to the sends.
    """
    events = events.withColumns(
        {"earliness": -F.unix_micros("at"), "is_send": F.col("seq_no").isNotNull()}
    )
    cold_df, hot_df = split_hot_keys(events, RECORD_KEY)
    cold_sends = _matched_sends(cold_df, timeout_seconds, block=None).select(
        *SEND_KEY, "sent_at", "first_read_at"
    )

    join_key = [*RECORD_KEY, "earliness"]
    event_times = hot_df.select(*join_key, "is_send").distinct()
    first_read_lookup = (
        _matched_sends(
            event_times,
            timeout_seconds,
            block=F.floor(F.col("earliness") / MICROS_PER_BLOCK),
        )
        .filter(F.col("first_read_at").isNotNull())
        .select(*join_key, "first_read_at")
    )
    hot_sends = lookup_join(hot_df.filter("is_send"), first_read_lookup, join_key)
    return cold_sends.unionByName(
        hot_sends.select(*SEND_KEY, F.col("at").alias("sent_at"), "first_read_at")
    )
