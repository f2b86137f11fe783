"""Consumer group lag per topic partition and minute.

An offset is pending from the minute it is first sent until the minute the group first reads it or a higher offset.
Given those two minutes per offset, lag is a running sum, which avoids joining minutes to records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import time_bucket, time_bucket_start
from tickloom.functions.numbers import sum_or_zero
from tickloom.operators.messages import RECORD_KEY
from tickloom.operators.ordered import rows_before, with_max_before
from tickloom.operators.partitions import OFFSETS_PER_BLOCK, PARTITION

_NEVER = 2**62


def _pending_offsets(sends: DataFrame, progress: DataFrame) -> DataFrame:
    """Return each offset that contributes to lag, with its first ``sent_at`` and the minute it is ``cleared``."""
    offset = F.col("record_offset")
    read_offsets = progress.select(
        *PARTITION, F.col("read_offset").alias("record_offset"), "minute"
    )
    offset_times = sends.unionByName(read_offsets, allowMissingColumns=True).groupBy(
        *RECORD_KEY
    )
    offset_times = offset_times.agg(
        F.min("sent_at").alias("sent_at"), F.min("minute").alias("minute")
    )
    reversed_offsets = offset_times.withColumn("depth", F.bitwise_not(offset))
    block = F.call_function("div", F.col("depth"), F.lit(OFFSETS_PER_BLOCK))
    with_first_read = with_max_before(
        reversed_offsets, "earliness", -F.col("minute"), PARTITION, ["depth"], block
    )
    cleared = F.least("minute", -F.col("earliness"), F.lit(_NEVER))
    return with_first_read.select(
        *PARTITION, "sent_at", cleared.alias("cleared")
    ).filter(time_bucket("sent_at", 1) < F.col("cleared"))


def lag_history(sends: DataFrame, reads: DataFrame) -> DataFrame:
    """Return end-of-minute offsets and lag for each partition and minute with an acknowledged send or a read.

    The final window functions process only one row per partition and minute.
    """
    sends = sends.select(*RECORD_KEY, "sent_at").dropna()

    def max_offset_per_minute(events: DataFrame, time_col: str, name: str) -> DataFrame:
        return events.groupBy(*PARTITION, time_bucket(time_col, 1).alias("minute")).agg(
            F.max("record_offset").alias(name)
        )

    def lag_delta(minute: Column, delta: int, cleared_sent_at: Column) -> Column:
        return F.struct(
            minute.alias("minute"),
            F.lit(delta).alias("change"),
            cleared_sent_at.alias("oldest"),
        )

    progress = max_offset_per_minute(reads, "read_at", "read_offset")
    deltas = F.array(
        lag_delta(time_bucket("sent_at", 1), 1, F.lit(None)),
        lag_delta(F.col("cleared"), -1, F.col("sent_at")),
    )
    offset_cols = ["sent_offset", "read_offset"]
    minute_stats = (
        _pending_offsets(sends, progress)
        .select(*PARTITION, F.inline(deltas))
        .unionByName(progress, allowMissingColumns=True)
        .unionByName(
            max_offset_per_minute(sends, "sent_at", "sent_offset"),
            allowMissingColumns=True,
        )
        .groupBy(*PARTITION, "minute")
        .agg(
            *[F.max(name).alias(name) for name in offset_cols],
            sum_or_zero("change").alias("change"),
            F.min("oldest").alias("oldest"),
        )
    )
    cumulative_window = Window.partitionBy(*PARTITION).orderBy("minute")
    state_cols = {name: F.max(name).over(cumulative_window) for name in offset_cols} | {
        "lag_records": F.sum("change").over(cumulative_window),
        "oldest": F.min("oldest").over(rows_before(PARTITION, F.desc("minute"))),
    }
    return (
        minute_stats.withColumns(state_cols)
        .filter(F.col("minute") < _NEVER)
        .select(
            *PARTITION,
            time_bucket_start(F.col("minute"), 1).alias("minute_start"),
            *offset_cols,
            "lag_records",
            F.when(F.col("lag_records") > 0, F.col("oldest")).alias(
                "oldest_waiting_at"
            ),
        )
    )
