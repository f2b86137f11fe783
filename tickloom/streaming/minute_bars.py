"""Build live one-minute bars directly from topic records.

Each bar stores its first and last trade timestamps, so partial bars can be merged in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import bin_start
from tickloom.operators.bars import BAR_KEY, PRICES, VALUES
from tickloom.operators.messages import timed_trades
from tickloom.operators.trades import valid_trades
from tickloom.sources.datasets import TOPIC_RECORDS
from tickloom.sources.tables import Table
from tickloom.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    run_to_completion,
    read_topic_stream,
)
from tickloom.streaming.sinks import (
    HOUR_PARTITION_COLUMN,
    merge_stream,
    with_hour_partition,
)


def _to_partial_bars(records: DataFrame) -> DataFrame:
    return valid_trades(timed_trades(records)).select(
        F.col("ticker").alias("symbol"),
        bin_start("date_time", 1).alias("bar_time"),
        *[F.col("price").alias(name) for name in PRICES],
        F.col("trade_size").cast("bigint").alias("volume"),
        F.lit(1).cast("bigint").alias("trades"),
        *[F.col("date_time").alias(name) for name in ("first_time", "last_time")],
    )


def _merge_bars(bars: DataFrame) -> DataFrame:
    merged = bars.groupBy(*BAR_KEY).agg(
        F.min(F.struct("first_time", "open_price"))["open_price"].alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max(F.struct("last_time", "close_price"))["close_price"].alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return with_hour_partition(merged, "bar_time")


def maintain_minute_bars(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Aggregate all trades with a positive price and size into one-minute bars, with no lateness limit.

    As in the index, redelivered records are not deduplicated. Timestamp ties are broken by price.
    """
    table = Table(spark, target, HOUR_PARTITION_COLUMN)
    return merge_stream(
        read_topic_stream(spark, source, pace),
        _to_partial_bars,
        _merge_bars,
        table,
        progress,
        pace,
    )


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all topic records and return the one-minute bars."""
    return run_to_completion(
        maintain_minute_bars, spark, data_dir, TOPIC_RECORDS
    ).select(*BAR_KEY, *VALUES, "trades")
