"""Streaming aggregations over time windows.

Each table stores counts and sums alongside the derived metrics. Each micro-batch is merged in as partial
aggregates, so late rows count toward their original window and the latest windows are available immediately.
Tables are partitioned by hour, and a batch rewrites only the partitions that contain its windows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import QUARTER_HOUR, bin_start
from tickloom.functions.numbers import null_to_false
from tickloom.operators.messages import timed_trades, with_fault_reason
from tickloom.operators.trades import valid_trades
from tickloom.sources.datasets import INDEXED_TRADES, TOPIC_RECORDS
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


def _indicator(condition: Column | bool = True) -> Column:
    return F.lit(condition).cast("bigint")


def _sum_columns(*column_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]


def _to_trade_bins(records: DataFrame) -> DataFrame:
    return timed_trades(records).select(
        "ticker",
        bin_start("date_time", QUARTER_HOUR).alias("bin_start"),
        _indicator().alias("trades"),
        _indicator(F.col("price").isNotNull()).alias("prices"),
        F.col("price").alias("price_sum"),
        _indicator(F.col("trade_size").isNotNull()).alias("sizes"),
        F.col("trade_size").cast("bigint").alias("size_sum"),
    )


def _merge_trade_bins(bins: DataFrame) -> DataFrame:
    mean_columns = {
        "mean_price": F.try_divide("price_sum", "prices"),
        "mean_size": F.try_divide("size_sum", "sizes"),
    }
    sums = _sum_columns("trades", "prices", "price_sum", "sizes", "size_sum")
    return with_hour_partition(
        bins.groupBy("ticker", "bin_start").agg(*sums).withColumns(mean_columns),
        "bin_start",
    )


def maintain_means(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update the mean trade price and size per ticker and 15-minute window from topic records."""
    table = Table(spark, target, HOUR_PARTITION_COLUMN)
    return merge_stream(
        read_topic_stream(spark, source, pace),
        _to_trade_bins,
        _merge_trade_bins,
        table,
        progress,
        pace,
    )


def _to_record_bins(records: DataFrame) -> DataFrame:
    payload_size = F.zeroifnull(F.length("payload"))
    return with_fault_reason(records).select(
        "topic",
        bin_start("appended_at", QUARTER_HOUR).alias("bin_start"),
        _indicator().alias("records"),
        payload_size.cast("bigint").alias("payload_bytes"),
        payload_size.alias("largest_bytes"),
        _indicator(null_to_false(F.col("reason") != "bad_value")).alias("dropped"),
    )


def _merge_record_bins(bins: DataFrame) -> DataFrame:
    max_payload_size = F.max("largest_bytes").alias("largest_bytes")
    aggregated = bins.groupBy("topic", "bin_start").agg(
        *_sum_columns("records", "payload_bytes"),
        max_payload_size,
        *_sum_columns("dropped"),
    )
    return with_hour_partition(aggregated, "bin_start")


def monitor_topics(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update the record, byte and dropped message counts per topic and 15-minute window."""
    table = Table(spark, target, HOUR_PARTITION_COLUMN)
    return merge_stream(
        read_topic_stream(spark, source, pace),
        _to_record_bins,
        _merge_record_bins,
        table,
        progress,
        pace,
    )


def _merge_vwap_windows(windows: DataFrame) -> DataFrame:
    aggregated = windows.groupBy("ticker", "window_start").agg(
        *_sum_columns("trades", "shares", "turnover")
    )
    return with_hour_partition(
        aggregated.withColumn("vwap", F.col("turnover") / F.col("shares")),
        "window_start",
    )


def maintain_vwap(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    window_minutes: int = QUARTER_HOUR,
    slide_minutes: int = 5,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update each ticker's sliding-window volume-weighted average price (VWAP) from indexed trades."""

    def to_vwap_windows(documents: DataFrame) -> DataFrame:
        window = F.window(
            "date_time", f"{window_minutes} minutes", f"{slide_minutes} minutes"
        )
        return valid_trades(documents).select(
            "ticker",
            window["start"].alias("window_start"),
            _indicator().alias("trades"),
            F.col("trade_size").alias("shares"),
            (F.col("price") * F.col("trade_size")).alias("turnover"),
        )

    stream = INDEXED_TRADES.stream(spark, source, pace.files_per_batch)
    return merge_stream(
        stream,
        to_vwap_windows,
        _merge_vwap_windows,
        Table(spark, target, HOUR_PARTITION_COLUMN),
        progress,
        pace,
    )


def stream_quarter_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade count, mean price and mean size per ticker and 15-minute window."""
    bins = run_to_completion(maintain_means, spark, data_dir, TOPIC_RECORDS)
    return bins.select("ticker", "bin_start", "trades", "mean_price", "mean_size")


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record, byte and dropped message counts per topic and 15-minute window."""
    return run_to_completion(monitor_topics, spark, data_dir, TOPIC_RECORDS).drop(
        HOUR_PARTITION_COLUMN
    )


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's VWAP over 15-minute windows that slide every 5 minutes."""
    return run_to_completion(maintain_vwap, spark, data_dir, INDEXED_TRADES).drop(
        "turnover", HOUR_PARTITION_COLUMN
    )
