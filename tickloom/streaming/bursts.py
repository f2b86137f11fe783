"""Sessionize each ticker's trades into bursts, in which consecutive trades are at most a given gap apart.

Each trade starts as a single-trade burst, and bursts within the gap of each other are merged, so a late trade can
bridge two stored bursts. The table is partitioned by the hour of the burst's end, and a batch rewrites only the
partitions containing bursts it extends.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    add_seconds,
    time_bucket,
    time_bucket_start,
    utc_day,
)
from tickloom.operators.joins import null_safe_semi_join
from tickloom.operators.ordered import rows_before
from tickloom.sources.datasets import INDEXED_TRADES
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
    with_hour_partition,
)

GAP_SECONDS = 60
NEAR_MIDNIGHT = "near_midnight"


def _aggregate_bursts(bursts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate to one burst per ticker and group."""
    aggregations = {
        "burst_start": F.min,
        "burst_end": F.max,
        "trades": F.sum,
        "shares": F.sum,
    }
    aggregated = bursts.groupBy("ticker", *group_cols).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    )
    return aggregated.select("ticker", *aggregations)


def _merge_bursts_within_scope(bursts: DataFrame, scope: Column, gap: int) -> DataFrame:
    """Merge bursts that are at most ``gap`` seconds apart within each ticker and ``scope``."""
    keys = ["ticker", "scope"]
    order_cols = ["burst_start", "burst_end"]
    idle_micros = micros_between(
        F.max("burst_end").over(rows_before(keys, *order_cols)), "burst_start"
    )
    numbered = (
        bursts.withColumn("scope", scope)
        .withColumn("opens", idle_micros > gap * MICROS_PER_SECOND)
        .withColumn(
            "burst_no",
            F.count_if("opens").over(Window.partitionBy(*keys).orderBy(*order_cols)),
        )
    )
    return _aggregate_bursts(numbered, "scope", "burst_no")


def _split_at_midnight(bursts: DataFrame) -> DataFrame:
    """Split each burst into one row per day it spans, assigning the trade and share counts to the first row."""
    first_day = time_bucket("burst_start", DAY)
    day = F.col("day")
    return bursts.withColumn(
        "day", F.explode(F.sequence(first_day, time_bucket("burst_end", DAY)))
    ).select(
        "ticker",
        F.greatest("burst_start", time_bucket_start(day, DAY)).alias("burst_start"),
        F.least("burst_end", time_bucket_start(day + 1, DAY)).alias("burst_end"),
        *[
            F.when(day == first_day, F.col(name)).otherwise(0).alias(name)
            for name in ("trades", "shares")
        ],
    )


def _burst_partition(gap: int) -> Column:
    """Return the burst's day, or ``NEAR_MIDNIGHT`` if it could merge with a trade from another day."""
    earliest_day = utc_day(add_seconds("burst_start", -gap))
    latest_day = utc_day(add_seconds("burst_end", gap))
    return F.when(earliest_day == latest_day, latest_day.cast("string")).otherwise(
        NEAR_MIDNIGHT
    )


def merge_bursts(bursts: DataFrame, gap: int) -> DataFrame:
    """Merge each ticker's bursts until they are all more than ``gap`` seconds apart.

    Merging is staged to limit skew from high-volume tickers: bursts that start in the same gap-sized time bucket
    are pre-aggregated before the shuffle, the results are merged per day, and only bursts near midnight are
    merged across days.
    """
    if gap <= 0:
        raise ValueError("the gap must be positive")
    day = time_bucket("burst_start", DAY)
    pre_aggregated = _aggregate_bursts(
        _split_at_midnight(bursts), day, F.floor(F.unix_seconds("burst_start") / gap)
    )
    return _merge_bursts_within_scope(
        _merge_bursts_within_scope(pre_aggregated, day, gap), _burst_partition(gap), gap
    )


def track_bursts(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    gap_seconds: int = GAP_SECONDS,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update the bursts table from a stream of index documents."""
    table = Table(spark, target, HOUR_PARTITION_COLUMN)

    def find_merge_candidates(new_bursts: DataFrame) -> DataFrame:
        start_seconds = F.unix_seconds("burst_start")
        min_start, max_start = new_bursts.agg(
            F.zeroifnull(F.min(start_seconds)), F.zeroifnull(F.max(start_seconds))
        ).first()
        hours = [
            hour
            for hour in table.partitions
            if int(hour) >= (min_start - gap_seconds) // (60 * HOUR)
        ]
        candidates = table.read(hours).filter(
            F.col("burst_start")
            < F.timestamp_seconds(F.lit(max_start + 1 + gap_seconds))
        )
        return null_safe_semi_join(
            candidates, new_bursts.select("ticker").distinct(), ["ticker"]
        )

    def merge(bursts: DataFrame) -> DataFrame:
        return with_hour_partition(merge_bursts(bursts, gap_seconds), "burst_end")

    def process_batch(documents: DataFrame, batch: Batch | None) -> None:
        single_trade_bursts = documents.select(
            "ticker",
            F.col("date_time").alias("burst_start"),
            F.col("date_time").alias("burst_end"),
            F.lit(1).cast("bigint").alias("trades"),
            F.zeroifnull("trade_size").alias("shares"),
        )
        upsert_rows(table, single_trade_bursts, find_merge_candidates, merge, batch)

    for_each_batch(
        INDEXED_TRADES.stream(spark, source, pace.files_per_batch),
        process_batch,
        progress,
        pace,
    )
    return table.read()


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all indexed trades and return their bursts."""
    return run_to_completion(track_bursts, spark, data_dir, INDEXED_TRADES).drop(
        HOUR_PARTITION_COLUMN
    )
