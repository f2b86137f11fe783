"""Resampling of minute bars to fixed time bins, hours and days."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    HOUR,
    QUARTER_HOUR,
    bin_start,
    time_bucket,
    time_bucket_start,
    utc_hour,
)
from tickloom.functions.numbers import simple_return
from tickloom.operators.bars import SYMBOL_DAY, with_bar_day

MEANS = {
    "mean_open": "open_price",
    "mean_high": "high_price",
    "mean_low": "low_price",
    "mean_close": "close_price",
    "mean_volume": "volume",
    "mean_sr": "sr",
}


def bin_means(
    returns: DataFrame, minutes: int, mean_columns: Mapping[str, str] = MEANS
) -> DataFrame:
    """Compute the bar count and the given means for each non-empty bin. Nulls are ignored per column."""
    return returns.groupBy(
        *SYMBOL_DAY, bin_start("bar_time", minutes).alias("bin_start")
    ).agg(
        F.count("*").alias("bars"),
        *[F.avg(column).alias(name) for name, column in mean_columns.items()]
    )


def fill_grid(bins: DataFrame, minutes: int) -> DataFrame:
    """Forward-fill the gaps between bins within each symbol and day, flagging the added rows as ``empty``."""
    bucket = time_bucket("bin_start", minutes)
    next_bucket = F.lead(bucket).over(
        Window.partitionBy(*SYMBOL_DAY).orderBy("bin_start")
    )
    return (
        bins.withColumn("_until", F.coalesce(next_bucket - 1, bucket))
        .withColumn("_slot", F.explode(F.sequence(bucket, "_until")))
        .withColumns(
            {
                "empty": F.col("_slot") > bucket,
                "bin_start": time_bucket_start(F.col("_slot"), minutes),
            }
        )
        .drop("_until", "_slot")
    )


def zero_filled_means(returns: DataFrame, minutes: int = QUARTER_HOUR) -> DataFrame:
    """Return means for every bin from each day's first to its last non-empty bin, filling missing values with zero."""
    zero_filled = [
        F.coalesce(F.when(~F.col("empty"), F.col(name)), F.lit(0)).alias(name)
        for name in ("bars", *MEANS)
    ]
    return fill_grid(bin_means(returns, minutes), minutes).select(
        "symbol", "bin_start", *zero_filled
    )


def hourly_means(returns: DataFrame) -> DataFrame:
    """Compute means per symbol, day and hour of the day. Hours without bars are omitted."""
    return bin_means(returns, HOUR).select(
        *SYMBOL_DAY, utc_hour("bin_start").alias("hour_of_day"), "bars", *MEANS
    )


def forward_filled_closes(bars: DataFrame, minutes: int = QUARTER_HOUR) -> DataFrame:
    """Return each bin's last close, forward-filling empty bins within the day."""
    closes = (
        with_bar_day(bars)
        .repartition(*SYMBOL_DAY)
        .groupBy(*SYMBOL_DAY, bin_start("bar_time", minutes).alias("bin_start"))
        .agg(
            F.max_by("close_price", "bar_time").alias("close_price"),
            F.max("bar_time").alias("close_time"),
        )
    )
    return (
        fill_grid(closes, minutes).withColumnRenamed("empty", "carried").drop("bar_day")
    )


def _return_from_previous_row(keys: list[str], order: str) -> Column:
    close = F.col("close_price")
    return simple_return(
        close, F.lag(close).over(Window.partitionBy(*keys).orderBy(order))
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to daily OHLCV bars with the close-to-close return and intraday realised volatility."""
    open_time = F.when(F.col("open_price").isNotNull(), F.col("bar_time"))
    daily = (
        with_bar_day(bars)
        .withColumn("sr", _return_from_previous_row(SYMBOL_DAY, "bar_time"))
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.count("*").alias("bars"),
            F.min_by("open_price", open_time).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "bar_time").alias("close_price"),
            F.sum("volume").alias("volume"),
            F.sum(F.col("sr") * F.col("sr")).alias("variance"),
        )
    )
    return (
        daily.withColumn(
            "daily_return", _return_from_previous_row(["symbol"], "bar_day")
        )
        .withColumn("realised_volatility", F.sqrt("variance"))
        .drop("variance")
    )
