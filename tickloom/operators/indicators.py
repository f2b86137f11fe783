"""Indicators along each symbol's closes: trailing statistics, exponential averages and drawdown.

All take current bars with positive closes, and work on at most a day of one symbol's bars at a time.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY, HOUR, QUARTER_HOUR, time_bucket
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.ordered import (
    in_overlapping_blocks,
    rows_before,
    with_max_before,
)

# A quarter-hour, and the minutes of a regular trading session.
EMA_SPANS = {"ema_fast": 15, "ema_slow": 390}
# Weights within a block may grow to e to this power, well inside the range of a double.
_MAX_GROWTH = 200
_ERA_LAGS = (1, 2, 3)


def rolling_statistics(bars: DataFrame) -> DataFrame:
    """Each bar's mean close over the last 15 and 60 clock minutes, and the hour's count and range."""
    minutes = bars.select(
        *BAR_KEY, "close_price", time_bucket("bar_time", 1).alias("minute")
    )
    in_order = Window.partitionBy("symbol", "block").orderBy("minute")
    quarter, hour = (
        in_order.rangeBetween(1 - span, 0) for span in (QUARTER_HOUR, HOUR)
    )
    statistics = {
        "mean_15m": F.avg("close_price").over(quarter),
        "mean_60m": F.avg("close_price").over(hour),
        "bars_60m": F.count("*").over(hour),
        "low_60m": F.min("close_price").over(hour),
        "high_60m": F.max("close_price").over(hour),
    }
    return (
        in_overlapping_blocks(minutes, F.col("minute"), width=DAY, reach=HOUR - 1)
        .withColumns(statistics)
        .filter(~F.col("borrowed"))
        .select(*BAR_KEY, *statistics)
    )


def _average_at_block_start(name: str, keep: float) -> Column:
    """The symbol's first close and its earlier blocks' own parts, each decayed by the bars since.

    Parts are weighted against the start of their era, a run of bars over which weights stay within a double's
    range. What lies further back than the eras summed here has decayed to exactly zero.
    """
    era_bars = int(_MAX_GROWTH / -math.log(keep))
    before = F.col("bars_before")
    era = F.floor(before / era_bars)
    into_era = before % era_bars
    weighted = F.sum(F.col(name) / F.pow(keep, into_era + F.col("bars")))
    by_era = Window.partitionBy("symbol").orderBy(era)
    parts = [weighted.over(rows_before(["symbol", era], "block"))]
    parts += [
        weighted.over(by_era.rangeBetween(-age, -age)) * keep ** (age * era_bars)
        for age in _ERA_LAGS
    ]
    return F.col("seed") * F.pow(keep, before) + sum(map(F.zeroifnull, parts)) * F.pow(
        keep, into_era
    )


def exponential_averages(
    bars: DataFrame, spans: Mapping[str, float] = EMA_SPANS
) -> DataFrame:
    """One exponential moving average per named span, bar by bar from each symbol's first close.

    The recurrence is linear: with ``keep = 1 - 2 / (span + 1)``, the average at a block's i-th bar is
    ``keep^i`` times the average before the block, plus a weighted running sum of the block's own closes.
    So blocks are summed independently, and only one number per block is passed along the series.
    """
    if min(spans.values()) <= 1:
        raise ValueError("spans must be greater than 1")
    keeps = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    block_minutes = min(DAY, int(_MAX_GROWTH / -math.log(min(keeps.values()))))
    block = ["symbol", "block"]
    in_block = (
        Window.partitionBy(*block)
        .orderBy("bar_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    step = F.col("step")

    own_part = {
        name: (1 - keep)
        * F.pow(keep, step)
        * F.sum(F.col("close_price") / F.pow(keep, step)).over(in_block)
        for name, keep in keeps.items()
    }
    # A block that cannot be null attracts no filter, so both uses of `partial` share their shuffles.
    partial = (
        bars.select(
            *BAR_KEY,
            "close_price",
            F.zeroifnull(time_bucket("bar_time", block_minutes)).alias("block"),
        )
        .withColumn("step", F.row_number().over(in_block))
        .withColumns(own_part)
    )

    summary = [
        F.count("*").alias("bars"),
        *[F.max_by(name, step).alias(name) for name in keeps],
    ]
    starts = (
        partial.groupBy(*block)
        .agg(*summary, F.min_by("close_price", step).alias("first_close"))
        .withColumn(
            "bars_before",
            F.zeroifnull(F.sum("bars").over(rows_before(["symbol"], "block"))),
        )
        .withColumn(
            "seed",
            F.first("first_close").over(Window.partitionBy("symbol").orderBy("block")),
        )
        .select(
            *block,
            *[
                _average_at_block_start(name, keeps[name]).alias(f"{name}_start")
                for name in keeps
            ],
        )
    )
    averages = [
        (F.col(name) + F.pow(keeps[name], step) * F.col(f"{name}_start")).alias(name)
        for name in keeps
    ]
    return partial.join(starts, block).select(*BAR_KEY, *averages)


def deepest_drawdowns(bars: DataFrame) -> DataFrame:
    """Each symbol's greatest relative fall from an earlier peak, with its peak, trough and recovery times."""
    close = F.col("close_price")
    time = F.col("bar_time")
    earliness = -F.unix_micros(time)
    marked = with_max_before(
        bars.select(*BAR_KEY, "close_price"),
        name="peak",
        value=F.struct(close, earliness.alias("earliness"), time),
        keys=["symbol"],
        order=["bar_time"],
        block=time_bucket(time, DAY),
    )
    fall = (F.col("peak.close_price") - close) / F.col("peak.close_price")
    trough = F.struct(
        fall.alias("fall"), earliness, time, F.col("peak.bar_time").alias("peak_time")
    )
    days = marked.groupBy("symbol", time_bucket(time, DAY).alias("day")).agg(
        F.max(F.when(fall > 0, trough)).alias("trough"),
        F.collect_list(F.when(fall <= 0, time)).alias("highs"),
    )

    # A fall ends at the first later bar that is back at the running peak: on the same day, or else after it.
    same_day = F.array_min(
        F.filter("highs", lambda high: high > F.col("trough.bar_time"))
    )
    later_day = F.min(F.array_min("highs")).over(rows_before(["symbol"], F.desc("day")))
    recovered = days.select(
        "symbol", "trough", F.coalesce(same_day, later_day).alias("recovered_time")
    )
    deepest = F.max("trough")
    return recovered.groupBy("symbol").agg(
        F.coalesce(deepest["fall"], F.lit(0.0)).alias("drawdown"),
        deepest["peak_time"].alias("peak_time"),
        deepest["bar_time"].alias("trough_time"),
        F.max_by("recovered_time", "trough").alias("recovered_time"),
    )
