"""Backtest of a long-short portfolio whose signal is the same quarter-hour's return on the previous trading day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import sum_or_zero
from tickloom.operators.returns import SLOTS_PER_DAY
from tickloom.sources.workspace import checkpointed

# Signals whose range is at most this threshold do not distinguish between symbols.
MIN_SIGNAL_SPAN = 1e-9


def _weights(signals: DataFrame) -> DataFrame:
    """Demean each quarter-hour's signals and normalise them so that their absolute values sum to one."""
    slot_stats = signals.groupBy("slot").agg(
        F.avg("r").alias("mean"), (F.max("r") - F.min("r")).alias("span")
    )
    tradable = signals.join(slot_stats.filter(F.col("span") > MIN_SIGNAL_SPAN), "slot")
    demeaned = F.col("r") - F.col("mean")
    exposures = tradable.groupBy("slot").agg(
        F.max("mean").alias("mean"), F.sum(F.abs(demeaned)).alias("exposure")
    )
    weight = (demeaned / F.col("exposure")).alias("weight")
    return signals.join(checkpointed(exposures), "slot").select(
        "symbol", "slot", weight
    )


def daily_results(returns: DataFrame, cost: float) -> DataFrame:
    """Compute daily portfolio returns from quarter-hour returns, gross and net of ``cost`` per unit of turnover.

    Positions open and close within the day. The unpartitioned windows process only one row per trading day.
    """
    returns = checkpointed(returns)
    day = F.floor(F.col("slot") / SLOTS_PER_DAY).alias("day")
    day_window = Window.orderBy("day")
    days = checkpointed(
        returns.select(day)
        .distinct()
        .withColumn("next_day", F.lead("day").over(day_window))
        .dropna()
    )
    next_day_slot = F.col("slot") + (F.col("next_day") - F.col("day")) * SLOTS_PER_DAY
    weights = _weights(
        returns.select("*", day)
        .join(days, "day")
        .select("symbol", next_day_slot.alias("slot"), "r")
    )

    intraday_window = Window.partitionBy("symbol", "day").orderBy("slot")
    weight = F.col("weight")
    prev_weight, next_weight = (
        F.max("weight").over(intraday_window.rangeBetween(shift, shift))
        for shift in (-1, 1)
    )
    metrics = {
        "gross_return": weight * F.max("r").over(intraday_window.rangeBetween(0, 0)),
        "turnover": F.abs(weight - F.zeroifnull(prev_weight))
        + F.when(next_weight.isNull(), F.abs(weight)).otherwise(0),
    }
    positions = (
        weights.unionByName(returns, allowMissingColumns=True)
        .select("*", day)
        .withColumns(metrics)
    )
    date_spine = days.select(F.col("next_day").alias("day"))
    by_day = (
        positions.filter(weight.isNotNull())
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
    )
    net_return = F.col("gross_return") - cost * F.col("turnover")
    return by_day.agg(*[sum_or_zero(name).alias(name) for name in metrics]).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("trade_day"),
        *metrics,
        net_return.alias("net_return"),
        F.product(1 + net_return).over(day_window).alias("equity"),
    )
