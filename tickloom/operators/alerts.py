"""Alerts for trades that deviate too far from their ticker's previous daily close."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_day
from tickloom.operators.bars import SYMBOL_DAY, with_bar_day
from tickloom.operators.joins import lookup_join


def daily_closes(bars: DataFrame) -> DataFrame:
    """Return one row per ticker with ``closes``, an array of end-of-day closes starting at ``first_day``.

    Calendar days without bars are forward-filled, so the array can be indexed by date offset.
    """
    next_day = F.lead("bar_day").over(Window.partitionBy("symbol").orderBy("bar_day"))
    run_length = F.coalesce(F.date_diff(next_day, "bar_day"), F.lit(1))
    runs = F.sort_array(F.collect_list(F.struct("bar_day", "run")))
    return (
        with_bar_day(bars)
        .groupBy(*SYMBOL_DAY)
        .agg(F.max_by("close_price", "bar_time").alias("close"))
        .withColumn("run", F.array_repeat("close", run_length))
        .groupBy(F.col("symbol").alias("ticker"))
        .agg(
            F.min("bar_day").alias("first_day"), F.flatten(runs["run"]).alias("closes")
        )
    )


def price_alerts(trades: DataFrame, closes: DataFrame, tolerance: float) -> DataFrame:
    """Return trades that deviate from the previous close by more than ``tolerance``, a fraction of that close.

    Adds the ``reference_close`` and ``direction`` columns.
    """
    prev_day_index = (
        F.least(F.date_diff(utc_day("date_time"), "first_day"), F.size("closes")) - 1
    )
    price = F.col("price")
    close = F.col("reference_close")
    direction = F.when(price > (1 + tolerance) * close, "up").when(
        price < (1 - tolerance) * close, "down"
    )
    return (
        lookup_join(trades, closes, ["ticker"])
        .select(
            *trades.columns, F.get("closes", prev_day_index).alias("reference_close")
        )
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
    )
