"""Simple returns at minute and quarter-hour frequency.

Returns span overnight and intraday gaps without sorting a symbol's full history in one task: bars are sorted
within each day, and each day is joined to the preceding close.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY, QUARTER_HOUR, utc_day_start, time_bucket
from tickloom.functions.numbers import simple_return
from tickloom.operators.bars import (
    BAR_KEY,
    SYMBOL_DAY,
    VALUES,
    current_bars,
    priced_bars,
    with_bar_day,
    without_nan,
)
from tickloom.operators.ordered import in_overlapping_blocks

CLOSE_COLUMNS = [*BAR_KEY, "pull_id", "close_price"]
SLOTS_PER_DAY = DAY // QUARTER_HOUR


def _position(newest_first: bool) -> Column:
    """Return a numeric sort key that orders bars chronologically, or in reverse if ``newest_first``."""
    micros = F.unix_micros("bar_time")
    return -micros if newest_first else micros


def _last_bars(
    raw_bars: DataFrame, group_col: str, newest_first: bool = False
) -> DataFrame:
    """Return the last minute's close per symbol and group, taken from that minute's latest pull.

    Comparing by time and then pull would make Spark sort its input, so a hash aggregate first keeps one bar per pull.
    """
    sort_key = _position(newest_first)
    bar_cols = ["bar_time", "close_price"]
    by_pull = without_nan(raw_bars).groupBy("symbol", group_col, "pull_id")
    last_per_pull = by_pull.agg(
        *[F.max_by(name, sort_key).alias(name) for name in bar_cols]
    )
    last = last_per_pull.groupBy("symbol", group_col).agg(
        F.max(F.struct(sort_key, "pull_id", *bar_cols)).alias("last")
    )
    return with_bar_day(last.select("symbol", "last.*").select(CLOSE_COLUMNS))


def closing_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the last current bar of each symbol and day. The output can be passed back in as input."""
    return _last_bars(with_bar_day(raw_bars), "bar_day")


def _with_return(bars: DataFrame, previous_bar: Column) -> DataFrame:
    return (
        bars.withColumn("_previous", previous_bar)
        .withColumn("is_first", F.col("_previous").isNull())
        .withColumn("previous_close", F.col("_previous.close_price"))
        .withColumn("sr", simple_return(F.col("close_price"), F.col("previous_close")))
        .drop("_previous")
    )


def with_returns(bars: DataFrame, daily_closes: DataFrame) -> DataFrame:
    """Add ``bar_day``, ``previous_close``, the return ``sr`` and ``is_first`` to complete days of current bars.

    ``daily_closes`` holds the last bar of each of those days and of all earlier ones.
    """
    bar = F.struct(*[name for name in VALUES if name in daily_closes.columns])
    previous_day_bar = F.lag(bar).over(Window.partitionBy("symbol").orderBy("bar_day"))
    previous_bar = F.lag(bar).over(Window.partitionBy(*SYMBOL_DAY).orderBy("bar_time"))
    joined = with_bar_day(bars).join(
        daily_closes.select(*SYMBOL_DAY, previous_day_bar.alias("_overnight")),
        SYMBOL_DAY,
    )
    return _with_return(joined, F.coalesce(previous_bar, "_overnight")).drop(
        "_overnight"
    )


def simple_returns(
    raw_bars: DataFrame, value_cols: Sequence[str] = ("close_price",)
) -> DataFrame:
    """Compute returns of all current bars, keeping ``value_cols``. Each symbol's first bar has none and is dropped."""
    # The bars and daily closes share a scan and a shuffle only if they have the same columns and filters. So the
    # daily closes keep all value columns, and the null filter that the join would add to one side is applied to both.
    bars = with_bar_day(current_bars(raw_bars).select(*BAR_KEY, *value_cols))
    bars = bars.filter(F.col("symbol").isNotNull() & F.col("bar_day").isNotNull())
    daily_closes = bars.groupBy(*SYMBOL_DAY).agg(
        *[F.max_by(name, "bar_time").alias(name) for name in value_cols]
    )
    return with_returns(bars, daily_closes).filter(~F.col("is_first"))


def short_series_returns(bars: DataFrame, newest_first: bool = False) -> DataFrame:
    """Compute ``simple_returns`` for current bars that are known to cover only a few days per symbol."""
    previous_bar = F.lag(F.struct("close_price")).over(
        Window.partitionBy("symbol").orderBy(_position(newest_first))
    )
    return _with_return(with_bar_day(bars), previous_bar).filter(~F.col("is_first"))


def returns_on_days(
    raw_bars: DataFrame, days: Sequence[date], newest_first: bool = False
) -> DataFrame:
    """Compute the closes and returns of ``simple_returns`` for a few days, without sorting the rest of the history.

    Each interval before or between those days contributes only its last bar, however old.
    With ``newest_first``, bars follow the provider's order, so each is compared with the next one in time.
    """
    time = F.col("bar_time")
    sorted_days = sorted(days)
    starts, ends = (
        [utc_day_start(day + timedelta(shift)) for day in sorted_days]
        for shift in (0, 1)
    )
    in_days = reduce(
        or_,
        [
            (time >= start) & (time < end)
            for start, end in zip(starts, ends, strict=True)
        ],
    )
    precedes = (time >= ends[0]) if newest_first else (time < starts[-1])
    lookback = raw_bars.filter(precedes & ~in_days).withColumn(
        "stretch", sum((time >= end).cast("int") for end in ends)
    )
    bars = current_bars(raw_bars.filter(in_days)).select(CLOSE_COLUMNS)
    bars = bars.union(
        _last_bars(lookback, "stretch", newest_first).select(CLOSE_COLUMNS)
    )
    return short_series_returns(bars, newest_first).filter(in_days)


def quarter_hour_returns(raw_bars: DataFrame) -> DataFrame:
    """Compute the close-to-close return ``r`` per ``symbol`` and quarter-hour ``slot``.

    A slot is omitted unless both it and the previous quarter-hour have a bar with a positive close.
    """
    bars = priced_bars(raw_bars).withColumn(
        "slot", time_bucket("bar_time", QUARTER_HOUR)
    )
    closes = (
        in_overlapping_blocks(bars, F.col("slot"), width=SLOTS_PER_DAY, reach=1)
        .repartition("symbol", "block")
        .groupBy("symbol", "block", "borrowed", "slot")
        .agg(F.max_by("close_price", "bar_time").alias("close"))
    )
    window = Window.partitionBy("symbol", "block").orderBy("slot")
    is_consecutive = F.lag("slot").over(window) == F.col("slot") - 1
    slot_return = F.when(
        is_consecutive, F.col("close") / F.lag("close").over(window) - 1
    )
    # An overlap (`borrowed`) row is first in its block, so its return is null and it is filtered out.
    return closes.select("symbol", "slot", slot_return.alias("r")).filter(
        F.col("r").isNotNull()
    )
