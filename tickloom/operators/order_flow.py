"""Order flow classified by the tick rule: an uptick is a buy, and an unchanged price keeps the previous side.

Trades are aggregated into segments, starting with one segment per trade. A segment holds its first and last price,
its final side, and its shares by side; shares traded before its first price change are still unsigned. Segments
merge in order, so trades are sorted only within a minute, minutes within a quarter-hour, and a ticker's history as
one row per quarter-hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import QUARTER_HOUR, bin_start, time_bucket
from tickloom.operators.ordered import rows_before

_TOTALS = ["trades", "buy_shares", "sell_shares", "unsigned_shares"]
_BIN_KEY = ["ticker", "bin_start"]


def _infer_trade_sides(
    segments: DataFrame, keys: Sequence[str], *order: str
) -> DataFrame:
    """Classify each segment's unsigned shares using the preceding segments with the same keys."""
    window = Window.partitionBy(*keys).orderBy(*order)
    tick_sign = F.nullif(
        F.signum(F.col("first_price") - F.col("price_before")), F.lit(0)
    )
    opening_side = F.coalesce(
        tick_sign, F.last("side", ignorenulls=True).over(rows_before(keys, *order))
    )

    def opening_shares(side: int | None) -> Column:
        return F.when(
            F.col("opening").eqNullSafe(side), F.col("unsigned_shares")
        ).otherwise(0)

    shares_by_side = {
        "buy_shares": F.col("buy_shares") + opening_shares(1),
        "sell_shares": F.col("sell_shares") + opening_shares(-1),
        "unsigned_shares": opening_shares(None),
    }
    return (
        segments.withColumn("place", F.row_number().over(window))
        .withColumn("price_before", F.lag("last_price").over(window))
        .withColumn("side", F.coalesce("side", tick_sign))
        .withColumn("opening", opening_side)
        .withColumns(shares_by_side)
    )


def _merge_segments(segments: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Merge all segments with the same keys into one."""
    return (
        _infer_trade_sides(segments, keys, *order)
        .groupBy(*keys)
        .agg(
            F.min_by("first_price", "place").alias("first_price"),
            F.max_by("last_price", "place").alias("last_price"),
            F.max_by(F.coalesce("side", "opening"), "place").alias("side"),
            *[F.sum(name).alias(name) for name in _TOTALS],
        )
    )


def order_flow(trades: DataFrame) -> DataFrame:
    """Compute buy, sell and unsigned shares and the buy-sell imbalance per ticker and quarter-hour."""
    segments = trades.withColumns(
        {
            "bin_start": bin_start("date_time", QUARTER_HOUR),
            "minute": time_bucket("date_time", 1),
        }
        | {
            "first_price": F.col("price"),
            "last_price": F.col("price"),
            "side": F.lit(None).cast("double"),
        }
        | dict(
            zip(
                _TOTALS,
                (F.lit(1), F.lit(0), F.lit(0), F.col("trade_size")),
                strict=True,
            )
        )
    )
    bins = _merge_segments(
        _merge_segments(segments, [*_BIN_KEY, "minute"], "date_time", "doc_id"),
        _BIN_KEY,
        "minute",
    )
    buy_shares = F.col("buy_shares")
    sell_shares = F.col("sell_shares")
    imbalance = F.try_divide(buy_shares - sell_shares, buy_shares + sell_shares).alias(
        "imbalance"
    )
    return _infer_trade_sides(bins, ["ticker"], "bin_start").select(
        *_BIN_KEY, *_TOTALS, imbalance
    )
