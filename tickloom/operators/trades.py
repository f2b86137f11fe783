"""Market statistics from indexed trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    bin_start,
    micros_between,
    add_seconds,
    time_bucket,
    utc_day,
)
from tickloom.functions.numbers import sum_or_zero
from tickloom.operators.documents import with_trade_day
from tickloom.operators.joins import as_of_join, lookup_join
from tickloom.sources.workspace import checkpointed

TICKER_DAY = ["ticker", "trade_day"]
# Allow half a cent of rounding error because the index stores prices as 32-bit floats.
PRICE_TOLERANCE = 0.005


def valid_trades(documents: DataFrame) -> DataFrame:
    """Filter to documents with a positive price and size, and cast the price to double."""
    valid = documents.filter((F.col("price") > 0) & (F.col("trade_size") > 0))
    return valid.withColumn("price", F.col("price").cast("double"))


def bar_aggregates(tie_breaker: str) -> list[Column]:
    """Return OHLCV and trade count aggregates. Trades with the same timestamp are ordered by ``tie_breaker``."""
    sort_key = F.struct("date_time", tie_breaker)
    return [
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.sum("trade_size").alias("volume"),
        F.count("*").alias("trades"),
    ]


def minute_bars(trades: DataFrame) -> DataFrame:
    """Aggregate trades into one-minute bars in the provider's format."""
    by_minute = trades.groupBy(
        F.col("ticker").alias("symbol"), bin_start("date_time", 1).alias("bar_time")
    )
    return by_minute.agg(*bar_aggregates(tie_breaker="doc_id"))


def _time_weighted_prices(trades: DataFrame) -> DataFrame:
    """Compute TWAP per ticker and day, weighting each price by the time until the next trade.

    Aggregates in stages so that no task sorts a hot ticker's entire day: first by timestamp, then by
    minute, and finally by day (at most 1,440 rows each).
    """
    last_prices = trades.groupBy(*TICKER_DAY, "date_time").agg(
        F.max_by("price", "doc_id").alias("price")
    )
    next_timestamp = F.lead("date_time").over(
        Window.partitionBy(*TICKER_DAY, "minute").orderBy("date_time")
    )
    per_minute = (
        last_prices.withColumn("minute", time_bucket("date_time", 1))
        .withColumn(
            "area", F.col("price") * micros_between("date_time", next_timestamp)
        )
        .groupBy(*TICKER_DAY, "minute")
        .agg(
            sum_or_zero("area").alias("area"),
            F.min("date_time").alias("first"),
            F.max("date_time").alias("last"),
            F.max_by("price", "date_time").alias("price"),
        )
    )
    next_first_timestamp = F.lead("first").over(
        Window.partitionBy(*TICKER_DAY).orderBy("minute")
    )
    twap = F.try_divide(
        F.sum("area") + sum_or_zero("bridge"),
        micros_between(F.min("first"), F.max("last")),
    )
    return (
        per_minute.withColumn(
            "bridge", F.col("price") * micros_between("last", next_first_timestamp)
        )
        .groupBy(*TICKER_DAY)
        .agg(twap.alias("twap"))
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Summarise trades per ticker and day: turnover, VWAP, TWAP, exchange count and largest trade."""
    dated_trades = with_trade_day(trades)
    per_exchange = dated_trades.groupBy(*TICKER_DAY, "exchange_id").agg(
        F.count("*").alias("trades"),
        F.sum("trade_size").alias("shares"),
        F.sum(F.col("price") * F.col("trade_size")).alias("turnover"),
        F.min(F.struct(-F.col("trade_size"), "doc_id")).alias("largest"),
    )
    totals = per_exchange.groupBy(*TICKER_DAY).agg(
        *[F.sum(name).alias(name) for name in ("trades", "shares", "turnover")],
        F.count("exchange_id").alias("exchanges"),
        F.min("largest")["doc_id"].alias("largest_doc_id"),
    )
    vwap = (F.col("turnover") / F.col("shares")).alias("vwap")
    return totals.join(_time_weighted_prices(dated_trades), TICKER_DAY).select(
        *TICKER_DAY,
        "trades",
        "shares",
        "turnover",
        vwap,
        "twap",
        "exchanges",
        "largest_doc_id",
    )


def exchange_shares(documents: DataFrame) -> DataFrame:
    """Compute each exchange's volume share and rank, both per ticker and market-wide."""
    volumes = (
        documents.filter((F.col("trade_size") > 0) & F.col("exchange_id").isNotNull())
        .groupingSets(
            [["ticker", "exchange_id"], ["exchange_id"]], "ticker", "exchange_id"
        )
        .agg(
            F.when(F.grouping("ticker") == 1, "market")
            .otherwise("ticker")
            .alias("scope"),
            F.count("*").alias("trades"),
            F.sum("trade_size").alias("shares"),
        )
        .fillna("", subset=["ticker"])
    )
    scope_window = Window.partitionBy("scope", "ticker")
    return volumes.select(
        "scope",
        "ticker",
        "exchange_id",
        "trades",
        "shares",
        (F.col("shares") / F.sum("shares").over(scope_window)).alias("volume_share"),
        F.row_number()
        .over(scope_window.orderBy(F.desc("shares"), "exchange_id"))
        .alias("rank_no"),
    )


def volume_leaders(documents: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` tickers by volume, with their rank on the previous trading day.

    Avoids a full sort of each day's tickers. The previous rank is computed in parallel by counting the
    tickers that ranked at or above each leader.
    """
    volumes = checkpointed(
        with_trade_day(documents.filter(F.col("trade_size") > 0))
        .groupBy(*TICKER_DAY)
        .agg(F.sum("trade_size").alias("shares"), F.count("*").alias("trades"))
        .withColumn("standing", F.struct((-F.col("shares")).alias("behind"), "ticker"))
    )
    leaders = (
        volumes.withColumn(
            "rank_no",
            F.row_number().over(Window.partitionBy("trade_day").orderBy("standing")),
        )
        .filter(F.col("rank_no") <= top_n)
        .drop("standing")
    )
    # This unpartitioned window only processes `top_n` rows per day.
    prior_days_window = Window.orderBy(F.unix_date("trade_day")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    leaders = leaders.withColumn(
        "previous_day", F.max("trade_day").over(prior_days_window)
    )

    all_sort_keys = volumes.select(
        F.col("trade_day").alias("previous_day"), "ticker", "standing"
    )
    leader_sort_keys = (
        all_sort_keys.join(leaders, ["previous_day", "ticker"], "left_semi")
        .groupBy("previous_day")
        .agg(F.collect_list("standing").alias("marks"))
    )
    previous_ranks = (
        lookup_join(all_sort_keys, leader_sort_keys, ["previous_day"], "inner")
        .withColumn("mark", F.explode("marks"))
        .filter(F.col("standing") <= F.col("mark"))
        .groupBy("previous_day", F.col("mark.ticker").alias("ticker"))
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return leaders.join(previous_ranks, ["previous_day", "ticker"], "left").select(
        "trade_day", "rank_no", "ticker", "shares", "trades", "previous_rank"
    )


def compare_with_bars(documents: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker and day, count trades below, within and above their minute bar, plus unmatched trades and bars.

    Trades are pre-aggregated by minute and price, so a high-volume minute contributes few rows to the join.
    """
    price = F.col("price")
    low = F.col("low_price")
    high = F.col("high_price")
    trade_count = F.col("trades")
    price_levels = (
        documents.filter(price.isNotNull())
        .groupBy(
            "ticker",
            bin_start("date_time", 1).alias("bar_time"),
            price.cast("double").alias("price"),
        )
        .agg(F.count("*").alias("trades"))
    )
    bar_ranges = bars.filter((low > 0) & (low <= high)).select(
        F.col("symbol").alias("ticker"), "bar_time", low, high
    )
    below = price < low - PRICE_TOLERANCE
    above = price > high + PRICE_TOLERANCE
    categories = {
        "without_bar": low.isNull(),
        "below_low": below,
        "above_high": above,
        "in_range": ~below & ~above,
    }
    return (
        price_levels.join(bar_ranges, ["ticker", "bar_time"], "full")
        .groupBy("ticker", utc_day("bar_time").alias("trade_day"))
        .agg(
            sum_or_zero(trade_count).alias("trades"),
            *[
                sum_or_zero(F.when(condition, trade_count)).alias(name)
                for name, condition in categories.items()
            ],
            F.count_if(price.isNull()).alias("bars_without_trades"),
        )
        .filter(trade_count > 0)
    )


def uncovered_days(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker and day, report the count, time range and volume of minutes that have trades but no bar."""
    minute_volumes = trades.groupBy(
        "ticker", bin_start("date_time", 1).alias("bar_time")
    ).agg(F.sum("trade_size").alias("shares"))
    return (
        minute_volumes.join(
            bars.withColumnRenamed("symbol", "ticker"),
            ["ticker", "bar_time"],
            "left_anti",
        )
        .groupBy("ticker", utc_day("bar_time").alias("trade_day"))
        .agg(
            F.count("*").alias("minutes"),
            F.min("bar_time").alias("first_minute"),
            F.max("bar_time").alias("last_minute"),
            F.sum("shares").alias("shares"),
        )
    )


def with_prior_close(
    documents: DataFrame, bars: DataFrame, traded_hours: DataFrame | None = None
) -> DataFrame:
    """Add ``bar_time`` and ``prior_close`` from the ticker's latest bar that ended at or before the trade."""
    history = bars.select(
        F.col("symbol").alias("ticker"),
        add_seconds("bar_time", 60).alias("known_at"),
        "bar_time",
        F.col("close_price").alias("prior_close"),
    )
    return as_of_join(documents, history, "ticker", "date_time", traded_hours)
