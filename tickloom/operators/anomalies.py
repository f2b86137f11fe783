"""Anomaly scores for indexed trades, relative to each ticker's profile.

Price, size, exchange and hour each get a *surprise* score: roughly the negative log-likelihood ratio of the
trade's value to the ticker's typical value. Profiles use quantiles, which are robust to outliers, and
smoothed counts, which avoid false positives on the first trades of a thinly traded ticker.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
    utc_hour,
)
from tickloom.operators.documents import with_trade_day
from tickloom.operators.joins import lookup_join
from tickloom.operators.sketches import quantiles
from tickloom.operators.trades import TICKER_DAY, with_prior_close
from tickloom.sources.workspace import checkpointed

ASPECTS = ["price", "size", "exchange", "hour"]
# Surprise score for a price or size that is missing, zero or negative.
MAX_SURPRISE = 20.0
# A bar that started longer ago than this is too stale to use as the expected price.
MAX_BAR_AGE_SECONDS = 30 * 60
# Sentinel for a missing exchange code, which is treated as its own category.
NO_EXCHANGE = -1

# Priors for a ticker's price and size scales, and their weight as a pseudo-count of trades.
_PRIOR_MOVE = 0.005
_PRIOR_SIZE_SPREAD = 1.5
_PRIOR_TRADES = 10
# A daily median needs this many prices to be robust to one outlier; with fewer, fall back to the median across days.
_MIN_DAY_PRICES = 3


def _daily_price_levels(documents: DataFrame) -> DataFrame:
    """Return the typical price and the ``hours`` with trades for each ticker and day."""
    price = F.when(F.col("price") > 0, F.col("price"))
    hours = F.collect_set(time_bucket("date_time", HOUR)).alias("hours")
    daily = documents.groupBy(*TICKER_DAY).agg(
        F.count(price).alias("prices"), *quantiles(price, median=0.5), hours
    )
    ticker_median = F.percentile("median", 0.5, F.col("prices")).over(
        Window.partitionBy("ticker")
    )
    level = F.when(F.col("prices") >= _MIN_DAY_PRICES, F.col("median")).otherwise(
        ticker_median
    )
    return daily.select(*TICKER_DAY, level.alias("day_level"), "hours")


def trade_features(documents: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each trade's ``exchange``, ``hour``, ``log_size`` and ``move`` (log of price over expected price).

    The expected price is the close of the ticker's latest bar if it is fresh (``from_bar``), otherwise the
    daily price level.
    """
    trades = with_trade_day(documents)
    daily_levels = checkpointed(_daily_price_levels(trades))
    trades_with_close = with_prior_close(
        trades, bars, daily_levels.select("ticker", F.explode("hours"))
    )
    is_fresh = (
        micros_between("bar_time", "date_time")
        <= MAX_BAR_AGE_SECONDS * MICROS_PER_SECOND
    )
    close = F.when(is_fresh, F.col("prior_close"))
    expected_price = F.coalesce(close, "day_level")
    return lookup_join(
        trades_with_close, daily_levels.drop("hours"), TICKER_DAY
    ).select(
        "doc_id",
        "ticker",
        "date_time",
        F.coalesce("exchange_id", F.lit(NO_EXCHANGE)).alias("exchange"),
        utc_hour("date_time").cast("bigint").alias("hour"),
        close.isNotNull().alias("from_bar"),
        expected_price.alias("expected_price"),
        F.log(F.col("price") / expected_price).alias("move"),
        F.log("trade_size").alias("log_size"),
    )


def _shrink_to_prior(spread: Column, count: Column, prior: float) -> Column:
    return (F.zeroifnull(spread) * count + prior * _PRIOR_TRADES) / (
        count + _PRIOR_TRADES
    )


def ticker_profiles(features: DataFrame) -> DataFrame:
    """Compute per-ticker price move scales (from a bar and from the daily level) and log size centre and scale."""
    scales = []
    for name, from_bar in {"bar_move_scale": True, "day_move_scale": False}.items():
        abs_move = F.when(F.col("from_bar") == from_bar, F.abs("move"))
        scales.append(
            _shrink_to_prior(
                *quantiles(abs_move, wide=0.8), F.count(abs_move), _PRIOR_MOVE
            ).alias(name)
        )
    p10, median, p90 = quantiles("log_size", small=0.1, size_centre=0.5, large=0.9)
    size_scale = _shrink_to_prior(
        (p90 - p10) / 2, F.count("log_size"), _PRIOR_SIZE_SPREAD
    ).alias("size_scale")
    return features.groupBy("ticker").agg(
        F.count("*").alias("trades"), *scales, median, size_scale
    )


def ticker_frequencies(features: DataFrame) -> DataFrame:
    """Compute the trade count and surprise score per ticker, ``aspect`` (exchange or hour) and ``value``."""
    unpivoted = F.stack(
        F.lit(2), F.lit("exchange"), F.col("exchange"), F.lit("hour"), F.col("hour")
    )
    counts = (
        features.select("ticker", unpivoted.alias("aspect", "value"))
        .groupBy("ticker", "aspect", "value")
        .agg(F.count("*").alias("trades"))
    )
    max_count = F.max("trades").over(Window.partitionBy("ticker", "aspect"))
    return counts.withColumn("surprise", F.log((max_count + 1) / (F.col("trades") + 1)))


def _heavy_tailed_surprise(deviation: Column) -> Column:
    """Score with Student's t (3 degrees of freedom), since large moves and block trades are rare but legitimate."""
    return F.coalesce(2 * F.log1p(deviation**2), F.lit(MAX_SURPRISE))


def score_trades(
    features: DataFrame, profiles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Compute each trade's four surprise scores, their sum (``score``) and the top contributor (``main_reason``)."""
    move_scale = F.when(F.col("from_bar"), F.col("bar_move_scale")).otherwise(
        F.col("day_move_scale")
    )
    size_deviation = (F.col("log_size") - F.col("size_centre")) / F.col("size_scale")
    scored = (
        lookup_join(features, profiles, ["ticker"])
        .withColumn(
            "price_surprise", _heavy_tailed_surprise(F.col("move") / move_scale)
        )
        .withColumn("size_surprise", _heavy_tailed_surprise(size_deviation))
    )
    for aspect in ("exchange", "hour"):
        lookup = frequencies.filter(F.col("aspect") == aspect).select(
            "ticker", "value", "surprise"
        )
        scored = lookup_join(
            scored,
            lookup.toDF("ticker", aspect, f"{aspect}_surprise"),
            ["ticker", aspect],
        )

    surprises = {aspect: F.col(f"{aspect}_surprise") for aspect in ASPECTS}
    top_surprise = F.greatest(*surprises.values())
    main_reason = F.coalesce(
        *[
            F.when(surprise == top_surprise, aspect)
            for aspect, surprise in surprises.items()
        ]
    )
    return scored.select(
        "doc_id",
        "ticker",
        "date_time",
        "expected_price",
        *surprises.values(),
        sum(surprises.values()).alias("score"),
        main_reason.alias("main_reason"),
    )
