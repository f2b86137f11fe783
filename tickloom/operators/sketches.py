"""Approximate quantiles and distinct counts using mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.documents import CONTENT_COLUMNS, with_trade_day

# The relative rank error of an approximate quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def quantiles(column: Column | str, **probabilities: float) -> list[Column]:
    """Return one approximate quantile aggregate per named probability. A shared sketch keeps them monotonic."""
    estimates = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def trade_quantiles(trades: DataFrame) -> DataFrame:
    """Compute approximate median and tail quantiles of price and trade size per ticker."""
    return trades.groupBy("ticker").agg(
        F.count("*").alias("trades"),
        *quantiles("price", price_p01=0.01, price_p50=0.5, price_p99=0.99),
        *quantiles("trade_size", size_p50=0.5, size_p99=0.99),
    )


def daily_sketches(documents: DataFrame) -> DataFrame:
    """Return each day's document count and HyperLogLog sketches of document contents and tickers."""
    # xxhash64 skips nulls, so (null, 5) and (5, null) would collide without the null flags.
    content_hash = F.xxhash64(
        *CONTENT_COLUMNS, *[F.col(name).isNull() for name in CONTENT_COLUMNS]
    )
    return (
        with_trade_day(documents)
        .groupBy("trade_day")
        .agg(
            F.count("*").alias("documents"),
            F.hll_sketch_agg(content_hash, SKETCH_PRECISION).alias("trades"),
            # Hash the ticker because HLL sketches ignore empty strings.
            F.hll_sketch_agg(F.xxhash64("ticker"), SKETCH_PRECISION).alias("tickers"),
        )
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into approximate distinct counts per day, week (starting Monday) and month."""
    periods = F.stack(
        F.lit(3),
        *(F.lit("day"), F.col("trade_day")),
        *(F.lit("week"), F.trunc("trade_day", "week")),
        *(F.lit("month"), F.trunc("trade_day", "month")),
    )
    return (
        sketches.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("documents").alias("documents"),
            F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("distinct_trades"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("distinct_tickers"),
        )
    )
