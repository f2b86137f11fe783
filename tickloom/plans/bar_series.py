"""Queries for returns, resampled bars and technical indicators across all symbols."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import indicators, resampling
from tickloom.operators.bars import BAR_KEY, VALUES, priced_bars
from tickloom.operators.returns import simple_returns
from tickloom.sources.datasets import MINUTE_BARS


def bar_simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's simple return relative to the symbol's previous bar."""
    returns = simple_returns(MINUTE_BARS.load(spark, data_dir))
    return returns.select(*BAR_KEY, "close_price", "previous_close", "sr")


def quarter_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars and returns to 15-minute means, filling empty bins with zero."""
    return resampling.zero_filled_means(
        simple_returns(MINUTE_BARS.load(spark, data_dir), VALUES)
    )


def hourly_bar_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars and returns to hourly means."""
    return resampling.hourly_means(
        simple_returns(MINUTE_BARS.load(spark, data_dir), VALUES)
    )


def quarter_hour_carried_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample close prices to 15-minute bins, forward-filling empty bins."""
    return resampling.forward_filled_closes(
        priced_bars(MINUTE_BARS.load(spark, data_dir))
    )


def daily_bars_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily bars with close-to-close return and realised volatility."""
    return resampling.daily_bars(priced_bars(MINUTE_BARS.load(spark, data_dir)))


def rolling_close_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and the trailing one-hour range of the close price for each bar."""
    return indicators.rolling_statistics(priced_bars(MINUTE_BARS.load(spark, data_dir)))


def smoothed_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages for each bar."""
    return indicators.exponential_averages(
        priced_bars(MINUTE_BARS.load(spark, data_dir))
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery timestamp."""
    return indicators.deepest_drawdowns(priced_bars(MINUTE_BARS.load(spark, data_dir)))
