"""Bar aggregations, summaries and reconciliation queries over the indexed trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import sketches, trades
from tickloom.operators.bars import current_bars, priced_bars, with_bar_day
from tickloom.operators.order_flow import order_flow
from tickloom.operators.trades import valid_trades
from tickloom.sources.datasets import INDEXED_TRADES, MINUTE_BARS
from tickloom.sources.tables import write_table
from tickloom.sources.workspace import new_scratch_path


def build_minute_bars(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Aggregate indexed trades into one-minute bars and write them to a table partitioned by day."""
    bars_df = trades.minute_bars(valid_trades(INDEXED_TRADES.read(spark, source)))
    return write_table(with_bar_day(bars_df), target, "bar_day")


def trades_to_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute OHLCV bars in the bar provider's format."""
    return build_minute_bars(
        spark, INDEXED_TRADES.path(data_dir), new_scratch_path(spark, "bars")
    ).drop("bar_day")


def daily_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per ticker and trading day."""
    return trades.daily_summary(valid_trades(INDEXED_TRADES.load(spark, data_dir)))


def exchange_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's share of trading volume, per ticker and market-wide."""
    return trades.exchange_shares(INDEXED_TRADES.load(spark, data_dir))


def top_tickers_by_volume(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each day's top ``count`` tickers by volume, with their rank on the previous trading day."""
    return trades.volume_leaders(INDEXED_TRADES.load(spark, data_dir), count)


def signed_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order flow imbalance per ticker and 15-minute window, inferring trade side with the tick rule."""
    return order_flow(valid_trades(INDEXED_TRADES.load(spark, data_dir)))


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of trade price and size per ticker."""
    return sketches.trade_quantiles(valid_trades(INDEXED_TRADES.load(spark, data_dir)))


def reconcile_trades_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two data providers by checking trade prices against their minute bar's low-high range."""
    bars_df = current_bars(MINUTE_BARS.load(spark, data_dir))
    return trades.compare_with_bars(INDEXED_TRADES.load(spark, data_dir), bars_df)


def bar_pulls_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days to backfill from the bar provider, where a traded minute has no bar with a valid close."""
    bars_df = priced_bars(MINUTE_BARS.load(spark, data_dir))
    return trades.uncovered_days(
        valid_trades(INDEXED_TRADES.load(spark, data_dir)), bars_df
    )


def trades_with_prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to its ticker's latest completed bar and compute the price-to-close ratio."""
    bars_df = priced_bars(MINUTE_BARS.load(spark, data_dir))
    return trades.with_prior_close(
        INDEXED_TRADES.load(spark, data_dir), bars_df
    ).select(
        "doc_id",
        "bar_time",
        "prior_close",
        (F.col("price") / F.col("prior_close")).alias("price_ratio"),
    )
