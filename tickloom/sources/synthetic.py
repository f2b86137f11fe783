"""Synthetic messages for testing a broker or consumer outside market hours."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.messages import encode_trades


def generate_repeated_trades(
    spark: SparkSession, topic: str, ticker: str, trade_ts: datetime, count: int
) -> DataFrame:
    """Generate ``count`` records of the same one-share trade, differing only in their ``loop`` counter."""
    trade = {
        "doc_id": 0,
        "ticker": ticker,
        "price": 100.0,
        "exchange_id": 1,
        "trade_size": 1,
        "date_time": trade_ts,
    }
    trades_df = spark.range(count).withColumns(
        {name: F.lit(value) for name, value in trade.items()}
    )
    return encode_trades(trades_df, replay_no=F.col("id")).select(
        F.lit(topic).alias("topic"), "payload"
    )


def generate_probe_messages(spark: SparkSession, topic: str, count: int) -> DataFrame:
    """Generate the records for one broker health check: ``msg 0``, ``msg 1`` and so on."""
    payload = F.format_string("msg %d", "id").cast("binary")
    return spark.range(count).select(
        F.lit(topic).alias("topic"), payload.alias("payload")
    )
