"""Maintain the live price board: each ticker's latest trade and its change from the previous trade."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.trades import valid_trades
from tickloom.sources.datasets import INDEXED_TRADES
from tickloom.sources.tables import Table
from tickloom.streaming.runner import DEFAULT_STREAM_OPTIONS, Pace, run_to_completion
from tickloom.streaming.sinks import merge_stream


def _to_board_rows(documents: DataFrame) -> DataFrame:
    latest_trades = F.array(F.struct("date_time", "doc_id", "price"))
    return valid_trades(documents).select(
        "ticker", latest_trades.alias("latest"), F.lit(1).cast("bigint").alias("trades")
    )


def _merge_board_rows(boards: DataFrame) -> DataFrame:
    """Merge to one row per ticker with its two ``latest`` trades.

    Each task keeps only its top two trades per ticker before the shuffle.
    """
    trade_rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("date_time"), F.desc("doc_id"))
    )
    latest_trades = (
        boards.select("ticker", F.inline("latest"))
        .withColumn("place", trade_rank)
        .filter(F.col("place") <= 2)
        .groupBy("ticker")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("date_time", "doc_id", "price")), asc=False
            ).alias("latest")
        )
    )
    last = F.get("latest", 0)
    previous = F.get("latest", 1)
    change = last["price"] - previous["price"]
    return latest_trades.join(
        boards.groupBy("ticker").agg(F.sum("trades").alias("trades")), "ticker"
    ).select(
        "ticker",
        last["doc_id"].alias("last_doc_id"),
        last["date_time"].alias("last_time"),
        last["price"].alias("last_price"),
        previous["price"].alias("previous_price"),
        F.when(change > 0, "up")
        .when(change < 0, "down")
        .when(change == 0, "flat")
        .alias("tick"),
        "trades",
        "latest",
    )


def maintain_board(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update the price board from a stream of index documents. A late trade never overwrites a newer one."""
    stream = INDEXED_TRADES.stream(spark, source, pace.files_per_batch)
    return merge_stream(
        stream, _to_board_rows, _merge_board_rows, Table(spark, target), progress, pace
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all indexed trades and return the price board."""
    return run_to_completion(maintain_board, spark, data_dir, INDEXED_TRADES).drop(
        "latest"
    )
