"""Trade-level streaming jobs: deduplication, upserts of corrections and price alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.alerts import daily_closes, price_alerts
from tickloom.operators.bars import priced_bars
from tickloom.operators.messages import (
    RECORD_KEY,
    TRADE_IDENTITY,
    identified_trades,
    timed_trades,
)
from tickloom.sources.datasets import MINUTE_BARS, TOPIC_RECORDS
from tickloom.sources.tables import Batch, Table
from tickloom.sources.workspace import cached
from tickloom.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    for_each_batch,
    run_to_completion,
    read_topic_stream,
)
from tickloom.streaming.sinks import (
    HOUR_PARTITION_COLUMN,
    DeduplicatedLog,
    append_stream,
    upsert_rows,
    make_key_lookup,
    with_hour_partition,
)

_CORRECTABLE_COLUMNS = ["ticker", "price", "exchange_id", "trade_size"]

_UNIQUE_TRADE_LOG = DeduplicatedLog(
    "ticker string, trade_id string, price double, exchange_id int, trade_size int, date_time timestamp",
    key=["ticker", "trade_id", "price", "exchange_id", "trade_size", "date_time"],
    time="date_time",
)
_ALERT_LOG = DeduplicatedLog(
    "topic string, partition_no int, record_offset bigint, ticker string, date_time timestamp, "
    "price double, reference_close double, direction string",
    key=RECORD_KEY,
    time="date_time",
)


def dedupe_trades(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Deduplicate trades, however late the duplicates arrive. A price correction counts as a distinct trade."""

    def select_trades(records: DataFrame) -> DataFrame:
        return timed_trades(records).select(*_UNIQUE_TRADE_LOG.key)

    return append_stream(
        read_topic_stream(spark, source, pace),
        select_trades,
        _UNIQUE_TRADE_LOG,
        target,
        progress,
        pace,
    )


def _get_latest_versions(trades: DataFrame) -> DataFrame:
    latest = F.max(F.struct("appended_at", *RECORD_KEY, *_CORRECTABLE_COLUMNS)).alias(
        "latest"
    )
    keys = [*TRADE_IDENTITY, HOUR_PARTITION_COLUMN]
    return trades.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def upsert_trades(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the latest version of each trade, deduplicating replays and applying corrections.

    The latest record takes precedence, so reprocessing a batch is idempotent. The table is partitioned by event
    hour. A batch rewrites only the partitions in which it updates an existing trade, and appends to the others.
    """
    table = Table(spark, target, HOUR_PARTITION_COLUMN)

    def upsert_batch(records: DataFrame, _: Batch | None) -> None:
        trades = with_hour_partition(identified_trades(records), "date_time").drop(
            "date_time"
        )
        upsert_rows(
            table, trades, make_key_lookup(table, TRADE_IDENTITY), _get_latest_versions
        )

    for_each_batch(read_topic_stream(spark, source, pace), upsert_batch, progress, pace)
    return table.read()


def alert_on_prices(
    spark: SparkSession,
    source: str,
    bars: str,
    target: str,
    progress: str,
    tolerance: float = 0.05,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Emit one alert per trade that deviates from its ticker's previous daily close by more than ``tolerance``.

    The bar history is read once per run, so restart the job after loading a new day.
    """
    with cached(daily_closes(priced_bars(MINUTE_BARS.read(spark, bars)))) as closes:

        def build_alerts(records: DataFrame) -> DataFrame:
            trades = timed_trades(records).select(
                *RECORD_KEY, "ticker", "date_time", "price"
            )
            return price_alerts(trades, closes, tolerance)

        return append_stream(
            read_topic_stream(spark, source, pace),
            build_alerts,
            _ALERT_LOG,
            target,
            progress,
            pace,
        )


def stream_dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trades across all topics."""
    return run_to_completion(dedupe_trades, spark, data_dir, TOPIC_RECORDS)


def upsert_trades_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each trade that has a complete trade key."""
    trades = run_to_completion(upsert_trades, spark, data_dir, TOPIC_RECORDS)
    return trades.select(*TRADE_IDENTITY, *_CORRECTABLE_COLUMNS, "appended_at")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for trades that deviate from the previous daily close by more than 5%."""
    return run_to_completion(
        alert_on_prices, spark, data_dir, TOPIC_RECORDS, MINUTE_BARS
    )
