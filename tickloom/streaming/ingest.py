"""Ingest topic records as search index documents.

These streams are stateless and require no shuffle. Spark's file sink records each batch's files in the index's
metadata log, so a restart creates no duplicates. Read an index from its root directory so Spark uses that log.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_today, utc_day
from tickloom.functions.numbers import sum_or_zero
from tickloom.operators.documents import DOCUMENT_COLUMNS, DOCUMENT_TYPES, as_documents
from tickloom.operators.feed import CUTOFF_SECONDS
from tickloom.operators.messages import RECORD_KEY, TRADE_TYPES, parse_trades
from tickloom.sources.datasets import (
    FEED_MESSAGES,
    FEED_SESSIONS,
    TOPIC_RECORDS,
    Dataset,
    validate_schema,
)
from tickloom.sources.workspace import new_scratch_path
from tickloom.streaming.producer import forward_feed
from tickloom.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    run_stream,
    run_to_completion,
    read_topic_stream,
)

log = logging.getLogger(__name__)

# The dataset written by `ingest_trades`.
INDEX = Dataset("index", DOCUMENT_TYPES)
# The date the queries treat as today.
QUERY_DAY = date(2024, 12, 19)


def _validate_trades(records: DataFrame) -> DataFrame:
    trades = validate_schema(parse_trades(records), TRADE_TYPES)
    log.info(
        "input is a stream: %s; its schema: %s",
        records.isStreaming,
        records.schema.simpleString(),
    )
    log.info(
        "schema of the parsed trades: %s",
        trades.select(*TRADE_TYPES).schema.simpleString(),
    )
    return trades


def ingest_trades(
    spark: SparkSession,
    source: str,
    index: str,
    progress: str,
    day: date | None = None,
    sink_format: str = "parquet",
    sink_options: Mapping[str, str] | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> None:
    """Append one day's trades to the index. ``day`` is fixed at startup and defaults to today (UTC).

    Any streaming sink is supported, e.g. ``console`` to inspect the output, or a search engine connector with
    ``index`` as the resource name.
    """
    day = day or utc_today()
    trades = _validate_trades(read_topic_stream(spark, source, pace))
    documents = as_documents(trades.filter(utc_day("date_time") == day)).select(
        DOCUMENT_COLUMNS
    )
    log.info("indexing the trades of %s into %s", day, index)
    run_stream(
        documents.writeStream.format(sink_format).options(
            path=index, **(sink_options or {})
        ),
        progress,
        pace,
    )


def feed_to_index(
    spark: SparkSession,
    frames: str,
    sessions: str,
    topics: str,
    index: str,
    progress: str,
    day: date | None = None,
    cutoff_seconds: float = CUTOFF_SECONDS,
    sink_format: str = "parquet",
    sink_options: Mapping[str, str] | None = None,
) -> None:
    """Forward available feed frames to the stored topics, then index them. Each stage has its own checkpoint.

    To run both stages continuously instead, start ``forward_feed`` and ``ingest_trades`` with ``follow`` enabled.
    """
    day = day or utc_today()
    forward_feed(
        spark, frames, sessions, topics, f"{progress}/producer", cutoff_seconds
    )
    ingest_trades(
        spark, topics, index, f"{progress}/ingest", day, sink_format, sink_options
    )


def ingest_by_arrival_day(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest across day boundaries, routing each trade to its daily index if it arrives on its trade date.

    Indexes are written to ``output=index/arrival_day=<day>`` under ``target``. All other trades go to
    ``output=set_aside`` with their source record key. A single sink writes both, so they commit atomically.
    """
    is_on_time = utc_day("date_time") == F.col("arrival_day")
    routed = (
        as_documents(_validate_trades(read_topic_stream(spark, source, pace)))
        .withColumn("arrival_day", utc_day("appended_at"))
        .withColumn("output", F.when(is_on_time, "index").otherwise("set_aside"))
        .withColumn(
            "record", F.when(F.col("output") == "set_aside", F.struct(*RECORD_KEY))
        )
        .select(*DOCUMENT_COLUMNS, "record", "output", "arrival_day")
    )
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("output", "arrival_day")
        .option("path", target)
    )
    run_stream(writer, progress, pace)
    return spark.read.schema(routed.schema).parquet(target)


def ingest_trades_to_index(
    spark: SparkSession, data_dir: str, day: date = QUERY_DAY
) -> DataFrame:
    """Ingest one day's trades from the topics and return the indexed documents."""
    work_dir = new_scratch_path(spark, "ingest")
    ingest_trades(
        spark,
        TOPIC_RECORDS.path(data_dir),
        f"{work_dir}/index",
        f"{work_dir}/progress",
        day,
    )
    return INDEX.read(spark, f"{work_dir}/index")


def feed_to_index_end_to_end(
    spark: SparkSession, data_dir: str, day: date = QUERY_DAY
) -> DataFrame:
    """Run the pipeline from feed to stored topics to index, and return the indexed documents."""
    work_dir = new_scratch_path(spark, "feed_to_index")
    frames = FEED_MESSAGES.path(data_dir)
    sessions = FEED_SESSIONS.path(data_dir)
    feed_to_index(
        spark,
        frames,
        sessions,
        f"{work_dir}/topics",
        f"{work_dir}/index",
        f"{work_dir}/progress",
        day,
    )
    return INDEX.read(spark, f"{work_dir}/index")


def stream_index_across_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indexed and set-aside trade counts and indexed share volume per arrival day and ticker."""
    is_indexed = F.col("output") == "index"
    return (
        run_to_completion(ingest_by_arrival_day, spark, data_dir, TOPIC_RECORDS)
        .groupBy("arrival_day", "ticker")
        .agg(
            F.count_if(is_indexed).alias("indexed"),
            F.count_if(~is_indexed).alias("set_aside"),
            sum_or_zero(F.when(is_indexed, F.col("trade_size"))).alias(
                "indexed_shares"
            ),
        )
    )
