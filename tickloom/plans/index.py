"""Search index maintenance jobs, run on a working copy partitioned by trade day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import sum_or_zero
from tickloom.operators import documents, sketches
from tickloom.operators.documents import (
    CONTENT_COLUMNS,
    DOCUMENT_COLUMNS,
    as_documents,
    with_new_ids,
    with_trade_day,
)
from tickloom.operators.joins import null_safe_anti_join
from tickloom.operators.messages import (
    RECORD_KEY,
    encode_trades,
    deduplicate_records,
    timed_trades,
)
from tickloom.sources.broker import publish, read_topics
from tickloom.sources.datasets import (
    FEED_SESSIONS,
    INDEXED_TRADES,
    TOPIC_RECORDS,
    repartition_to_cores,
)
from tickloom.sources.tables import Table, read_table, write_table
from tickloom.sources.workspace import new_scratch_path, staged

STORED_COLUMNS = ["doc_id", *DOCUMENT_COLUMNS, "trade_day"]
# Default run dates for the archive_expired_trades query.
ARCHIVE_RUN_DATES = date(2024, 12, 19), date(2024, 12, 20)


def _to_index_rows(trades: DataFrame, *extra_columns: str) -> DataFrame:
    return with_trade_day(as_documents(trades)).select(*STORED_COLUMNS, *extra_columns)


def _read_topic_documents(spark: SparkSession, topics: str) -> DataFrame:
    return as_documents(timed_trades(read_topics(spark, topics)))


def _get_next_doc_id(index_df: DataFrame) -> int:
    return index_df.agg(F.zeroifnull(F.max("doc_id") + 1)).first()[0]


def copy_index(spark: SparkSession, source: str, index: str) -> DataFrame:
    """Write an index export to a working copy partitioned by trade day."""
    return write_table(
        _to_index_rows(INDEXED_TRADES.read(spark, source)), index, "trade_day"
    )


def backfill_index(
    spark: SparkSession, topics: str, index: str, first_day: date, last_day: date
) -> DataFrame:
    """Rebuild the partitions in an inclusive date range from the topics, leaving other partitions untouched."""
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it begins on {first_day}"
        )
    table = Table(spark, index, "trade_day")
    in_range = F.col("trade_day").between(first_day, last_day)
    trades = deduplicate_records(
        with_trade_day(_read_topic_documents(spark, topics)).filter(in_range),
        *CONTENT_COLUMNS,
    )
    # Start after the highest ID outside the backfill range so that reruns assign the same IDs.
    rebuilt = with_new_ids(
        trades, RECORD_KEY, _get_next_doc_id(table.read().filter(~in_range))
    )
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    table.replace(_to_index_rows(rebuilt), days)
    return table.read()


def catch_up_index(spark: SparkSession, topics: str, index: str) -> DataFrame:
    """Insert topic trades missing from the index, matching on content columns, and return the new documents."""
    table = Table(spark, index, "trade_day")
    first_id = _get_next_doc_id(table.read())
    with staged(
        with_trade_day(
            _read_topic_documents(spark, topics).select(CONTENT_COLUMNS).distinct()
        )
    ) as candidates:
        days = table.partitions_of(candidates)
        missing = null_safe_anti_join(
            candidates,
            table.read(days).select(CONTENT_COLUMNS).distinct(),
            CONTENT_COLUMNS,
        )
        table.append(_to_index_rows(with_new_ids(missing, CONTENT_COLUMNS, first_id)))
    return table.read(days).filter(F.col("doc_id") >= first_id)


def compact_index(
    spark: SparkSession, source: str, index: str, removed: str
) -> DataFrame:
    """Remove duplicates caused by replays, writing the deduplicated index and the removed document IDs.

    ``index`` may be the same path as ``source`` if the source is a working copy.
    """
    source_df = INDEXED_TRADES.read(spark, source)
    with staged(documents.deduplicate_documents(source_df)) as deduplicated:
        # Write the removed IDs first: a rerun cannot recover them once the source is compacted.
        write_table(
            source_df.select("doc_id").join(deduplicated, "doc_id", "left_anti"),
            removed,
        )
        return write_table(_to_index_rows(deduplicated, "copies"), index, "trade_day")


def archive_index(
    spark: SparkSession, index: str, archive: str, today: date, keep_days: int
) -> DataFrame:
    """Move documents dated more than ``keep_days`` before ``today`` to the archive, and return the archive.

    Only expired partitions are read. They are dropped from the index after the archive write commits, and
    already archived documents are skipped, so the job is idempotent and safe to interrupt at any point.
    """
    if keep_days < 0:
        raise ValueError("the days to keep cannot be negative")
    index_table = Table(spark, index, "trade_day")
    archive_table = Table(spark, archive, "trade_day")
    expired_days = [
        day for day in index_table.partitions if day < str(today - timedelta(keep_days))
    ]
    expired = index_table.read(expired_days)
    if archive_table.exists:
        expired = null_safe_anti_join(
            expired, archive_table.read(expired_days), ["doc_id", *CONTENT_COLUMNS]
        )
    archive_table.append(expired.withColumn("archived_on", F.lit(today)))
    index_table.replace(index_table.read([]), expired_days)
    return archive_table.read()


def republish_index(spark: SparkSession, source: str, target: str, topic: str) -> None:
    """Publish the indexed trades as feed messages to repopulate a topic or bootstrap a new consumer."""
    encoded = encode_trades(repartition_to_cores(INDEXED_TRADES.read(spark, source)))
    publish(
        encoded.select(
            F.lit(topic).alias("topic"), "payload", "doc_id", "channel", "epoch_nanos"
        ),
        target,
    )


def sketch_index(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write daily sketches for estimating distinct counts over any set of days."""
    return write_table(
        sketches.daily_sketches(INDEXED_TRADES.read(spark, source)), target
    )


def _create_working_copy(spark: SparkSession, data_dir: str) -> str:
    index = new_scratch_path(spark, "index")
    copy_index(spark, INDEXED_TRADES.path(data_dir), index)
    return index


def backfill_index_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 18),
    last_day: date = date(2024, 12, 19),
) -> DataFrame:
    """Backfill a working copy of the index and aggregate it by day and ticker."""
    index = backfill_index(
        spark,
        TOPIC_RECORDS.path(data_dir),
        _create_working_copy(spark, data_dir),
        first_day,
        last_day,
    )
    return index.groupBy("trade_day", "ticker").agg(
        F.col("trade_day").between(first_day, last_day).alias("rebuilt"),
        F.count("*").alias("documents"),
        sum_or_zero("trade_size").alias("shares"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    )


def merge_topic_into_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing topic trades into a working copy of the index and return the new documents."""
    return catch_up_index(
        spark, TOPIC_RECORDS.path(data_dir), _create_working_copy(spark, data_dir)
    ).select(DOCUMENT_COLUMNS)


def compact_index_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated index with each document's original number of copies."""
    scratch_dir = new_scratch_path(spark, "compaction")
    compacted = compact_index(
        spark,
        INDEXED_TRADES.path(data_dir),
        f"{scratch_dir}/index",
        f"{scratch_dir}/removed",
    )
    return compacted.select("doc_id", *CONTENT_COLUMNS, "copies")


def archive_index(
    spark: SparkSession, index: str, archive: str, today: date, keep_days: int
) -> DataFrame:
    """Move documents dated more than ``keep_days`` before ``today`` to the archive, and return the archive.

    Only expired partitions are read. They are dropped from the index after the archive write commits, and
    already archived documents are skipped, so the job is idempotent and safe to interrupt at any point.
    """
    if keep_days < 0:
        raise ValueError("the days to keep cannot be negative")
    index_table = Table(spark, index, "trade_day")
    archive_table = Table(spark, archive, "trade_day")
    expired_days = [
        day for day in index_table.partitions if day < str(today - timedelta(keep_days))
    ]
    expired = index_table.read(expired_days)
    if archive_table.exists:
        expired = null_safe_anti_join(
            expired, archive_table.read(expired_days), ["doc_id", *CONTENT_COLUMNS]
        )
    archive_table.append(expired.withColumn("archived_on", F.lit(today)))
    index_table.replace(index_table.read([]), expired_days)
    return archive_table.read()


def archive_expired_trades(
    spark: SparkSession,
    data_dir: str,
    run_days: Sequence[date] = ARCHIVE_RUN_DATES,
    keep_days: int = 15,
) -> DataFrame:
    """Run the archive job for each run date, then summarize live and archived documents by day and ticker."""
    index = _create_working_copy(spark, data_dir)
    archive = new_scratch_path(spark, "archive")
    for run_day in run_days:
        archive_index(spark, index, archive, run_day, keep_days)
    all_documents = read_table(spark, archive).unionByName(
        read_table(spark, index), allowMissingColumns=True
    )
    return all_documents.groupBy("trade_day", "ticker", "archived_on").agg(
        F.count("*").alias("documents"),
        sum_or_zero("trade_size").alias("shares"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )


def republish_indexed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the indexed trades and return the messages with their payloads decoded as text."""
    target = new_scratch_path(spark, "topic")
    republish_index(
        spark, INDEXED_TRADES.path(data_dir), target, topic="trades-republished"
    )
    message = F.col("payload").cast("string").alias("message")
    return spark.read.parquet(target).select(
        "doc_id", "channel", "epoch_nanos", message
    )


def reconcile_topic_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index against the topics, counting missing and surplus documents per ticker and day."""
    expected = deduplicate_records(
        _read_topic_documents(spark, TOPIC_RECORDS.path(data_dir)), *CONTENT_COLUMNS
    )
    return documents.reconcile(expected, INDEXED_TRADES.load(spark, data_dir))


def search_index_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count full-text and keyword search hits for each subscribed ticker."""
    terms = documents.subscribed_tickers(FEED_SESSIONS.load(spark, data_dir))
    return documents.search(INDEXED_TRADES.load(spark, data_dir), terms)


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade and ticker counts per day, week and month."""
    daily_sketches = sketch_index(
        spark, INDEXED_TRADES.path(data_dir), new_scratch_path(spark, "sketches")
    )
    return sketches.distinct_counts(daily_sketches)
