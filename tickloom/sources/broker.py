"""Readers and writers for topics backed by Kafka or by landing files.

A location of the form ``kafka://host:port[,host:port]/topic[,topic][?option=value&...]`` refers to Kafka and
requires Spark's Kafka connector; query parameters are passed as connector options. Any other location is a
Parquet file or directory with the ``topic_records`` schema.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.sources.datasets import TOPIC_RECORDS, repartition_to_cores
from tickloom.sources.files import Folder, append_files

FORMAT = "kafka"
# Kafka connector columns, ordered to match the `topic_records` schema.
_CONNECTOR_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def is_broker(location: str) -> bool:
    return location.startswith("kafka://")


def connector_options(location: str, topic_option_key: str) -> dict[str, str]:
    """Parse a Kafka URL into connector options, putting its topics, if any, under ``topic_option_key``."""
    url = urlsplit(location)
    topic_options = {topic_option_key: url.path[1:]} if url.path[1:] else {}
    return (
        {"kafka.bootstrap.servers": url.netloc}
        | topic_options
        | dict(parse_qsl(url.query))
    )


def _build_reader_options(spark: SparkSession, location: str) -> dict[str, str]:
    # minPartitions splits offset ranges so that parallelism is not capped by the topic's partition count.
    defaults = {
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    return defaults | connector_options(location, "subscribe")


def _from_kafka_schema(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(_CONNECTOR_COLUMNS).toDF(*TOPIC_RECORDS.types)


def _to_kafka_schema(records_df: DataFrame) -> DataFrame:
    return records_df.select("topic", F.col("payload").alias("value"))


def read_topics(spark: SparkSession, location: str) -> DataFrame:
    """Batch-read records from the earliest to the latest offset, partitioned for parallel parsing."""
    if not is_broker(location):
        return repartition_to_cores(TOPIC_RECORDS.read(spark, location))
    return _from_kafka_schema(
        spark.read.load(format=FORMAT, **_build_reader_options(spark, location))
    )


def stream_topics(
    spark: SparkSession, location: str, files_per_batch: int, records_per_batch: int
) -> DataFrame:
    """Stream topic records, starting from the earliest unless resuming from a checkpoint."""
    if not is_broker(location):
        return TOPIC_RECORDS.stream(spark, location, files_per_batch)
    options = {"maxOffsetsPerTrigger": str(records_per_batch)} | _build_reader_options(
        spark, location
    )
    return _from_kafka_schema(spark.readStream.load(format=FORMAT, **options))


def _with_broker_metadata(records_df: DataFrame, location: str) -> DataFrame:
    """Add Kafka-style partition, offset and timestamp columns. Each write task gets a new topic partition."""
    spark = records_df.sparkSession
    first_partition = 0
    if Folder(spark, location).names():
        first_partition = (
            TOPIC_RECORDS.read(spark, location)
            .agg(F.zeroifnull(F.max("partition_no") + 1))
            .first()[0]
        )
    metadata_columns = {
        "partition_no": F.spark_partition_id() + first_partition,
        # The lower 33 bits of this ID hold the row number within the Spark partition.
        "record_offset": F.monotonically_increasing_id() % (1 << 33),
        "appended_at": F.current_timestamp(),
    }
    return records_df.withColumns(metadata_columns)


def publish(records_df: DataFrame, location: str) -> None:
    """Publish each ``payload`` to its Kafka ``topic`` without a key, or append the records to a landing directory.

    Extra columns are preserved when writing to files.
    """
    if is_broker(location):
        _to_kafka_schema(records_df).write.save(
            format=FORMAT, mode="append", **connector_options(location, "topic")
        )
    else:
        append_files(_with_broker_metadata(records_df, location), location)


def broker_writer(records_df: DataFrame, location: str) -> DataStreamWriter:
    """Return a stream writer that publishes each ``payload`` to its Kafka ``topic`` without a key."""
    return (
        _to_kafka_schema(records_df)
        .writeStream.format(FORMAT)
        .options(**connector_options(location, "topic"))
    )
