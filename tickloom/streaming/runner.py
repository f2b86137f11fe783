"""Streaming query lifecycle: startup, checkpointing and termination."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sources.broker import stream_topics
from tickloom.sources.datasets import Dataset, repartition_to_cores
from tickloom.sources.tables import Batch
from tickloom.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """Run duration and micro-batch size limits for a streaming job.

    By default the job processes all available input and stops. With ``follow`` it keeps waiting for new input.
    In either mode it stops after ``run_seconds``, if set, and the next run resumes from the checkpoint.
    Each batch is limited to ``files_per_batch`` input files or ``records_per_batch`` broker records.
    """

    follow: bool = False
    run_seconds: float | None = None
    files_per_batch: int = 1000
    records_per_batch: int = 10_000_000


DEFAULT_STREAM_OPTIONS = Pace()


def read_topic_stream(spark: SparkSession, source: str, options: Pace) -> DataFrame:
    """Read topic records as a stream from a broker or a file source."""
    return stream_topics(
        spark, source, options.files_per_batch, options.records_per_batch
    )


def _log_progress(query: StreamingQuery) -> None:
    for batch in query.recentProgress:
        log.info("batch %d took %d ms", batch.batchId, batch.batchDuration)


def run_stream(writer: DataStreamWriter, checkpoint_dir: str, options: Pace) -> None:
    """Run a streaming query, checkpointing to ``checkpoint_dir``. Query failures propagate to the caller."""
    if not options.follow:
        writer = writer.trigger(availableNow=True)
    query = (
        writer.outputMode("append").option("checkpointLocation", checkpoint_dir).start()
    )
    try:
        query.awaitTermination(options.run_seconds)
    finally:
        query.stop()
    _log_progress(query)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Batch | None], None],
    checkpoint_dir: str,
    options: Pace,
) -> None:
    """Call ``process_batch`` with each batch's new or changed rows. The last batch may be replayed after a crash.

    If the run completes no batches, an empty batch is processed so that the job's outputs always exist.
    """
    no_batches_processed = True

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal no_batches_processed
        process_batch(
            repartition_to_cores(batch_df), Batch(checkpoint_dir.rstrip("/"), batch_id)
        )
        no_batches_processed = False

    run_stream(stream.writeStream.foreachBatch(handle_batch), checkpoint_dir, options)
    if no_batches_processed:
        process_batch(
            stream.sparkSession.createDataFrame([], stream.schema).limit(0), None
        )


def run_to_completion(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, *inputs: Dataset
) -> DataFrame:
    """Run ``job`` from scratch, passing it the input paths under ``data_dir`` and new target and checkpoint paths."""
    work_dir = new_scratch_path(spark, job.__name__)
    return job(
        spark,
        *[dataset.path(data_dir) for dataset in inputs],
        f"{work_dir}/target",
        f"{work_dir}/progress",
    )
