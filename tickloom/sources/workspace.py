"""Checkpointing, staging and caching helpers for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import overriding
from tickloom.sources.files import Folder

Stage = Callable[[DataFrame], DataFrame]


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def _copy(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Shuffle files are never reused, so they are cleaned up eagerly."""
    with overriding(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        True,
    ):
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` in the shared checkpoint directory, for iterative or repeated use.

    Using Parquet enables column pruning and gives Spark size statistics.
    """
    return _copy(rows, new_scratch_path(rows.sparkSession, "checkpoint"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``checkpointed``, but delete the files on exit. Actions must run inside the ``with`` block."""
    staging_dir = new_scratch_path(rows.sparkSession, "staged")
    staged_df = _copy(rows, staging_dir)
    try:
        yield staged_df
    finally:
        Folder(rows.sparkSession, staging_dir).remove()


@contextmanager
def staging() -> Iterator[Stage]:
    """Yield a function that stages DataFrames. All staged files are deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


def iterate_until_converged(
    rows: DataFrame, step_fn: Stage, has_converged: Callable[[DataFrame], bool]
) -> DataFrame:
    """Apply ``step_fn`` until convergence, materializing each iteration's result and deleting the previous one."""
    spark = rows.sparkSession
    current_dir = new_scratch_path(spark, "iteration")
    rows = _copy(rows, current_dir)
    while not has_converged(rows):
        previous_dir = current_dir
        current_dir = new_scratch_path(spark, "iteration")
        rows = _copy(step_fn(rows), current_dir)
        Folder(spark, previous_dir).remove()
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch or aggregate for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
