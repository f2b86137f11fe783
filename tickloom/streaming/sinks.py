"""Sinks for streaming jobs: deduplicated appends, aggregate merges by key, and upserts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, time_bucket, utc_day
from tickloom.operators.joins import null_safe_anti_join, null_safe_semi_join
from tickloom.sources.files import Folder, append_files
from tickloom.sources.tables import Batch, Table
from tickloom.sources.workspace import cached
from tickloom.streaming.runner import Pace, for_each_batch

Transform = Callable[[DataFrame], DataFrame]
# Partition column for tables partitioned by hour. A live batch touches one or two partitions.
HOUR_PARTITION_COLUMN = "epoch_hour"


def with_hour_partition(df: DataFrame, time_col: Column | str) -> DataFrame:
    """Add ``HOUR_PARTITION_COLUMN``, derived from ``time_col``."""
    return df.withColumn(HOUR_PARTITION_COLUMN, time_bucket(time_col, HOUR))


@dataclass(frozen=True)
class DeduplicatedLog:
    """An append-only Parquet log, deduplicated on ``key`` and partitioned by ``split_by`` and the UTC day of ``time``.

    The log itself serves as the deduplication state. Duplicates share a timestamp, so each batch is compared
    only with stored rows in the same days and time range, regardless of when they were written. This also makes
    it safe to retry a partially written batch. Files are never rewritten, so another stream can use the
    directory as a source.
    """

    schema: str
    key: Sequence[str]
    time: str
    split_by: Sequence[str] = ()

    def read(
        self, spark: SparkSession, location: str, *partition_paths: str
    ) -> DataFrame:
        """Read the whole log, or only the given day partitions."""
        reader = spark.read.schema(self.schema).option("basePath", location)
        return reader.parquet(*(partition_paths or [location])).drop("day")

    def append(self, df: DataFrame, location: str) -> None:
        """Append rows that are not already in the log. Rows with the same key must be exact duplicates."""
        df = df.distinct().withColumn("day", utc_day(self.time))
        if not Folder(df.sparkSession, location).names():
            self._write(df, location)
            return
        with cached(df):
            self._write(self._unseen(df, location), location)

    def _unseen(self, df: DataFrame, location: str) -> DataFrame:
        micros = F.unix_micros(self.time)
        days, *time_bounds = df.agg(
            F.collect_set(F.col("day").cast("string")), F.min(micros), F.max(micros)
        ).first()
        patterns = ["*/" * len(self.split_by) + f"day={day}" for day in days]
        partition_paths = [
            f"{location}/{pattern}"
            for pattern in filter(Folder(df.sparkSession, location).has_match, patterns)
        ]
        if not partition_paths:
            return df
        in_time_range = F.col(self.time).between(
            *[F.timestamp_micros(F.lit(bound)) for bound in time_bounds]
        )
        existing = self.read(df.sparkSession, location, *partition_paths).filter(
            in_time_range
        )
        # Semi-join against the batch first so that, for small batches, the log is scanned but not shuffled.
        return null_safe_anti_join(
            df, null_safe_semi_join(existing, df, self.key), self.key
        )

    def _write(self, df: DataFrame, location: str) -> None:
        partition_cols = [*self.split_by, "day"]
        append_files(df.hint("rebalance", *partition_cols), location, partition_cols)


def append_stream(
    stream: DataFrame,
    transform: Transform,
    log: DeduplicatedLog,
    target: str,
    checkpoint_dir: str,
    options: Pace,
) -> DataFrame:
    """Transform each batch, append it to the log at ``target``, and return the log's rows."""
    for_each_batch(
        stream,
        lambda batch_df, _: log.append(transform(batch_df), target),
        checkpoint_dir,
        options,
    )
    return log.read(stream.sparkSession, target)


def merge_stream(
    stream: DataFrame,
    transform: Transform,
    combine: Transform,
    table: Table,
    checkpoint_dir: str,
    options: Pace,
) -> DataFrame:
    """Transform each batch, merge it into ``table`` exactly once, and return the table's rows."""
    for_each_batch(
        stream,
        lambda batch_df, batch: table.merge(transform(batch_df), combine, batch),
        checkpoint_dir,
        options,
    )
    return table.read()


def make_key_lookup(table: Table, keys: Sequence[str]) -> Transform:
    """Return a function that finds stored rows matching its input on ``keys``, reading only the input's partitions."""
    return lambda df: null_safe_semi_join(
        table.read(table.partitions_of(df)), df.select(*keys).distinct(), keys
    )


def upsert_rows(
    table: Table,
    incoming: DataFrame,
    find_existing: Transform,
    combine: Transform,
    batch: Batch | None = None,
    announce: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Merge ``incoming`` with the rows returned by ``find_existing`` using ``combine``, and replace those rows.

    Only changes are written: new rows are appended, and a partition is rewritten only if it contains a stale row.
    If the table already exists and there are changes, the ``announce`` callback receives the existing and merged
    rows before the commit.
    """
    if batch and table.has_applied(batch):
        return
    if not table.exists:
        table.append(combine(incoming), batch)
        return
    with (
        cached(incoming),
        cached(find_existing(incoming)) as existing,
        cached(
            combine(incoming.unionByName(existing.select(incoming.columns)))
        ) as merged,
    ):
        to_delete = null_safe_anti_join(existing, merged, merged.columns)
        to_insert = null_safe_anti_join(merged, existing, merged.columns)
        stale_partitions = table.partitions_of(to_delete)
        if stale_partitions or not to_insert.isEmpty():
            if announce:
                announce(existing, merged)
            table.replace(
                to_insert.unionByName(
                    null_safe_anti_join(
                        table.read(stale_partitions), to_delete, merged.columns
                    )
                ),
                stale_partitions,
                batch,
            )
