"""Snapshot-based Parquet tables with atomic commits.

A plain Parquet overwrite deletes the old data before the new data is committed, and cannot read from its own
target. Here each write goes to a new directory and is committed by publishing a small versioned snapshot file
that lists the table's data directories::

    <table>/_data/write=<id>/<column>=<value>/part-*.parquet
    <table>/snapshot-<version>.json

A job that fails before publishing its snapshot leaves the table unchanged. A plain Parquet reader skips ``_data``
and fails on the snapshot files, so it cannot accidentally read a mix of stale and current data.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.session import overriding
from tickloom.sources.files import Folder
from tickloom.sources.workspace import cached

# A running job retains its superseded directories for this many more commits, as readers may still be using them.
GRACE_COMMITS = 10


class Batch(NamedTuple):
    """A micro-batch, identified by its stream's checkpoint location (``progress``) and batch ID (``number``)."""

    progress: str
    number: int


@dataclass(frozen=True)
class _Snapshot:
    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def writes(self) -> set[str]:
        return {
            path.partition("/")[0] for paths in self.folders.values() for path in paths
        }


def _snapshot_filename(version: int) -> str:
    return f"snapshot-{version:010d}.json"


def _find_latest_snapshot(folder: Folder) -> _Snapshot:
    """Find the latest snapshot by exponential search. Versions are contiguous, so few lookups are needed."""
    version, step = 0, 1
    while step:
        if folder.is_file(_snapshot_filename(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return (
        _Snapshot(**json.loads(folder.read_text(_snapshot_filename(version))))
        if version
        else _Snapshot()
    )


class Table:
    """A table pinned to the snapshot that was current when it was opened, plus this instance's own commits.

    ``partition_by`` names a non-null column of dates, integers or path-safe strings; readers can omit it.
    A commit fails if another writer has committed since the table was opened. Simultaneous commits are only
    detected where a rename cannot overwrite, as on HDFS; on an object store, run one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._data = Folder(spark, f"{self._folder.location}/_data")
        self._snapshot = _find_latest_snapshot(self._folder)
        self._own_writes: dict[str, int] = {}
        self.partition_by = self._snapshot.partition_by if self.exists else partition_by
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"{location} is partitioned by {self.partition_by}, not by {partition_by}"
            )

    @property
    def exists(self) -> bool:
        return self._snapshot.number > 0

    @property
    def partitions(self) -> list[str]:
        return list(self._snapshot.folders)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions (all by default). Other partitions are pruned before file listing."""
        root = self._data.location
        folders = self._snapshot.folders
        if not self.exists:
            raise FileNotFoundError(f"no table at {self._folder.location}")
        schema = StructType.fromJson(self._snapshot.schema)
        selected_partitions = (
            folders if partitions is None else set(map(str, partitions))
        )
        paths = [
            f"{root}/{name}"
            for value in sorted(selected_partitions)
            for name in folders.get(value, [])
        ]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        # By default Spark runs one listing task per directory, and the task overhead outweighs the listing itself.
        num_cores = self._spark.sparkContext.defaultParallelism
        with overriding(
            self._spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            num_cores,
        ):
            return (
                self._spark.read.schema(schema)
                .option("basePath", root)
                .parquet(*paths)
                .select(schema.names)
            )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [
            row[0]
            for row in df.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    def with_stored(
        self, df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Union ``df`` with the matching columns of the given partitions (all by default), if the table exists."""
        return (
            df.unionByName(self.read(partitions).select(df.columns))
            if self.exists
            else df
        )

    def has_applied(self, batch: Batch) -> bool:
        """Return whether ``batch`` is a replay of the last micro-batch committed before its stream stopped."""
        last_batch_id = self._snapshot.batches.get(batch.progress, -1)
        if batch.number < last_batch_id:
            raise RuntimeError(
                f"{self._folder.location} is ahead of the progress saved at {batch.progress}"
            )
        return batch.number == last_batch_id

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the given partitions (all by default) with ``df``. Those that receive no rows are emptied."""
        overwritten = set(
            self._snapshot.folders if partitions is None else map(str, partitions)
        )
        folders = {
            value: paths
            for value, paths in self._snapshot.folders.items()
            if value not in overwritten
        }
        write_dir = f"write={uuid.uuid4()}"
        for value, path in self._write(df, write_dir).items():
            folders[value] = [*folders.get(value, []), path]
        batches = self._snapshot.batches | (
            {batch.progress: batch.number} if batch else {}
        )
        version = self._snapshot.number + 1
        snapshot = _Snapshot(
            version, df.schema.jsonValue(), self.partition_by, folders, batches
        )
        self._folder.publish_text(
            _snapshot_filename(version), json.dumps(asdict(snapshot)), f".{write_dir}"
        )
        self._snapshot = snapshot
        self._own_writes[write_dir] = version
        self._remove_own_replaced_writes()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` atomically."""
        self.replace(df, partitions=[], batch=batch)

    def merge(
        self,
        updates_df: DataFrame,
        reduce_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert ``updates_df``, rewriting only the affected partitions.

        ``reduce_fn`` reduces its input to one row per key. It must accept its own output, and a key must always
        map to the same partition. Replaying the last committed ``batch`` is a no-op.
        """
        if batch and self.has_applied(batch):
            return
        if not (self.exists and self.partition_by):
            self.replace(reduce_fn(self.with_stored(updates_df)), batch=batch)
            return
        with cached(reduce_fn(updates_df)) as reduced_df:
            affected_partitions = self.partitions_of(reduced_df)
            self.replace(
                reduce_fn(self.with_stored(reduced_df, affected_partitions)),
                affected_partitions,
                batch,
            )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded or uncommitted writes, for the storage owner to clean up."""
        write_dirs = {name for name in self._data.names() if name.startswith("write=")}
        return [
            f"{self._data.location}/{name}"
            for name in sorted(write_dirs - self._snapshot.writes())
        ]

    def _write(self, df: DataFrame, write_dir: str) -> dict[str, str]:
        """Write ``df`` under the new ``write_dir`` and return a mapping of partition value to directory."""
        path = f"{self._data.location}/{write_dir}"
        if self.partition_by is None:
            df.write.parquet(path)
            return {"": write_dir}
        # Rebalancing produces few files per partition while splitting large partitions across tasks. File creation
        # has a fixed cost, so lower the minimum partition size to stop AQE coalescing small writes into one task.
        with overriding(
            df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "1k",
        ):
            df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            ).parquet(path)
        prefix = f"{self.partition_by}="
        partition_dirs = [
            name for name in self._data.names(write_dir) if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{write_dir}/{name}" for name in partition_dirs
        }

    def _remove_own_replaced_writes(self) -> None:
        """Delete superseded writes after the grace period, to limit storage growth in long-running streams.

        Only directories written by this instance are deleted.
        """
        active_writes = self._snapshot.writes()
        current_version = self._snapshot.number
        for write_dir, last_used_version in list(self._own_writes.items()):
            if write_dir in active_writes:
                self._own_writes[write_dir] = current_version
            elif current_version - last_used_version > GRACE_COMMITS:
                self._data.remove(write_dir)
                del self._own_writes[write_dir]


def write_table(
    df: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Create or overwrite the table at ``location`` with ``df`` and read it back."""
    table = Table(df.sparkSession, location, partition_by)
    table.replace(df)
    return table.read()


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest snapshot of the table at ``location``."""
    return Table(spark, location).read()
