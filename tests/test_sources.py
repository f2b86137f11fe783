"""Tests for table storage, scratch directories and broker locations."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tickloom.sources import tables
from tickloom.sources.datasets import MINUTE_BARS
from tickloom.sources.tables import Batch, Table, read_table, write_table
from tickloom.sources.workspace import iterate_until_converged, new_scratch_path


def create_range_df(spark, *bounds: int):
    return spark.range(*bounds, numPartitions=1).withColumn(
        "tens", (F.col("id") / 10).cast("int")
    )


def read_stored_ids(spark, table_path: Path) -> list[int]:
    return sorted(row.id for row in read_table(spark, str(table_path)).collect())


def test_partition_overwrite_replaces_or_clears_only_listed_partitions(spark, tmp_path):
    write_table(create_range_df(spark, 8, 22), str(tmp_path), "tens")
    Table(spark, str(tmp_path)).replace(
        create_range_df(spark, 25, 26), partitions=[1, 2]
    )
    assert read_stored_ids(spark, tmp_path) == [8, 9, 25]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    write_table(create_range_df(spark, 2), str(tmp_path))
    with pytest.raises(PySparkException):
        write_table(
            create_range_df(spark, 9).filter(F.assert_true(F.col("id") < 5).isNull()),
            str(tmp_path),
        )
    assert read_stored_ids(spark, tmp_path) == [0, 1]
    assert len(Table(spark, str(tmp_path)).unused_folders()) == 1


def test_second_writer_fails_on_commit_conflict(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(create_range_df(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.append(create_range_df(spark, 5))
    assert read_stored_ids(spark, tmp_path) == [0]


def test_merge_is_idempotent_and_detects_checkpoint_loss(spark, tmp_path):
    def merge_batch(batch_id: int) -> None:
        Table(spark, str(tmp_path), "tens").merge(
            create_range_df(spark, 1), lambda df: df, Batch("progress", batch_id)
        )

    for batch_id in (0, 1, 1):
        merge_batch(batch_id)
    assert read_stored_ids(spark, tmp_path) == [0, 0]
    with pytest.raises(RuntimeError, match="ahead of the progress"):
        merge_batch(0)


def test_writer_cleans_up_only_its_own_replaced_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "GRACE_COMMITS", 1)
    snapshot_df = write_table(create_range_df(spark, 7), str(tmp_path))
    table = Table(spark, str(tmp_path))
    for row_count in range(1, 6):
        table.replace(create_range_df(spark, row_count))
    assert (snapshot_df.count(), table.read().count(), len(table.unused_folders())) == (
        7,
        5,
        2,
    )


@pytest.mark.parametrize("partition_by", [None, "tens"])
def test_direct_parquet_read_fails_instead_of_returning_duplicates(
    spark, tmp_path, partition_by
):
    for _ in range(2):
        write_table(create_range_df(spark, 3), str(tmp_path), partition_by)
    for reader in (spark.read, spark.read.schema("id bigint")):
        with pytest.raises(Exception, match="not a Parquet file"):
            reader.parquet(str(tmp_path)).collect()


def test_iterate_until_converged_keeps_only_last_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("iteration-*"))
    result_df = iterate_until_converged(
        spark.range(4), lambda df: df.offset(1), lambda df: df.count() == 1
    )
    assert (
        result_df.count()
        == len(set(checkpoint_dir.glob("iteration-*")) - existing_dirs)
        == 1
    )


def test_table_is_rejected_as_streaming_source(spark, tmp_path):
    write_table(create_range_df(spark, 1), str(tmp_path))
    with pytest.raises(ValueError, match="is a table"):
        MINUTE_BARS.stream(spark, str(tmp_path), files_per_batch=1)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "job")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "job")
