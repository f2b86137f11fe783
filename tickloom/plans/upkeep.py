"""Maintenance tasks for tables written by other jobs."""

import logging

from pyspark.sql import SparkSession

from tickloom.sources.tables import Table, read_table

log = logging.getLogger(__name__)


def export_table(
    spark: SparkSession, table: str, target: str, file_format: str = "parquet"
) -> None:
    """Export a table's current snapshot to a new directory of plain files for external tools."""
    read_table(spark, table).write.save(target, file_format, header=True)


def list_unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Log and return a table's unreferenced directories. They can be deleted while no job is writing to it."""
    folders = Table(spark, table).unused_folders()
    log.info("%d unused folders:\n%s", len(folders), "\n".join(folders))
    return folders
