"""Utilities for small files and directories on any file system that Spark is configured for."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def append_files(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> None:
    """Append ``df`` to a plain Parquet directory."""
    # With the default attempt ID, this write would also commit task files left behind by a crashed write.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )
    writer.mode("append").partitionBy(*partition_by).parquet(location)


class Folder:
    """A Hadoop FileSystem wrapper. Paths are relative to ``location``; an empty path is ``location`` itself."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        self._system = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, name: str):
        return self._new_path(f"{self.location}/{name}")

    def is_file(self, name: str = "") -> bool:
        return self._system.isFile(self._path(name))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._system.globStatus(self._path(pattern)))

    def names(self, name: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        path = self._path(name)
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(self._hadoop.io.IOUtils.readFullyToByteArray(stream)).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, temp_name: str) -> None:
        """Publish ``text`` atomically by writing it to ``temp_name`` and renaming that file to ``name``."""
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.is_file(name) or not self._system.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(
                f"another writer has already published {self.location}/{name}"
            )

    def remove(self, name: str = "") -> None:
        """Recursively delete a directory. Only use this on directories that the caller created."""
        self._system.delete(self._path(name), True)
