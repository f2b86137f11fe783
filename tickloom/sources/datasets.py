"""Input dataset definitions, with declared schemas and batch and streaming readers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import Folder
from tickloom.sources.tables import Table


def validate_schema(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Return ``df`` if it has the expected columns and types; otherwise raise ``TypeError`` listing all mismatches."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise TypeError("; ".join(mismatches))
    return df


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores if ``df`` would use at most half of them. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


@dataclass(frozen=True)
class Dataset:
    """A named Parquet input dataset with a declared schema."""

    name: str
    types: Mapping[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def path(self, data_dir: str) -> str:
        """Return this dataset's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this dataset from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read a Parquet file, a Parquet directory, or a table written by another job."""
        table = Table(spark, location)
        if table.exists:
            return validate_schema(table.read(), self.types).select(*self.types)
        return spark.read.schema(self.schema).parquet(location).select(*self.types)

    def read_checked(self, spark: SparkSession, location: str) -> DataFrame:
        """Like ``read``, but first validate the Parquet files' schema against the declared schema."""
        if not Table(spark, location).exists:
            validate_schema(spark.read.parquet(location), self.types)
        return self.read(spark, location)

    def stream(
        self, spark: SparkSession, location: str, files_per_batch: int
    ) -> DataFrame:
        """Read a landing directory or a single Parquet file as a stream."""
        if Table(spark, location).exists:
            raise ValueError(
                f"{location} is a table, whose files get replaced; only landed files can be streamed"
            )
        if Folder(spark, location).is_file():
            # The file source only accepts directories and globs, so build a glob that matches just this file.
            parent, separator, filename = location.rpartition("/")
            location = f"{parent}{separator}{{{filename}}}"
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(location).select(*self.types)


FEED_SESSIONS = Dataset(
    "feed_sessions",
    {
        "session_id": "bigint",
        "started_at": "timestamp",
        "topic": "string",
        "streams": "array<string>",
    },
)
FEED_MESSAGES = Dataset(
    "feed_messages",
    {
        "session_id": "bigint",
        "seq_no": "int",
        "received_at": "timestamp",
        "message": "string",
    },
)
TOPIC_RECORDS = Dataset(
    "topic_records",
    {
        "topic": "string",
        "partition_no": "int",
        "record_offset": "bigint",
        "appended_at": "timestamp",
        "payload": "binary",
    },
)
INDEXED_TRADES = Dataset(
    "indexed_trades",
    {
        "doc_id": "bigint",
        "ticker": "string",
        "price": "float",
        "exchange_id": "bigint",
        "trade_size": "bigint",
        "date_time": "timestamp",
    },
)
BAR_RESPONSES = Dataset(
    "bar_responses",
    {
        "pull_id": "bigint",
        "symbol": "string",
        "pulled_at": "timestamp",
        "body": "string",
    },
)
MINUTE_BARS = Dataset(
    "minute_bars",
    {
        "pull_id": "bigint",
        "symbol": "string",
        "pulled_at": "timestamp",
        "bar_time": "timestamp",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "volume": "bigint",
    },
)
PROBE_SENDS = Dataset(
    "probe_sends",
    {
        "run_id": "bigint",
        "seq_no": "int",
        "topic": "string",
        "message": "string",
        "sent_at": "timestamp",
        "partition_no": "int",
        "record_offset": "bigint",
    },
)
PROBE_READS = Dataset(
    "probe_reads",
    {
        "run_id": "bigint",
        "topic": "string",
        "partition_no": "int",
        "record_offset": "bigint",
        "message": "string",
        "read_at": "timestamp",
    },
)
