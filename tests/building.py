"""Helpers for building small synthetic test inputs."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.datasets import Dataset

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """Return a UTC timestamp in December 2024."""
    return datetime(2024, 12, day, hour, minute, second, tzinfo=UTC)


def epoch_nanos(time: datetime) -> int:
    return (time - datetime(1970, 1, 1, tzinfo=UTC)) // MICROSECOND * 1000


def message(**overrides: object) -> str:
    """Build a valid trade message, then apply ``overrides`` to its ``data``. Pass ``ABSENT`` to omit a key."""
    data = {
        "ev": "T",
        "T": "ACME",
        "i": "7",
        "x": 4,
        "p": 71.26,
        "s": 200,
        "t": epoch_nanos(at(19, 15)),
        "c": [52],
        "z": 1,
    }
    data = {
        key: value for key, value in (data | overrides).items() if value is not ABSENT
    }
    return json.dumps({"stream": f"T.{data.get('T')}", "data": data})


def records(
    payloads: Iterable[str | bytes | None], appended_at: datetime = at(19, 15)
) -> list[tuple]:
    """Build topic records for a single partition, with offsets starting at 0."""
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return [
        ("trades", 0, offset, appended_at, payload)
        for offset, payload in enumerate(encoded)
    ]


def make_bar(
    symbol: str,
    time: datetime,
    close: float | None,
    pull_id: int = 1,
    volume: int | None = 100,
) -> tuple:
    """Build a minute bar row with all four OHLC prices set to ``close``."""
    return (
        pull_id,
        symbol,
        at(21) + pull_id * SECOND,
        time,
        close,
        close,
        close,
        close,
        volume,
    )


def make_bar_response(closes: dict[datetime, object]) -> str:
    """Build a JSON response body in the bar provider's format."""
    keys = "1. open", "2. high", "3. low", "4. close"
    series = {
        f"{time:%Y-%m-%d %H:%M:%S}": dict.fromkeys(keys, close) | {"5. volume": "100"}
        for time, close in closes.items()
    }
    return json.dumps({"Meta Data": {}, "Time Series (1min)": series})


def _arrow_table(dataset: Dataset, rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in dataset.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataset_df(
    spark: SparkSession, dataset: Dataset, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(_arrow_table(dataset, rows))


def write_dataset_file(data_dir: Path, dataset: Dataset, rows: Sequence[tuple]) -> str:
    """Append ``rows`` to a dataset in ``data_dir`` as a new Parquet file, and return the dataset path."""
    dataset_dir = Path(dataset.path(str(data_dir)))
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(dataset, rows),
        dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet",
    )
    return str(dataset_dir)
