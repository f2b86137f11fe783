"""Tests for Kafka connector options and record handling, using a fake data source."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import datasource

import tests
from tests.building import at, write_dataset_file, message
from tickloom.plans.probes import publish_probes, track_consumer_lag
from tickloom.sources import broker
from tickloom.sources.datasets import PROBE_READS
from tickloom.streaming.ingest import INDEX, ingest_trades
from tickloom.streaming.producer import PUBLISHED_RECORDS, relay_to_broker
from tickloom.streaming.runner import Pace

cloudpickle.register_pickle_by_value(tests)
RECORD = None, message().encode(), "trades", 1, 7, at(19, 16), 0


class FakeReader(datasource.DataSourceReader):
    def read(self, partition):
        yield RECORD


class FakeStreamReader(datasource.SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        return iter([RECORD][start["offset"] :]), {"offset": 1}

    def readBetweenOffsets(self, start, end):
        return iter([RECORD][start["offset"] : end["offset"]])


class FakeWriter(datasource.DataSourceWriter, datasource.DataSourceStreamWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, rows):
        records = [row.asDict() | {"value": row.value.decode()} for row in rows]
        Path(self.folder, f"{uuid.uuid4()}.json").write_text(json.dumps(records))
        return datasource.WriterCommitMessage()

    def commit(self, *_):
        pass


class FakeConnector(datasource.DataSource):
    def schema(self):
        assert (self.options["subscribe"], self.options["startingOffsets"]) == (
            "trades",
            "earliest",
        )
        return "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, kind int"

    def reader(self, schema):
        return FakeReader()

    def simpleStreamReader(self, schema):
        assert self.options["maxOffsetsPerTrigger"] == "500"
        return FakeStreamReader()

    def writer(self, schema, overwrite):
        return FakeWriter(self.options["folder"])

    streamWriter = writer


@pytest.fixture
def connected(spark, monkeypatch):
    spark.dataSource.register(FakeConnector)
    monkeypatch.setattr(broker, "FORMAT", FakeConnector.name())
    return spark


def test_parses_servers_topics_and_options_from_kafka_url():
    servers = {"kafka.bootstrap.servers": "a:9092,b:9092"}
    assert broker.connector_options("kafka://a:9092,b:9092", "topic") == servers
    options = broker.connector_options(
        "kafka://a:9092,b:9092/x,y?startingOffsets=latest", "subscribe"
    )
    assert options == servers | {"subscribe": "x,y", "startingOffsets": "latest"}


def test_reads_records_in_batch_and_streaming_modes(connected, tmp_path):
    (record,) = (
        broker.read_topics(connected, "kafka://host/trades").toArrow().to_pylist()
    )
    assert list(record.values()) == ["trades", 1, 7, at(19, 16), message().encode()]
    locations = "kafka://host/trades", f"{tmp_path}/index", f"{tmp_path}/progress"
    ingest_trades(
        connected, *locations, at(19).date(), pace=Pace(records_per_batch=500)
    )
    assert [
        row.ticker for row in INDEX.read(connected, f"{tmp_path}/index").collect()
    ] == ["ACME"]


def test_consumer_lag_is_measured_against_broker_offsets(connected, tmp_path):
    reads_path = write_dataset_file(
        tmp_path,
        PROBE_READS,
        [(1, "trades", 1, offset, None, at(19, 16, offset)) for offset in (6, 7)],
    )
    lag_df = track_consumer_lag(
        connected, "kafka://host/trades", reads_path, f"{tmp_path}/lag"
    ).orderBy("minute_start")
    assert [row.lag_records for row in lag_df.collect()] == [1, 1, 0]


def test_records_are_published_without_keys(connected, tmp_path):
    broker_url = f"kafka://host?folder={tmp_path}"
    publish_probes(connected, broker_url, "check", count=1)
    relay_to_broker(
        connected,
        write_dataset_file(
            tmp_path, PUBLISHED_RECORDS, [(1, 0, at(19), "trades", b"x")]
        ),
        broker_url,
        f"{tmp_path}/p",
    )
    published_records = [
        record
        for path in tmp_path.glob("*.json")
        for record in json.loads(path.read_text())
    ]
    assert sorted(published_records, key=str) == [
        {"topic": "check", "value": "msg 0"},
        {"topic": "trades", "value": "x"},
    ]
