"""Boundary-value tests for jobs run with non-default parameters."""

import pytest

from tests.building import (
    MICROSECOND,
    SECOND,
    at,
    make_bar,
    write_dataset_file,
    message,
    records,
)
from tickloom.plans.probes import check_broker
from tickloom.sources import datasets
from tickloom.streaming.bursts import track_bursts
from tickloom.streaming.probes import match_probes
from tickloom.streaming.producer import forward_feed
from tickloom.streaming.trades import alert_on_prices
from tickloom.streaming.windows import maintain_vwap


@pytest.fixture
def outputs(tmp_path) -> tuple[str, str]:
    return f"{tmp_path}/target", f"{tmp_path}/progress"


@pytest.fixture
def probes(tmp_path) -> tuple[str, str]:
    """Write sends and reads for two probes, with latencies of exactly five seconds and one microsecond more."""
    sends = [(1, i, "check", "ping", at(19), 0, i) for i in range(2)]
    reads = [
        (1, "check", 0, i, "ping", at(19) + 5 * SECOND + i * MICROSECOND)
        for i in range(2)
    ]
    return write_dataset_file(
        tmp_path, datasets.PROBE_SENDS, sends
    ), write_dataset_file(tmp_path, datasets.PROBE_READS, reads)


@pytest.fixture
def documents(tmp_path) -> str:
    trades = [
        (second, "ACME", 2.0, 1, 10, at(19, 15, 0, second)) for second in (0, 7, 15)
    ]
    return write_dataset_file(tmp_path, datasets.INDEXED_TRADES, trades)


def test_forward_feed_applies_cutoff_and_partitions_by_topic(spark, tmp_path, outputs):
    sessions_path = write_dataset_file(
        tmp_path,
        datasets.FEED_SESSIONS,
        [(1, at(19), "a", None), (2, at(19), "b", None)],
    )
    frames = [
        (session_id, i, at(19) + 2.5 * SECOND - i * MICROSECOND, "text")
        for session_id in (1, 2)
        for i in (0, 1)
    ]
    forward_feed(
        spark,
        write_dataset_file(tmp_path, datasets.FEED_MESSAGES, frames),
        sessions_path,
        *outputs,
        cutoff_seconds=2.5,
    )
    assert spark.read.parquet(f"{outputs[0]}/topic_folder=b").select(
        "session_id", "seq_no"
    ).collect() == [(2, 1)]


def test_similar_topic_names_get_distinct_partition_directories(
    spark, tmp_path, outputs
):
    topics = ["trades/eu", "trades_eu", "t" * 300 + "a", "t" * 300 + "b", ""]
    sessions_path = write_dataset_file(
        tmp_path,
        datasets.FEED_SESSIONS,
        [(i, at(19), topic, None) for i, topic in enumerate(topics)],
    )
    frames_path = write_dataset_file(
        tmp_path,
        datasets.FEED_MESSAGES,
        [(i, 0, at(19), "text") for i in range(len(topics))],
    )
    assert forward_feed(spark, frames_path, sessions_path, *outputs).count() == len(
        topics
    )
    assert len(list(tmp_path.glob("target/topic_folder=*"))) == len(topics)


def test_broker_check_expected_count(spark, probes, outputs):
    assert [
        check_broker(spark, *probes, outputs[0], expected).first().passed
        for expected in (2, 3)
    ] == [True, False]


def test_probe_timeout(spark, probes, outputs):
    outcomes_df = match_probes(spark, *probes, *outputs, timeout_seconds=5).orderBy(
        "seq_no"
    )
    assert [row.latency_us for row in outcomes_df.collect()] == [5_000_000, None]


def test_alert_tolerance(spark, tmp_path, outputs):
    bars_path = write_dataset_file(
        tmp_path,
        datasets.MINUTE_BARS,
        [make_bar("ACME", at(2), 100.0), make_bar("ACME", at(19), 1.0)],
    )
    topic_path = write_dataset_file(
        tmp_path,
        datasets.TOPIC_RECORDS,
        records(message(p=price) for price in (74.9, 75, 125, 125.1)),
    )
    alerts_df = alert_on_prices(spark, topic_path, bars_path, *outputs, tolerance=0.25)
    assert sorted(alerts_df.select("price", "direction").collect()) == [
        (74.9, "down"),
        (125.1, "up"),
    ]


def test_burst_gap(spark, documents, outputs):
    assert sorted(
        row.trades
        for row in track_bursts(spark, documents, *outputs, gap_seconds=7).collect()
    ) == [1, 2]


def test_vwap_window_and_slide_durations(spark, documents, outputs):
    windows_df = maintain_vwap(
        spark, documents, *outputs, window_minutes=60, slide_minutes=10
    )
    assert [(row.trades, row.vwap) for row in windows_df.collect()] == [(3, 2.0)] * 6
