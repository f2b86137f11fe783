"""Skew-aware operators return the same results regardless of which keys are hot."""

import pytest
from pyspark.sql import functions as F

from tests.building import SECOND, at, make_bar, create_dataset_df
from tests.comparison import assert_same_rows, run_sql
from tickloom.operators import skew
from tickloom.operators.bars import revision_history
from tickloom.operators.probes import delivery_outcomes, first_reads
from tickloom.plans import bar_history, bar_history_sql, probes, probes_sql
from tickloom.sources.datasets import MINUTE_BARS, PROBE_READS, PROBE_SENDS
from tickloom.streaming import streaming_sql
from tickloom.streaming.probes import stream_match_probe_reads

REFERENCE_SQL = {
    bar_history.bar_revision_history: bar_history_sql.REVISION_HISTORY,
    probes.probe_delivery_outcomes: probes_sql.DELIVERY_OUTCOMES,
    stream_match_probe_reads: streaming_sql.MATCHED_PROBES,
}


@pytest.mark.parametrize("key", ["0", "NULL"])
def test_split_hot_keys_isolates_all_rows_of_skewed_key(spark, key):
    df = spark.range(100_000).selectExpr("id", f"if(id % 5 = 0, {key}, id) AS key")
    normal_df, hot_df = skew.split_hot_keys(df, ["key"])
    assert normal_df.filter("id % 5 = 0").isEmpty()
    assert hot_df.count() == 100_000 - normal_df.count() < 21_000


@pytest.mark.parametrize("count", [0, 10, 5_000_000])
def test_uniform_keys_are_not_hot_at_any_size(spark, count):
    _, hot_df = skew.split_hot_keys(spark.range(count), ["id"])
    assert hot_df.isEmpty()


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_mixed_hot_and_normal_keys_match_reference_sql(
    spark, awkward_dir, monkeypatch, query
):
    # Treat every bucket with an above-average row count as hot.
    monkeypatch.setattr(skew, "HOT_ROWS", 0)
    monkeypatch.setattr(skew, "HOT_SHARE", 1 / skew._BUCKETS_PER_PARTITION)
    assert_same_rows(
        query(spark, awkward_dir), run_sql(REFERENCE_SQL[query], awkward_dir)
    )


def test_delivery_outcomes_handles_nulls_and_duplicates(spark, either_path):
    # All messages, including the corrupted one, are synthetic test data.
    sends = [
        (1, 0, "check", "hi", at(19), 0, 0),
        (1, 0, "check", "hi", at(20), 0, 0),
        (1, 0, "check", "hi", at(19), 0, 9),
        (1, None, "check", "hi", at(19), 0, 0),
        (None, 1, "check", "hi", at(19), 0, 0),
        (1, 2, "check", None, at(19), 0, 1),
        (1, 3, None, "hi", at(19), 0, 0),
        (1, 4, "check", "hi", at(19), None, 0),
        (2, 0, "check", "", at(19), 0, 2),
    ]
    reads = [
        (1, "check", 0, 0, "hi", at(19)),
        (1, "check", 0, 0, "hi", at(19) + SECOND),
        (1, "check", 0, 0, "hi", None),
        (None, "check", 0, 0, "hi", at(19)),
        (1, "check", 0, 1, None, at(19)),
        (1, "check", 0, 1, "h#", at(19)),
        (1, None, 0, 0, "hi", at(19)),
        (1, "check", None, 0, "hi", at(19)),
        (1, "check", 0, 2, "", at(19)),
    ]
    sends_df = create_dataset_df(spark, PROBE_SENDS, sends * 2)
    reads_df = create_dataset_df(spark, PROBE_READS, reads * 2)
    assert sorted(
        map(tuple, delivery_outcomes(sends_df, reads_df).collect()), key=str
    ) == [
        (0, 1, "other_run", 4, 0),
        (1, 0, "delivered", 4, 2),
        (1, 0, "delivered", 4, 2),
        (1, 0, "lost", 0, 2),
        (1, 2, "altered", 2, 0),
        (1, 3, "lost", 0, 0),
        (1, 4, "unacknowledged", 0, 2),
        (2, 0, "other_run", 1, 0),
    ]
    assert delivery_outcomes(sends_df.limit(0), reads_df).collect() == []
    assert {
        row.outcome for row in delivery_outcomes(sends_df, reads_df.limit(0)).collect()
    } == {"lost", "unacknowledged"}


def test_first_reads_handles_nulls_and_duplicates(spark, either_path):
    # Each send is (record key, send time, expected first read time), with times in epoch seconds.
    sends = [
        (("check", 0, 0), 100, 100),
        (("check", 0, 0), 100, 100),
        (("check", 0, 0), 101, 131),
        (("check", 0, 0), 132, None),
        (("check", 0, 0), None, None),
        (("check", 0, 1), 100, None),
        ((None, 0, 0), 100, None),
        (("check", None, 0), 100, None),
    ]
    reads = {
        ("check", 0, 0): [None, 99, 100, 131, 163],
        (None, 0, 0): [100],
        ("check", None, 0): [100],
    }
    rows = [
        (*record_key, sent_at, seq_no or None, seq_no)
        for seq_no, (record_key, sent_at, _) in enumerate(sends)
    ]
    rows += [
        (*record_key, read_at, None, None)
        for record_key, read_times in reads.items()
        for read_at in read_times
    ]
    schema = "topic string, partition_no int, record_offset bigint, at bigint, run_id bigint, seq_no int"
    events_df = spark.createDataFrame(rows * 2, schema).withColumn(
        "at", F.timestamp_seconds("at")
    )
    matches_df = first_reads(events_df).select(
        "seq_no", "run_id", F.unix_seconds("sent_at"), F.unix_seconds("first_read_at")
    )
    expected = [
        (seq_no, seq_no or None, sent_at, read_at)
        for seq_no, (_, sent_at, read_at) in enumerate(sends)
    ]
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected * 2)
    assert first_reads(events_df.limit(0)).collect() == []


def test_revision_history_handles_nulls_and_duplicates(spark, either_path):
    closes = [-0.0, 0.0, None, float("nan"), 0.0]
    bars = [
        make_bar("ACME", at(19), close, pull_id)
        for pull_id, close in enumerate(closes, 1)
    ]
    bars += [make_bar("", at(19), 1.0, 1), make_bar("", at(19), 1.0, 2, volume=None)]
    bars += [
        make_bar("SAME", at(19), None, 1),
        make_bar("SAME", at(19), float("nan"), 2),
        make_bar("ONCE", at(19), 1.0),
    ]
    bars += [make_bar("TIED", at(19), 1.0), make_bar("TIED", at(19), 2.0)]
    bars += [
        (None, *make_bar("UNNUMBERED", at(19), 1.0)[1:]),
        make_bar("UNNUMBERED", at(19), 2.0),
    ]
    bars += [
        make_bar(*key, float(pull_id), pull_id)
        for key in [(None, at(19)), ("ACME", None)]
        for pull_id in (1, 2)
    ]
    bars_df = create_dataset_df(spark, MINUTE_BARS, bars * 2)
    columns = [
        "symbol",
        "version_no",
        F.col("close_price").cast("string"),
        "from_pull_id",
        "until_pull_id",
        "pulls",
    ]
    assert sorted(map(tuple, revision_history(bars_df).select(columns).collect())) == [
        ("", 1, "1.0", 1, 2, 1),
        ("", 2, "1.0", 2, None, 1),
        ("ACME", 1, "0.0", 1, 3, 2),
        ("ACME", 2, None, 3, 5, 2),
        ("ACME", 3, "0.0", 5, None, 1),
        ("TIED", 2, "1.0", 1, None, 1),
        ("TIED", 2, "2.0", 1, None, 1),
        ("UNNUMBERED", 1, "1.0", None, 1, 1),
        ("UNNUMBERED", 2, "2.0", 1, None, 1),
    ]
    assert revision_history(bars_df.limit(0)).collect() == []
