"""Tests for physical plan properties that query results on small datasets cannot verify."""

import re
from collections.abc import Callable, Iterator
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.building import at, make_bar, write_dataset_file
from tickloom.operators.feed import forwarded_records
from tickloom.operators.joins import lookup_join, bloom_prefilter
from tickloom.operators.ordered import with_max_before
from tickloom.operators.probes import first_reads
from tickloom.operators.returns import returns_on_days
from tickloom.plans import bar_history, bar_series, probes, regression, trades
from tickloom.sources import workspace
from tickloom.sources.datasets import MINUTE_BARS


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and lower AQE thresholds so small inputs are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        # Use Spark's default so the plan assertions also hold for an externally configured SparkSession.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def largest_task_share(df, column: str) -> float:
    partition_ids = (
        df.select(F.spark_partition_id().alias("task"), column)
        .toArrow()
        .to_pandas()
        .task
    )
    return partition_ids.value_counts(normalize=True).max()


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.fixture
def shuffles(as_if_large, monkeypatch, capsys) -> Callable[[DataFrame], int]:
    """Return a function that counts a DataFrame's shuffle stages, including those upstream of checkpoints."""
    plans, original_copy = [], workspace._copy

    def capture_plan_and_copy(df: DataFrame, path: str) -> DataFrame:
        plans.append(get_final_plan(df, capsys))
        return original_copy(df, path)

    monkeypatch.setattr(workspace, "_copy", capture_plan_and_copy)
    return lambda df: sum(
        plan.count("ShuffleQueryStage") for plan in [*plans, get_final_plan(df, capsys)]
    )


def test_delivery_outcomes_use_two_shuffles(spark, sample_dir, shuffles):
    assert shuffles(probes.probe_delivery_outcomes(spark, sample_dir)) == 2


def test_revision_history_shuffles_raw_bars_once_then_joins_versions(
    spark, sample_dir, shuffles
):
    assert shuffles(bar_history.bar_revision_history(spark, sample_dir)) == 3


def create_probe_events_df(spark, offset_expr: str) -> DataFrame:
    """Create probe send events, each followed by a read event one millisecond later."""
    key_exprs = (
        "'check' AS topic",
        "0 AS partition_no",
        f"{offset_expr} AS record_offset",
    )
    send_exprs = (
        "if(id % 2 = 0, 1, NULL) AS run_id",
        "if(id % 2 = 0, id, NULL) AS seq_no",
    )
    return spark.range(0, 100_000, numPartitions=8).selectExpr(
        *key_exprs, "timestamp_millis(id) AS at", *send_exprs
    )


def test_first_reads_use_one_shuffle(spark, shuffles):
    assert shuffles(first_reads(create_probe_events_df(spark, "id div 2"))) == 1


def test_sends_with_skewed_key_are_matched_in_parallel(spark, as_if_large):
    matched_df = first_reads(
        create_probe_events_df(spark, "if(id % 4 < 2, id div 2, 0)")
    )
    assert largest_task_share(matched_df, "first_read_at") < 0.2
    assert matched_df.where("unix_millis(first_read_at) = seq_no + 1").count() == 50_000


def test_lookup_join_splits_skewed_key_across_partitions(spark, as_if_large):
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    assert (
        largest_task_share(
            lookup_join(df, df.groupBy("key").count(), ["key"], "inner"), "id"
        )
        < 0.2
    )


def test_bloom_filter_drops_most_unmatched_rows_without_shuffling(spark, as_if_large):
    df = spark.range(0, 50_000, numPartitions=5).withColumn(
        "read_by", F.spark_partition_id()
    )
    filtered_rows = (
        bloom_prefilter(df, spark.range(0, 50_000, 10), ["id"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert {row.id for row in filtered_rows} >= set(range(0, 50_000, 10))
    assert len(filtered_rows) < 5_000 + 450
    assert all(row.task == row.read_by for row in filtered_rows)
    assert bloom_prefilter(df, df.limit(0), ["id"]).collect() == []


@pytest.mark.parametrize("max_words", [1, 20, 10_000])
def test_bloom_filter_has_no_false_negatives_or_duplicates(spark, max_words):
    df = spark.range(4_000).selectExpr("id", "nullif(id % 2000, 0) AS key")
    filtered_rows = bloom_prefilter(
        df, df.where("id % 4 = 0"), ["key"], max_words
    ).collect()
    assert sorted(row.id for row in filtered_rows if row.id % 4 == 0) == list(
        range(0, 4_000, 4)
    )


def test_skewed_session_frames_are_deduplicated_in_parallel(spark, as_if_large):
    frames_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS session_id",
        "id AS seq_no",
        "now() AS received_at",
        "string(id) AS message",
    )
    sessions_df = spark.range(0, 100_000, 10).selectExpr(
        "id AS session_id", "now() AS started_at", "'a' AS topic"
    )
    assert (
        largest_task_share(
            forwarded_records(frames_df, sessions_df).distinct(), "seq_no"
        )
        < 0.2
    )


def test_running_max_distributes_single_series_across_partitions(spark, as_if_large):
    df = spark.range(100_000).selectExpr("id", "id % 1 AS key")
    running_max_df = with_max_before(
        df, "before", F.col("id"), ["key"], ["id"], F.floor(F.col("id") / 500)
    )
    assert largest_task_share(running_max_df, "before") < 0.2
    assert running_max_df.where(F.col("before") == F.col("id") - 1).count() == 99_999


@pytest.mark.parametrize(
    "query",
    [bar_series.bar_simple_returns, bar_series.quarter_hour_means],
    ids=lambda query: query.__name__,
)
def test_returns_scan_bars_once_without_sort_aggregate(
    spark, sample_dir, as_if_large, capsys, query
):
    plan = get_final_plan(query(spark, sample_dir), capsys)
    assert plan.count("FileScan") == 1
    assert "SortAggregate" not in plan


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    trades.approx_trade_quantiles(spark, sample_dir).explain("formatted")
    assert (
        "GreaterThan(price,0.0), GreaterThan(trade_size,0)" in capsys.readouterr().out
    )
    bar_series.bar_simple_returns(spark, sample_dir).explain("formatted")
    assert "volume" not in capsys.readouterr().out


@pytest.mark.parametrize("newest_first", [False, True])
def test_two_day_returns_push_down_time_filters_and_avoid_sorting_raw_bars(
    spark, tmp_path, capsys, newest_first
):
    gap = timedelta(days=200)
    bars = [
        make_bar("ACME", at(19) - gap, 5.0, 2),
        make_bar("ACME", at(19) - gap, 7.0),
        make_bar("ACME", at(19) - 2 * gap, 9.0, 3),
    ]
    source_path = write_dataset_file(
        tmp_path,
        MINUTE_BARS,
        [*bars, make_bar("ACME", at(19), 10.0), make_bar("ACME", at(19) + gap, 40.0)],
    )
    returns_df = returns_on_days(
        MINUTE_BARS.read(spark, source_path), regression.DEFAULT_DAY_PAIR, newest_first
    )
    returns_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    for scan_index in [i for i, line in enumerate(plan_lines) if "FileScan" in line]:
        assert re.search(
            r"PushedFilters: \[.*Than(OrEqual)?\(bar_time", plan_lines[scan_index]
        )
        assert "HashAggregate" in next(
            line
            for line in plan_lines[scan_index - 1 :: -1]
            if not re.search("Project|Filter", line)
        )
    assert [row.sr for row in returns_df.collect()] == [-0.75 if newest_first else 1.0]
