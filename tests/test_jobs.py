"""Tests for the side outputs and idempotency of batch jobs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import (
    make_bar_response,
    at,
    make_bar,
    create_dataset_df,
    write_dataset_file,
    message,
    epoch_nanos,
    records,
)
from tests.comparison import assert_same_rows, run_sql
from tickloom.operators.documents import CONTENT_COLUMNS, as_documents
from tickloom.operators.messages import parse_trades
from tickloom.operators.partitions import offset_gaps, partition_extents
from tickloom.plans import bar_history, index, probes, regression, upkeep
from tickloom.sources.broker import read_topics
from tickloom.sources.datasets import (
    BAR_RESPONSES,
    INDEXED_TRADES,
    MINUTE_BARS,
    TOPIC_RECORDS,
)
from tickloom.sources.tables import Table, read_table


@pytest.fixture
def export(tmp_path: Path) -> str:
    """Write an index export with two copies of a trade on each of three days and return its path."""
    days = [17, 17, 18, 18, 19, 19]
    return write_dataset_file(
        tmp_path,
        INDEXED_TRADES,
        [
            (doc_id, "ACME", 71.26, 4, 200, at(day, 15))
            for doc_id, day in enumerate(days)
        ],
    )


@pytest.fixture
def topic(tmp_path: Path) -> str:
    payloads = [
        message(),
        message(p="n/a"),
        message(p="n/a"),
        message(t=epoch_nanos(at(20))),
    ]
    return write_dataset_file(tmp_path, TOPIC_RECORDS, records(payloads) * 2)


def test_backfill_overwrites_only_target_partitions_and_is_idempotent(
    spark, export, topic, tmp_path
):
    index_path = f"{tmp_path}/index"
    start_date = at(18).date()
    end_date = at(19).date()
    index.copy_index(spark, export, index_path)
    unaffected_files = Table(spark, index_path).read([at(17).date()]).inputFiles()

    backfilled_df = index.backfill_index(spark, topic, index_path, start_date, end_date)
    assert sorted(
        row.trade_day.day for row in backfilled_df.dropDuplicates(["doc_id"]).collect()
    ) == [17, 17, 19, 19, 19]
    assert (
        Table(spark, index_path).read([at(17).date()]).inputFiles() == unaffected_files
    )
    assert_same_rows(
        index.backfill_index(spark, topic, index_path, start_date, end_date),
        backfilled_df,
    )
    with pytest.raises(ValueError, match="before it begins"):
        index.backfill_index(spark, topic, index_path, end_date, start_date)


def test_catch_up_assigns_new_ids_and_is_idempotent(spark, export, topic, tmp_path):
    index_path = f"{tmp_path}/index"
    index.copy_index(spark, export, index_path)
    assert [
        index.catch_up_index(spark, topic, index_path).count() for _ in range(2)
    ] == [2, 0]
    assert tuple(
        read_table(spark, index_path)
        .agg(F.count("*"), F.count_distinct("doc_id"))
        .first()
    ) == (8, 8)


def test_compaction_records_removed_duplicates_and_is_idempotent(
    spark, export, tmp_path
):
    index_path = f"{tmp_path}/index"
    for source_path, expected_removed_ids in ((export, [1, 3, 5]), (index_path, [])):
        compacted_df = index.compact_index(
            spark, source_path, index_path, f"{tmp_path}/removed"
        )
        assert sorted(row.doc_id for row in compacted_df.collect()) == [0, 2, 4]
        assert (
            sorted(
                row.doc_id for row in read_table(spark, f"{tmp_path}/removed").collect()
            )
            == expected_removed_ids
        )


def test_export_contains_only_current_snapshot(spark, export, tmp_path):
    for _ in range(2):
        current_df = index.copy_index(spark, export, f"{tmp_path}/index")
    upkeep.export_table(spark, f"{tmp_path}/index", f"{tmp_path}/plain")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/plain"), current_df)
    (unused_dir,) = upkeep.list_unused_folders(spark, f"{tmp_path}/index")
    assert not any(unused_dir in path for path in current_df.inputFiles())


def test_republished_topic_can_be_consumed(spark, export, tmp_path):
    index.republish_index(spark, export, f"{tmp_path}/topic", "again")
    consumed_df = as_documents(parse_trades(read_topics(spark, f"{tmp_path}/topic")))
    assert_same_rows(
        consumed_df.select(CONTENT_COLUMNS),
        INDEXED_TRADES.read(spark, export).select(CONTENT_COLUMNS),
    )


def test_published_records_get_unique_contiguous_offsets(spark, tmp_path):
    for _ in range(2):
        probes.publish_probes(spark, str(tmp_path), "check")
    published_df = read_topics(spark, str(tmp_path))
    assert sorted(row.payload.decode() for row in published_df.collect()) == sorted(
        [f"msg {n}" for n in range(100)] * 2
    )
    assert partition_extents(published_df).agg(F.sum("records")).first()[0] == 200
    assert offset_gaps(published_df).isEmpty()


@pytest.mark.parametrize("job, dataset", [(bar_history.quarantine_bars, MINUTE_BARS)])
def test_union_of_quarantined_and_valid_rows_equals_distinct_input(
    spark, awkward_dir, tmp_path, job, dataset
):
    quarantined_df = job(
        spark, dataset.path(awkward_dir), f"{tmp_path}/quarantine", f"{tmp_path}/sound"
    )
    combined_df = dataset.read(spark, f"{tmp_path}/sound").unionByName(
        quarantined_df.select(*dataset.types)
    )
    input_df = dataset.load(spark, awkward_dir).distinct()
    assert (
        combined_df.exceptAll(input_df).isEmpty()
        and input_df.exceptAll(combined_df).isEmpty()
    )


def test_bar_schema_mismatch_fails_before_any_write(spark, tmp_path):
    bars_df = create_dataset_df(spark, MINUTE_BARS, [make_bar("ACME", at(19), 1.0)])
    bars_df.withColumn("volume", F.lit("many")).drop("low_price").write.parquet(
        f"{tmp_path}/bars"
    )
    with pytest.raises(
        TypeError,
        match="low_price is missing, expected double; volume is string, expected bigint",
    ):
        bar_history.quarantine_bars(
            spark, f"{tmp_path}/bars", f"{tmp_path}/quarantine", f"{tmp_path}/sound"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["bars"]


def test_history_keeps_latest_bars_and_reports_responses_without_bars(spark, tmp_path):
    bodies = [
        make_bar_response({at(day): str(day) for day in (17, 18, 19)}),
        make_bar_response({at(19): "20"}),
        None,
        "<html>",
        make_bar_response({}),
    ]
    source_path = write_dataset_file(
        tmp_path,
        BAR_RESPONSES,
        [(pull_id, "ACME", at(21), body) for pull_id, body in enumerate(bodies)] * 2,
    )
    for _ in range(2):
        bar_history.load_history(
            spark, source_path, f"{tmp_path}/history", bars_per_symbol=2
        )
        bars_df = MINUTE_BARS.read(spark, f"{tmp_path}/history/bars")
        assert sorted(row.close_price for row in bars_df.collect()) == [18, 20]
    problems_df = read_table(spark, f"{tmp_path}/history/answers_without_bars").select(
        "pull_id", "problem"
    )
    assert sorted(problems_df.collect()) == [
        (2, "no_body"),
        (3, "not_json_object"),
        (4, "empty_series"),
    ]


def test_bar_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    paths = BAR_RESPONSES.path(awkward_dir), f"{tmp_path}/bars", f"{tmp_path}/changes"
    bar_history.store_current_bars(
        spark, MINUTE_BARS.path(awkward_dir), f"{tmp_path}/bars"
    )
    outcomes = {
        row.outcome for row in bar_history.refresh_bars(spark, *paths).collect()
    }
    snapshot = read_table(spark, f"{tmp_path}/bars").toArrow()
    assert outcomes == {"inserted", "updated", "confirmed"}
    assert bar_history.refresh_bars(spark, *paths).isEmpty()
    assert_same_rows(read_table(spark, f"{tmp_path}/bars"), snapshot)


def test_regression_writes_all_outputs_for_custom_days_and_bin_size(
    spark, awkward_dir, tmp_path
):
    days = at(17).date(), at(18).date()
    models = regression.analyse_day_pair(
        spark, MINUTE_BARS.path(awkward_dir), str(tmp_path), *days, 30
    ).collect()
    fitted_bin_counts = {
        model.symbol: model.x_bins for model in models if model.status == "ok"
    }
    assert (
        len(models)
        == run_sql("SELECT DISTINCT symbol FROM minute_bars", awkward_dir).num_rows
        > len(fitted_bin_counts)
    )
    assert fitted_bin_counts["ACME"] == 13
    expected_row_counts = {
        "column_profile": len(MINUTE_BARS.types),
        "fitted_values": sum(fitted_bin_counts.values()),
        "coefficient_tests": 2 * len(fitted_bin_counts),
        "fit_quality": len(fitted_bin_counts),
        "residual_diagnostics": len(fitted_bin_counts),
    }
    assert {
        name: read_table(spark, f"{tmp_path}/{name}").count()
        for name in expected_row_counts
    } == expected_row_counts


def test_interrupted_archive_retries_without_data_loss_or_duplicates(
    spark, export, tmp_path
):
    index_path = f"{tmp_path}/index"
    archive_path = f"{tmp_path}/archive"
    for _ in range(2):
        # The second copy simulates a failure between the archive commit and the index commit.
        index.copy_index(spark, export, index_path)
        index.archive_index(spark, index_path, archive_path, at(19).date(), keep_days=1)
    archived_df = index.archive_index(
        spark, index_path, archive_path, at(19).date(), keep_days=1
    )
    assert sorted(row.doc_id for row in archived_df.collect()) == [0, 1]
    assert sorted(row.doc_id for row in read_table(spark, index_path).collect()) == [
        2,
        3,
        4,
        5,
    ]


def test_repair_counts_bars_by_origin_and_is_idempotent(spark, tmp_path):
    bars = [
        make_bar("ACME", at(19, 15, minute), close)
        for minute, close in enumerate([1.0, 2.0, None, 0.0])
    ]
    bars_path = write_dataset_file(
        tmp_path, MINUTE_BARS, [*bars, make_bar("ACME", at(19, 15, 1), None, pull_id=2)]
    )
    trades = [
        (1, "ACME", 3.0, 1, 10, at(19, 15, 2)),
        (2, "NO_BARS", 4.0, 1, 10, at(19, 15)),
    ]
    trades_path = write_dataset_file(tmp_path, INDEXED_TRADES, trades)
    expected = [
        (1.0, "latest_pull"),
        (2.0, "earlier_pull"),
        (3.0, "trades"),
        (None, "unrepaired"),
    ]
    for _ in range(2):
        repaired_df = bar_history.repair_bars(
            spark, bars_path, trades_path, f"{tmp_path}/out"
        )
        assert (
            repaired_df.orderBy("bar_time").select("close_price", "origin").collect()
            == expected
        )
    assert dict(read_table(spark, f"{tmp_path}/out/origins").collect()) == {
        origin: 1 for _, origin in expected
    }
