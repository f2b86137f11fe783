"""Tests for streaming jobs: restarts, crash recovery, and incremental or out-of-order input."""

import logging
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    MINUTE,
    SECOND,
    at,
    make_bar,
    write_dataset_file,
    message,
    epoch_nanos,
    records,
)
from tests.comparison import assert_same_rows, run_sql
from tickloom.sources.datasets import (
    FEED_MESSAGES,
    FEED_SESSIONS,
    INDEXED_TRADES,
    MINUTE_BARS,
    PROBE_READS,
    PROBE_SENDS,
    TOPIC_RECORDS,
)
from tickloom.sources.tables import read_table
from tickloom.streaming import (
    bars,
    board,
    bursts,
    forecast,
    ingest,
    minute_bars,
    probes,
    producer,
    trades,
    windows,
)
from tickloom.streaming import streaming_sql as sql
from tickloom.streaming.runner import Pace

# Maps each job to its streaming inputs, static inputs and the reference SQL for its final result.
JOBS = {
    producer.forward_feed: ([FEED_MESSAGES], [FEED_SESSIONS], sql.FORWARDED_FRAMES),
    trades.dedupe_trades: ([TOPIC_RECORDS], [], sql.UNIQUE_TRADES),
    trades.upsert_trades: ([TOPIC_RECORDS], [], sql.CURRENT_TRADES),
    trades.alert_on_prices: ([TOPIC_RECORDS], [MINUTE_BARS], sql.PRICE_ALERTS),
    minute_bars.maintain_minute_bars: ([TOPIC_RECORDS], [], sql.LIVE_MINUTE_BARS),
    windows.maintain_means: ([TOPIC_RECORDS], [], sql.TRADE_MEANS),
    windows.monitor_topics: ([TOPIC_RECORDS], [], sql.TOPIC_HEALTH),
    windows.maintain_vwap: ([INDEXED_TRADES], [], sql.SLIDING_VWAP),
    board.maintain_board: ([INDEXED_TRADES], [], sql.PRICE_BOARD),
    bursts.track_bursts: ([INDEXED_TRADES], [], sql.TRADING_BURSTS),
    bars.maintain_returns: ([MINUTE_BARS], [], sql.CURRENT_RETURNS),
    bars.refresh_models: ([MINUTE_BARS], [], sql.LATEST_MODELS),
    probes.match_probes: ([PROBE_SENDS, PROBE_READS], [], sql.MATCHED_PROBES),
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def simulate_crash_before_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in checkpoint_dir.glob("commits/[0-9]*")
    )
    (checkpoint_dir / f"commits/{last_batch_id}").unlink()
    (checkpoint_dir / f"commits/.{last_batch_id}.crc").unlink(missing_ok=True)


def stage_input_files(
    dataset, parts: list[int], source_dir: str, landing_dir: Path
) -> str:
    dataset_dir = Path(dataset.path(str(landing_dir)))
    dataset_dir.mkdir(exist_ok=True)
    for part in parts:
        shutil.copy(f"{dataset.path(source_dir)}/part-{part}.parquet", dataset_dir)
    return str(dataset_dir)


def assert_matches_sql(result_df, reference_sql: str, data_dir: str | Path) -> None:
    expected = run_sql(reference_sql, data_dir)
    if "payload" in result_df.columns:
        result_df = result_df.selectExpr(
            "*", "string(payload) AS message", "length(payload) AS payload_bytes"
        )
    assert_same_rows(result_df.select(expected.column_names), expected)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_micro_batching_and_crash_recovery_preserve_result(
    spark, awkward_dir, tmp_path, job
):
    streaming_datasets, static_datasets, reference_sql = JOBS[job]
    for parts in ([2, 0], [1]):
        input_paths = [
            stage_input_files(dataset, parts, awkward_dir, tmp_path)
            for dataset in streaming_datasets
        ]
        input_paths += [dataset.path(awkward_dir) for dataset in static_datasets]
        result_df = job(
            spark,
            *input_paths,
            f"{tmp_path}/target",
            f"{tmp_path}/progress",
            pace=ONE_FILE_PER_BATCH,
        )
        simulate_crash_before_commit(tmp_path / "progress")
    assert_matches_sql(result_df, reference_sql, awkward_dir)


def test_forecast_recovers_from_crash_and_publishes_changes_exactly_once(
    spark, awkward_dir, tmp_path
):
    job_args = (
        f"{tmp_path}/target",
        f"{tmp_path}/progress",
        forecast.DEFAULT_DAYS,
        "parquet",
        {"path": f"{tmp_path}/sent"},
    )
    for parts in ([2, 0], [1]):
        source = stage_input_files(TOPIC_RECORDS, parts, awkward_dir, tmp_path)
        result_df = forecast.compare_forecast(
            spark, source, MINUTE_BARS.path(awkward_dir), *job_args
        )
        simulate_crash_before_commit(tmp_path / "progress")
    assert_matches_sql(result_df, sql.FORECAST_VS_ACTUALS, awkward_dir)
    published_rows = spark.read.parquet(f"{tmp_path}/sent").collect()
    assert len(published_rows) == len(set(published_rows)) and set(
        result_df.collect()
    ) <= set(published_rows)


def test_job_stopped_early_returns_and_resumes_without_data_loss(
    spark, awkward_dir, tmp_path
):
    paths = (
        INDEXED_TRADES.path(awkward_dir),
        f"{tmp_path}/target",
        f"{tmp_path}/progress",
    )
    board.maintain_board(spark, *paths, pace=Pace(run_seconds=0.7))
    assert_matches_sql(
        board.maintain_board(spark, *paths), sql.PRICE_BOARD, awkward_dir
    )


def test_uncommitted_task_files_are_excluded_from_output(spark, tmp_path):
    source = write_dataset_file(tmp_path, TOPIC_RECORDS, records([message()]))
    trades.dedupe_trades(
        spark, source, f"{tmp_path}/trial", f"{tmp_path}/trial_progress"
    )
    shutil.copytree(
        tmp_path / "trial", tmp_path / "target/_temporary/0/task_1_0001_m_000000"
    )
    assert (
        trades.dedupe_trades(
            spark, source, f"{tmp_path}/target", f"{tmp_path}/progress"
        ).count()
        == 1
    )


def test_feed_to_index_recovers_from_crash_in_both_stages(spark, awkward_dir, tmp_path):
    output_paths = [f"{tmp_path}/{name}" for name in ("topics", "index", "progress")]
    for parts in ([2, 0], [1]):
        frames_path = stage_input_files(FEED_MESSAGES, parts, awkward_dir, tmp_path)
        ingest.feed_to_index(
            spark,
            frames_path,
            FEED_SESSIONS.path(awkward_dir),
            *output_paths,
            at(19).date(),
        )
        simulate_crash_before_commit(tmp_path / "progress/producer")
        simulate_crash_before_commit(tmp_path / "progress/ingest")
    assert_matches_sql(
        ingest.INDEX.read(spark, f"{tmp_path}/index"),
        sql.DOCUMENTS_FROM_FEED,
        awkward_dir,
    )


def test_feed_to_index_supports_custom_sink(spark, tmp_path):
    frames_path = write_dataset_file(
        tmp_path, FEED_MESSAGES, [(1, 0, at(19, 15), message())]
    )
    sessions_path = write_dataset_file(
        tmp_path, FEED_SESSIONS, [(1, at(19, 15), "trades", None)]
    )
    output_paths = [f"{tmp_path}/{name}" for name in ("topics", "index", "progress")]
    ingest.feed_to_index(
        spark,
        frames_path,
        sessions_path,
        *output_paths,
        at(19).date(),
        sink_format="csv",
        sink_options={"sep": ";"},
    )
    assert spark.read.csv(output_paths[1], sep=";").first()[:3] == (
        "ACME",
        "ACME",
        "71.26",
    )


def test_console_sink_prints_documents(spark, tmp_path):
    source = write_dataset_file(tmp_path, TOPIC_RECORDS, records([message()]))
    jvm = spark._jvm
    captured_output = jvm.java.io.ByteArrayOutputStream()
    original_stdout = jvm.scala.Console.out()
    console = getattr(getattr(jvm.scala, "Console$"), "MODULE$")
    console.setOutDirect(jvm.java.io.PrintStream(captured_output, True))
    try:
        ingest.ingest_trades(
            spark,
            source,
            "unused",
            f"{tmp_path}/progress",
            at(19).date(),
            sink_format="console",
        )
    finally:
        console.setOutDirect(original_stdout)
    assert "ACME|71.26|" in captured_output.toString()


def test_crash_does_not_duplicate_daily_index_or_quarantined_rows(spark, tmp_path):
    for day in (19, 20):
        source = write_dataset_file(
            tmp_path,
            TOPIC_RECORDS,
            records([message(t=epoch_nanos(at(20))), message(t="?")], at(day, 23)),
        )
        result_df = ingest.ingest_by_arrival_day(
            spark, source, f"{tmp_path}/target", f"{tmp_path}/progress"
        )
        simulate_crash_before_commit(tmp_path / "progress")
    outputs = sorted((row.output, row.arrival_day.day) for row in result_df.collect())
    assert outputs == [
        ("index", 20),
        ("set_aside", 19),
        ("set_aside", 19),
        ("set_aside", 20),
    ]


def test_ingest_resumes_from_checkpoint_with_new_date_filter(spark, tmp_path):
    index_path = f"{tmp_path}/index"
    checkpoint_dir = f"{tmp_path}/progress"
    for today in (19, 20):
        source = write_dataset_file(
            tmp_path,
            TOPIC_RECORDS,
            records(
                message(x=today, s=day, t=epoch_nanos(at(day))) for day in (19, 20)
            ),
        )
        ingest.ingest_trades(
            spark, source, index_path, checkpoint_dir, at(today).date()
        )
    ingest.ingest_trades(spark, source, index_path, checkpoint_dir, at(19).date())
    assert sorted(
        ingest.INDEX.read(spark, index_path)
        .select("exchange_id", "trade_size")
        .collect()
    ) == [(19, 19), (20, 20)]


def test_late_trade_merges_two_bursts_across_midnight(spark, tmp_path):
    for batch in ([(1, -100), (2, -60), (3, 60), (4, 121)], [(5, 0)]):
        documents = [
            (doc_id, "ACME", 1.0, 1, 10, at(20) + offset * SECOND)
            for doc_id, offset in batch
        ]
        source = write_dataset_file(tmp_path, INDEXED_TRADES, documents)
        result_df = bursts.track_bursts(
            spark, source, f"{tmp_path}/target", f"{tmp_path}/progress"
        )
    assert sorted(row.trades for row in result_df.collect()) == [1, 4]
    assert_matches_sql(result_df, sql.TRADING_BURSTS, tmp_path)


def test_backfilled_bar_updates_return_on_later_day(spark, tmp_path):
    initial_batch = [
        make_bar("ACME", at(16), 10.0, pull_id=5),
        make_bar("ACME", at(20), 30.0, pull_id=5),
    ]
    for batch in (
        initial_batch,
        [make_bar("ACME", at(17), 20.0), make_bar("ACME", at(16), 99.0)],
    ):
        source = write_dataset_file(tmp_path, MINUTE_BARS, batch)
        result_df = bars.maintain_returns(
            spark, source, f"{tmp_path}/target", f"{tmp_path}/progress"
        )
    assert [row.sr for row in result_df.orderBy("bar_time").collect()] == [
        None,
        1.0,
        0.5,
    ]


@pytest.mark.parametrize(
    "pace", [ONE_FILE_PER_BATCH, Pace()], ids=["file by file", "at once"]
)
def test_minute_bars_include_late_and_future_dated_trades(spark, tmp_path, pace):
    start = at(19, 15)
    trades_by_file = [
        [(70, start + 20 * SECOND), (5, start + timedelta(days=400))],
        [(72, at(20, 22))],
        [(69, start)] * 2,
    ]
    for file_trades in trades_by_file:
        source = write_dataset_file(
            tmp_path,
            TOPIC_RECORDS,
            records(
                message(p=price, t=epoch_nanos(time)) for price, time in file_trades
            ),
        )
    result_df = minute_bars.maintain_minute_bars(
        spark, source, f"{tmp_path}/target", f"{tmp_path}/progress", pace
    )
    actual = (
        result_df.orderBy("bar_time")
        .select("open_price", "close_price", "trades")
        .collect()
    )
    assert actual == [(69, 70, 3), (72, 72, 1), (5, 5, 1)]


def count_rows_on_disk(directory: Path) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


def trade_record(symbol, time, version):
    return records(
        [message(T=symbol, p=version, t=epoch_nanos(time))], at(21, version)
    )[0]


def indexed_trade(symbol, time, version):
    return version, symbol, 1.0, 1, 10, time


def pulled_bar(symbol, time, version):
    return make_bar(symbol, time, float(version), pull_id=version)


@pytest.mark.parametrize(
    "job, build",
    [
        (windows.maintain_means, trade_record),
        (minute_bars.maintain_minute_bars, trade_record),
        (trades.upsert_trades, trade_record),
        (windows.maintain_vwap, indexed_trade),
        (bursts.track_bursts, indexed_trade),
        (bars.maintain_returns, pulled_bar),
        (bars.refresh_models, pulled_bar),
    ],
    ids=lambda func: func.__name__,
)
def test_single_row_update_rewrites_small_fraction_of_table(
    spark, tmp_path, job, build
):
    (dataset,), _, reference_sql = JOBS[job]
    history = [
        build(f"S{i}", at(day, hour, 30), 1)
        for i in range(96)
        for day in (19, 20)
        for hour in range(12)
    ]
    rows_written = []
    for rows in (history, [build("S7", at(20, 5, 30), 2)]):
        result_df = job(
            spark,
            write_dataset_file(tmp_path, dataset, rows),
            f"{tmp_path}/target",
            f"{tmp_path}/progress",
        )
        rows_written.append(count_rows_on_disk(tmp_path / "target") - sum(rows_written))
    assert 0 < rows_written[1] <= rows_written[0] / 10
    assert_matches_sql(result_df, reference_sql, tmp_path)


def test_upsert_skips_duplicate_and_writes_only_new_trade(spark, tmp_path):
    initial_batch = [trade_record(f"S{i}", at(19), 1) for i in range(9)]
    for rows in (initial_batch, [initial_batch[0], trade_record("NEW", at(19), 1)]):
        trades.upsert_trades(
            spark,
            write_dataset_file(tmp_path, TOPIC_RECORDS, rows),
            f"{tmp_path}/target",
            f"{tmp_path}/progress",
        )
    assert count_rows_on_disk(tmp_path / "target") == 10


def test_probe_replay_is_idempotent_and_late_read_rewrites_one_hour(spark, tmp_path):
    sends_path = write_dataset_file(
        tmp_path,
        PROBE_SENDS,
        [(1, i, "check", "hi", at(19) + 30 * i * MINUTE, 0, i) for i in range(20)],
    )
    for offset in (0, 2):
        reads_path = write_dataset_file(
            tmp_path,
            PROBE_READS,
            [(1, "check", 0, offset, "hi", at(19) + 30 * offset * MINUTE)],
        )
        probes.match_probes(
            spark, sends_path, reads_path, f"{tmp_path}/target", f"{tmp_path}/progress"
        )
        simulate_crash_before_commit(tmp_path / "progress")
    assert read_table(spark, f"{tmp_path}/target/events").count() == 22
    assert count_rows_on_disk(tmp_path / "target/verdicts") == 22
