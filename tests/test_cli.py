"""Tests for the command-line interface."""

import pytest

from tests.building import at, make_bar, write_dataset_file, message, records
from tickloom.cli import discover_commands, run_command
from tickloom.sources.datasets import MINUTE_BARS, TOPIC_RECORDS


def test_every_command_has_help(capsys):
    for args in (["--help"], *([name, "--help"] for name in discover_commands())):
        with pytest.raises(SystemExit) as exc_info:
            run_command(args, pytest.fail)
        assert exc_info.value.code == 0 and "usage: tickloom" in capsys.readouterr().out


def test_missing_required_option_fails_before_session_starts(capsys):
    with pytest.raises(SystemExit):
        run_command(["ingest-trades", "--source", "somewhere"], pytest.fail)
    assert "--index, --progress" in capsys.readouterr().err


def test_job_accepts_typed_options(spark, tmp_path):
    source_path = write_dataset_file(tmp_path, TOPIC_RECORDS, records([message()]))
    path_args = [
        "--source",
        source_path,
        "--index",
        f"{tmp_path}/index",
        "--progress",
        f"{tmp_path}/progress",
    ]
    sink_args = ["--sink-format", "csv", "--sink-options", '{"sep": ";"}']
    run_command(
        [
            "ingest-trades",
            *path_args,
            *sink_args,
            "--day",
            "2024-12-19",
            "--files-per-batch",
            "1",
        ],
        lambda _: spark,
    )
    assert spark.read.csv(f"{tmp_path}/index", sep=";").first()[:5] == (
        "ACME",
        "ACME",
        "71.26",
        "4",
        "200",
    )


def test_query_result_is_printed_or_saved(spark, tmp_path, capsys):
    write_dataset_file(
        tmp_path, MINUTE_BARS, [make_bar("ACME", at(day), 1.0) for day in (3, 4, 5)]
    )
    command = ["bars-on-days-of-month", "--data-dir", str(tmp_path), "--days", "3", "5"]
    run_command(command, lambda _: spark)
    assert capsys.readouterr().out.count("ACME") == 2
    run_command([*command, "--save-to", f"{tmp_path}/result"], lambda _: spark)
    assert sorted(
        row.day_of_month for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ) == [3, 5]
