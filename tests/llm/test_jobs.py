"""Tests for running the corpus jobs through the CLI."""

import pytest

from tests.llm.corpora import create_documents_df, random_text
from tickloom.cli import discover_commands, run_command
from tickloom.llm import bpe, jobs, queries

MODULES = jobs, queries


def test_every_command_has_help(capsys):
    for name in discover_commands(MODULES):
        with pytest.raises(SystemExit) as exc_info:
            run_command([name, "--help"], pytest.fail, MODULES)
        assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_documents_are_encoded_and_then_packed(spark, tmp_path, tokenizer):
    rows = [(doc_id, random_text(30, doc_id)) for doc_id in range(20)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/text")
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    for command in (
        f"encode-documents --source {tmp_path}/text --target {tmp_path}/ids --tokenizer {tmp_path}/tokenizer.json",
        f"pack-documents --source {tmp_path}/ids --target {tmp_path}/sequences --capacity 256 --end-id 50256",
    ):
        run_command(command.split(), lambda _: spark, MODULES)
    token_counts = [
        count
        for (count,) in spark.read.parquet(f"{tmp_path}/sequences")
        .select(bpe.token_count())
        .collect()
    ]
    assert max(token_counts) <= 256
    assert sum(token_counts) == sum(
        len(tokenizer.encode(text).ids) + 1 for _, text in rows
    )
