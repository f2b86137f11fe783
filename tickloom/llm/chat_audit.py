"""Parse formatted conversations to verify that formatting is lossless and the loss mask is correct."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.chat import ChatTemplate, formatted_text

_BATCH_SIZE = 1_000
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_out_of_order": pa.int64(),
    }
)


def _audit_conversation(
    template: ChatTemplate, conv_id: int | None, turns: Iterable[tuple]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_out_of_order = 0
    for _, formatted, loss_text, in_order in turns:
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        unescaped = template.unescape(loss_text)
        loss_hash.update(unescaped.encode())
        loss_chars += len(unescaped)
        formatted_chars += len(formatted)
        n_out_of_order += not in_order
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_out_of_order,
    )


def _audit_sorted(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    turns = (turn for batch in batches for turn in zip(*batch.to_pydict().values()))
    audits = (
        _audit_conversation(template, *conversation)
        for conversation in groupby(turns, itemgetter(0))
    )
    while rows := list(islice(audits, _BATCH_SIZE)):
        yield pa.record_batch(list(map(list, zip(*rows))), _AUDIT_SCHEMA)


def audit_formatted_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one audit row per conversation, using only the output of ``format_turns``.

    ``n_turns`` and ``turns_sha256`` cover the roles and texts parsed from the formatted text, each followed by a
    newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text that contributes to the loss. Hashing is
    order-dependent, so each conversation is streamed through a single task without being fully loaded into memory.
    """
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    text_columns = (
        F.make_valid_utf8(formatted_text()).alias("formatted"),
        F.make_valid_utf8(loss_text).alias("under_loss"),
    )
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "place"
    )
    audit_input = sorted_turns.select(
        F.col("conv_id").cast("bigint"), *text_columns, "in_order"
    )
    return audit_input.mapInArrow(
        partial(_audit_sorted, template), from_arrow_schema(_AUDIT_SCHEMA)
    )
