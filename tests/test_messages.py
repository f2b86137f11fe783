"""Tests for parsing and serializing trade messages. The malformed messages are synthetic test data."""

import json
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from tests.building import (
    ABSENT,
    make_bar_response,
    at,
    create_dataset_df,
    message,
    epoch_nanos,
    records,
)
from tests.comparison import run_sql, to_sorted_pandas
from tickloom.operators import messages
from tickloom.operators.feed import subscribed_frames
from tickloom.operators.responses import pulled_bars, unpack_entries
from tickloom.plans.index import republish_indexed_trades
from tickloom.plans.index_sql import PUBLISHABLE_DOCUMENTS
from tickloom.sources.datasets import (
    BAR_RESPONSES,
    FEED_MESSAGES,
    FEED_SESSIONS,
    TOPIC_RECORDS,
)


def test_fields_are_cast_after_incomplete_messages_are_dropped(spark):
    payloads = [
        message(t=1596126853339000999),
        message(p="70.5", x="4", s="-3", t=str(epoch_nanos(at(19)))),
        message(p="n/a", x=4.0, s=2**31, t="pending"),
        message(T=12, t=-1999),
        message(p=ABSENT),
        message(x=None),
        f"[{message()}]",
        None,
    ]
    trades_df = messages.parse_trades(
        create_dataset_df(spark, TOPIC_RECORDS, records(payloads))
    ).orderBy("record_offset")
    assert [
        tuple(row.values())
        for row in trades_df.select(*messages.TRADE_TYPES).toArrow().to_pylist()
    ] == [
        ("ACME", 71.26, 4, 200, datetime(2020, 7, 30, 16, 34, 13, 339000, UTC)),
        ("ACME", 70.5, 4, -3, at(19)),
        ("ACME", None, None, None, None),
        ("12", 71.26, 4, 200, datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)),
    ]


def test_invalid_messages_report_failure_reason(spark):
    expected = {
        None: ("empty", None),
        b"": ("empty", None),
        b"\xff{}": ("not_utf8", None),
        message() + "}": ("not_json_object", None),
        '{"data": 5}': ("missing_field", "T,p,x,s,t"),
        message(T=ABSENT, s=None, p="n/a"): ("missing_field", "T,s"),
        message(p=True, t=2**63): ("bad_value", "p,t"),
        message(): (None, None),
    }
    validated_df = messages.with_fault_reason(
        create_dataset_df(spark, TOPIC_RECORDS, records(expected))
    ).orderBy("record_offset")
    assert [(row.reason, row.bad_fields) for row in validated_df.collect()] == list(
        expected.values()
    )


def _is_json_object(text: str) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def _typed_fields(payload: dict) -> list[tuple[str, str]]:
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    fields = payload | {
        f"data.{key}": value for key, value in payload.get("data", {}).items()
    }
    return [(path, json_types[type(value)]) for path, value in fields.items()]


def _generate_mutations(text: str) -> list[str]:
    """Return all truncations, single-token insertions and replacements, and suffix variants of ``text``."""
    tokens = ["", *'{}[]":,\\0-.e\t\x00﻿', "NaN", "null", "/**/", ",null]", "}}"]
    edits = {
        text[:i] + token + text[i + skip :]
        for i in range(len(text) + 1)
        for token in tokens
        for skip in (0, 1)
    }
    return sorted(
        edits
        | {text[:i] for i in range(1, len(text))}
        | set(_generate_suffix_variants(text))
    )


def _generate_suffix_variants(text: str) -> list[str]:
    """Return ``text`` with suffixes that could close an enclosing JSON wrapper and optionally open a new array."""
    values = ["", ",null", ",{}", f",{text}"]
    suffixes = ["]", "]}", "]} junk", '],"x":[1', f'],"framed":[{text}']
    return [text + value + suffix for value in values for suffix in suffixes]


def test_frames_and_responses_with_trailing_content_are_rejected(spark):
    frames = [
        (1, i, at(19), text)
        for i, text in enumerate([message(), *_generate_suffix_variants(message())])
    ]
    sessions_df = create_dataset_df(
        spark, FEED_SESSIONS, [(1, at(19), "trades", ["T.ACME"])]
    )
    assert [
        row.seq_no
        for row in subscribed_frames(
            create_dataset_df(spark, FEED_MESSAGES, frames), sessions_df
        ).collect()
    ] == [0]
    body = make_bar_response({at(19): "1.5"})
    responses = [
        (i, "ACME", at(20), text)
        for i, text in enumerate([body, *_generate_suffix_variants(body)])
    ]
    assert [
        row.pull_id
        for row in pulled_bars(
            unpack_entries(create_dataset_df(spark, BAR_RESPONSES, responses))
        ).collect()
    ] == [0]


def test_condition_codes_accept_numeric_strings(spark):
    raw_df = create_dataset_df(
        spark, TOPIC_RECORDS, records([message(c=["52", 58]), message(c=["late", 12])])
    )
    assert sorted(row[1] for row in messages.condition_counts(raw_df).collect()) == [
        52,
        58,
    ]


@pytest.mark.parametrize("separators", [(",", ":"), (", ", ": ")])
def test_malformed_message_handling_matches_strict_json_parser(spark, separators):
    payloads = _generate_mutations(
        json.dumps(json.loads(message(c=[52, 58])) | {"loop": 1}, separators=separators)
    )
    raw_df = create_dataset_df(spark, TOPIC_RECORDS, records(payloads)).repartition(8)
    valid_payloads = {text for text in payloads if _is_json_object(text)}
    validated_rows = (
        messages.with_fault_reason(raw_df).select("record_offset", "reason").collect()
    )
    assert {
        payloads[offset]
        for offset, reason in validated_rows
        if reason != "not_json_object"
    } == valid_payloads

    trade_events = {
        text
        for text in valid_payloads
        if json.loads(text).get("data", {}).get("ev") == "T"
    }
    assert {
        payloads[row.record_offset]
        for row in messages.decode_trade_events(raw_df).collect()
    } == trade_events

    type_counts = {
        (row.field_path, row.json_type): row.records
        for row in messages.field_type_counts(raw_df).collect()
    }
    assert type_counts == Counter(
        field for text in valid_payloads for field in _typed_fields(json.loads(text))
    )


def test_republished_messages_round_trip_to_source_documents(spark, data_dir):
    published = to_sorted_pandas(republish_indexed_trades(spark, data_dir), "doc_id")
    for row, document in zip(
        published.itertuples(),
        run_sql(PUBLISHABLE_DOCUMENTS, data_dir).to_pylist(),
        strict=True,
    ):
        doc_id, ticker, price, exchange, size, micros = document.values()
        payload = json.loads(row.message)
        assert np.float32(payload["data"].pop("p")) == np.float32(price)
        expected_data = {
            "ev": "T",
            "T": ticker,
            "i": str(doc_id),
            "x": exchange,
            "s": size,
            "t": micros * 1000,
        }
        assert payload == {"stream": f"T.{ticker}", "data": expected_data}
        assert (row.doc_id, row.channel, row.epoch_nanos) == (
            doc_id,
            f"T.{ticker}",
            micros * 1000,
        )
