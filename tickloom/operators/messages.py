"""Parse topic records into typed trades, and serialise trades back into messages.

A message is UTF-8 JSON with case-sensitive keys::

    {"stream": "T.ACME", "data": {"ev": "T", "T": "ACME", "i": "7", "x": 4, "p": 71.26, "s": 200,
                                  "t": 1734620405118204377, "c": [52, 58], "z": 1}}

These operators never fail on a malformed payload. Those that do not aggregate also support streaming DataFrames.
"""

from collections.abc import Callable, Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import from_epoch_nanos, to_epoch_nanos
from tickloom.functions.json_text import (
    STRING_MARKER,
    normalize_json_values,
    keep_if_json_string,
    mark_strings,
    infer_marked_type,
    decode_utf8,
    with_json_object,
)
from tickloom.functions.numbers import (
    to_finite_double,
    to_integer,
    to_integers,
    sum_or_zero,
)

RECORD_KEY = ["topic", "partition_no", "record_offset"]
# The feed reuses trade ids, so the unique key also includes the channel and timestamp.
TRADE_IDENTITY = ["channel", "trade_id", "epoch_nanos"]
TRADE_TYPES = {
    "ticker": "string",
    "price": "double",
    "exchange_id": "int",
    "trade_size": "int",
    "date_time": "timestamp",
}

# Maps field names to the feed's JSON keys within `data`. The first five are required.
KEYS = {
    "ticker": "T",
    "price": "p",
    "exchange_id": "x",
    "trade_size": "s",
    "epoch_nanos": "t",
    "trade_id": "i",
    "event": "ev",
    "conditions": "c",
    "tape": "z",
}
REQUIRED = list(KEYS)[:5]


def _with_message(records: DataFrame, fields: Collection[str]) -> DataFrame:
    """Add ``_message`` with the given ``data`` fields as strings, or null if the payload is not a JSON object."""
    field_types = {
        field: "array<string>" if field == "conditions" else "string"
        for field in fields
    }

    def build_schema(get_name: Callable[[str], str]) -> str:
        data_ddl = ", ".join(
            f"{get_name(field)}: {data_type}"
            for field, data_type in field_types.items()
        )
        return f"struct<stream: string, loop: string, data: struct<{data_ddl}>>"

    parsed = with_json_object(
        records, "_message", decode_utf8("payload"), build_schema(KEYS.get)
    )
    # JSON parsing is case-sensitive (T vs t) but column resolution is not, so cast to rename the fields by position.
    return parsed.withColumn("_message", F.col("_message").cast(build_schema(str)))


def _text(field: str) -> Column:
    return F.col(f"_message.data.{field}")


def _trade_columns() -> dict[str, Column]:
    return {
        "channel": F.col("_message.stream"),
        "ticker": _text("ticker"),
        "trade_id": _text("trade_id"),
        "price": to_finite_double(_text("price")),
        "exchange_id": to_integer(_text("exchange_id")),
        "trade_size": to_integer(_text("trade_size")),
        "epoch_nanos": to_integer(_text("epoch_nanos"), "bigint"),
    }


def _null_required_keys(get_value: Callable[[str], Column]) -> Column:
    """Return the comma-separated JSON keys of the required fields that are null."""
    return F.concat_ws(
        ",", *[F.when(get_value(field).isNull(), KEYS[field]) for field in REQUIRED]
    )


def parse_trades(records: DataFrame) -> DataFrame:
    """Replace each record's payload with its parsed trade columns.

    Adds the columns of ``TRADE_TYPES`` and the trade's unique key: ``channel``, ``trade_id`` and
    ``epoch_nanos``. Records missing any of the five required fields are dropped. A value that is present
    but cannot be cast becomes null, and the row is kept.
    """
    return (
        _with_message(records, [*REQUIRED, "trade_id"])
        .filter(reduce(and_, [_text(field).isNotNull() for field in REQUIRED]))
        .withColumns(_trade_columns())
        .withColumn("date_time", from_epoch_nanos(F.col("epoch_nanos")))
        .drop("payload", "_message")
    )


def timed_trades(records: DataFrame) -> DataFrame:
    """Return the parsed trades with a non-null timestamp."""
    return parse_trades(records).filter(F.col("date_time").isNotNull())


def identified_trades(records: DataFrame) -> DataFrame:
    """Return the parsed trades with a complete ``TRADE_IDENTITY``, the key used to detect resends and corrections."""
    return parse_trades(records).dropna(subset=TRADE_IDENTITY)


def deduplicate_records(df: DataFrame, *columns: str) -> DataFrame:
    """Select the record key and ``columns``, deduplicating records that were ingested more than once.

    Call this after parsing, so that only these columns are shuffled and not the payloads.
    """
    return df.select(*RECORD_KEY, *columns).distinct()


def decode_trade_events(records: DataFrame) -> DataFrame:
    """Decode all trade event fields, one row per record. An invalid field becomes null without affecting the rest."""
    columns = _trade_columns() | {
        "conditions": to_integers(_text("conditions")),
        "tape": to_integer(_text("tape")),
        "replay_no": to_integer(F.col("_message.loop")),
    }
    events = _with_message(records, KEYS).filter(_text("event") == "T")
    return deduplicate_records(events.withColumns(columns), *columns)


def with_fault_reason(records: DataFrame) -> DataFrame:
    """Add ``reason`` (why parsing drops a record or produces nulls) and ``bad_fields`` (the offending keys).

    Both are null for a valid record. Parsing drops the record for every reason except ``bad_value``.
    """
    missing_keys = F.col("_absent")
    invalid_keys = F.col("_unfit")
    reason = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(decode_utf8("payload").isNull(), "not_utf8")
        .when(F.col("_message").isNull(), "not_json_object")
        .when(missing_keys != "", "missing_field")
        .when(invalid_keys != "", "bad_value")
    )
    bad_fields = F.when(F.col("reason") == "missing_field", missing_keys).when(
        F.col("reason") == "bad_value", invalid_keys
    )
    return (
        _with_message(records, REQUIRED)
        .withColumns(
            {
                "_absent": _null_required_keys(_text),
                "_unfit": _null_required_keys(_trade_columns().get),
            }
        )
        .withColumn("reason", reason)
        .select(*records.columns, "reason", bad_fields.alias("bad_fields"))
    )


def _typed_fields(json_map: Column, prefix: str) -> Column:
    """Return the path and JSON type of each field of an object parsed as a string map after ``mark_strings``."""
    fields = F.transform(
        F.map_entries(json_map),
        lambda entry: F.struct(
            F.concat(F.lit(prefix), F.substr(entry["key"], F.lit(2))).alias(
                "field_path"
            ),
            infer_marked_type(entry["value"]).alias("json_type"),
        ),
    )
    return F.coalesce(fields, F.array())


def field_type_counts(records: DataFrame) -> DataFrame:
    """Count records per top-level or ``data`` field and JSON type, with first-seen and last-seen timestamps."""
    # With values normalised, nearly all messages share a few layouts, so each layout is parsed only once.
    layouts = (
        deduplicate_records(
            records.withColumn("layout", normalize_json_values(decode_utf8("payload"))),
            "appended_at",
            "layout",
        )
        .groupBy("layout")
        .agg(
            F.count("*").alias("records"),
            F.min("appended_at").alias("first"),
            F.max("appended_at").alias("last"),
        )
    )
    map_schema = "map<string, string>"
    top_level_map = F.col("top")
    data_map = F.from_json(top_level_map[f"{STRING_MARKER}data"], map_schema)
    return (
        with_json_object(layouts, "top", mark_strings(F.col("layout")), map_schema)
        .select(
            "*",
            F.inline(
                F.array_union(
                    _typed_fields(top_level_map, ""), _typed_fields(data_map, "data.")
                )
            ),
        )
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def condition_counts(records: DataFrame) -> DataFrame:
    """Count trades and shares per ticker and sale condition. A trade counts once per distinct condition code."""
    columns = {
        "ticker": keep_if_json_string(
            _text("ticker"), decode_utf8("payload"), "data", "T"
        ),
        "codes": F.array_distinct(to_integers(_text("conditions"))),
        "trade_size": to_integer(_text("trade_size")),
    }
    parsed = _with_message(records, ["ticker", "conditions", "trade_size"])
    return (
        deduplicate_records(parsed.withColumns(columns), *columns)
        .filter(F.col("ticker").isNotNull())
        .withColumn("condition_code", F.explode_outer("codes"))
        .filter(F.col("condition_code").isNotNull())
        .groupBy("ticker", "condition_code")
        .agg(F.count("*").alias("trades"), sum_or_zero("trade_size").alias("shares"))
    )


def price_corrections(records: DataFrame) -> DataFrame:
    """Return trades published at multiple prices, with the first and current price and when each first appeared.

    The current price comes from the latest record, consistent with the current trades store.
    """
    arrival_order = F.struct("appended_at", *RECORD_KEY)
    prices = (
        identified_trades(records)
        .groupBy(*TRADE_IDENTITY, "price")
        .agg(F.min(arrival_order).alias("first"), F.max(arrival_order).alias("last"))
    )
    trades = prices.groupBy(*TRADE_IDENTITY).agg(
        F.count("*").alias("prices"),
        F.min_by("price", "first").alias("first_price"),
        F.max_by("price", "last").alias("current_price"),
        F.min("first.appended_at").alias("published_at"),
        F.max_by("first.appended_at", "last").alias("current_price_at"),
    )
    return trades.filter(F.col("prices") > 1)


def encode_trades(documents: DataFrame, replay_no: Column | None = None) -> DataFrame:
    """Add ``channel``, ``epoch_nanos`` and a ``payload`` that round-trips to the same index document.

    Documents that cannot be encoded as a complete message are dropped.
    """
    data = F.struct(
        F.lit("T").alias("ev"),
        F.col("ticker").alias("T"),
        F.col("doc_id").cast("string").alias("i"),
        F.col("exchange_id").alias("x"),
        F.col("price").alias("p"),
        F.col("trade_size").alias("s"),
        F.col("epoch_nanos").alias("t"),
    )
    replay_cols = [] if replay_no is None else [replay_no.alias("loop")]
    message = F.to_json(
        F.struct(F.col("channel").alias("stream"), data.alias("data"), *replay_cols)
    )
    return (
        documents.withColumn("channel", F.concat(F.lit("T."), "ticker"))
        .withColumn("epoch_nanos", to_epoch_nanos("date_time"))
        .dropna(subset=["price", "exchange_id", "trade_size", "epoch_nanos"])
        .withColumn("payload", message.cast("binary"))
    )
