"""Search index documents: schema, id assignment, deduplication, reconciliation and ticker search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_day
from tickloom.functions.numbers import hash_bucket, sum_or_zero
from tickloom.sources.workspace import checkpointed

# The index mapping: field types, and the maximum ticker length that is also indexed as an exact keyword.
DOCUMENT_TYPES = {
    "ticker": "string",
    "ticker_keyword": "string",
    "price": "float",
    "exchange_id": "bigint",
    "trade_size": "bigint",
    "date_time": "timestamp",
}
KEYWORD_LIMIT = 256

DOCUMENT_COLUMNS = list(DOCUMENT_TYPES)
CONTENT_COLUMNS = [name for name in DOCUMENT_COLUMNS if name != "ticker_keyword"]

_ID_BUCKETS = 1 << 16
_WORD = r"[\p{L}\p{Nd}]+"


def _keyword() -> Column:
    return F.when(F.length("ticker") <= KEYWORD_LIMIT, F.col("ticker"))


def as_documents(trades: DataFrame) -> DataFrame:
    """Cast trades to the index's field types and add ``ticker_keyword``. Other columns are preserved."""
    cast_cols = {
        name: F.col(name).cast(DOCUMENT_TYPES[name]) for name in CONTENT_COLUMNS
    }
    return trades.withColumns(cast_cols | {"ticker_keyword": _keyword()})


def with_trade_day(trades: DataFrame) -> DataFrame:
    """Add ``trade_day``, the UTC date of the trade."""
    return trades.withColumn("trade_day", utc_day("date_time"))


def with_new_ids(
    documents: DataFrame, key_cols: Sequence[str], first_id: int
) -> DataFrame:
    """Add a unique ``doc_id`` of at least ``first_id`` to each row. Rows must be unique on ``key_cols``.

    Rows are hashed into buckets that are numbered independently, with interleaved ids. This avoids a global
    sort and keeps ids deterministic across task retries and reruns.
    """
    bucket = hash_bucket(_ID_BUCKETS, *key_cols)
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*key_cols))
        .cast("bigint")
        - 1
    )
    return documents.withColumn("doc_id", row_index * _ID_BUCKETS + bucket + first_id)


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by content, keeping the smallest id and counting occurrences in ``copies``."""
    groups = documents.groupBy(*CONTENT_COLUMNS).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return groups.select("doc_id", *CONTENT_COLUMNS, "copies")


def reconcile(expected: DataFrame, indexed: DataFrame) -> DataFrame:
    """Count the index's matched, missing and surplus documents per ticker and day.

    Documents have no trade id, so both sides are compared as multisets of their contents. The index has much
    longer retention than the topics, so on days with no expected documents, indexed ones are only counted.
    """
    expected = checkpointed(with_trade_day(expected.select(CONTENT_COLUMNS)))
    is_expected_day = F.col("trade_day").isin(
        expected.agg(F.collect_set("trade_day")).first()[0]
    )
    comparison_cols = [
        F.when(is_expected_day, F.col(name))
        for name in CONTENT_COLUMNS
        if name != "ticker"
    ]
    content_counts = (
        expected.withColumn("expected", F.lit(True))
        .unionByName(
            with_trade_day(indexed.select(CONTENT_COLUMNS)).withColumn(
                "expected", F.lit(False)
            )
        )
        .groupBy("ticker", "trade_day", *comparison_cols)
        .agg(
            F.count_if("expected").alias("wanted"),
            F.count_if(~F.col("expected")).alias("present"),
        )
    )
    matched = F.least("wanted", "present")
    return content_counts.groupBy("ticker", "trade_day").agg(
        F.sum(matched).alias("matched"),
        F.sum(F.col("wanted") - matched).alias("missing"),
        F.sum(F.col("present") - matched).alias("surplus"),
    )


def subscribed_tickers(sessions: DataFrame) -> DataFrame:
    """Return the distinct tickers of all subscribed trade channels as ``term``."""
    channels = sessions.select(F.explode("streams").alias("channel")).filter(
        F.col("channel").startswith("T.")
    )
    return channels.select(F.substr("channel", F.lit(3)).alias("term")).distinct()


def _entry(field: str, text: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), text.alias("text"))


def search(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Count each term's hits on the ticker, as a case-insensitive token match and as an exact keyword match.

    Documents are aggregated to one row per ticker before tokenization.
    """
    tokens = F.transform(
        F.regexp_extract_all("ticker", F.lit(_WORD), 0),
        lambda token: _entry("text", F.lower(token)),
    )
    inverted_index = (
        documents.groupBy("ticker")
        .agg(
            F.count("*").alias("hits"),
            F.max(F.struct("date_time", "doc_id")).alias("newest"),
        )
        .select(
            "*", F.inline(F.array_union(tokens, F.array(_entry("keyword", _keyword()))))
        )
        .groupBy("field", "text")
        .agg(F.sum("hits").alias("hits"), F.max("newest").alias("newest"))
    )
    queries = terms.select(
        "term",
        F.inline(
            F.array(_entry("text", F.lower("term")), _entry("keyword", F.col("term")))
        ),
    )
    is_text_field = F.col("field") == "text"
    return (
        queries.join(inverted_index, ["field", "text"], "left")
        .groupBy("term")
        .agg(
            sum_or_zero(F.when(is_text_field, F.col("hits"))).alias("text_hits"),
            sum_or_zero(F.when(~is_text_field, F.col("hits"))).alias("keyword_hits"),
            F.max(F.when(is_text_field, F.col("newest.doc_id"))).alias("newest_doc_id"),
        )
    )
