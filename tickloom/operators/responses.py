"""Parsing of the bar provider's JSON responses into typed minute bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_text import with_json_object
from tickloom.functions.numbers import to_finite_double, to_integer

# The provider's JSON keys for the time series and the bar fields.
SERIES_KEY = "Time Series (1min)"
PROVIDER_FIELDS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "volume": "5. volume",
}

PULL_COLUMNS = ["pull_id", "symbol", "pulled_at"]
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _parse_utc_timestamp(text: Column) -> Column:
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def unpack_entries(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per time series entry, or a single row if it has no entries.

    A row is a bar if ``bar_time`` is non-null; otherwise ``problem`` gives the reason. Invalid values become null.
    """
    parsed = with_json_object(
        responses,
        "answer",
        F.col("body"),
        f"struct<`{SERIES_KEY}`: map<string, string>>",
    )
    series = F.col("answer")[SERIES_KEY]
    error_reason = (
        F.when(F.col("body").isNull(), "no_body")
        .when(F.col("answer").isNull(), "not_json_object")
        .when(series.isNull(), "no_series")
        .when(F.size(series) == 0, "empty_series")
        .otherwise("unreadable_time")
    )
    entries = (
        parsed.select(
            *PULL_COLUMNS, error_reason.alias("problem"), series.alias("series")
        )
        .select(
            *PULL_COLUMNS, "problem", F.explode_outer("series").alias("time", "values")
        )
        .select(
            "*",
            F.json_tuple("values", *PROVIDER_FIELDS.values()).alias(*PROVIDER_FIELDS),
        )
        .withColumn("bar_time", _parse_utc_timestamp(F.col("time")))
    )
    return entries.select(
        *PULL_COLUMNS,
        "bar_time",
        *[
            to_finite_double(F.col(name)).alias(name)
            for name in PROVIDER_FIELDS
            if name != "volume"
        ],
        to_integer(F.col("volume"), "bigint").alias("volume"),
        F.when(F.col("bar_time").isNull(), F.col("problem")).alias("problem"),
    )


def pulled_bars(entries: DataFrame) -> DataFrame:
    """Return the entries that are bars, with the schema of the ``minute_bars`` dataset."""
    return entries.filter(F.col("bar_time").isNotNull()).drop("problem")


def responses_without_bars(entries: DataFrame) -> DataFrame:
    """Return the pulls that produced no bars and must be retried, each with its ``problem``."""
    per_pull = entries.groupBy(*PULL_COLUMNS).agg(
        F.count("bar_time").alias("bars"), F.max("problem").alias("problem")
    )
    return per_pull.filter(F.col("bars") == 0).drop("bars")
