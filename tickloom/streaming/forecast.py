"""Publish the two-day model's forecast closes for a day alongside actual prices from live trades.

Each 15-minute bin stores its per-minute closes, so duplicate and late trades need no special handling.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    QUARTER_HOUR,
    bin_start,
    utc_day_start,
    time_bucket,
    time_bucket_start,
    utc_day,
)
from tickloom.operators import day_pairs
from tickloom.operators.joins import null_safe_anti_join
from tickloom.operators.messages import timed_trades
from tickloom.operators.returns import returns_on_days
from tickloom.sources.datasets import MINUTE_BARS, TOPIC_RECORDS
from tickloom.sources.tables import Batch, Table, write_table
from tickloom.sources.workspace import cached, new_scratch_path
from tickloom.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    for_each_batch,
    read_topic_stream,
)
from tickloom.streaming.sinks import (
    HOUR_PARTITION_COLUMN,
    upsert_rows,
    make_key_lookup,
    with_hour_partition,
)

_BIN_KEY = ["symbol", "bin_start"]
OUTPUT_COLUMNS = [*_BIN_KEY, "predicted", "minutes", "actual", "forecast_error"]
# The predictor, target and forecast days used by the query.
DEFAULT_DAYS = date(2024, 12, 18), date(2024, 12, 19), date(2024, 12, 20)


def _to_bin_rows(
    df: DataFrame, start: Column, predicted: Column, closes: Column
) -> DataFrame:
    typed_cols = predicted.cast("double"), closes.cast(
        "array<struct<date_time: timestamp, price: double>>"
    )
    return with_hour_partition(
        df.select("symbol", start, *typed_cols).toDF(*_BIN_KEY, "predicted", "closes"),
        "bin_start",
    )


def _build_forecast_bins(pairs: DataFrame, models: DataFrame, day: date) -> DataFrame:
    """Apply each model to its target day's mean returns to forecast the same time bins on ``day``."""
    bins = pairs.join(models, "symbol").select(
        "symbol", "intercept", "slope", F.inline("target")
    )
    start = time_bucket_start(
        time_bucket(utc_day_start(day), QUARTER_HOUR) + F.col("clock"), QUARTER_HOUR
    )
    return _to_bin_rows(
        bins, start, F.col("intercept") + F.col("slope") * F.col("sr"), F.array()
    ).dropna()


def _build_actual_bins(records: DataFrame, day: date) -> DataFrame:
    trades = timed_trades(records).filter(
        (F.col("price") > 0) & (utc_day("date_time") == day)
    )
    start = bin_start("date_time", QUARTER_HOUR)
    closes = F.array(F.struct("date_time", "price"))
    return _to_bin_rows(
        trades.withColumnRenamed("ticker", "symbol"), start, F.lit(None), closes
    )


def _merge_bins(bins: DataFrame) -> DataFrame:
    predicted = F.max("predicted").alias("predicted")
    return (
        bins.withColumn("close", F.explode_outer("closes"))
        .groupBy(*_BIN_KEY, HOUR_PARTITION_COLUMN, time_bucket("close.date_time", 1))
        .agg(predicted, F.max("close").alias("close"))
        .groupBy(*_BIN_KEY, HOUR_PARTITION_COLUMN)
        .agg(
            predicted,
            F.sort_array(F.collect_list("close")).alias("closes"),
            F.count("close").cast("int").alias("minutes"),
        )
        # Sum in timestamp order so the same closes always produce a bit-identical floating-point mean.
        .withColumn(
            "actual",
            F.try_divide(
                F.aggregate("closes.price", F.lit(0.0), lambda acc, x: acc + x),
                "minutes",
            ),
        )
        .withColumn("forecast_error", F.col("actual") - F.col("predicted"))
    )


def compare_forecast(
    spark: SparkSession,
    source: str,
    bars: str,
    target: str,
    progress: str,
    days: tuple[date, date, date],
    sink_format: str | None = None,
    sink_options: Mapping[str, str] | None = None,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain forecast and actual closes per 15-minute bin in the ``comparison`` table under ``target``.

    ``days`` holds the models' predictor and target days, then the day to forecast. The first run fits the models on
    ``bars`` and writes them to the ``models`` table. If ``sink_format`` is set, e.g. to ``console`` or a search
    engine connector, new and changed rows are also published to that sink. Delivery is at-least-once: a row may
    be resent after a crash.
    """
    if not days[0] < days[1] < days[2]:
        raise ValueError(
            "the predictor, target and forecast day must follow each other"
        )
    table = Table(spark, f"{target}/comparison", HOUR_PARTITION_COLUMN)

    def publish(df: DataFrame) -> None:
        if sink_format:
            df.select(OUTPUT_COLUMNS).write.save(
                format=sink_format, mode="append", **(sink_options or {})
            )

    def publish_changes(old: DataFrame, new: DataFrame) -> None:
        publish(null_safe_anti_join(new, old, OUTPUT_COLUMNS))

    def process_batch(records: DataFrame, _: Batch | None) -> None:
        upsert_rows(
            table,
            _build_actual_bins(records, days[2]),
            make_key_lookup(table, _BIN_KEY),
            _merge_bins,
            announce=publish_changes,
        )

    if not table.exists:
        profiles = day_pairs.day_profiles(
            returns_on_days(MINUTE_BARS.read(spark, bars), days[:2])
        )
        with cached(day_pairs.select_day_pairs(profiles, *days[:2])) as pairs:
            models = write_table(
                day_pairs.fit_by_clock(pairs, pairs.select("symbol")),
                f"{target}/models",
            )
            forecasts = _merge_bins(_build_forecast_bins(pairs, models, days[2]))
            publish(forecasts)
            table.append(forecasts)
    for_each_batch(
        read_topic_stream(spark, source, pace), process_batch, progress, pace
    )
    return table.read().select(OUTPUT_COLUMNS)


def stream_forecast_against_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all topic records and return the forecast and actual closes."""
    work_dir = new_scratch_path(spark, "forecast")
    sources = (TOPIC_RECORDS.path(data_dir), MINUTE_BARS.path(data_dir))
    return compare_forecast(
        spark, *sources, f"{work_dir}/target", f"{work_dir}/progress", DEFAULT_DAYS
    )
