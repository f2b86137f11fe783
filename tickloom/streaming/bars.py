"""Maintain returns and models incrementally as overlapping pulls revise bars and fill gaps.

Bars are deduplicated by keeping the latest pull of each minute, so applying a batch is idempotent. Symbols are
hashed into buckets, and the bucket count should scale with the number of symbols. Each batch recomputes only the
symbols it contains and rewrites only the partitions with changed rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import hash_bucket
from tickloom.operators import day_pairs
from tickloom.operators.bars import (
    SYMBOL_DAY,
    current_bars,
    distinct_symbols,
    with_bar_day,
)
from tickloom.operators.joins import (
    null_safe_anti_join,
    lookup_join,
    null_safe_semi_join,
)
from tickloom.operators.returns import (
    CLOSE_COLUMNS,
    closing_bars,
    short_series_returns,
    with_returns,
)
from tickloom.sources.datasets import MINUTE_BARS
from tickloom.sources.tables import Batch, Table
from tickloom.sources.workspace import cached
from tickloom.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    for_each_batch,
    run_to_completion,
)
from tickloom.streaming.sinks import upsert_rows, make_key_lookup

SYMBOL_BUCKETS = 16


def _process_pull_stream(
    spark: SparkSession,
    source: str,
    update: Callable[[DataFrame], None],
    progress: str,
    pace: Pace,
) -> None:
    def process_batch(new_bars: DataFrame, _: Batch | None) -> None:
        with cached(new_bars):
            update(new_bars)

    for_each_batch(
        MINUTE_BARS.stream(spark, source, pace.files_per_batch).select(CLOSE_COLUMNS),
        process_batch,
        progress,
        pace,
    )


def _partition_column(buckets: int) -> str:
    """Return the partition column name. It includes the bucket count, so a restart with a different count fails."""
    return f"bucket_of_{buckets}"


def _with_partition_column(
    df: DataFrame, buckets: int, *period: Column | str
) -> DataFrame:
    return df.withColumn(
        _partition_column(buckets),
        F.concat_ws("_", hash_bucket(buckets, "symbol"), *period),
    )


def _find_affected_days(new_bars: DataFrame, closing: DataFrame) -> DataFrame:
    """Return each (symbol, day) in the new bars, plus the symbol's next day, whose first return depends on it."""
    next_day = F.lead("bar_day").over(Window.partitionBy("symbol").orderBy("bar_day"))
    return (
        closing.withColumn("next_day", next_day)
        .join(with_bar_day(new_bars).select(SYMBOL_DAY).distinct(), SYMBOL_DAY)
        .select("symbol", F.explode(F.array("bar_day", "next_day")).alias("bar_day"))
        .dropna()
    )


def _update_returns(
    new_bars: DataFrame, returns: Table, closing: Table, buckets: int
) -> None:
    def get_daily_closes(bars: DataFrame) -> DataFrame:
        return _with_partition_column(closing_bars(bars), buckets, F.year("bar_day"))

    upsert_rows(
        closing,
        get_daily_closes(new_bars),
        make_key_lookup(closing, SYMBOL_DAY),
        get_daily_closes,
    )
    batch_buckets = set(
        closing.partitions_of(_with_partition_column(new_bars, buckets))
    )
    stored_closes = closing.read(
        name for name in closing.partitions if name.partition("_")[0] in batch_buckets
    )
    closes = null_safe_semi_join(stored_closes, distinct_symbols(new_bars), ["symbol"])

    def read_affected_bars(incoming: DataFrame) -> DataFrame:
        return make_key_lookup(returns, SYMBOL_DAY)(
            _with_partition_column(
                _find_affected_days(incoming, closes), buckets, "bar_day"
            )
        )

    def recompute_returns(bars: DataFrame) -> DataFrame:
        recomputed = with_returns(current_bars(bars), closes).select(
            *CLOSE_COLUMNS, "sr", "bar_day"
        )
        return _with_partition_column(recomputed, buckets, "bar_day")

    with cached(closes):
        upsert_rows(returns, new_bars, read_affected_bars, recompute_returns)


def maintain_returns(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    buckets: int = SYMBOL_BUCKETS,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert each minute's close and return into the ``returns`` table under ``target``, partitioned by bucket and day.

    A small auxiliary table, ``closing_bars``, stores the last bar per symbol and day, so a day's first return can
    be computed without scanning earlier days.
    """
    partition_column = _partition_column(buckets)
    returns = Table(spark, f"{target}/returns", partition_column)
    closing = Table(spark, f"{target}/closing_bars", partition_column)
    _process_pull_stream(
        spark,
        source,
        lambda new_bars: _update_returns(new_bars, returns, closing, buckets),
        progress,
        pace,
    )
    return returns.read().drop(partition_column)


def _get_recent_bars(bars: DataFrame) -> DataFrame:
    """Return the current bars for each symbol's latest two days, plus the one preceding bar.

    Days are never deleted, so a model will never need the older bars again.
    """
    day_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("bar_day"))
    )
    cutoffs = (
        with_bar_day(bars)
        .groupBy(SYMBOL_DAY)
        .agg(F.max("bar_time").alias("horizon"))
        .withColumn("age", day_rank)
        .filter(F.col("age") == 3)
        .select("symbol", "horizon")
    )
    is_recent = F.col("horizon").isNull() | (F.col("bar_time") >= F.col("horizon"))
    return current_bars(
        lookup_join(bars, cutoffs, ["symbol"]).filter(is_recent).select(CLOSE_COLUMNS)
    )


def _fit_latest_models(recent_bars: DataFrame) -> DataFrame:
    """Fit the two-day model on each symbol's latest two days."""
    keys = ["symbol", "predictor_day", "target_day"]
    latest_pairs = (
        day_pairs.consecutive_day_pairs(
            day_pairs.day_profiles(short_series_returns(recent_bars))
        )
        .withColumn(
            "latest_day", F.max("target_day").over(Window.partitionBy("symbol"))
        )
        .filter(F.col("target_day") == F.col("latest_day"))
    )
    models = day_pairs.fit_by_position(latest_pairs, keys).select(
        *keys, *day_pairs.MODEL_COLUMNS
    )
    return day_pairs.with_unfitted_symbols(models, distinct_symbols(recent_bars))


def _update_models(
    new_bars: DataFrame, recent_bars: Table, models: Table, buckets: int
) -> None:
    symbols = distinct_symbols(new_bars)
    batch_buckets = recent_bars.partitions_of(_with_partition_column(new_bars, buckets))

    def read_stored_bars(_: DataFrame) -> DataFrame:
        return null_safe_semi_join(recent_bars.read(batch_buckets), symbols, ["symbol"])

    upsert_rows(
        recent_bars,
        new_bars,
        read_stored_bars,
        lambda bars: _with_partition_column(_get_recent_bars(bars), buckets),
    )
    updated_models = _with_partition_column(
        _fit_latest_models(read_stored_bars(new_bars)), buckets
    )
    if models.exists:
        updated_models = updated_models.unionByName(
            null_safe_anti_join(models.read(batch_buckets), symbols, ["symbol"])
        )
    models.replace(updated_models, batch_buckets)


def refresh_models(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    buckets: int = SYMBOL_BUCKETS,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the ``models`` table under ``target`` by refitting on each symbol's latest two days.

    An auxiliary table, ``recent_bars``, retains only the bars those models need.
    """
    partition_column = _partition_column(buckets)
    recent_bars = Table(spark, f"{target}/recent_bars", partition_column)
    models = Table(spark, f"{target}/models", partition_column)
    _process_pull_stream(
        spark,
        source,
        lambda new_bars: _update_models(new_bars, recent_bars, models, buckets),
        progress,
        pace,
    )
    return models.read().drop(partition_column)


def stream_bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pulls and return the resulting closes and returns."""
    return run_to_completion(maintain_returns, spark, data_dir, MINUTE_BARS).drop(
        "bar_day"
    )


def stream_regression_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pulls and return each symbol's model."""
    return run_to_completion(refresh_models, spark, data_dir, MINUTE_BARS)
