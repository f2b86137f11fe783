"""Jobs and queries that load, validate and refresh the minute bar history."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import bars, responses, trades
from tickloom.operators.bars import (
    BAR_KEY,
    FAULT_FLAGS,
    HISTORY_BARS,
    VALUES,
    current_bars,
    with_bar_day,
)
from tickloom.operators.profiling import column_profile
from tickloom.sources.datasets import (
    BAR_RESPONSES,
    INDEXED_TRADES,
    MINUTE_BARS,
    repartition_to_cores,
)
from tickloom.sources.tables import Table, read_table, write_table
from tickloom.sources.workspace import new_scratch_path, staged

log = logging.getLogger(__name__)


def _entries(spark: SparkSession, source: str) -> DataFrame:
    return responses.unpack_entries(
        repartition_to_cores(BAR_RESPONSES.read(spark, source))
    )


def load_history(
    spark: SparkSession, source: str, target: str, bars_per_symbol: int = HISTORY_BARS
) -> DataFrame:
    """Parse provider responses and write each symbol's latest bars to the ``bars`` table under ``target``.

    The table is sorted to enable file skipping when filtering by symbol. Responses with no bars are
    recorded in the ``answers_without_bars`` table.
    """
    with staged(_entries(spark, source)) as entries:
        write_table(
            responses.responses_without_bars(entries), f"{target}/answers_without_bars"
        )
        log.info(
            "answers that gave no bars are listed in %s/answers_without_bars", target
        )
        latest = bars.latest_bars(
            current_bars(responses.pulled_bars(entries)), bars_per_symbol
        )
        return write_table(latest.orderBy(BAR_KEY), f"{target}/bars")


def quarantine_bars(
    spark: SparkSession, source: str, quarantine: str, sound: str
) -> DataFrame:
    """Write valid bars from all pulls to ``sound`` and flagged invalid bars to ``quarantine``; return the latter."""
    raw_bars = MINUTE_BARS.read_checked(spark, source)
    flagged_bars = bars.with_fault_flags(raw_bars)
    write_table(
        flagged_bars.filter(~F.col("faulty")).select(raw_bars.columns).distinct(), sound
    )
    return write_table(
        flagged_bars.filter("faulty").drop("faulty").distinct(), quarantine
    )


def store_current_bars(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the most recently pulled bar for each symbol and minute, partitioned by day."""
    return write_table(
        with_bar_day(current_bars(MINUTE_BARS.read(spark, source))), target, "bar_day"
    )


def refresh_bars(
    spark: SparkSession, source: str, target: str, changes: str
) -> DataFrame:
    """Upsert bars from new responses into ``target``, rewriting only the affected day partitions.

    Writes a change log of inserted, updated and confirmed bars to ``changes`` and returns it.
    """
    table = Table(spark, target, "bar_day")
    with staged(
        with_bar_day(current_bars(responses.pulled_bars(_entries(spark, source))))
    ) as incoming:
        affected_days = table.partitions_of(incoming)
        with staged(bars.merge_outcomes(table.read(affected_days), incoming)) as merged:
            change_log = write_table(
                merged.filter(F.col("outcome") != "kept").select(*BAR_KEY, "outcome"),
                changes,
            )
            table.replace(with_bar_day(merged.drop("outcome")), affected_days)
    return change_log


def repair_bars(spark: SparkSession, source: str, index: str, target: str) -> DataFrame:
    """Backfill invalid and missing bars from pulls and trades, and write the history to ``bars`` under ``target``.

    The table is sorted to enable file skipping when filtering by symbol. Bar counts by origin go to ``origins``.
    """
    raw_bars = MINUTE_BARS.read(spark, source)
    trade_bars = trades.minute_bars(
        trades.valid_trades(INDEXED_TRADES.read(spark, index))
    )
    with staged(
        bars.repaired_bars(
            raw_bars,
            trade_bars.join(bars.distinct_symbols(raw_bars), "symbol", "left_semi"),
        )
    ) as repaired:
        history = write_table(repaired.orderBy(BAR_KEY), f"{target}/bars")
    origin_counts = write_table(
        history.groupBy("origin").agg(F.count("*").alias("bars")), f"{target}/origins"
    )
    log.info("bars by origin: %s", dict(origin_counts.collect()))
    return history


def repair_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired history with the origin of each bar."""
    target = new_scratch_path(spark, "repaired")
    return repair_bars(
        spark, MINUTE_BARS.path(data_dir), INDEXED_TRADES.path(data_dir), target
    )


def load_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar history parsed from provider responses."""
    history = load_history(
        spark, BAR_RESPONSES.path(data_dir), new_scratch_path(spark, "history")
    )
    return history.select(*BAR_KEY, *VALUES, "pull_id")


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined bars with their validation flags."""
    scratch_dir = new_scratch_path(spark, "validation")
    invalid_bars = quarantine_bars(
        spark,
        MINUTE_BARS.path(data_dir),
        f"{scratch_dir}/quarantine",
        f"{scratch_dir}/sound",
    )
    return invalid_bars.select("pull_id", *BAR_KEY, *FAULT_FLAGS)


def merge_responses_into_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert provider responses into the stored bars and return every bar with its merge outcome."""
    scratch_dir = new_scratch_path(spark, "refresh")
    store_current_bars(spark, MINUTE_BARS.path(data_dir), f"{scratch_dir}/bars")
    changes = refresh_bars(
        spark,
        BAR_RESPONSES.path(data_dir),
        f"{scratch_dir}/bars",
        f"{scratch_dir}/changes",
    )
    refreshed = (
        read_table(spark, f"{scratch_dir}/bars")
        .join(changes, BAR_KEY, "left")
        .fillna({"outcome": "kept"})
    )
    return refreshed.select(*BAR_KEY, *VALUES, "pulled_at", "outcome")


def bar_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each column in the raw bars."""
    return column_profile(MINUTE_BARS.load(spark, data_dir))


def first_bars_per_symbol(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the earliest ``count`` bars for each symbol."""
    earliest = bars.earliest_bars(MINUTE_BARS.load(spark, data_dir), count)
    return earliest.select("symbol", "bar_no", "bar_time", *VALUES)


def bars_on_days_of_month(
    spark: SparkSession, data_dir: str, days: Sequence[int] = (19, 20)
) -> DataFrame:
    """Return close prices and volumes for the given days of each month."""
    filtered_bars = bars.on_days_of_month(
        current_bars(MINUTE_BARS.load(spark, data_dir)), days
    )
    return filtered_bars.select(
        *BAR_KEY, "day_of_month", "hour_of_day", "close_price", "volume"
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of bars that the provider revised between pulls."""
    return bars.revision_history(MINUTE_BARS.load(spark, data_dir))


def missing_minute_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 15 minutes, such as trading halts or missing data."""
    return bars.missing_runs(MINUTE_BARS.load(spark, data_dir))
