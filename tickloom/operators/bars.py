"""Minute-bar history: deduplication, data quality checks, revision tracking and gap detection.

*Raw* bars are the rows as ingested: the same minute may appear in many pulls, revised or not. *Current* bars
are deduplicated to one row per symbol and minute, so even a busy symbol has at most 1,440 of them a day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    time_bucket,
    time_bucket_start,
    utc_day,
    utc_hour,
)
from tickloom.functions.numbers import null_to_false, nan_to_null
from tickloom.operators.joins import lookup_join
from tickloom.operators.ordered import with_max_before, with_running_count
from tickloom.operators.skew import split_hot_keys
from tickloom.sources.workspace import checkpointed

BAR_KEY = ["symbol", "bar_time"]
SYMBOL_DAY = ["symbol", "bar_day"]
PRICES = ["open_price", "high_price", "low_price", "close_price"]
VALUES = [*PRICES, "volume"]
FAULT_FLAGS = ["has_missing", "bad_price", "bad_range", "bad_volume"]

# Fifteen full days of minute bars, the provider's entire history.
HISTORY_BARS = 21600
PULLS_PER_BLOCK = 1 << 13


def without_nan(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null."""
    return bars.withColumns(
        {name: nan_to_null(name) for name in PRICES if name in bars.columns}
    )


def with_bar_day(bars: DataFrame) -> DataFrame:
    """Add ``bar_day``, the UTC date of the bar."""
    return bars.withColumn("bar_day", utc_day("bar_time"))


def current_bars(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate to the latest pull per symbol and minute, preserving nulls and replacing NaN with null."""
    value_cols = [name for name in raw_bars.columns if name not in BAR_KEY]
    # Aggregating each column separately keeps the aggregation hash-based and allows column pruning.
    return (
        without_nan(raw_bars)
        .groupBy(*BAR_KEY)
        .agg(*[F.max_by(name, "pull_id").alias(name) for name in value_cols])
    )


def priced_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the current bars that have a positive close."""
    return current_bars(raw_bars).filter(F.col("close_price") > 0)


def distinct_symbols(bars: DataFrame) -> DataFrame:
    """Return the distinct symbols."""
    return bars.select("symbol").distinct()


def earliest_bars(raw_bars: DataFrame, limit: int) -> DataFrame:
    """Return each symbol's first ``limit`` current bars, numbered by ``bar_no``.

    These fall within the symbol's first ``limit`` hours with bars, so later rows are dropped before deduplication.
    """
    hour = time_bucket("bar_time", HOUR)
    cutoffs = checkpointed(
        raw_bars.select("symbol", hour.alias("last_hour"))
        .distinct()
        .withColumn(
            "hour_no",
            F.row_number().over(Window.partitionBy("symbol").orderBy("last_hour")),
        )
        .filter(F.col("hour_no") == limit)
    )
    candidates = (
        lookup_join(raw_bars, cutoffs, ["symbol"])
        .filter(~null_to_false(hour > F.col("last_hour")))
        .select(raw_bars.columns)
    )
    bar_no = F.row_number().over(Window.partitionBy("symbol").orderBy("bar_time"))
    return (
        current_bars(candidates)
        .withColumn("bar_no", bar_no)
        .filter(F.col("bar_no") <= limit)
    )


def latest_bars(bars: DataFrame, limit: int = HISTORY_BARS) -> DataFrame:
    """Return each symbol's ``limit`` most recent current bars."""
    ranked = with_running_count(
        bars,
        "place",
        F.lit(True),
        ["symbol"],
        F.desc("bar_time"),
        -time_bucket("bar_time", DAY),
    )
    return ranked.filter(F.col("place") <= limit).drop("place")


def on_days_of_month(bars: DataFrame, days: Sequence[int]) -> DataFrame:
    """Filter bars to the given days of any month, adding ``day_of_month`` and ``hour_of_day``."""
    calendar_cols = {
        "day_of_month": F.dayofmonth(utc_day("bar_time")),
        "hour_of_day": utc_hour("bar_time"),
    }
    return bars.withColumns(calendar_cols).filter(
        F.col("day_of_month").isin(list(days))
    )


def with_fault_flags(raw_bars: DataFrame) -> DataFrame:
    """Add the data quality flags in ``FAULT_FLAGS``, plus ``faulty``, which is true if any of them is set."""
    prices = {name: nan_to_null(name) for name in PRICES}
    null_checks = F.array(
        *[value.isNull() for value in (*prices.values(), F.col("volume"))]
    )
    min_price = F.least(*prices.values())
    max_price = F.greatest(*prices.values())
    flags = {
        "has_missing": F.array_contains(null_checks, True),
        "bad_price": null_to_false(min_price <= 0),
        "bad_range": null_to_false(
            (max_price > prices["high_price"]) | (min_price < prices["low_price"])
        ),
        "bad_volume": null_to_false(F.col("volume") < 0),
    }
    return raw_bars.withColumns(flags).withColumn("faulty", F.greatest(*FAULT_FLAGS))


def repaired_bars(raw_bars: DataFrame, trade_bars: DataFrame) -> DataFrame:
    """Take each bar from its latest valid pull, falling back to ``trade_bars``, and record its ``origin``.

    Volume is never taken from trades, since the feed covers only part of the market.
    """
    valid_pull_id = F.when(~F.col("faulty"), F.col("pull_id"))
    latest_valid = [
        F.max_by(name, valid_pull_id).alias(name) for name in (*VALUES, "pull_id")
    ]
    bars = (
        with_fault_flags(raw_bars)
        .groupBy(*BAR_KEY)
        .agg(*latest_valid, F.max("pull_id").alias("latest_pull"))
    )
    origin = (
        F.when(F.col("pull_id") == F.col("latest_pull"), "latest_pull")
        .when(F.col("pull_id").isNotNull(), "earlier_pull")
        .when(F.col("traded").isNotNull(), "trades")
        .otherwise("unrepaired")
    )
    joined = bars.join(
        trade_bars.select(*BAR_KEY, F.struct(*PRICES).alias("traded")), BAR_KEY, "full"
    )
    prices = [F.coalesce(name, f"traded.{name}").alias(name) for name in PRICES]
    return joined.select(*BAR_KEY, *prices, "volume", "pull_id", origin.alias("origin"))


def merge_outcomes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` current bars into ``stored``. A stored bar is replaced only by one pulled later.

    ``outcome`` is ``inserted``, ``updated`` (replaced with different values), ``confirmed`` (replaced with the
    same values) or ``kept`` (the stored bar is retained).
    """

    def pack_as_struct(bars: DataFrame, name: str) -> DataFrame:
        return bars.select(
            *BAR_KEY,
            F.struct("pull_id", "pulled_at", F.struct(*VALUES).alias("values")).alias(
                name
            ),
        )

    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(~null_to_false(new["pulled_at"] > old["pulled_at"]), "kept")
        .when(new["values"] == old["values"], "confirmed")
        .otherwise("updated")
    )
    return (
        pack_as_struct(stored, "old")
        .join(pack_as_struct(incoming, "new"), BAR_KEY, "full")
        .withColumn("outcome", outcome)
        .withColumn("bar", F.when(F.col("outcome") == "kept", old).otherwise(new))
        .select(*BAR_KEY, "bar.pull_id", "bar.pulled_at", "bar.values.*", "outcome")
    )


def _is_revised(
    apply_window: Callable[[Column], Column] = lambda aggregate: aggregate,
) -> Column:
    """Build an aggregate that is true if a bar's pulls differ. Pass ``apply_window`` to evaluate it over a window."""
    values_differ = [
        apply_window(F.min(name)) < apply_window(F.max(name)) for name in VALUES
    ]
    partly_null = [
        apply_window(F.count(name)).between(1, apply_window(F.count("*")) - 1)
        for name in VALUES
    ]
    return F.greatest(*values_differ, *partly_null)


def _pulls_of_revised_bars(raw_bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct pulls of the few revised bars, split into regular keys and hot keys.

    Regular keys are shuffled and sorted once, and versioning reuses that partitioning and order. Hot keys stay
    distributed across tasks. Rows with a null symbol or time are dropped.
    """
    pulls = (
        without_nan(raw_bars)
        .select(*BAR_KEY, "pull_id", *VALUES)
        .dropna(subset=BAR_KEY)
    )
    regular_pulls, hot_pulls = split_hot_keys(pulls, BAR_KEY)
    pull_window = Window.partitionBy(*BAR_KEY).orderBy("pull_id", *VALUES)
    unbounded_window = pull_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular_pulls = (
        regular_pulls.withColumn(
            "revised", _is_revised(lambda aggregate: aggregate.over(unbounded_window))
        )
        .filter("revised")
        .withColumn(
            "is_copy", F.row_number().over(pull_window) > F.rank().over(pull_window)
        )
        .filter(~F.col("is_copy"))
        .drop("revised", "is_copy")
    )
    revised_keys = checkpointed(
        hot_pulls.groupBy(*BAR_KEY)
        .agg(_is_revised().alias("revised"))
        .filter("revised")
    )
    return (
        regular_pulls,
        lookup_join(hot_pulls, revised_keys, BAR_KEY, "left_semi").distinct(),
    )


def _versions(pulls: DataFrame, block: Column | None) -> DataFrame:
    """Collapse each run of a bar's distinct ``pulls`` with identical ``values`` into one numbered version."""
    pull_id = F.col("pull_id")
    packed = pulls.select(*BAR_KEY, pull_id, F.struct(*VALUES).alias("values"))
    lagged = with_max_before(
        packed, "before", F.struct(pull_id, "values"), BAR_KEY, ["pull_id"], block
    )
    if block is not None:
        # Checkpoint because the block-wise running count reads its input twice.
        lagged = checkpointed(lagged)
    has_changed = ~F.col("values").eqNullSafe(F.col("before.values"))
    return (
        with_running_count(lagged, "version_no", has_changed, BAR_KEY, pull_id, block)
        .groupBy(*BAR_KEY, "version_no", "values")
        .agg(F.min(pull_id).alias("from_pull_id"), F.count("*").alias("pulls"))
    )


def revision_history(raw_bars: DataFrame) -> DataFrame:
    """Return every version of each revised bar, with the range of pulls in which it was current (SCD Type 2)."""
    version_no = F.col("version_no")
    block = F.floor(F.col("pull_id") / PULLS_PER_BLOCK)
    regular_pulls, hot_pulls = _pulls_of_revised_bars(raw_bars)
    versions = checkpointed(
        _versions(regular_pulls, block=None).unionByName(_versions(hot_pulls, block))
    )
    ends = versions.select(
        *BAR_KEY,
        (version_no - 1).alias("version_no"),
        F.col("from_pull_id").alias("until_pull_id"),
    )
    return versions.join(ends, [*BAR_KEY, "version_no"], "left").select(
        *BAR_KEY,
        version_no.cast("int"),
        "values.*",
        "from_pull_id",
        "until_pull_id",
        "pulls",
    )


def _count_full_bins(
    first_minute: Column, last_minute: Column, bin_minutes: int
) -> Column:
    """Count the clock-aligned bins fully contained in an inclusive range of minutes."""
    return F.greatest(
        F.floor((last_minute + 1) / bin_minutes) - F.ceil(first_minute / bin_minutes),
        F.lit(0),
    )


def missing_runs(raw_bars: DataFrame, min_minutes: int = QUARTER_HOUR) -> DataFrame:
    """Find gaps of at least ``min_minutes`` between consecutive bars of the same symbol and day."""
    minute = time_bucket("bar_time", 1)
    # A qualifying gap cannot fall between bars in one `min_minutes` bucket, so keep only its first and last bar.
    bucket_bounds = (
        with_bar_day(raw_bars)
        .groupBy(*SYMBOL_DAY, time_bucket("bar_time", min_minutes))
        .agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
    )
    gaps = bucket_bounds.select(
        "symbol",
        (
            F.lag("last").over(Window.partitionBy(*SYMBOL_DAY).orderBy("first")) + 1
        ).alias("start"),
        (F.col("first") - 1).alias("end"),
    )
    start, end = F.col("start"), F.col("end")
    return gaps.select(
        "symbol",
        time_bucket_start(start, 1).alias("gap_start"),
        time_bucket_start(end, 1).alias("gap_end"),
        (end - start + 1).cast("int").alias("missing_minutes"),
        _count_full_bins(start, end, QUARTER_HOUR).cast("int").alias("empty_bins"),
    ).filter(F.col("missing_minutes") >= min_minutes)
