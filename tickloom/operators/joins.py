"""Skew-tolerant joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import HOUR, time_bucket

# Maximum Bloom filter size in 64-bit words. Bounds the broadcast size regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, which must have one row per join key and matching key types.

    Adaptive query execution splits a skewed partition only if the join does not share its shuffles, and Spark
    would share them with an adjacent aggregation on the same keys. Adding the keys' hash to the join keys
    prevents that. A lookup table that turns out to be small is still broadcast.
    """
    key_hash = {"_key_hash": F.xxhash64(*keys)}
    joined = df.withColumns(key_hash).join(
        lookup_df.withColumns(key_hash), [*key_hash, *keys], how
    )
    return joined.drop(*key_hash)


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(F.struct(*keys).alias("_known"))
    return left.join(right_keys, F.struct(*keys) == F.col("_known"), how)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, treating nulls as equal."""
    return _filter_by_keys(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, treating nulls as equal."""
    return _filter_by_keys(left, right, keys, "left_anti")


def bloom_prefilter(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return a superset of ``null_safe_semi_join`` using a Bloom filter, without shuffling ``left``.

    Use this to prune wide rows before an exact join. The false positive rate is under 1%, and rises once
    ``right`` has more than ``4 * max_words`` rows. ``right`` is scanned twice.
    """
    num_words = min(right.count() // _KEYS_PER_WORD + 1, max_words)
    word_index = F.pmod(F.xxhash64(*keys), F.lit(num_words))
    bit_positions = (
        F.pmod(F.xxhash64(*keys, F.lit(salt)), F.lit(64)).cast("int")
        for salt in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = right.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    return left.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _minute_bit(time_col: str) -> Column:
    """Return a single-bit mask for a timestamp: bit 0 if it precedes ``_hour``, else bit 1-60 for its minute."""
    position = F.greatest(
        time_bucket(time_col, 1) - F.col("_hour") * HOUR + 1, F.lit(0)
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def _latest_before_hour(
    key_hours: DataFrame, history: DataFrame, key: str
) -> DataFrame:
    """Return the latest ``history`` row from an earlier hour for each key and ``_hour`` in ``key_hours``."""
    value_cols = history.drop(key, "_hour").columns
    hourly_last = history.groupBy(key, "_hour").agg(
        *[F.max_by(name, "known_at").alias(name) for name in value_cols]
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_last.unionByName(key_hours, allowMissingColumns=True)
        .withColumn(
            "_carried",
            F.max_by(F.struct(*value_cols), "known_at").over(preceding_window),
        )
        .filter(F.col("known_at").isNull() & F.col("_carried").isNotNull())
        .select(key, "_hour", "_carried.*")
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    key_hours: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key with ``known_at`` at or before ``time_col``.

    ``history`` must have at most one row per key and whole minute. It is packed into one row per key and hour,
    holding the entries in effect during that hour and a bitmask of their start minutes. Each row of ``df`` joins
    to one packed row and finds its entry by bit count, which avoids both join fan-out and sorting by time.
    If the distinct keys and hour buckets of ``df`` are already known, pass them as ``key_hours`` to save a scan.
    """
    value_cols = history.drop(key, "known_at").columns
    df = df.withColumn("_hour", time_bucket(time_col, HOUR))
    # A non-nullable hour stops Spark inferring a null filter, so both uses of `history` share its shuffles.
    history = history.withColumn("_hour", F.zeroifnull(time_bucket("known_at", HOUR)))
    key_hours = (
        df.select(key, "_hour").distinct()
        if key_hours is None
        else key_hours.toDF(key, "_hour")
    )
    forward_filled = _latest_before_hour(key_hours, history, key)
    hourly_history = (
        history.unionByName(forward_filled)
        .groupBy(key, "_hour")
        .agg(
            F.sort_array(F.collect_list(F.struct("known_at", *value_cols))).alias(
                "_entries"
            ),
            F.bit_or(_minute_bit("known_at")).alias("_minutes"),
        )
    )
    num_known_entries = F.bit_count(
        F.col("_minutes").bitwiseAND(2 * _minute_bit(time_col) - 1)
    )
    latest = F.get("_entries", num_known_entries - 1)
    joined = lookup_join(df, hourly_history, [key, "_hour"]).withColumns(
        {name: latest[name] for name in value_cols}
    )
    return joined.drop("_hour", "_entries", "_minutes")
