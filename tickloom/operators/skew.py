"""Hot key detection, so that only skewed keys incur the extra shuffles needed to spread a key across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.numbers import hash_bucket

# A key is hot if its row count exceeds both HOT_SHARE of an average shuffle partition and HOT_ROWS.
# The fraction is small because each window operator in a task buffers all rows for one key.
HOT_SHARE = 0.1
HOT_ROWS = 1 << 13
_BUCKETS_PER_PARTITION = 16


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with non-skewed keys (each fits in a single task) and rows with hot keys.

    Rows are counted eagerly by hash bucket, so the collected counts scale with the number of shuffle partitions
    rather than key cardinality. A key that shares a bucket with a hot key is also treated as hot. All rows for a
    key go to the same output, and null is treated as a regular key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = hash_bucket(num_partitions * _BUCKETS_PER_PARTITION, *keys)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(HOT_SHARE * sum(bucket_sizes.values()) / num_partitions, HOT_ROWS)
    is_hot = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )
    return df.filter(~is_hot), df.filter(is_hot)
