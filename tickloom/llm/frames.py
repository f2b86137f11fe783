"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import CHUNK_BYTES, chunk_slices
from tickloom.sources.workspace import Stage

# `monotonically_increasing_id` stores the row index in this many low bits and the partition id in the upper bits.
_ROW_INDEX_BITS = 33


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return a SHA-256 digest that identifies a document's text, since ``doc_id`` may be null or duplicated."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the columns as an Arrow UDF, in chunks of about ``limit`` bytes of whole texts."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for chunk in chunk_slices(columns[0], limit):
                yield func(*(column[chunk] for column in columns))

    arguments = F.struct(
        *(column.alias(f"_{i}") for i, column in enumerate((text, *extra_columns)))
    )
    # Mark the UDF nondeterministic so Spark does not inline it into filters on its result and evaluate it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()(arguments)


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``keys`` (or all columns), so partitioning does not affect the result."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*keys or df.columns), 1) / float(
        1 << 63
    )
    # Every task sends its top rows to a single partition, so first filter out rows very unlikely to be selected.
    candidates = df.withColumn("_draw", hash_fraction).filter(
        F.col("_draw") * df.count() <= 2 * limit + 100
    )
    return candidates.orderBy("_draw").limit(limit).drop("_draw")


def with_position(
    df: DataFrame, order_by: list[Column | str], stage: Stage
) -> DataFrame:
    """Add a global zero-based ``position`` using a range-partitioned sort and one broadcast offset per partition."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = stage(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(
        "_range", F.shiftright("position", _ROW_INDEX_BITS)
    )
    sizes = sorted(indexed_df.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in sizes), initial=0)
    offsets = {
        partition_id: start - (partition_id << _ROW_INDEX_BITS)
        for (partition_id, _), start in zip(sizes, starts)
    }
    offset_table = pa.table(
        {
            "_range": pa.array(offsets, pa.int64()),
            "_shift": pa.array(offsets.values(), pa.int64()),
        }
    )
    joined_df = indexed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offset_table)), "_range"
    )
    return joined_df.withColumn("position", F.col("position") + F.col("_shift")).drop(
        "_range", "_shift"
    )
