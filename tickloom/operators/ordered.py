"""Window operations over ordered series that avoid processing a whole series in one task.

A window over a symbol or a topic partition would send all rows of a hot key to a single task. These
operators split each series into ordered blocks, process the blocks in parallel, and exchange only one
summary row per block, or a short overlap. Rows must be unique by their key and order columns, which
bounds the size of a block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def rows_before(keys: Sequence[Column | str], *order: Column | str) -> WindowSpec:
    """Return a window over all preceding rows with the same keys."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_max_before(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over all preceding rows with the same keys.

    ``block`` must be non-decreasing in ``order``. If ``value`` is a struct that starts with the order columns,
    the result is the previous row. For series known to be short, pass ``block=None`` to use a single shuffle.
    """
    if block is None:
        return df.withColumn(name, F.max(value).over(rows_before(keys, *order)))
    block_keys = [*keys, "_block"]
    # Both uses of `blocked` share one scan and one shuffle only if their optimised plans match. A non-nullable
    # block stops Catalyst from inferring a null filter, and the whole row in `max_by` prevents column pruning.
    blocked = df.withColumns(
        {"_block": F.zeroifnull(block), "_value": value}
    ).repartition(*block_keys)
    block_maxima = blocked.groupBy(*block_keys).agg(
        F.max_by(F.struct("*"), "_value")["_value"].alias("_value")
    )
    prefix_maxima = block_maxima.select(
        *block_keys, F.max("_value").over(rows_before(keys, "_block")).alias("_carried")
    )
    return (
        blocked.join(prefix_maxima, block_keys)
        .withColumn(
            name,
            F.greatest(
                "_carried", F.max("_value").over(rows_before(block_keys, *order))
            ),
        )
        .select(*df.columns, name)
    )


def with_running_count(
    df: DataFrame,
    name: str,
    condition: Column,
    keys: Sequence[str],
    order: Column,
    block: Column | None,
) -> DataFrame:
    """Add column ``name`` with the running count per key of rows matching ``condition``, including the current row.

    ``block`` must be non-decreasing in ``order``. For series known to be short, pass ``block=None``.
    """
    if block is None:
        return df.withColumn(
            name, F.count_if(condition).over(Window.partitionBy(*keys).orderBy(order))
        )
    block_keys = [*keys, "_block"]
    blocked = df.withColumn("_block", F.zeroifnull(block))
    block_counts = blocked.groupBy(*block_keys).agg(
        F.count_if(condition).alias("_count")
    )
    offsets = block_counts.select(
        *block_keys, F.sum("_count").over(rows_before(keys, "_block")).alias("_carried")
    )
    local_count = F.count_if(condition).over(
        Window.partitionBy(*block_keys).orderBy(order)
    )
    return blocked.join(offsets, block_keys).select(
        *df.columns, (F.zeroifnull("_carried") + local_count).alias(name)
    )


def in_overlapping_blocks(
    df: DataFrame, position: Column, width: int, reach: int
) -> DataFrame:
    """Assign each row a ``block`` of ``width`` positions and copy each block's last ``reach`` positions into the next.

    A window over a block can then look back up to ``reach`` positions. The copied rows are flagged as
    ``borrowed`` and should be dropped afterwards.
    """
    if not 0 <= reach <= width:
        raise ValueError(f"cannot look back {reach} positions in blocks of {width}")
    block_ids = F.sequence(
        F.floor(position / width), F.floor((position + reach) / width)
    )
    exploded = df.select("*", F.posexplode(block_ids).alias("borrowed", "block"))
    return exploded.withColumn("borrowed", F.col("borrowed") > 0)
