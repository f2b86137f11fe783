"""Handle skewed index cells that are too large for one task to verify, such as large clusters of near-duplicates.

Angles obey the triangle inequality, so each vector is assigned to one of three zones by its angle to the cell centre.
*Core* vectors lie within half the threshold angle, so they all link with each other and only need to be counted.
*Rim* vectors are close enough that they may link with the core, while *far* vectors are not. A dense cluster
therefore takes linear time and produces the same links as an all-pairs comparison.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.vectors import as_matrix, unit_rows
from tickloom.operators.joins import lookup_join

CELL_KEYS = ["space", "cell"]
_ZONES = ("core", "rim", "far")
# Well above the rounding error of a cosine. Vectors within this margin of a zone boundary are assigned to the rim.
_MARGIN = 1e-9


def _compute_cell_centres(members: DataFrame) -> DataFrame:
    """Estimate each cell's centre as the median direction of one shard.

    Any centre gives correct results, but the median falls within the majority cluster if there is one.
    """

    def compute_median(sample: pa.Table) -> pa.Table:
        centre = np.median(unit_rows(as_matrix(sample["embedding"])), axis=0)
        return sample.select(CELL_KEYS)[:1].append_column(
            "centre", pa.array([centre], pa.list_(pa.float64()))
        )

    sample = members.filter(F.pmod(F.xxhash64("node"), "shards") == 0).select(
        *CELL_KEYS, "embedding"
    )
    schema = sample.select(
        *CELL_KEYS, F.lit(None).cast("array<double>").alias("centre")
    ).schema
    return sample.groupBy(*CELL_KEYS).applyInArrow(compute_median, schema)


def with_zones(members: DataFrame, threshold: float) -> DataFrame:
    """Add each member's ``zone`` for the given cosine ``threshold``. Cells with an empty sample are entirely rim."""

    @F.arrow_udf("double")
    def cosine_similarity(embeddings: pa.Array, centres: pa.Array) -> pa.Array:
        dim = int(embeddings.value_lengths().to_numpy().max())
        unit_vectors, unit_centres = (
            unit_rows(as_matrix(vectors, dim)) for vectors in (embeddings, centres)
        )
        return pa.array(
            (unit_vectors * unit_centres).sum(axis=1),
            mask=centres.is_null().to_numpy(zero_copy_only=False),
        )

    angle = math.acos(threshold)
    similarity = F.col("nearness")
    zone = (
        F.when(similarity > math.cos(angle / 2) + _MARGIN, "core")
        .when(similarity < math.cos(min(math.pi, angle * 3 / 2)) - _MARGIN, "far")
        .otherwise("rim")
    )
    scored = lookup_join(members, _compute_cell_centres(members), CELL_KEYS).withColumn(
        "nearness", cosine_similarity("embedding", "centre")
    )
    return scored.select(*members.columns, zone.alias("zone"))


def compute_core_links(zoned_df: DataFrame) -> DataFrame:
    """Count each core ``node``'s ``links`` within the core and pick one ``other`` node to connect it to.

    Pairs in which both vectors only probe this cell are skipped, since they are compared in the home cell of one
    of them.
    """
    core = zoned_df.filter(F.col("zone") == "core")
    is_home_cell = F.col("at_home")
    totals = core.groupBy(*CELL_KEYS).agg(
        F.sum("copies").alias("present"),
        F.sum(F.when(is_home_cell, F.col("copies"))).alias("resident"),
        F.min(F.when(is_home_cell, F.col("node"))).alias("other"),
    )
    link_count = F.when(is_home_cell, F.col("present") - F.col("copies")).otherwise(
        F.col("resident")
    )
    return (
        lookup_join(core, totals, CELL_KEYS, "inner")
        .filter(link_count > 0)
        .select("node", link_count.alias("links"), "other")
    )


def assign_unresolved_shard_pairs(zoned_df: DataFrame, tile_vectors: int) -> DataFrame:
    """Assign each member a ``shard`` and emit one row per ``partner`` shard that zones alone cannot resolve.

    A cell's shards are numbered from the core outwards, and each holds vectors from a single zone.
    """

    def select_by_zone(*values: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("zone") == zone, value)
                for zone, value in zip(_ZONES, values)
            )
        )

    shard_counts = (
        F.ceil(F.count_if(F.col("zone") == zone) / tile_vectors).alias(zone)
        for zone in _ZONES
    )
    core, rim, far = map(F.col, _ZONES)
    shard = select_by_zone(F.lit(0), core, core + rim) + F.pmod(
        F.xxhash64("node"), select_by_zone(core, rim, far)
    )
    start = select_by_zone(core, F.lit(0), core)
    stop = core + rim + select_by_zone(F.lit(0), far, far)
    members = lookup_join(
        zoned_df, zoned_df.groupBy(*CELL_KEYS).agg(*shard_counts), CELL_KEYS, "inner"
    ).filter(start < stop)
    return members.select(
        *zoned_df.columns,
        shard.alias("shard"),
        F.explode(F.sequence(start, stop - 1)).alias("partner")
    )
