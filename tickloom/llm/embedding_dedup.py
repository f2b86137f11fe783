"""Find near-duplicate embeddings with an inverted multi-index and verify them by exact cosine similarity.

Exact duplicates are merged first. Each distinct vector is assigned to one home cell and probes the neighbouring cells
with a higher id, so a pair is compared in at most one cell and counted once. The dense core of an oversized cell
is only counted (see ``crowded_cells``), and the rest is split into tiles of bounded size. Tiles emit link counts and
a spanning forest rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.crowded_cells import (
    CELL_KEYS,
    compute_core_links,
    assign_unresolved_shard_pairs,
    with_zones,
)
from tickloom.llm.multi_index import MultiIndex
from tickloom.llm.vectors import (
    as_matrix,
    is_valid_embedding,
    sample_matrix,
    unit_rows,
    vector_digest,
)
from tickloom.operators.components import component_roots
from tickloom.operators.joins import lookup_join
from tickloom.sources.workspace import Stage, checkpointed, staging

COSINE_THRESHOLD = 0.98
TARGET_RECALL = 0.999
SAMPLE_VECTORS = 50_000
CELL_VECTORS = 128
TILE_VECTORS = 1_000
_SAMPLES_PER_CODEWORD = 10
_LINKS_SCHEMA = "node bigint, links bigint, other bigint"


def _with_space_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` (label and dimension) and, for valid labelled vectors, a 128-bit ``digest``."""
    space = F.struct("label", F.size("embedding").alias("width"))
    digest = F.when(
        is_valid_embedding() & F.col("label").isNotNull(), vector_digest(space)
    )
    return embeddings.select(
        "vec_id", "embedding", space.alias("space"), digest.alias("digest")
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Merge identical vectors into one ``node`` with their count (``copies``) and minimum id (``least``)."""
    return (
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest", "space")
        .agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_probe_cells(
    index: MultiIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nearby_cells = index.cells(
            unit_rows(as_matrix(batch["embedding"], index.width))
        )
        probe_cells = [
            [cell for cell in cells if cell >= cells[0]] for cells in nearby_cells
        ]
        yield batch.append_column("cells", pa.array(probe_cells, pa.list_(pa.int64())))


def _assign_cell_members(
    nodes: DataFrame, index: MultiIndex, tile_vectors: int, stage: Stage
) -> DataFrame:
    """Return one row per vector and probed cell that has a candidate pair, with the cell's number of ``shards``."""
    schema = nodes.withColumn("cells", F.lit(None).cast("array<bigint>")).schema
    probes = stage(nodes.mapInArrow(partial(_find_probe_cells, index), schema))
    probes = probes.select(*nodes.columns, F.posexplode("cells").alias("visit", "cell"))
    cell_stats = probes.groupBy(*CELL_KEYS).agg(
        F.ceil(F.count("*") / tile_vectors).alias("shards"),
        ((F.min("visit") == 0) & (F.count("*") > 1)).alias("busy"),
    )
    members = lookup_join(probes, stage(cell_stats.filter("busy")), CELL_KEYS, "inner")
    return members.select(
        *nodes.columns, "cell", "shards", (F.col("visit") == 0).alias("at_home")
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _verify_tile(threshold: float, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, shard, is_home_cell = (
        tile[name].to_numpy() for name in ("node", "copies", "shard", "at_home")
    )
    unit_vectors = unit_rows(as_matrix(tile["embedding"]))
    rows, columns = (
        np.flatnonzero(shard == tile[side][0].as_py()) for side in ("low", "high")
    )
    matches = (unit_vectors[rows] @ unit_vectors[columns].T >= threshold) & (
        is_home_cell[rows, None] | is_home_cell[columns]
    )
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[np.ix_(rows, columns)] = (
        np.triu(matches, 1) if tile["low"][0] == tile["high"][0] else matches
    )
    adjacency |= adjacency.T
    link_counts = np.einsum("ij,j->i", adjacency, copies)
    return pa.table(
        {
            "node": nodes,
            "links": link_counts,
            "other": nodes[_find_component_roots(adjacency)],
        }
    ).filter(link_counts > 0)


def _find_links(
    members: DataFrame, threshold: float, tile_vectors: int, stage: Stage
) -> DataFrame:
    """Return partial ``links`` counts per ``node``, each with an ``other`` node from the same component.

    Vectors are compared in tiles, one per pair of shards.
    """
    zoned_df = stage(with_zones(members.filter(F.col("shards") > 1), threshold))
    single_shard_df = members.filter(F.col("shards") == 1).withColumns(
        {"shard": F.lit(0), "partner": F.lit(0)}
    )
    sharded_df = single_shard_df.unionByName(
        assign_unresolved_shard_pairs(zoned_df, tile_vectors).drop("zone")
    )
    shard_pair = F.least("shard", "partner").alias("low"), F.greatest(
        "shard", "partner"
    ).alias("high")
    tiles = sharded_df.select(
        *CELL_KEYS, *shard_pair, "shard", "at_home", "node", "copies", "embedding"
    ).groupBy(*CELL_KEYS, "low", "high")
    return stage(
        tiles.applyInArrow(
            lambda tile: _verify_tile(threshold, tile), _LINKS_SCHEMA
        ).union(compute_core_links(zoned_df))
    )


def _summarize_links(nodes: DataFrame, partial_links: DataFrame) -> DataFrame:
    """Return total ``links`` and the component's minimum id (``least``) for each linked or duplicated ``digest``."""
    counts = partial_links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = nodes.join(counts, "node", "left").join(
        component_roots(partial_links.drop("links")), "node", "left"
    )
    link_count = F.zeroifnull("links") + F.col("copies") - 1
    root = F.coalesce("root", "node")
    linked = checkpointed(
        joined.filter(link_count > 0).select(
            "digest", "least", link_count.alias("links"), root.alias("root")
        )
    )
    return lookup_join(
        linked.drop("least"),
        linked.groupBy("root").agg(F.min("least").alias("least")),
        ["root"],
        "inner",
    )


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    target_recall: float = TARGET_RECALL,
    sample_vectors: int = SAMPLE_VECTORS,
    cell_vectors: int = CELL_VECTORS,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Link rows with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its connected component) and
    ``kept`` (whether the row has that id). A row has no links if its label is null or its vector is null, zero, or
    contains a null or non-finite value. Vectors of different dimensions never link. Duplicate rows link with each
    other, a row with a null id is never kept, and other columns are ignored.

    The codebooks are fitted on at most ``sample_vectors`` vectors and sized for about ``cell_vectors`` per cell for
    the most frequent label. ``target_recall`` applies to pairs at the threshold; more similar pairs have higher recall.
    """
    hashed_df = _with_space_and_digest(embeddings)
    nodes = checkpointed(_deduplicate_vectors(hashed_df))
    sample = unit_rows(sample_matrix(nodes.select("embedding"), sample_vectors))
    max_space_size = (
        nodes.groupBy("space").count().agg(F.zeroifnull(F.max("count"))).first()[0]
    )
    n_codewords = (
        min(
            math.isqrt(max_space_size // cell_vectors),
            len(sample) // _SAMPLES_PER_CODEWORD,
        )
        + 1
    )
    index = MultiIndex.fit(sample, n_codewords, threshold, target_recall)
    with staging() as stage:
        members = _assign_cell_members(
            nodes.drop("digest", "least"), index, tile_vectors, stage
        )
        link_summary = _summarize_links(
            nodes, _find_links(members, threshold, tile_vectors, stage)
        )
    component_id = F.coalesce("least", "vec_id").cast("bigint")
    return hashed_df.join(link_summary, "digest", "left").select(
        "vec_id",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
