"""Approximate nearest neighbour search by inner product, using multiple space-filling curves.

On each curve, vector and query keys are range-partitioned and split into equal-sized blocks. Each query is scored
against a window of blocks around its own, and the top hits from all its windows are merged. The required window
size depends on the data, so it is estimated: a sample of queries is answered by brute force, and the smallest
window that meets the target recall is used. Unstructured vectors need windows that cover much of the table;
clustered vectors need only a few blocks. Duplicate query vectors are searched only once.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import list_array, run_start_mask, ragged_indices
from tickloom.llm.frames import bounded_sample, with_position
from tickloom.llm.hilbert import Curves
from tickloom.llm.vectors import (
    as_matrix,
    is_valid_embedding,
    sample_matrix,
    vector_digest,
)
from tickloom.sources.workspace import checkpointed, staging

NUM_NEIGHBOURS = 20
NUM_CURVES = 6
TARGET_RECALL = 0.97
BLOCK_VECTORS = 1_024
SAMPLE_VECTORS = 10_000
TRIAL_QUERIES = 256
# Maximum number of vector blocks per tile. A task scores those vectors against roughly as many queries.
_TILE_BLOCKS = 16
_TILE_KEYS = ["curve", "run", "shard"]
_POINT_KEYS = ["row", "asks"]
_SCORE_BATCH_SIZE = 1 << 20
_HITS_SCHEMA = (
    "query bigint, rows array<bigint>, ids array<bigint>, scores array<double>"
)

_log = logging.getLogger(__name__)


def _select_top_k_hits(k: int, query: np.ndarray, *hits: np.ndarray) -> pa.RecordBatch:
    """Group flat (row, id, score) hits into one record per query with its top ``k`` distinct rows in rank order."""
    row, vec_id, score = hits
    order = np.lexsort((row, vec_id, -score, query))
    order = order[run_start_mask(query[order], row[order])]
    rank = ragged_indices(
        np.diff(np.flatnonzero(run_start_mask(query[order])), append=len(order))
    )[1]
    order, group_starts = order[rank < k], np.flatnonzero(rank[rank < k] == 0)
    hit_lists = [
        list_array(values[order], np.append(group_starts, len(order)))
        for values in hits
    ]
    return pa.record_batch(
        [query[order[group_starts]], *hit_lists], ["query", "rows", "ids", "scores"]
    )


def _score_queries(
    k: int, queries: pa.Table, vectors: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits among vectors of the same dimension.

    Matrix multiplication rounds differently across tiles, so it is only used to shortlist candidates. Final scores
    are summed in component order so that identical vectors tie exactly.
    """
    for dim in np.intersect1d(queries["width"], vectors["width"]):
        tables = [
            table.filter(table["width"].to_numpy() == dim)
            for table in (queries, vectors)
        ]
        query_matrix, vector_matrix = (
            as_matrix(table["embedding"]).T.copy() for table in tables
        )
        query = tables[0]["row"].to_numpy()
        row = tables[1]["row"].to_numpy()
        vec_id = tables[1]["vec_id"].to_numpy()
        tolerance = (
            dim * 1e-15 * np.abs(query_matrix).sum(axis=0) * np.abs(vector_matrix).max()
        )
        batch_size = max(1, _SCORE_BATCH_SIZE // len(row))
        kth = max(0, len(row) - k)
        for start in range(0, len(query), batch_size):
            approx_scores = (
                query_matrix[:, start : start + batch_size].T @ vector_matrix
            )
            threshold = (
                np.partition(approx_scores, kth, axis=1)[:, kth]
                - tolerance[start : start + batch_size]
            )
            query_idx, vector_idx = np.nonzero(approx_scores >= threshold[:, None])
            query_idx += start
            exact_scores = sum(
                q[query_idx] * v[vector_idx]
                for q, v in zip(query_matrix, vector_matrix)
            )
            yield _select_top_k_hits(
                k, query[query_idx], row[vector_idx], vec_id[vector_idx], exact_scores
            )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge each query's hit lists into its top ``k``, buffering only the current query's hits between batches."""

    def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            query, *hit_lists = pa.concat_batches(
                [*(rows.cast(batch.schema) for rows in pending), batch]
            ).columns
            parent_idx = ragged_indices(hit_lists[0].value_lengths().to_numpy())[0]
            flat_hits = (values.flatten().to_numpy() for values in hit_lists)
            top_hits = _select_top_k_hits(k, query.to_numpy()[parent_idx], *flat_hits)
            yield top_hits[:-1]
            pending = [top_hits[-1:]]
        yield from pending

    return (
        hits.repartition("query")
        .sortWithinPartitions("query")
        .mapInArrow(merge_sorted, _HITS_SCHEMA)
    )


def _build_search_points(vectors: DataFrame, k: int) -> DataFrame:
    """Return the top-``k`` candidate rows, plus one row per distinct query vector, flagged by ``asks``.

    Duplicate vectors tie and ties are broken by id, so only the first ``k`` copies can appear in any result.
    """
    copy_no = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id", "row"))
    candidates = (
        vectors.withColumn("copy_no", copy_no)
        .filter(F.col("copy_no") <= k)
        .withColumn("asks", F.lit(False))
    )
    return candidates.union(
        vectors.filter("asks").withColumn("copy_no", copy_no).filter("copy_no = 1")
    ).drop("copy_no")


def _assign_curve_blocks(
    points: DataFrame, curves: Curves, block_vectors: int
) -> DataFrame:
    """Assign each point a ``block`` on every ``curve``. Embeddings are not shuffled; equal keys can span blocks."""

    @F.arrow_udf("array<bigint>")
    def compute_keys(embeddings: pa.Array, is_query: pa.Array) -> pa.Array:
        matrix = curves.keys(
            as_matrix(embeddings, curves.width), is_query.to_numpy(zero_copy_only=False)
        )
        return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    keyed = points.withColumn(
        "keys", compute_keys.asNondeterministic()("embedding", "asks")
    )
    keyed = keyed.select(
        *_POINT_KEYS, "vec_id", "width", F.posexplode("keys").alias("curve", "key")
    )
    ordered = with_position(
        keyed, ["curve", "width", "key", "vec_id", *_POINT_KEYS], checkpointed
    )
    block = F.floor(
        (F.col("position") - F.col("curve").cast("bigint") * points.count())
        / block_vectors
    )
    return ordered.select(*_POINT_KEYS, "curve", block.alias("block"))


def _estimate_window_radius(
    points: DataFrame, assigned: DataFrame, k: int, recall: float, trial_queries: int
) -> int:
    """Return the smallest window radius, in blocks, that achieves ``recall`` on a sample of queries."""
    query_sample = bounded_sample(
        points.filter("asks"), trial_queries, "vec_id"
    ).toArrow()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_queries(k, query_sample, pa.table(batch))

    top_hits = _merge_top_k(
        points.filter(~F.col("asks")).mapInArrow(score_batches, _HITS_SCHEMA), k
    )
    true_pairs = [
        (query, row)
        for query, row in top_hits.select("query", F.explode("rows")).collect()
        if query != row
    ]
    if not true_pairs:
        return 1
    row_ids = points.sparkSession.createDataFrame(
        pa.table({"row": np.unique(true_pairs)})
    )
    blocks = assigned.join(F.broadcast(row_ids), "row").groupBy("asks", "row")
    blocks = blocks.agg(
        F.array_sort(F.collect_list(F.struct("curve", "block")))["block"]
    )
    block_map = {
        (is_query, row): np.array(curve_blocks)
        for is_query, row, curve_blocks in blocks.collect()
    }
    distances = np.array(
        [
            np.abs(block_map[True, query] - block_map[False, row]).min()
            for query, row in true_pairs
        ]
    )
    radius = max(1, int(np.quantile(distances, recall, method="higher")))
    _log.info(
        "windows of %d blocks either way hold %.3f of the true neighbours",
        radius,
        (distances <= radius).mean(),
    )
    return radius


def build_window_tiles(
    assigned: DataFrame, reach: int, block_vectors: int
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and the vectors assigned to each tile.

    A tile pairs a ``run`` of blocks with a ``shard`` of the queries within ``reach`` blocks of it. Windows are
    rounded up to whole runs. Vectors are replicated only if some run has more queries than fit in one tile.
    """
    max_block = assigned.agg(F.zeroifnull(F.max("block"))).first()[0]
    blocks_per_run = min(_TILE_BLOCKS, -(-reach // 2))

    def run_at(offset: int) -> Column:
        return F.floor(
            F.least(F.greatest(F.col("block") + offset, F.lit(0)), F.lit(max_block))
            / blocks_per_run
        )

    queries = assigned.filter("asks").withColumn(
        "run", F.explode(F.sequence(run_at(-reach), run_at(reach)))
    )
    max_run_queries = (
        queries.groupBy("curve", "run").count().agg(F.max("count")).first()[0] or 1
    )
    num_shards = F.lit(-(-max_run_queries // (_TILE_BLOCKS * block_vectors)))
    vectors = assigned.filter(~F.col("asks")).withColumn("run", run_at(0))
    return (
        queries.withColumn("shard", F.pmod(F.hash("row"), num_shards)),
        vectors.withColumn("shard", F.explode(F.sequence(F.lit(0), num_shards - 1))),
    )


def _search_tiles(
    points: DataFrame, queries: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` hits across its tiles. Only this step shuffles embeddings for every curve."""

    def group_by_tile(members: DataFrame) -> GroupedData:
        joined = members.join(points, _POINT_KEYS).select(
            *_TILE_KEYS, "row", "vec_id", "width", "embedding"
        )
        # Both sides of the cogroup share lineage, so re-alias the columns to avoid ambiguous references.
        return joined.toDF(*joined.columns).groupBy(*_TILE_KEYS)

    def score_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        empty_batch = _select_top_k_hits(k, *[np.zeros(0, np.int64)] * 3, np.zeros(0))
        return pa.Table.from_batches(
            [empty_batch, *_score_queries(k, tile_queries, tile_vectors)]
        )

    return _merge_top_k(
        group_by_tile(queries)
        .cogroup(group_by_tile(vectors))
        .applyInArrow(score_tile, _HITS_SCHEMA),
        k,
    )


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = NUM_NEIGHBOURS,
    num_curves: int = NUM_CURVES,
    target_recall: float = TARGET_RECALL,
    block_vectors: int = BLOCK_VECTORS,
    sample_vectors: int = SAMPLE_VECTORS,
    trial_queries: int = TRIAL_QUERIES,
) -> DataFrame:
    """Find the approximate top ``k`` other rows by inner product for each row matching ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller id. Rows are
    excluded if their id is null or their vector is null, zero, or has a null or non-finite component. Only vectors
    of the same dimension are compared. Duplicate rows are candidates for each other, and other columns are ignored.

    The curves are fitted on at most ``sample_vectors`` vectors, and the window radius is estimated from at most
    ``trial_queries`` queries, each scored against all rows. Every row is indexed.
    """
    valid_df = embeddings.filter(
        is_valid_embedding() & F.col("vec_id").isNotNull()
    ).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint"),
        "embedding",
        F.size("embedding").alias("width"),
        vector_digest().alias("digest"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    # Search for k + 1 hits because the results can include the query's own row.
    with staging() as stage:
        vectors = stage(valid_df)
        points = checkpointed(_build_search_points(vectors, k + 1))
        unique_queries = points.filter("asks").select(
            "digest", F.col("row").alias("query")
        )
        query_rows = checkpointed(
            vectors.filter("asks")
            .join(unique_queries, "digest")
            .select("query", "row", "vec_id")
        )
    curves = Curves.fit(
        sample_matrix(points.select("vec_id", "embedding"), sample_vectors), num_curves
    )
    assigned = _assign_curve_blocks(points, curves, block_vectors)
    radius = _estimate_window_radius(
        points, assigned, k + 1, target_recall, trial_queries
    )
    non_self_hits = F.filter(
        F.arrays_zip("rows", "ids", "scores"), lambda hit: hit["rows"] != F.col("row")
    )
    hits = query_rows.join(
        _search_tiles(
            points, *build_window_tiles(assigned, radius, block_vectors), k + 1
        ),
        "query",
    )
    ranked = hits.select(
        F.col("vec_id").alias("query_id"), F.posexplode(F.slice(non_self_hits, 1, k))
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
    )
