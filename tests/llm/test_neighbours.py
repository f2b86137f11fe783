import logging
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_embeddings_df,
    read_table_rows,
    normalize_rows,
    with_conflicting_columns,
)
from tickloom.llm.hilbert import hilbert_keys
from tickloom.llm.neighbours import nearest_neighbours, build_window_tiles
from tickloom.llm.queries import nearest_embeddings


def validate_and_compute_recall(results, vectors, k):
    """Assert that ranks and scores are correct and return recall@k, using every 20th row as a query."""
    hits = 0
    for query_id in range(0, len(vectors), 20):
        neighbours = sorted(row for row in results if row.query_id == query_id)
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[row.vec_id for row in neighbours]], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k].tolist())
        )
    return hits / len(results)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    ("noise", "lengths", "widest"), [(0.1, 1.05, 10), (5.0, 3.0, 100)]
)
def test_window_size_adapts_to_recall_target(spark, caplog, noise, lengths, widest):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 24))[
        rng.integers(100, size=4_000)
    ] + noise * rng.normal(size=(4_000, 24))
    vectors *= rng.uniform(1, lengths, (4_000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    embeddings_df = create_embeddings_df(
        spark,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())],
    )
    with caplog.at_level(logging.INFO, "tickloom.llm.neighbours"):
        neighbours_df = nearest_neighbours(
            embeddings_df,
            F.col("vec_id") % 20 == 0,
            10,
            block_vectors=42,
            trial_queries=60,
        )
    assert validate_and_compute_recall(neighbours_df.collect(), vectors, 10) >= 0.9
    assert caplog.records[-1].args[0] <= widest


@pytest.mark.parametrize(("every", "copies"), [(20, 1), (2, 7)])
def test_tiles_cover_each_window_once_and_replicate_vectors_only_for_many_queries(
    spark, every, copies
):
    blocks_df = spark.range(1_200).selectExpr(
        "id AS row", f"id % {every} = 0 AS asks", "0 AS curve", "id div 4 AS block"
    )
    queries_pdf, vectors_pdf = (
        df.toArrow().to_pandas()
        for df in build_window_tiles(blocks_df, reach=100, block_vectors=4)
    )
    assert set(vectors_pdf.row.value_counts()) == {copies}
    pairs_pdf = queries_pdf.merge(vectors_pdf, on=["run", "shard"])
    assert not pairs_pdf.duplicated(["row_x", "row_y"]).any()
    block_offsets = np.subtract.outer(
        queries_pdf.row.unique() // 4, vectors_pdf.row.unique() // 4
    )
    assert ((pairs_pdf.block_x - pairs_pdf.block_y).abs() <= 100).sum() == (
        np.abs(block_offsets) <= 100
    ).sum()


def test_every_row_can_be_a_query(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 16))
    embeddings_df = create_embeddings_df(
        spark,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())],
    )
    actual = nearest_neighbours(
        embeddings_df, F.lit(True), 5, block_vectors=8
    ).collect()
    assert len(actual) == 3_000
    assert (
        validate_and_compute_recall(
            [row for row in actual if row.query_id % 20 == 0], vectors, 5
        )
        >= 0.9
    )


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(20 * (i + 2), vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (None, [9.0, 9.0], 1),
        (3, [9.0], 1),
    ]
    rows += [
        (0, [1.0, 0.0], None),
        (0, [1.0, 0.0], None),
        (2, [0.5, 7.0], 1),
        (1, [0.5, -7.0], 1),
        (4, [-1.0, 0.0], 1),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, rows), "row", "score", "block", "asks"
    )
    actual = nearest_neighbours(embeddings_df, F.col("vec_id") % 20 == 0).collect()
    assert normalize_rows(actual) == normalize_rows(
        [(0, 1, 0, 1.0), (0, 2, 1, 0.5), (0, 3, 2, 0.5), (0, 4, 4, -1.0)] * 2
    )
    assert nearest_neighbours(embeddings_df, F.col("vec_id") == 3).collect() == []
    assert nearest_neighbours(embeddings_df.limit(0), F.lit(True)).collect() == []


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, 0.3], 1) for vec_id in range(600)]
    )
    actual = nearest_neighbours(
        embeddings_df, F.col("vec_id") % 200 == 0, k=2, block_vectors=20
    ).collect()
    expected = [
        (0, 1, 1),
        (0, 2, 2),
        (200, 1, 0),
        (200, 2, 1),
        (400, 1, 0),
        (400, 2, 1),
    ]
    assert sorted(row[:3] for row in actual) == expected


def test_query_meets_recall_target(spark, sample_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_table_rows(sample_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, sample_dir).collect(), vectors, 20
        )
        >= 0.9
    )
