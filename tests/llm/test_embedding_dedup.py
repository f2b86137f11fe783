from collections import Counter
from itertools import product

import numpy as np

from tests.llm.corpora import (
    create_embeddings_df,
    min_component_ids,
    read_table_rows,
    normalize_rows,
    with_conflicting_columns,
)
from tickloom.llm.crowded_cells import (
    compute_core_links,
    assign_unresolved_shard_pairs,
    with_zones,
)
from tickloom.llm.embedding_dedup import link_embeddings
from tickloom.llm.multi_index import MultiIndex, multi_sequence
from tickloom.llm.queries import embedding_duplicates
from tickloom.llm.vectors import unit_rows


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
        )
    )
    degrees = Counter(edges.ravel().tolist())
    component_ids = min_component_ids(ids.tolist(), edges.tolist())
    return sorted(
        (vec_id, degrees[i], component_ids[i], component_ids[i] == vec_id)
        for i, vec_id in enumerate(ids.tolist())
    )


def test_cells_are_probed_in_distance_order():
    first = [0.0, 1.0, 4.5, 9.0]
    second = [0.0, 2.25, 2.5]
    in_range = [
        pair
        for pair in product(range(4), range(3))
        if first[pair[0]] + second[pair[1]] <= 6.8
    ]
    assert list(multi_sequence(first, second, 6.8)) == sorted(
        in_range, key=lambda pair: first[pair[0]] + second[pair[1]]
    )


def test_vectors_probe_small_fraction_of_cells():
    unit_vectors = unit_rows(np.random.default_rng(1).normal(size=(4_000, 64)))
    probe_counts = [
        len(cells)
        for cells in MultiIndex.fit(unit_vectors, 30, 0.98, 0.999).cells(unit_vectors)
    ]
    assert 1 < np.mean(probe_counts) < 0.02 * 30**2


def test_recall_with_near_threshold_clusters_and_skewed_cell(spark):
    rng = np.random.default_rng(2)
    cluster_ids = np.concatenate([np.zeros(700, int), rng.integers(1, 400, 1_300)])
    vectors = rng.normal(size=(400, 32))[cluster_ids] + 0.14 * rng.normal(
        size=(2_000, 32)
    )
    vectors[::10] = vectors[1::10]
    rows = list(
        zip(
            rng.permutation(2_000).tolist(),
            vectors.tolist(),
            rng.integers(2, size=2_000).tolist(),
        )
    )
    actual = np.array(
        sorted(
            link_embeddings(
                create_embeddings_df(spark, rows), cell_vectors=8, tile_vectors=70
            ).collect()
        )
    )
    expected = np.array(brute_force(rows))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        actual[:, 2] >= expected[:, 2]
    ).all()
    assert actual[:, 1].sum() >= 0.995 * expected[:, 1].sum() > 10_000
    assert (actual[:, 2:] == expected[:, 2:]).mean() >= 0.995


def test_skewed_cell_split_into_zones_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    noise = rng.choice(
        [0.01, 0.1, 0.2, 0.3, 5.0], (900, 1), p=[0.5, 0.2, 0.1, 0.1, 0.1]
    )
    vectors = (rng.normal(size=8) + noise * rng.normal(size=(900, 8))) * rng.uniform(
        0.5, 9, (900, 1)
    )
    vectors[::10] = vectors[1::10]
    rows = [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    actual = link_embeddings(
        create_embeddings_df(spark, rows), cell_vectors=1_000, tile_vectors=100
    )
    assert sorted(map(tuple, actual.collect())) == brute_force(rows)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate(
        [
            rng.normal(size=32) + 0.02 * rng.normal(size=(2_000, 32)),
            rng.normal(size=(40, 32)),
        ]
    )
    rows = [
        (0, 0, 21, i, 2, i % 4 > 0, vector) for i, vector in enumerate(vectors.tolist())
    ]
    schema = "space int, cell int, shards int, node bigint, copies bigint, at_home boolean, embedding array<double>"
    zoned = with_zones(spark.createDataFrame(rows, schema), 0.98)
    assert sorted(
        row.node for row in assign_unresolved_shard_pairs(zoned, 100).collect()
    ) == list(range(2_000, 2_040))
    # Every fourth vector only probes this cell, so it links only to the 1,500 assigned to it (``at_home``).
    assert sorted(compute_core_links(zoned).collect()) == [
        (i, 2 * (1_999 if i % 4 else 1_500), 1) for i in range(2_000)
    ]


def test_handles_edge_case_rows(spark):
    valid = [1.0, 2.0, 3.0]
    nan = float("nan")
    inf = float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, nan, 3.0],
        [1.0, -inf, 3.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (5, valid, None),
        (6, valid, None),
        (7, valid, 2),
        (8, [*valid, 0.0], 1),
        (9, [4.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1e300 * x for x in valid], 1),
        (2, valid, 1),
        (2, valid, 1),
        (None, valid, 1),
    ]
    expected += [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    embeddings = with_conflicting_columns(
        create_embeddings_df(spark, rows), "node", "space", "digest", "kept"
    )
    assert normalize_rows(link_embeddings(embeddings).collect()) == normalize_rows(
        expected
    )
    assert link_embeddings(embeddings.limit(0)).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_table_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert (
        sorted(map(tuple, embedding_duplicates(spark, sample_dir).collect()))
        == expected
    )
