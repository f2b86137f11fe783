import json
import random
import re
from concurrent.futures import ProcessPoolExecutor
from itertools import combinations
from multiprocessing import get_context

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    min_component_ids,
    random_text,
    read_table_rows,
    normalize_rows,
    with_conflicting_columns,
    random_words,
)
from tickloom.llm.jaccard import drop_near_duplicates, group_near_duplicates
from tickloom.llm.parity import Similarity, folded_sketch
from tickloom.llm.queries import similar_documents
from tickloom.session import build_session


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}
        if words
        else set()
    )


def brute_force(rows, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return normalize_rows(
        zip(ids, map(len, shingle_sets), min_component_ids(ids, edges))
    )


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return edited


@pytest.mark.parametrize(
    "similarity",
    [Similarity(3, 90), Similarity(), Similarity(1, 45), Similarity(2, 100)],
)
def test_sketch_filter_has_no_false_negatives(similarity):
    rng, num_similar_pairs = random.Random(1), 0
    for seed in range(1_500):
        original = random_words(
            rng.choice([rng.randint(1, 40), rng.randint(55, 140)]), seed
        )
        texts = [
            " ".join(original),
            " ".join(
                apply_random_edits(original, rng.randint(0, 3), rng)[
                    rng.randint(0, 6) :
                ]
            ),
        ]
        left, right = (shingles(text, similarity.shingle_words) for text in texts)
        sketches = [
            folded_sketch(hashes, 2)
            for hashes in similarity.shingle_sets(pa.array(texts))
        ]
        assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(left ^ right)
        profiles = similarity.profiles(pa.array(texts)).to_pylist()
        assert [profile["size"] for profile in profiles] == [len(left), len(right)]
        if 100 * len(left & right) >= similarity.percent * len(left | right):
            band = min(len(left), len(right)).bit_length()
            left_band, right_band = (
                entry
                for profile in profiles
                for entry in profile["bands"]
                if entry["band"] == band
            )
            assert (
                len(set(left_band["keys"]) - set(right_band["keys"]))
                <= left_band["tolerance"]
            )
            assert (
                len(set(right_band["keys"]) - set(left_band["keys"]))
                <= right_band["tolerance"]
            )
            num_similar_pairs += 1
    assert num_similar_pairs > 50


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity()])
def test_groups_near_threshold_clusters_and_chains_across_tiles(spark, similarity):
    rng = random.Random(2)
    chain = [random_words(130, 2)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    cluster = [
        apply_random_edits(random_words(135, 3), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    variants = [apply_random_edits(rng.choice(cluster), 1, rng) for _ in range(100)]
    shared_prefix_docs = [
        random_words(60, 4) + random_words(rng.randint(0, 12), 5 + seed % 40)
        for seed in range(100)
    ]
    texts = [
        " ".join(words) for words in chain + cluster + variants + shared_prefix_docs
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    actual = group_near_duplicates(
        create_documents_df(spark, rows), similarity, tile_shingles=6_000
    ).collect()
    assert normalize_rows(row[:3] for row in actual) == brute_force(rows, similarity)


def test_deduplicates_edge_case_rows(spark):
    long_text = random_text(80_000, 1)
    ten_shingle_text = " ".join("abcdefghijkl")
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Hi"),
        (5, " hI\n"),
        (6, "É"),
        (7, "é"),
        (8, "a b"),
        (9, "a\xa0b"),
    ]
    rows += [
        (10, ten_shingle_text),
        (11, ten_shingle_text[:-2]),
        (12, long_text),
        (12, long_text),
        (13, long_text + " more"),
        (None, long_text),
        (None, "x"),
    ]
    rows += [(13, "another text under a used id")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows),
        "digest",
        "kept",
        "node",
        "component_id",
        "size",
    )
    actual = group_near_duplicates(documents_df, Similarity(3, 90)).collect()
    assert normalize_rows(row[:3] for row in actual) == brute_force(
        rows, Similarity(3, 90)
    )
    deduplicated_df = drop_near_duplicates(documents_df, Similarity(3, 90))
    assert deduplicated_df.columns == documents_df.columns
    assert normalize_rows(deduplicated_df.select("doc_id").collect()) == normalize_rows(
        zip([1, 2, 3, 4, 6, 7, 8, 9, 10, 12, 13, None])
    )
    assert drop_near_duplicates(documents_df.limit(0)).collect() == []


def groups_and_shuffled_bytes(rows, similarity, folder):
    """Return the near-duplicate groups and the total shuffle bytes written.

    Runs in a new session with event logging enabled. Automatic broadcast joins are disabled to simulate a large corpus.
    """
    spark_conf = {
        "spark.master": "local[2]",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("shuffles", spark_conf) as spark:
        event_log_path = folder / spark.sparkContext.applicationId
        groups = group_near_duplicates(
            create_documents_df(spark, rows), similarity
        ).collect()
    events = map(json.loads, event_log_path.read_text().splitlines())
    shuffle_metrics = (
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    )
    return normalize_rows(row[:3] for row in groups), sum(
        task["Shuffle Bytes Written"] for task in shuffle_metrics
    )


def test_texts_without_candidate_pairs_are_not_shuffled(tmp_path):
    rng = random.Random(3)
    similarity = Similarity(3, 90)
    # Use long, random synthetic words so the texts are much larger than their sketches and do not compress.
    texts = [" ".join(rng.randbytes(100).hex() for _ in range(40)) for _ in range(400)]
    rows = list(
        enumerate(texts + [text + " more" for text in texts[:5]] + texts[5:6] * 200)
    )
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        actual, shuffle_bytes = pool.submit(
            groups_and_shuffled_bytes, rows, similarity, tmp_path
        ).result()
    assert actual == brute_force(rows, similarity)
    assert 0 < shuffle_bytes < sum(map(len, texts)) / 4


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), Similarity(3, 90)
    )
    assert (
        normalize_rows(
            row[:3] for row in similar_documents(spark, sample_dir).collect()
        )
        == expected
    )
