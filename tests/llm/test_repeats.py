import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    create_documents_df,
    random_text,
    read_table_rows,
    normalize_rows,
    with_conflicting_columns,
)
from tickloom.llm.queries import repeated_passages
from tickloom.llm.repeats import remove_repeats


def brute_force(rows, window):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(spark, rows, window, **options):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows),
        "removed",
        "bytes",
        "start",
        "copies",
        "_doc",
        "_alone",
    )
    result_rows = remove_repeats(documents_df, window, **options).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert normalize_rows(actual) == normalize_rows(brute_force(rows, window))
    assert all(row.start == "clutter" for row in result_rows)


@pytest.mark.parametrize("window", [8, 13, 30])
def test_dense_overlapping_repeats(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices(["a", "b", "é", "abababab"], k=rng.randrange(40))))
        for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, rows, window, bucket_segments=20)


def test_handles_edge_case_rows_and_exact_length_threshold(spark):
    passage, short_passage, split_passage = (
        random_text(80, seed).encode("ascii", "ignore").decode() for seed in (1, 2, 3)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "tiny"),
        (3, "tiny"),
        (4, random_text(90, 4)),
        (4, random_text(90, 4)),
        (4, random_text(90, 5)),
    ]
    rows += [
        (None, f"A{passage[:200]}B"),
        (None, f"C{passage[:200]}D"),
        (0, f"A{short_passage[:199]}B"),
        (6, short_passage[:199]),
    ]
    rows += [
        (7, split_passage[:100]),
        (8, split_passage[100:200]),
        (9, split_passage[:200]),
        (10, "q" * 200),
        (11, "r" * 201),
    ]
    rows += [(12, random_text(90_000, 6) + random_text(100, 6)), (13, "s" * 30_000)]
    assert_matches_brute_force(spark, rows, 200)
    assert_matches_brute_force(spark, [], 200)


def test_high_frequency_passage_is_split_across_buckets(spark):
    passage = random_text(70, 1)
    line = random_text(20, 2)
    rows = [
        (
            i,
            f"{random_text(40, i)} {passage if i % 3 else line} {random_text(40, 1_000 + i)}",
        )
        for i in range(10, 400)
    ]
    assert_matches_brute_force(spark, rows, 200, bucket_segments=10)


def test_drops_partial_utf8_characters_at_span_boundaries(spark):
    documents_df = create_documents_df(spark, [(1, "x12345678é"), (2, "y12345678è")])
    actual = remove_repeats(documents_df, 8).orderBy("doc_id").collect()
    assert [(bytes(row.kept_bytes), row.kept_text) for row in actual] == [
        (b"x\xa9", "x"),
        (b"y\xa8", "y"),
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, spans, kept_bytes in brute_force(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 200
    ):
        num_removed_bytes = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                num_removed_bytes + len(kept_bytes),
                num_removed_bytes,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert normalize_rows(
        repeated_passages(spark, sample_dir).collect()
    ) == normalize_rows(expected)
