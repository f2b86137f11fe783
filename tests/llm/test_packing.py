import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np

from tests.llm.corpora import (
    create_documents_df,
    random_text,
    read_table_rows,
    normalize_rows,
    with_conflicting_columns,
)
from tickloom.llm import bpe, packing
from tickloom.llm.queries import packed_pieces


def optimal_sequence_count(lengths, capacity):
    @cache
    def min_sequences(piece_index, loads):
        if piece_index == len(lengths):
            return len(loads)
        candidates = [
            (*loads[:i], load + lengths[piece_index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            min_sequences(piece_index + 1, tuple(sorted(candidate)))
            for candidate in candidates
            if max(candidate) <= capacity
        )

    return min_sequences(0, ())


def count_valid_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_lower_bound_never_exceeds_optimum_and_improves_on_naive_bound():
    rng, num_tighter = random.Random(3), 0
    for _ in range(300):
        capacity = rng.choice([1, 7, 20, 33])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        bound = packing.lower_bound(np.array(lengths), capacity)
        naive_bound = -(-sum(lengths) // capacity)
        assert naive_bound <= bound <= optimal_sequence_count(lengths, capacity)
        num_tighter += bound > naive_bound
    assert num_tighter > 20
    assert packing.lower_bound(np.full(10, 34), 100) == 5


def test_best_fit_selects_fullest_sequence_with_enough_capacity():
    first_piece_indices, offsets = packing.best_fit(np.array([7, 4, 4, 2, 1]), 10)
    assert (first_piece_indices.tolist(), offsets.tolist()) == (
        [0, 1, 1, 1, 0],
        [0, 0, 4, 8, 7],
    )


def test_suboptimal_batch_is_repacked_to_lower_bound(spark):
    lengths = np.repeat([51, 27, 26, 23], [6, 6, 6, 12])
    assert (packing.best_fit(lengths, 100)[1] == 0).sum() == 11
    packed_rows = packing.pack(
        spark.createDataFrame(zip(lengths.tolist()), "length bigint"), 100
    ).collect()
    assert (
        count_valid_sequences(packed_rows, 100)
        == packing.lower_bound(lengths, 100)
        == 9
    )


def test_exchanges_between_batches_reduce_sequence_count(spark):
    rng = random.Random(4)
    rows = [(doc_id, rng.randint(18, 60)) for doc_id in range(3_000)]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, length bigint"),
        "offset",
        "item",
        "lot",
    )
    sequence_counts = []
    for exchanges in (0, 3):
        packed_rows = packing.pack(
            pieces_df, 100, lot_pieces=100, exchanges=exchanges
        ).collect()
        assert sorted((row.doc_id, row.length) for row in packed_rows) == rows
        sequence_counts.append(count_valid_sequences(packed_rows, 100))
    assert sequence_counts[1] < sequence_counts[0]


def test_packing_preserves_all_tokens_of_edge_case_documents(
    spark, vocabulary, tokenizer
):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (None, "b"),
        (5, "c"),
        (5, "c"),
        (6, random_text(900, 5)),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "piece", "start", "length", "sequence_id"
    )
    packed_df = packing.pack(
        packing.split_documents(bpe.encode(documents_df, vocabulary), 16, 0), 16
    )
    sequences = dict(
        packing.assemble_sequences(packed_df)
        .select("sequence_id", bpe.id_list())
        .collect()
    )
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        actual[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    for doc_id, text in rows:
        expected[doc_id] += [*tokenizer.encode(text or "").ids, 0]
    assert actual == expected
    splits = (
        packed_df.filter("doc_id in (3, 4)")
        .select("doc_id", "piece", "start", "length")
        .collect()
    )
    assert normalize_rows(splits) == [(3, 0, 0, 16), (4, 0, 0, 1), (4, 1, 1, 16)]
    assert packing.pack(packed_df.limit(0), 16).collect() == []


def test_query_matches_reference_splits_and_packs_near_lower_bound(
    spark, sample_dir, tokenizer
):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        stops = range(len(ids), 0, -2048)[::-1]
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    zlib.crc32(ids[start:stop].tobytes()),
                )
            )
    packed_rows = packed_pieces(spark, sample_dir).collect()
    assert normalize_rows(row[:5] for row in packed_rows) == normalize_rows(expected)
    bound = packing.lower_bound(np.array([row.length for row in packed_rows]), 2048)
    assert count_valid_sequences(packed_rows, 2048) <= bound + 1
