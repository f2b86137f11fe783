import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    random_text,
    read_table_rows,
    normalize_rows,
    with_conflicting_columns,
)
from tickloom.llm import bpe
from tickloom.llm.queries import token_round_trip

FRAGMENTS = [
    *"aZé中😀1٣²!.-_'\0\x1c\x85\xa0\u2028\u3000\u0301\ufeff\U0010ffff \t\n\r",
    *["'s", "'t", "'re", "'ve", "'m", "'ll", "'d", "'S", "'r"],
    *["  ", "the", "aaa", "<|endoftext|>", "<|endof", "text|>"],
]


def serialize_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("block_bytes", [2_000, bpe.BLOCK_BYTES])
def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, vocabulary, tokenizer, block_bytes
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(6_000)]
    texts += [
        None,
        "",
        "a" * 70_001,
        " " * 999,
        "ab" * 5_000,
        "=" * 777,
        random_text(120_000, 1),
    ]
    encoded = bpe.encode(
        create_documents_df(spark, enumerate(texts)), vocabulary, block_bytes
    )
    actual = (
        bpe.decode(encoded, vocabulary)
        .select("doc_id", bpe.id_list(), "text")
        .collect()
    )
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert sorted(map(tuple, actual)) == [
        (i, encoding.ids, texts[i] or "") for i, encoding in enumerate(expected)
    ]


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, tokenizer
):
    rng = random.Random(2)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(8)]
        for _ in range(500)
    ]
    encoded = spark.createDataFrame(
        [(serialize_ids(ids),) for ids in id_lists] + [(None,)], "ids binary"
    )
    decoded = [row.text for row in bpe.decode(encoded, vocabulary).collect()]
    assert decoded == [*tokenizer.decode_batch(id_lists, skip_special_tokens=False), ""]


def test_encode_preserves_duplicate_rows_null_ids_and_extra_columns(spark, vocabulary):
    documents = with_conflicting_columns(
        create_documents_df(spark, [(1, "a"), (1, "a"), (None, None)]), "ids", "source"
    )
    encoded = bpe.encode(documents, vocabulary).select(
        "doc_id", "source", bpe.token_count()
    )
    assert normalize_rows(encoded.collect()) == [
        (1, "clutter", 1),
        (1, "clutter", 1),
        (None, "clutter", 0),
    ]
    assert (
        bpe.decode(bpe.encode(documents.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # The corrupted text is synthetic test data.
    documents = spark.range(1).select(F.lit(b"a\xffb\xe2").cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(documents, vocabulary), vocabulary).first().text == "a�b�"
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_digests_match_reference_tokenizer(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (serialize_ids(ids), tokenizer.decode(ids, False).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert normalize_rows(
        token_round_trip(spark, sample_dir).collect()
    ) == normalize_rows(expected)
