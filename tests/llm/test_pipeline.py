"""Tests for the corpus pipeline. The documents and labels built here are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    random_text,
    normalize_rows,
    with_conflicting_columns,
)
from tickloom.llm import bpe


def create_full_documents_df(spark, rows):
    documents_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return with_conflicting_columns(
        documents_df, "source", "kept", "removed", "spans", "ids", "length", "digest"
    )


def test_pipeline_applies_every_stage(spark, tmp_path, vocabulary):
    passage = random_text(60, 500)
    clean_docs = {doc_id: random_text(200, doc_id) for doc_id in range(40)}
    edge_case_docs = {
        40: clean_docs[1],
        41: clean_docs[2] + " extra",
        42: f"{random_text(150, 42)}A{passage}B",
        43: f"{random_text(150, 43)}C{passage}D",
        # The email address is synthetic.
        44: f"{random_text(150, 44)} someone@example.org",
        45: None,
        46: "",
        47: random_text(5_000, 47),
    }
    low_quality_docs = {
        100 + i: "### ".join(random_text(200, 100 + i).upper().split())
        for i in range(10)
    }
    rows = [
        *clean_docs.items(),
        *edge_case_docs.items(),
        *low_quality_docs.items(),
        (3, clean_docs[3]),
    ]
    create_full_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [*((doc_id, 1) for doc_id in (*range(25), 47)), (100, 0), (101, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        token_ids_by_doc[piece.doc_id] = (
            token_ids_by_doc.get(piece.doc_id, b"") + piece.ids
        )
    rows_without_eos = [
        (doc_id, ids[: -bpe.ID_BYTES]) for doc_id, ids in token_ids_by_doc.items()
    ]
    encoded_df = spark.createDataFrame(rows_without_eos, "doc_id bigint, ids binary")
    processed_docs = {
        42: f"{random_text(150, 42)}AB",
        43: f"{random_text(150, 43)}CD",
        44: f"{random_text(150, 44)} [EMAIL]",
        47: edge_case_docs[47],
    }
    assert (
        dict(bpe.decode(encoded_df, vocabulary).drop("ids").collect())
        == clean_docs | processed_docs
    )


def test_text_cleaning_preserves_schema_and_edge_case_rows_and_updates_n_chars(
    spark, sample_dir
):
    rows = [
        (1, None),
        (2, ""),
        (None, "at 10.1.2.3 now"),
        (4, random_text(80, 4)),
        (4, random_text(80, 4)),
    ]
    documents_df = create_full_documents_df(spark, rows)
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, documents_df, sample_dir
    )
    redacted_df = corpus_pipeline.redact_personal_data(
        spark, deduplicated_df, sample_dir
    )
    assert deduplicated_df.dtypes == redacted_df.dtypes == documents_df.dtypes
    expected = [(1, None, None), (2, "", 0), (None, "at [IP] now", 11)]
    assert normalize_rows(redacted_df.collect()) == [
        (*row, *["clutter"] * 7) for row in expected
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_full_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
