"""Tests for quality filtering and resampling. The low-quality texts and labels built here are synthetic."""

import math

from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    random_text,
    read_table_rows,
    normalize_rows,
    with_conflicting_columns,
)
from tickloom.llm.quality import filter_by_quality, resample
from tickloom.llm.queries import quality_sample


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    documents_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out_df = resample(documents_df, labels_df.filter("doc_id % 3 != 0")).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    retention_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.98
    assert retention_by_label[0] <= 0.1


def test_query_ranks_every_document(spark, sample_dir):
    ranked_rows = sorted(
        quality_sample(spark, sample_dir).collect(), key=lambda row: row.rank
    )
    assert normalize_rows(row[:1] for row in ranked_rows) == normalize_rows(
        read_table_rows(sample_dir, "documents", "doc_id")
    )
    assert [row.rank for row in ranked_rows] == list(range(1, len(ranked_rows) + 1))
    assert [row.kept for row in ranked_rows] == sorted(
        (row.kept for row in ranked_rows), reverse=True
    )


def test_top_k_sampling_is_proportional_to_weights_and_independent_of_partitioning(
    spark,
):
    documents_df = create_documents_df(
        spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(20_000)]
    )
    labels_df = create_labels_df(spark, [(doc_id, 1) for doc_id in range(0, 120, 2)])
    sampled_rows = resample(documents_df, labels_df, k=1_000).filter("kept").collect()
    weights = {row.doc_id % 2: math.exp(row.log_weight) for row in sampled_rows}
    assert len(sampled_rows) == 1_000
    assert weights[0] > 2 * weights[1]
    assert (
        abs(
            sum(row.doc_id % 2 for row in sampled_rows) / 1_000
            - weights[1] / (weights[0] + weights[1])
        )
        < 0.05
    )
    assert normalize_rows(
        resample(documents_df.repartition(3), labels_df, k=1_000)
        .filter("kept")
        .collect()
    ) == normalize_rows(sampled_rows)


def test_handles_edge_case_rows_and_labels(spark):
    high_quality_rows = [(i, random_text(150, i)) for i in range(60)]
    high_quality_rows += [
        high_quality_rows[0],
        (None, random_text(200, 70)),
        (71, random_text(60_000, 71)),
    ]
    low_quality_rows = [
        (100 + i, "!!! ".join(random_text(150, i).upper().split())) for i in range(20)
    ]
    blank_rows = [(80, None), (81, ""), (82, " \n")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, high_quality_rows + low_quality_rows + blank_rows),
        "good",
        "kept",
        "key",
    )
    labels = [(doc_id, 1) for doc_id in (*range(40), 71, 80, 101)] + [
        (100, 0),
        (101, 0),
        (None, 0),
        (50, None),
    ]
    filtered_df = filter_by_quality(documents_df, create_labels_df(spark, labels))
    assert filtered_df.columns == documents_df.columns
    assert normalize_rows(row[:2] for row in filtered_df.collect()) == normalize_rows(
        high_quality_rows
    )
    assert filter_by_quality(documents_df, create_labels_df(spark, [])).count() == len(
        high_quality_rows
    ) + len(low_quality_rows)
    assert (
        resample(documents_df.limit(0), create_labels_df(spark, labels)).collect() == []
    )
