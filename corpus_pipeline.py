"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves its input columns. The first two stages drop null texts, empty texts and duplicate rows; if such rows are
passed directly to a later stage, they are handled as documented by that stage's operator.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import bpe, jaccard, packing, pii, quality, repeats
from tickloom.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS, load_vocabulary
from tickloom.sources.datasets import repartition_to_cores
from tickloom.sources.workspace import staged


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using the high-quality examples in ``labels`` as the target."""
    return quality.filter_by_quality(
        repartition_to_cores(docs), spark.read.parquet(f"{sf_dir}/labels.parquet")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(repartition_to_cores(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and drop documents that become empty."""
    return _refresh_char_count(
        repeats.deduplicate_substrings(repartition_to_cores(docs))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, numbers, names and secrets with a placeholder for each PII type."""
    return _refresh_char_count(
        pii.redact(repartition_to_cores(docs), pii.Tagger.for_corpus(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and its position in a packed 2,048-token sequence."""
    encoded = bpe.encode(
        repartition_to_cores(docs.select("doc_id", "text")), load_vocabulary()
    )
    return packing.pack(
        packing.split_documents(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, staging intermediate Parquet output in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, final_stage) = STAGES
    with ExitStack() as staging_stack:
        for _, stage in cleaning_stages:
            # Delete each staged copy of the corpus as soon as the next one is written.
            with staging_stack.pop_all():
                docs = staging_stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return final_stage(spark, docs, sf_dir)
