"""Queries that run each corpus operator with its production settings on a full table in a data directory.

When an operator's output is as large as the corpus, its query returns counts and digests of that output, which
can be used to compare runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    bpe,
    embedding_dedup,
    html_templates,
    jaccard,
    neighbours,
    packing,
    pii,
    quality,
    repeats,
)
from tickloom.llm.frames import text_or_empty
from tickloom.llm.parity import Similarity
from tickloom.llm.pii_patterns import PATTERN_KINDS
from tickloom.sources.datasets import repartition_to_cores

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


def _read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table in ``data_dir``, repartitioned across all cores."""
    return repartition_to_cores(
        spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents", "doc_id", "text")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), load_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        bpe.token_count().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = _read_documents(spark, data_dir)
    return pii.find_spans(documents, pii.Tagger.for_corpus(documents)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning the position and checksum of each piece."""
    encoded = bpe.encode(
        _read_documents(spark, data_dir), load_vocabulary(tokenizer_dir)
    )
    pieces = packing.split_documents(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each label, group embeddings connected by a cosine similarity of at least 0.98."""
    return embedding_dedup.link_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled as good, returning its sampling rank and whether it is kept."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.resample(_read_documents(spark, data_dir), labels)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's template boilerplate."""
    pages = _read_table(spark, data_dir, "pages", "page_id", "url", "html")
    texts = html_templates.extract_text(pages, html_templates.deduce_templates(pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard.group_near_duplicates(
        _read_documents(spark, data_dir), Similarity(shingle_words=3, percent=90)
    ).drop("digest")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, excluding self-matches, for each id divisible by 20."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 200 bytes or more, returning removal counts and an output digest per document."""
    num_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return repeats.remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
