"""Corpus processing jobs. Each reads Parquet input and writes to a new Parquet directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    bpe,
    chat,
    embedding_dedup,
    html_templates,
    jaccard,
    neighbours,
    packing,
    pii,
    quality,
    repeats,
)
from tickloom.llm.parity import Similarity
from tickloom.sources.datasets import repartition_to_cores


def _read_source(spark: SparkSession, source: str) -> DataFrame:
    return repartition_to_cores(spark.read.parquet(source))


def extract_pages(spark: SparkSession, source: str, target: str) -> None:
    """Extract the article text from each HTML page."""
    pages_df = _read_source(spark, source)
    html_templates.extract_text(
        pages_df, html_templates.deduce_templates(pages_df)
    ).write.parquet(target)


def select_documents(
    spark: SparkSession, source: str, labels: str, target: str, count: int | None = None
) -> None:
    """Sample ``count`` documents resembling those labelled high quality; by default, as many as are predicted to be."""
    quality.filter_by_quality(
        _read_source(spark, source), spark.read.parquet(labels), count
    ).write.parquet(target)


def dedupe_documents(
    spark: SparkSession,
    source: str,
    target: str,
    shingle_words: int = 5,
    percent: int = 80,
) -> None:
    """Deduplicate documents, keeping one per near-duplicate group."""
    jaccard.drop_near_duplicates(
        _read_source(spark, source), Similarity(shingle_words, percent)
    ).write.parquet(target)


def cut_passages(
    spark: SparkSession, source: str, target: str, window: int = repeats.WINDOW
) -> None:
    """Remove duplicated substrings of at least ``window`` bytes from the documents."""
    repeats.deduplicate_substrings(_read_source(spark, source), window).write.parquet(
        target
    )


def redact_documents(spark: SparkSession, source: str, target: str) -> None:
    """Replace PII in the documents with placeholders."""
    documents_df = _read_source(spark, source)
    pii.redact(documents_df, pii.Tagger.for_corpus(documents_df)).write.parquet(target)


def encode_documents(
    spark: SparkSession, source: str, target: str, tokenizer: str
) -> None:
    """Replace each document's text with token ids. ``tokenizer`` is the path to a byte-level BPE file."""
    bpe.encode(
        _read_source(spark, source), bpe.Vocabulary.load(tokenizer)
    ).write.parquet(target)


def pack_documents(
    spark: SparkSession, source: str, target: str, capacity: int, end_id: int
) -> None:
    """Pack encoded documents, each terminated by ``end_id``, into training sequences of at most ``capacity`` tokens."""
    chunks_df = packing.split_documents(_read_source(spark, source), capacity, end_id)
    packing.assemble_sequences(packing.pack(chunks_df, capacity)).write.parquet(target)


def format_chats(
    spark: SparkSession, source: str, target: str, train_on_closing: bool = False
) -> None:
    """Write the segments and loss masks of all conversations with a valid turn order."""
    turns_df = chat.format_turns(
        spark.read.parquet(source), chat.ChatTemplate(train_on_closing=train_on_closing)
    )
    chat.filter_valid_conversations(turns_df).write.parquet(target)


def group_embeddings(
    spark: SparkSession,
    source: str,
    target: str,
    cosine: float = embedding_dedup.COSINE_THRESHOLD,
) -> None:
    """Write each embedding's near-duplicate count, its group, and whether it is the group's canonical record."""
    embedding_dedup.link_embeddings(spark.read.parquet(source), cosine).write.parquet(
        target
    )


def search_embeddings(
    spark: SparkSession,
    source: str,
    target: str,
    queries: str,
    count: int = neighbours.NUM_NEIGHBOURS,
) -> None:
    """Write the ``count`` nearest neighbours of each embedding that matches the SQL predicate ``queries``."""
    neighbours.nearest_neighbours(
        spark.read.parquet(source), F.expr(queries), count
    ).write.parquet(target)
