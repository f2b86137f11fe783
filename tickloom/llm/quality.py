"""Select high-quality documents by importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed unigram and bigram counts: one on all raw text, and one on the target set
of documents labelled as good. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement, in proportion
to their weights.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.frames import bounded_sample, map_texts, text_or_empty, with_position
from tickloom.sources.workspace import checkpointed, staging

MAX_LABELS = 100_000
NUM_BUCKETS = 1 << 16
# Smoothing count added to every bucket of both models at the target's scale, so that rare n-grams stay neutral.
_PRIOR_COUNT = 100.0
_ECHO = np.uint64(1)


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of each token's unigram and bigram buckets, and the token count of each text.

    Tokens are case-sensitive runs of alphanumerics or of punctuation. All consecutive repeats of a token map to
    one shared bigram, regardless of the token, because such repetition indicates keyword stuffing.
    """
    data, offsets = arrays.flatten_bytes(texts)
    is_word_byte = (
        ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )
    starts, stops = arrays.find_true_runs(
        data > 0x20,
        np.concatenate([offsets, np.flatnonzero(arrays.run_start_mask(is_word_byte))]),
    )
    tokens = arrays.mix64(arrays.hash_spans(data, starts, stops))
    token_offsets = np.searchsorted(starts, offsets)
    prev_tokens = np.concatenate([np.zeros(1, np.uint64), tokens])
    prev_tokens[token_offsets] = 0
    bigrams = arrays.mix64(
        np.where(
            prev_tokens[:-1] == tokens,
            _ECHO,
            prev_tokens[:-1] * arrays.GOLDEN_GAMMA + tokens,
        )
    )
    return (np.stack([tokens, bigrams]) & np.uint64(NUM_BUCKETS - 1)).astype(
        np.intp
    ), np.diff(token_offsets)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * NUM_BUCKETS, np.int64)
    for batch in batches:
        for rows in arrays.chunk_slices(batch["text"]):
            buckets, token_counts = _hash_features(batch["text"][rows])
            in_target = np.repeat(
                batch["in_target"][rows].to_numpy(zero_copy_only=False), token_counts
            )
            np.add.at(counts, (buckets + NUM_BUCKETS * in_target).ravel(), 1)
    non_target, target = counts.reshape(2, NUM_BUCKETS)
    seen = np.flatnonzero(non_target + target)
    yield pa.record_batch(
        {"bucket": seen, "raw": (non_target + target)[seen], "target": target[seen]}
    )


def _log_ratios(documents: DataFrame) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the target set to its probability in all documents."""
    flagged = documents.select(
        "text", F.col("good").eqNullSafe(True).alias("in_target")
    )
    partial_counts = flagged.mapInArrow(
        _count_features, "bucket bigint, raw bigint, target bigint"
    )
    bucket, raw, target = map(
        np.asarray,
        partial_counts.groupBy("bucket").sum("raw", "target").toArrow().columns,
    )
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratios = np.zeros(NUM_BUCKETS)
    ratios[bucket] = np.log((target + _PRIOR_COUNT) / (expected + _PRIOR_COUNT))
    return ratios


def _log_weights(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    buckets, token_counts = _hash_features(texts)
    sums = np.bincount(
        np.repeat(np.arange(len(texts)), token_counts),
        log_ratios[buckets].sum(axis=0),
        len(texts),
    )
    return pa.array(np.where(token_counts > 0, sums, -np.inf))


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from a hash of the document, so that task retries produce the same values."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + 0.5
    ) / float(1 << 52)
    return -F.log(-F.log(uniform))


def _with_sampling_weights(
    documents: DataFrame, log_ratios: np.ndarray, seed: int
) -> DataFrame:
    """Add ``_log_weight`` and the sampling key ``_key``."""
    weighted = documents.withColumn(
        "_log_weight",
        map_texts(partial(_log_weights, log_ratios), "double", text_or_empty()),
    )
    return weighted.withColumn("_key", F.col("_log_weight") + _gumbel_noise(seed))


def _optimal_sample_size(ranked: DataFrame) -> int:
    """Return the k that misclassifies the fewest labelled documents, with the threshold midway between two of them."""
    labelled = (
        ranked.filter(F.col("good").isNotNull())
        .groupBy("doc_id", "good")
        .agg(F.max("_key").alias("key"))
    )
    table = labelled.toArrow().sort_by("key")
    cumulative_gains = arrays.lengths_to_offsets(
        np.where(table["good"].to_numpy(), -1, 1)
    )
    keys = table["key"].to_numpy()
    num_rejected = int(np.argmax(cumulative_gains))
    threshold = (
        keys[num_rejected - 1 : num_rejected + 1].mean()
        if 0 < num_rejected < len(keys)
        else -np.inf
    )
    return ranked.filter(F.col("_key") > float(threshold)).count()


def _draw_sample(
    documents: DataFrame, labels: DataFrame, k: int | None, max_labels: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each document's sampling key, ``position`` and ``kept`` flag, and the log ratios used to compute them."""
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.bool_and(F.col("quality") == 1).alias("good"))
    with staging() as stage:
        sampled_labels = F.broadcast(stage(bounded_sample(doc_labels, max_labels)))
        texts = documents.select("doc_id", text_or_empty().alias("text")).join(
            sampled_labels, "doc_id", "left"
        )
        log_ratios = _log_ratios(texts)
        weighted = stage(_with_sampling_weights(texts, log_ratios, seed).drop("text"))
        ranked = with_position(weighted, [F.desc("_key"), "doc_id"], checkpointed)
    has_weight = F.col("_log_weight") > -np.inf
    k = _optimal_sample_size(ranked.filter(has_weight)) if k is None else k
    return ranked.withColumn("kept", has_weight & (F.col("position") < k)), log_ratios


def resample(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Return the ``doc_id``, ``log_weight``, sampling ``rank`` and ``kept`` flag of every row.

    The top ``k`` rows are kept. If ``k`` is omitted, the cutoff is where labelled documents change from good to bad,
    with no cutoff if they never do. ``labels`` has columns ``doc_id`` and ``quality``, where 1 means good. At most
    ``max_labels`` labelled documents are used, while the raw model is fitted on all documents.

    Null labels are ignored, and a document with conflicting labels counts as bad. With no good labels, all weights
    are equal. Null or blank texts have zero weight and are never kept. Ties are broken by ``doc_id``, duplicate rows
    get consecutive ranks, and other columns are ignored.
    """
    ranked, _ = _draw_sample(documents, labels, k, max_labels, seed)
    return ranked.selectExpr(
        "doc_id", "_log_weight AS log_weight", "position + 1 AS rank", "kept"
    )


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``resample`` keeps, with all their columns. Duplicate rows are kept or dropped together.

    Sampling keys are recomputed and compared with the smallest selected key, to avoid shuffling the text.
    """
    ranked, log_ratios = _draw_sample(documents, labels, k, max_labels, seed)
    (min_key,) = ranked.filter("kept").agg(F.min("_key")).first()
    return (
        _with_sampling_weights(documents, log_ratios, seed)
        .filter(F.col("_key") >= F.lit(min_key))
        .drop("_log_weight", "_key")
    )
