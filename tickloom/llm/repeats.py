"""Exact substring deduplication, using a suffix sort limited in depth to the minimum repeat length.

A window is the first ``window`` bytes of a suffix. Suffixes are radix-sorted, most significant digit first,
on exactly that many bytes, so the groups that never split are the duplicate windows.

To distribute the sort, each window is bucketed by an anchor: a substring that starts at the window's minimizer
(Roberts et al., 2004). Identical windows share a bucket. Adjacent windows usually do too, so they are shuffled as one
text segment. Hashes are only used to rule out matches; equality is always verified on the bytes.

Each step emits the windows it finds to be *unique*, and all others are duplicates. A unique window has one location,
so copies can be merged before each shuffle and no step has to list every occurrence of a common passage.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.frames import map_texts, text_or_empty
from tickloom.sources.workspace import Stage, checkpointed, staging

WINDOW = 200
BUCKET_SEGMENTS = 2_000
_DIGIT_BYTES = 8
_SCAN_BATCH_BYTES = 1 << 15
_SEGMENTS_PER_BATCH = 4_000
# A run of window starts is packed into one integer: the first in the high half, the exclusive end in the low half.
_HALF_WORD_BITS = 32
_DOCUMENT_KEY = ["_doc", "_version"]
_RUNS_SCHEMA = "_doc bigint, _version bigint, run bigint"
_SEGMENTS_SCHEMA = "_doc bigint, _version bigint, start bigint, copies bigint, bucket bigint, anchor bigint, bytes binary"


class _Segments(NamedTuple):
    """Runs of windows that share an anchor: text index, window starts ``[first, stop)``, anchor offset and bucket."""

    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    bucket: np.ndarray


def _digit_offsets(length: int) -> list[int]:
    return [*range(0, length - _DIGIT_BYTES, _DIGIT_BYTES), length - _DIGIT_BYTES]


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths, ending with the full window length."""
    return sorted(
        {
            max(_DIGIT_BYTES, length)
            for length in (window // 3, window * 4 // 5, window * 24 // 25, window)
        }
    )


def _minimizer_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window of ``width`` values, leftmost on ties."""
    position_mask = np.uint64((1 << _HALF_WORD_BITS) - 1)
    minima = values * arrays.GOLDEN_GAMMA & ~position_mask | np.arange(
        len(values), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & position_mask).astype(np.int32)


def _split_into_segments(texts: pa.Array, window: int, anchor_length: int) -> _Segments:
    """Group all windows of the texts into segments. Offsets are relative to the start of each text."""
    data, offsets = arrays.flatten_bytes(texts)
    words64 = arrays.sliding_uint64(data)
    num_candidates = window - anchor_length + 1
    minimizers = np.empty(max(0, len(data) - window + 1), np.int32)
    for start in range(0, len(minimizers), _SCAN_BATCH_BYTES):
        stop = min(start + _SCAN_BATCH_BYTES, len(minimizers))
        minimizers[start:stop] = start + _minimizer_positions(
            words64[start : stop + num_candidates - 1], num_candidates
        )
    bounds = np.append(
        np.flatnonzero(arrays.run_start_mask(minimizers)), len(minimizers)
    )
    anchor = minimizers[bounds[:-1]].astype(np.int64)
    text_idx = np.searchsorted(offsets, anchor, "right") - 1
    first, stop = np.maximum(bounds[:-1], offsets[text_idx]), np.minimum(
        bounds[1:], offsets[text_idx + 1] - window + 1
    )
    text_idx, first, stop, anchor = (
        values[first < stop] for values in (text_idx, first, stop, anchor)
    )
    bucket = np.zeros(len(anchor), np.uint64)
    for digit_offset in _digit_offsets(anchor_length):
        bucket = arrays.mix64(bucket ^ words64[anchor + digit_offset])
    return _Segments(
        text_idx,
        first - offsets[text_idx],
        stop - offsets[text_idx],
        anchor - offsets[text_idx],
        bucket.view(np.int64),
    )


def _take_document_keys(
    batch: pa.RecordBatch, indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(indices) for name in _DOCUMENT_KEY}


def _collect_runs_by_document(runs: DataFrame, output_column: str) -> DataFrame:
    return runs.groupBy(*_DOCUMENT_KEY).agg(F.collect_list("run").alias(output_column))


def _singleton_bucket_runs(texts: DataFrame, window: int) -> DataFrame:
    """Find the runs of windows whose anchor occurs only once, without shuffling any text."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.chunk_slices(batch["bytes"]):
                segments = _split_into_segments(
                    batch["bytes"][rows], window, _anchor_lengths(window)[0]
                )
                columns = {
                    "run": segments.first << _HALF_WORD_BITS | segments.stop,
                    "bucket": segments.bucket,
                }
                yield pa.record_batch(
                    _take_document_keys(batch[rows], segments.text) | columns
                )

    anchors = texts.mapInArrow(extract_anchors, f"{_RUNS_SCHEMA}, bucket bigint")
    buckets = anchors.groupBy("bucket").agg(
        F.count("*").alias("copies"), *_single_row_values(*_DOCUMENT_KEY, "run")
    )
    return buckets.filter(F.col("copies") == 1)


def _single_row_values(*columns: str) -> list[Column]:
    """Build aggregates that return the values of a single-row group. Results for larger groups are never used."""
    return [F.min(name).alias(name) for name in columns]


def _distinct_segments(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Split texts or longer segments into segments, skip the unique runs in ``_alone``, and merge duplicates."""

    def segment_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        segments = _split_into_segments(batch["bytes"], window, anchor_length)
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        singleton_runs, run_offsets = arrays.flatten_lists(batch["_alone"])
        is_resolved = np.zeros(len(data), bool)
        is_resolved[
            np.repeat(offsets[:-1], np.diff(run_offsets))
            + (singleton_runs >> _HALF_WORD_BITS)
        ] = True
        unresolved = np.flatnonzero(
            ~is_resolved[offsets[segments.text] + segments.first]
        )
        raw = data.tobytes()
        for i in range(0, len(unresolved), _SEGMENTS_PER_BATCH):
            text_idx, first, stop, anchor, bucket = (
                values[unresolved[i : i + _SEGMENTS_PER_BATCH]] for values in segments
            )
            spans = zip(
                (offsets[text_idx] + first).tolist(),
                (offsets[text_idx] + stop + window - 1).tolist(),
            )
            columns = {
                "start": batch["start"].to_numpy()[text_idx] + first,
                "copies": batch["copies"].take(text_idx),
                "bucket": bucket,
                "anchor": anchor - first,
                "bytes": pa.array(
                    [raw[start:end] for start, end in spans], pa.binary()
                ),
            }
            yield pa.record_batch(_take_document_keys(batch, text_idx) | columns)

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.chunk_slices(batch["bytes"]):
                yield from segment_batch(batch[rows])

    grouped = texts.mapInArrow(segment_partition, _SEGMENTS_SCHEMA).groupBy(
        "bucket", "anchor", "bytes"
    )
    return grouped.agg(
        F.sum("copies").alias("copies"), *_single_row_values(*_DOCUMENT_KEY, "start")
    )


def _bounded_buckets(
    texts: DataFrame, window: int, max_segments: int, stage: Stage
) -> DataFrame:
    """Return segments in buckets of at most ``max_segments``, splitting oversized buckets with longer anchors."""
    bucketed = []
    for anchor_length in _anchor_lengths(window):
        segments = stage(_distinct_segments(texts, window, anchor_length))
        oversized = stage(
            segments.groupBy("bucket").count().filter(F.col("count") > max_segments)
        )
        if anchor_length == window or oversized.isEmpty():
            break
        bucketed.append(segments.join(oversized, "bucket", "left_anti"))
        texts = segments.join(oversized, "bucket", "left_semi").withColumn(
            "_alone", F.lit(None).cast("array<bigint>")
        )
    return reduce(DataFrame.unionByName, bucketed, segments)


def unique_windows(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the starts whose ``window`` bytes are unique within their group.

    Each radix pass sorts only the groups that its digit splits. Suffixes in singleton groups skip later passes.
    """
    words64 = arrays.sliding_uint64(data)
    active = np.argsort(groups)
    is_group_start = arrays.run_start_mask(groups[active])
    positions = starts[active]
    for digit_offset in _digit_offsets(window):
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        active = active[is_tied]
        is_group_start = is_group_start[is_tied]
        positions = positions[is_tied]
        digits = words64[positions + digit_offset].byteswap()
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(group_ids) + 1, bool)
        needs_split[group_ids[arrays.run_start_mask(digits) & ~is_group_start]] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        active[to_sort], positions[to_sort], digits[to_sort] = (
            active[order],
            positions[order],
            digits[order],
        )
        is_group_start |= arrays.run_start_mask(digits)
    is_unique = np.ones(len(starts), bool)
    is_unique[active] = is_group_start & np.append(is_group_start[1:], True)
    return is_unique


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches, keeping each bucket within a single batch."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _SEGMENTS_PER_BATCH):
            rows = pa.concat_batches(
                [*pending, batch[start : start + _SEGMENTS_PER_BATCH]]
            )
            buckets = rows["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            pending = [rows[last_bucket_start:]]
            if last_bucket_start:
                yield rows[:last_bucket_start]
    yield from pending


def _find_unique_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are unique after the sort, in segments that occur only once."""
    for batch in _rebatch_by_bucket(batches):
        data, offsets = arrays.flatten_bytes(batch["bytes"])
        bucket = np.cumsum(arrays.run_start_mask(batch["bucket"].to_numpy()))
        occurs_once = batch["copies"].to_numpy() == 1
        needs_sort = np.bincount(bucket, occurs_once)[bucket] > 0
        window_counts = np.where(needs_sort, np.diff(offsets) - window + 1, 0)
        segment_idx, window_offsets = arrays.ragged_indices(window_counts)
        groups = (bucket * window + batch["anchor"].to_numpy())[
            segment_idx
        ] - window_offsets
        is_unique = (
            unique_windows(data, offsets[segment_idx] + window_offsets, groups, window)
            & occurs_once[segment_idx]
        )
        starts, stops = arrays.find_true_runs(
            is_unique, arrays.lengths_to_offsets(window_counts)
        )
        first = batch["start"].to_numpy()[segment_idx[starts]] + window_offsets[starts]
        yield pa.record_batch(
            _take_document_keys(batch, segment_idx[starts])
            | {"run": first << _HALF_WORD_BITS | first + stops - starts}
        )


def _remove_covered(window: int, texts: pa.Array, unique_runs: pa.Array) -> pa.Array:
    runs, offsets = arrays.flatten_lists(unique_runs)
    run_starts = (runs >> _HALF_WORD_BITS).tolist()
    run_stops = (runs & (1 << _HALF_WORD_BITS) - 1).tolist()
    removed_spans, kept_bytes = [], []
    for text, low, high in zip(
        texts.to_pylist(), offsets.tolist(), offsets[1:].tolist()
    ):
        bounds = []
        for first, stop in zip(
            [0, *run_stops[low:high]], [*run_starts[low:high], len(text) - window + 1]
        ):
            if first < stop and bounds and first <= bounds[-1]:
                bounds[-1] = stop + window - 1
            elif first < stop:
                bounds += [first, stop + window - 1]
        removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
        kept_bytes.append(
            b"".join(
                text[start:end]
                for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
            )
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return arrays.struct_array(
        removed=pa.array(removed_spans, spans_type),
        kept_bytes=pa.array(kept_bytes, pa.binary()),
        kept_text=pa.array(
            [text.decode(errors="ignore") for text in kept_bytes], pa.string()
        ),
    )


def _with_removal_result(
    documents: DataFrame, window: int, bucket_segments: int
) -> DataFrame:
    """Add a ``_cut`` struct column with the removed spans and remaining content of each text."""
    if window < _DIGIT_BYTES:
        raise ValueError(f"the window must be at least {_DIGIT_BYTES} bytes")
    text = text_or_empty().cast("binary")
    key_columns = {
        "_doc": F.zeroifnull(F.col("doc_id").cast("bigint")),
        "_version": F.xxhash64(text),
    }
    documents = documents.drop("_alone", "_sorted").withColumns(key_columns)
    texts = documents.select(*_DOCUMENT_KEY, text.alias("bytes"))
    singleton_runs = checkpointed(
        _collect_runs_by_document(_singleton_bucket_runs(texts, window), "_alone")
    )
    with staging() as stage:
        segment_defaults = {
            "start": F.lit(0).cast("bigint"),
            "copies": F.lit(1).cast("bigint"),
        }
        initial_segments = texts.join(
            singleton_runs, _DOCUMENT_KEY, "left"
        ).withColumns(segment_defaults)
        segments = _bounded_buckets(initial_segments, window, bucket_segments, stage)
        buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
        runs_from_sort = checkpointed(
            _collect_runs_by_document(
                buckets.mapInArrow(partial(_find_unique_runs, window), _RUNS_SCHEMA),
                "_sorted",
            )
        )
    unique_runs = F.sort_array(F.flatten(F.array_compact(F.array("_alone", "_sorted"))))
    result_schema = "removed array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"
    removal_result = map_texts(
        partial(_remove_covered, window), result_schema, text, unique_runs
    )
    with_runs = documents.join(singleton_runs, _DOCUMENT_KEY, "left").join(
        runs_from_sort, _DOCUMENT_KEY, "left"
    )
    return with_runs.withColumn("_cut", removal_result).drop(
        *_DOCUMENT_KEY, "_alone", "_sorted"
    )


def remove_repeats(
    documents: DataFrame, window: int = WINDOW, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, within or across rows, including overlapping ones. Adds ``removed``, the maximal
    removed UTF-8 byte spans; ``kept_bytes``, the remaining bytes; and ``kept_text``, those bytes decoded without
    partial characters. Existing columns with these names are overwritten; all rows and other columns are preserved.

    Null text is treated as empty, texts shorter than the window are unchanged, and duplicate rows count as repeats of
    each other. ``doc_id`` may be null or non-unique. ``bucket_segments`` limits how many segments a task must sort
    together, and does not affect the result.
    """
    result_columns = {
        name: F.col("_cut")[name] for name in ("removed", "kept_bytes", "kept_text")
    }
    return (
        _with_removal_result(documents, window, bucket_segments)
        .withColumns(result_columns)
        .drop("_cut")
    )


def deduplicate_substrings(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Replace ``text`` with ``kept_text`` from ``remove_repeats`` and drop rows that become empty, preserving nulls."""
    is_unchanged = F.size("_cut.removed") == 0
    kept_text = F.col("_cut.kept_text")
    remaining = _with_removal_result(documents, window, BUCKET_SEGMENTS).filter(
        is_unchanged | (kept_text != "")
    )
    return remaining.withColumn(
        "text", F.when(is_unchanged, F.col("text")).otherwise(kept_text)
    ).drop("_cut")
