"""Pack documents into training sequences using best-fit decreasing, with lower bounds to certify optimality.

Pieces are hash-partitioned into shards of bounded size (the ``lot`` column), and each shard is packed in one task.
Dual feasible functions (Fekete and Schepers, 2001) give a lower bound on a shard's sequence count; a shard that
meets it is final. Shards with an optimality gap reshuffle their partially filled sequences and repack them, keeping
the new packing only if it uses fewer sequences. Packing needs only lengths, so token ids are shuffled once, after
the placements are known.
"""

import logging
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.bpe import ID_BYTES, token_count
from tickloom.sources.workspace import checkpointed

PIECES_PER_SHARD = 100_000
SHUFFLE_ROUNDS = 3
_ROUNDING_STEPS = 20
_PLACEMENT_SCHEMA = "item bigint, length bigint, sequence_id bigint, offset bigint, unfilled boolean, lot bigint, gap bigint"

# For each item: the index of the first item in its sequence, and its own offset within that sequence.
Packing = tuple[np.ndarray, np.ndarray]

_log = logging.getLogger(__name__)


def split_documents(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split the document if it then exceeds ``capacity``.

    All pieces but the first are full. Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. A document
    with no tokens yields one piece containing ``end_id``. Duplicate rows and rows with a null ``doc_id`` are split
    like any other.
    """
    terminated_ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    documents = encoded.select("doc_id", terminated_ids.alias("ids"))
    last_index = F.floor((token_count() - 1) / capacity).cast("int")

    def build_piece(index):
        stop = token_count() - (last_index - index).cast("bigint") * capacity
        start = F.greatest(stop - capacity, F.lit(0))
        ids = F.substring(
            "ids",
            (start * ID_BYTES + 1).cast("int"),
            ((stop - start) * ID_BYTES).cast("int"),
        )
        return F.struct(
            index.alias("piece"),
            start.alias("start"),
            (stop - start).alias("length"),
            ids.alias("ids"),
        )

    return documents.select(
        "doc_id", F.inline(F.transform(F.sequence(F.lit(0), last_index), build_piece))
    )


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack ``lengths``.

    A dual feasible function rescales lengths so that any items that fit together still do, which makes the rescaled
    total a valid bound. Two families are composed: one ignores lengths below a margin and rounds up those within
    that margin of the capacity, and the other rounds down to multiples of ``capacity / steps``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    margins = np.arange(capacity // 2 + 1)
    scales = [sizes]
    for steps in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        scales.append(np.where(remainder == 0, sizes * steps, quotient * capacity))
    bound = 0
    cum_counts = np.concatenate([[0], np.cumsum(counts)])
    for scale in scales:
        cum_weights = np.concatenate([[0], np.cumsum(counts * scale)])
        midrange_weight = cum_weights[capacity - margins + 1] - cum_weights[margins]
        num_rounded_up = len(lengths) - cum_counts[capacity - margins + 1]
        bound = max(
            bound, int((num_rounded_up - (-midrange_weight // scale[capacity])).max())
        )
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> Packing:
    """Assign each item, in order, to the fullest sequence that can hold it."""
    sequences_by_space: dict[int, list[int]] = {}
    space_mask, heads, offsets = 0, [], []
    for index, length in enumerate(lengths.tolist()):
        # Bit r of `space_mask` is set while some sequence has exactly r tokens free.
        if fit_mask := space_mask >> length:
            space = length + (fit_mask & -fit_mask).bit_length() - 1
            head = sequences_by_space[space].pop()
            if not sequences_by_space[space]:
                space_mask ^= 1 << space
        else:
            space, head = capacity, index
        heads.append(head)
        offsets.append(capacity - space)
        sequences_by_space.setdefault(space - length, []).append(head)
        space_mask |= 1 << (space - length)
    return np.array(heads, int), np.array(offsets, int)


def _find_exact_fill(counts: np.ndarray, longest: int, capacity: int) -> list[int]:
    """Greedily pick available lengths that sum to ``capacity``, starting with ``longest``; return ``[]`` on failure."""
    counts, selected = counts.copy(), [longest]
    while space := capacity - sum(selected):
        counts[selected[-1]] -= 1
        if not len(candidates := np.flatnonzero(counts[: space + 1])):
            return []
        exact_fits = candidates[
            (candidates == space)
            | (counts[space - candidates] > (2 * candidates == space))
        ]
        selected.append(int((exact_fits if len(exact_fits) else candidates)[-1]))
    return selected


def refit(lengths: np.ndarray, capacity: int) -> Packing:
    """Repack descending ``lengths`` that ``best_fit`` packed poorly: exact fills first, then best fit for the rest."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    ends, (heads, offsets) = np.cumsum(counts[::-1])[::-1], np.full(
        (2, len(lengths)), -1
    )
    for longest in np.flatnonzero(counts)[::-1].tolist():
        while counts[longest] and (
            selected := _find_exact_fill(counts, longest, capacity)
        ):
            head = ends[longest] - counts[longest]
            for length, offset in zip(selected, accumulate(selected, initial=0)):
                index = ends[length] - counts[length]
                heads[index], offsets[index] = head, offset
                counts[length] -= 1
    unassigned = np.flatnonzero(heads < 0)
    relative_heads, offsets[unassigned] = best_fit(lengths[unassigned], capacity)
    heads[unassigned] = unassigned[relative_heads]
    return heads, offsets


def _pack_shard(
    pack_fn: Callable[[np.ndarray, int], Packing], capacity: int, shard: pa.Table
) -> pa.Table:
    """Repack a shard if that reduces its sequence count. Each sequence takes the unique id of its first item."""
    shard = shard.sort_by([("length", "descending"), ("item", "ascending")])
    items, lengths, seq_ids, offsets = (
        shard[name].to_numpy() for name in ("item", "length", "sequence_id", "offset")
    )
    if shard["length"].null_count or lengths[0] > capacity or lengths[-1] < 1:
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    heads, new_offsets = pack_fn(lengths, capacity)
    if (new_offsets == 0).sum() < (offsets == 0).sum():
        seq_ids, offsets = items[heads], new_offsets
    seq_index = np.unique(seq_ids, return_inverse=True)[1]
    seq_lengths = np.bincount(seq_index, lengths)
    gap = np.full(len(items), len(seq_lengths) - lower_bound(lengths, capacity))
    placements = {
        "item": items,
        "length": lengths,
        "sequence_id": seq_ids,
        "offset": offsets,
    }
    return pa.table(
        placements
        | {
            "unfilled": seq_lengths[seq_index] < capacity,
            "lot": shard["lot"],
            "gap": gap,
        }
    )


def _reshard_and_pack(
    placements: DataFrame, count: int, capacity: int, lot_pieces: int, round_no: int
) -> DataFrame:
    """Reshard by sequence, so that each shard starts from a valid packing, then pack every shard."""
    shard_id = F.pmod(
        F.xxhash64("sequence_id", F.lit(round_no)),
        F.lit(max(1, -(-count // lot_pieces))),
    )
    shards = placements.select(
        "item", "length", "sequence_id", "offset", shard_id.alias("lot")
    ).groupBy("lot")
    pack_fn = refit if round_no else best_fit
    return checkpointed(
        shards.applyInArrow(
            lambda table: _pack_shard(pack_fn, capacity, table), _PLACEMENT_SCHEMA
        )
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    lot_pieces: int = PIECES_PER_SHARD,
    exchanges: int = SHUFFLE_ROUNDS,
) -> DataFrame:
    """Pack rows by ``length`` into sequences of at most ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Pieces are contiguous from offset 0. Duplicate rows are placed separately, and other columns are preserved unless
    they have one of those two names. Reshuffling stops when every shard meets its lower bound, when a round saves no
    sequences, or after ``exchanges`` rounds. Every intermediate packing is valid; the remaining gap is logged.
    """
    numbered = pieces.drop("sequence_id", "offset").withColumn(
        "_item", F.monotonically_increasing_id()
    )
    pieces = checkpointed(numbered)
    singletons = pieces.select(
        "_item", F.col("length").cast("bigint"), "_item", F.lit(0).cast("bigint")
    )
    pending = singletons.toDF("item", "length", "sequence_id", "offset")
    num_pending = sequences_before = pending.count()
    needs_repack = (F.col("gap") > 0) & F.col("unfilled")
    is_head = F.col("offset") == 0
    completed = pending.limit(0)
    for round_no in range(exchanges + 1):
        packed = _reshard_and_pack(pending, num_pending, capacity, lot_pieces, round_no)
        stats = (
            packed.groupBy("lot", "gap")
            .agg(*map(F.count_if, (is_head, needs_repack, needs_repack & is_head)))
            .drop("lot")
        )
        totals = stats.agg(
            F.count("*"), *(F.zeroifnull(F.sum(stats[i])) for i in range(4))
        )
        num_shards, gap, sequences_after, num_pending, sequences_to_repack = (
            totals.first()
        )
        _log.info(
            "deal %d: %d sequences in %d lots, %d above their lower bounds",
            round_no,
            sequences_after,
            num_shards,
            gap,
        )
        completed = completed.union(
            packed.filter(~needs_repack).select(completed.columns)
        )
        pending = packed.filter(needs_repack).select(completed.columns)
        if not gap or sequences_after == sequences_before:
            break
        sequences_before = sequences_to_repack
    placements = completed.union(pending).select(
        F.col("item").alias("_item"), "sequence_id", "offset"
    )
    return pieces.join(placements, "_item").drop("_item")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per sequence: its ``ids``, plus each piece's ``doc_id`` and ``offset`` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    pieces = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select("sequence_id", ids.alias("ids"), pieces.alias("pieces"))
