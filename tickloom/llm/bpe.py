"""Byte-level BPE tokenization using an inverted index of token pairs.

Each task processes its partition in bounded blocks of text. It concatenates the distinct words of a block and maps
every mergeable pair to its positions. Merges are then applied in ascending rank order, each at all of its positions
at once, and only the pairs adjacent to a merge are reindexed. No shuffle is required.

Token ids are stored in the format training loaders read: one binary value of little-endian unsigned 32-bit integers.
"""

import heapq
import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    binary_array,
    chunk_slices,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    run_start_mask,
    struct_array,
)
from tickloom.llm.frames import map_texts, text_or_empty
from tickloom.llm.pretokens import WordSplitter

ID_BYTES = 4
BLOCK_BYTES = 8 << 20
# Each pair occurrence is packed into a single sort key: left id, right id, position.
_ID_BITS, _POSITION_BITS = 18, 28
_NO_TOKEN = (1 << _ID_BITS) - 1
_INDEX_BATCH_SIZE = 1 << 19


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Printable bytes represent themselves; the rest use code points from 256 up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << np.uint64(_ID_BITS) | right


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(options)
    )


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. ``merges`` holds the left, right and merged token id for each rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    specials: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE file in ``tokenizers`` format. Raises ``ValueError`` for unsupported options."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        symbol_to_byte = _build_symbol_to_byte_map()
        specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {token_id: content for content, token_id in specials.items()}
        id_to_bytes |= {
            token_id: bytes(map(symbol_to_byte.get, token))
            for token, token_id in ids.items()
            if token_id not in id_to_bytes
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.uint32,
        )
        token_ranks = np.full(max(id_to_bytes) + 1, -1)
        token_ranks[merges[:, 2]] = np.arange(len(merges))
        if (
            max(id_to_bytes) >= _NO_TOKEN
            or (token_ranks[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any()
        ):
            raise ValueError(
                f"{path} has too many ids, or merges a token before the rank that makes it"
            )
        keys = _pair_keys(merges[:, 0], merges[:, 1])
        tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        byte_ids = np.array(
            [ids[symbol] for symbol in sorted(symbol_to_byte, key=symbol_to_byte.get)],
            np.uint32,
        )
        return cls(tokens, byte_ids, merges, np.sort(keys), np.argsort(keys), specials)


class _PairIndex:
    """A linked list of tokens with a separator around each word, plus an index of pair positions by merge rank."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = flatten_bytes(words)
        self._vocabulary = vocabulary
        self._gaps = offsets + np.arange(len(offsets))
        size = len(data) + len(offsets)
        if size >> _POSITION_BITS:
            raise ValueError("the distinct words of one text exceed 256 MiB")
        self._symbols = np.insert(vocabulary.byte_ids[data], offsets, _NO_TOKEN)
        for content, token_id in vocabulary.specials.items():
            if (word_index := words.index(content).as_py()) >= 0:
                self._symbols[self._gaps[word_index] : self._gaps[word_index + 1]] = (
                    _NO_TOKEN
                )
                self._symbols[self._gaps[word_index] + 1] = token_id
        self._next = np.arange(1, size + 1, dtype=np.int32)
        self._previous = np.arange(-1, size - 1, dtype=np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, size - 1, _INDEX_BATCH_SIZE):
            self._record(np.arange(start, min(start + _INDEX_BATCH_SIZE, size - 1)))

    def merge_all(self) -> pa.Array:
        """Apply all merges in ascending rank order and return the token ids of each word."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        positions = np.flatnonzero(self._symbols != _NO_TOKEN)
        return binary_array(
            self._symbols[positions].astype("<u4"),
            ID_BYTES * np.searchsorted(positions, self._gaps),
        )

    def _record(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions`` by merge rank."""
        merge_pairs = self._vocabulary.sorted_pairs
        pairs = _pair_keys(
            self._symbols[positions], self._symbols.take(self._next[positions])
        )
        occurrences = np.sort(
            pairs << np.uint64(_POSITION_BITS) | positions.astype(np.uint64)
        )
        pairs = occurrences >> np.uint64(_POSITION_BITS)
        positions = (occurrences & np.uint64((1 << _POSITION_BITS) - 1)).astype(
            np.int32
        )
        bounds = np.append(run_start_mask(pairs).nonzero()[0], len(pairs))
        distinct_pairs = pairs[bounds[:-1]]
        indices = merge_pairs.searchsorted(distinct_pairs)
        mergeable = (
            merge_pairs.take(indices, mode="clip") == distinct_pairs
        ).nonzero()[0]
        ranks = self._vocabulary.pair_ranks[indices[mergeable]]
        for rank, start, stop in zip(
            ranks.tolist(), bounds[mergeable].tolist(), bounds[mergeable + 1].tolist()
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def _apply(self, rank: int) -> None:
        left, right, merged = self._vocabulary.merges[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
        positions = positions[self._symbols[positions] == left]
        positions = positions[self._symbols.take(self._next[positions]) == right]
        if not len(positions):
            return
        if left == right:
            # Pairs overlap in a run of identical tokens, so merge every other pair, starting from the left.
            positions = np.unique(positions)
            indices = np.arange(len(positions))
            run_start = np.maximum.accumulate(
                np.where(self._previous[positions] == np.roll(positions, 1), 0, indices)
            )
            positions = positions[(indices - run_start) % 2 == 0]
        right_positions = self._next[positions].astype(np.intp)
        next_positions = self._next[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged, _NO_TOKEN
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        self._record(np.concatenate([self._previous[positions], positions]))


def _join_parts(
    parts: pa.Array, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather ``parts`` by ``indices`` and concatenate each group delimited by ``offsets``."""
    data, bounds = flatten_bytes(parts.take(indices))
    return binary_array(data, bounds[offsets])


def _encode_block(
    vocabulary: Vocabulary, splitter: WordSplitter, texts: pa.Array
) -> pa.Array:
    words, counts = zip(
        *(splitter.split(texts[chunk]) for chunk in chunk_slices(texts))
    )
    dict_encoded = pa.concat_arrays(words).dictionary_encode()
    word_ids = _PairIndex(vocabulary, dict_encoded.dictionary).merge_all()
    return _join_parts(
        word_ids, dict_encoded.indices, lengths_to_offsets(np.concatenate(counts))
    )


def _decode_block(tokens: pa.Array, encoded: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(encoded)
    # Clamp out-of-vocabulary ids to the last token, which is an empty sentinel.
    texts = _join_parts(
        tokens, np.minimum(data.view("<u4"), len(tokens) - 1), offsets // ID_BYTES
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _ids_or_empty() -> Column:
    return F.coalesce("ids", F.lit(b""))


def encode(
    documents: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace each row's full ``text`` with its token ``ids``, matching the output of the ``tokenizers`` library.

    No special tokens are added, but any that appear literally in a text are encoded as their ids. Null or empty
    text produces no ids, and invalid UTF-8 is treated as U+FFFD. All rows and other columns are preserved, except
    that an existing ``ids`` column is overwritten. Each pair index covers ``block_bytes`` of text, or a single
    longer text.
    """
    encoder = partial(_encode_block, vocabulary, WordSplitter(vocabulary.specials))
    ids = map_texts(
        encoder, "binary", F.make_valid_utf8(text_or_empty()), limit=block_bytes
    )
    return documents.withColumn("ids", ids).drop("text")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and incomplete UTF-8 sequences become U+FFFD.
    """
    return df.withColumn(
        "text",
        map_texts(partial(_decode_block, vocabulary.tokens), "string", _ids_or_empty()),
    )


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single Python worker, which uses less memory than two workers."""
    splitter = WordSplitter(vocabulary.specials)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode_block(vocabulary, splitter, texts)
        decoded = [
            _decode_block(vocabulary.tokens, ids[chunk]) for chunk in chunk_slices(ids)
        ]
        return struct_array(ids=ids, text=pa.concat_arrays(decoded))

    result_struct = map_texts(
        encode_and_decode,
        "ids binary, text string",
        F.make_valid_utf8(text_or_empty()),
        limit=BLOCK_BYTES,
    )
    result_columns = {name: F.col("_both")[name] for name in ("ids", "text")}
    return (
        documents.withColumn("_both", result_struct)
        .withColumns(result_columns)
        .drop("_both")
    )


def token_count() -> Column:
    """Return the number of tokens in ``ids``."""
    return (F.octet_length(_ids_or_empty()) / ID_BYTES).cast("bigint")


def id_list() -> Column:
    """Unpack the binary ``ids`` column into an array of integers."""

    def unpack(encoded: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(encoded)
        return list_array(data.view("<i4"), offsets // ID_BYTES)

    return map_texts(unpack, "array<int>", _ids_or_empty())
