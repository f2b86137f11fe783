"""Shingle sets and parity sketches for the executor side of the Jaccard similarity join.

Each shingle toggles one bit of a sketch, selected by its hash. Shared shingles cancel when two sketches are
XOR-ed, so their Hamming distance is at most the size of the sets' symmetric difference.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm import arrays

PROFILE_SCHEMA = (
    "size bigint, bands array<struct<band: int, tolerance: int, keys: array<bigint>>>"
)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and lowercase A-Z, returning the word hashes and each text's offset into them."""
    data, offsets = arrays.flatten_bytes(texts)
    starts, stops = arrays.find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return arrays.mix64(arrays.hash_spans(lowercased, starts, stops)), np.searchsorted(
        starts, offsets
    )


def folded_sketch(shingles: np.ndarray, num_words: int) -> np.ndarray:
    """Build a parity sketch folded into ``num_words`` 64-bit words. Folding never increases Hamming distance."""
    toggles = np.bincount(
        (shingles % np.uint64(64 * num_words)).astype(np.intp), minlength=64 * num_words
    )
    return np.packbits(toggles.astype(np.uint8) & 1).view(np.uint64)


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the percentage must be from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        for rows in arrays.chunk_slices(texts):
            words, offsets = _hash_words(texts[rows])
            padding = self.shingle_words - 1
            padded = np.insert(words, np.repeat(offsets[1:], padding), 0)
            shingles = np.zeros(len(padded) - padding, np.uint64)
            for shift in range(self.shingle_words):
                shingles = (
                    shingles * arrays.GOLDEN_GAMMA
                    + padded[shift : shift + len(shingles)]
                )
            shingles = arrays.mix64(shingles)
            for text_idx, (start, count) in enumerate(
                zip(offsets.tolist(), np.diff(offsets).tolist())
            ):
                text_shingles = np.sort(
                    shingles[start + text_idx * padding :][
                        : max(count - padding, min(count, 1))
                    ]
                )
                yield text_shingles[arrays.run_start_mask(text_shingles)]

    def tolerance(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent

    def allows(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their symmetric difference and the sum of their sizes."""
        return (100 + self.percent) * difference <= (100 - self.percent) * total_size

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        return self.allows(
            len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1]), len(merged)
        )

    def block_keys(self, shingles: np.ndarray, band: int) -> tuple[int, np.ndarray]:
        """Return a set's tolerance and blocking keys for a size band.

        Each key hashes one block of the sketch, and all sets in a band share the same block boundaries. Matching
        sets differ in at most ``tolerance`` blocks, so if each emits its ``tolerance + slack`` densest blocks,
        ``slack`` of them are equal by the pigeonhole principle, and nearly empty blocks need no key.
        """
        max_size = (1 << band) - 1
        tolerance = self.tolerance(min(len(shingles), max_size))
        slack = self.tolerance(max_size) // 4 + 1
        num_blocks = self.tolerance(max_size) + 2 * slack - 1
        block_ids = (
            (shingles >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32)
        ).astype(np.intp)
        block_sizes = np.bincount(block_ids, minlength=num_blocks)
        prefix_xor = np.concatenate(
            [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(shingles)]
        )
        densest = np.argsort(-block_sizes, kind="stable")[: tolerance + slack]
        ends = np.cumsum(block_sizes)[densest]
        salts = (densest << 6 | band).astype(np.uint64) * arrays.GOLDEN_GAMMA
        return tolerance, (
            prefix_xor[ends] ^ prefix_xor[ends - block_sizes[densest]] ^ salts
        ).view(np.int64)

    def profiles(self, texts: pa.Array) -> pa.Array:
        """Return each text's set size and its blocking keys for every band that could hold a match no larger than it.

        A band covers all sizes with the same bit length, and a pair is compared in the band of its smaller set.
        """
        sizes = []
        band_counts = []
        bands = []
        tolerances = []
        keys = []
        for shingles in self.shingle_sets(texts):
            min_match_size = max(1, -(-len(shingles) * self.percent // 100))
            candidate_bands = range(
                min_match_size.bit_length(), len(shingles).bit_length() + 1
            )
            sizes.append(len(shingles))
            band_counts.append(len(candidate_bands))
            for band in candidate_bands:
                tolerance, band_keys = self.block_keys(shingles, band)
                bands.append(band)
                tolerances.append(tolerance)
                keys.append(band_keys)
        entries = arrays.struct_array(
            band=pa.array(bands, pa.int32()),
            tolerance=pa.array(tolerances, pa.int32()),
            keys=pa.array(keys, pa.list_(pa.int64())),
        )
        bands_by_text = arrays.list_array(
            entries, arrays.lengths_to_offsets(band_counts)
        )
        return arrays.struct_array(size=np.array(sizes), bands=bands_by_text)

    def merge_components(self, tile: pa.Table) -> pa.Table:
        """Match a tile's probe texts (``seeking``) to its candidates (``sought``) and merge their connected components.

        Only texts in different components are compared: pairs are prefiltered by Hamming distance, then verified on
        their shingle sets. Returns an edge (``node``, ``other``) from each merged component to the smallest
        component id it was merged with.
        """
        sets = list(self.shingle_sets(tile["text"].combine_chunks()))
        sizes = np.array([len(shingles) for shingles in sets])
        num_words = self.tolerance(int(sizes.max())) // 2 + 1
        sketches = np.stack([folded_sketch(shingles, num_words) for shingles in sets])
        original = tile["component"].to_numpy()
        component = original.copy()
        is_candidate = tile["sought"].to_numpy().copy()
        for probe in np.flatnonzero(tile["seeking"].to_numpy()):
            is_candidate[probe] = False
            total_sizes = sizes + sizes[probe]
            in_range = self.allows(np.abs(sizes - sizes[probe]), total_sizes)
            candidates = np.flatnonzero(
                is_candidate & in_range & (component != component[probe])
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
                axis=1, dtype=np.int64
            )
            for candidate in candidates[
                self.allows(distances, total_sizes[candidates])
            ].tolist():
                if component[candidate] != component[probe] and self.links(
                    sets[probe], sets[candidate]
                ):
                    min_id, max_id = sorted((component[probe], component[candidate]))
                    component[component == max_id] = min_id
        return pa.table(
            {
                "node": original[original != component],
                "other": component[original != component],
            }
        )
