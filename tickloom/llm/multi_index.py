"""An inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells defined by one codebook per vector half."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tickloom.llm.vectors import unit_rows

_KMEANS_ITERATIONS = 8
_BATCH_SIZE = 1_024
_TRIAL_PAIRS = 10_000


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances from each point to each codeword, up to an additive constant per point."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _split_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_BATCH_SIZE, len(points), _BATCH_SIZE))


def _fit_codebook(
    points: np.ndarray, num_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    """Run a few k-means iterations. Any codebook gives a valid index; a better fit only balances cell sizes."""
    codebook = rng.permutation(points)[: num_codewords if points.size else 1]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _distances(batch, codebook).argmin(axis=1)
                for batch in _split_batches(points)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=len(codebook))
        np.add.at(sums, assignments, points)
        codebook = sums[counts > 0] / counts[counts > 0, None]
    return codebook


def _prune_codebook(codebook: np.ndarray, min_squared_distance: float) -> np.ndarray:
    """Drop codewords too close to an earlier one, since they would only split near-duplicate clusters across cells."""
    is_close = (
        _distances(codebook, codebook) + (codebook**2).sum(axis=1, keepdims=True)
        < min_squared_distance
    )
    return codebook[~np.tril(is_close, -1).any(axis=1)]


def multi_sequence(
    first: list[float], second: list[float], max_sum: float
) -> Iterator[tuple[int, int]]:
    """Yield index pairs into two ascending lists, ordered by the sum of their values, up to ``max_sum`` inclusive."""
    frontier = [(first[0] + second[0], 0, 0)]
    while frontier and frontier[0][0] <= max_sum:
        _, row, column = heapq.heappop(frontier)
        yield row, column
        if column + 1 < len(second):
            heapq.heappush(frontier, (first[row] + second[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(first):
            heapq.heappush(frontier, (first[row + 1] + second[0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """A two-codebook index. ``slack`` is the extra squared distance to probe beyond a vector's nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    slack: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, cosine: float, recall: float
    ) -> "MultiIndex":
        """Fit on unit vectors, using the smallest slack that achieves ``recall`` on synthetic pairs at exactly ``cosine``."""
        rng = np.random.default_rng(0)
        halves = np.array_split(sample, 2, axis=1)
        index = cls(
            tuple(
                _prune_codebook(_fit_codebook(half, num_codewords, rng), 1 - cosine)
                for half in halves
            )
        )
        points, directions = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
        directions = directions + 1e-6 * rng.normal(size=directions.shape)
        orthogonal = unit_rows(
            directions - (directions * points).sum(axis=1, keepdims=True) * points
        )
        neighbours = cosine * points + np.sqrt(1 - cosine**2) * orthogonal
        required_slack = np.concatenate(
            list(
                map(
                    index._slack_needed,
                    _split_batches(points),
                    _split_batches(neighbours),
                )
            )
        )
        return replace(
            index, slack=float(np.quantile(required_slack, recall, method="higher"))
        )

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def cells(self, unit_vectors: np.ndarray) -> Iterator[list[int]]:
        """Yield the cell ids within the slack for each unit vector, nearest first. The first is its assigned cell."""
        num_columns = len(self.codebooks[1])
        for batch in _split_batches(unit_vectors):
            candidates = []
            for excess in self._excess(batch):
                nearest = np.argsort(excess, axis=1)[
                    :, : (excess <= self.slack).sum(axis=1).max(initial=1)
                ]
                candidates += [
                    nearest.tolist(),
                    np.take_along_axis(excess, nearest, axis=1).tolist(),
                ]
            for row_codes, row_excess, column_codes, column_excess in zip(*candidates):
                index_pairs = multi_sequence(row_excess, column_excess, self.slack)
                yield [
                    row_codes[row] * num_columns + column_codes[column]
                    for row, column in index_pairs
                ]

    def _excess(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each half, the squared distance to each codeword minus that to the nearest codeword."""
        distances = map(
            _distances, np.array_split(unit_vectors, 2, axis=1), self.codebooks
        )
        return [half - half.min(axis=1, keepdims=True) for half in distances]

    def _slack_needed(self, points: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        rows = np.arange(len(points))
        halves = zip(self._excess(points), self._excess(neighbours))
        return sum(
            point_excess[rows, neighbour_excess.argmin(axis=1)]
            for point_excess, neighbour_excess in halves
        )
