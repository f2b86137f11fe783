"""Order vectors along randomly projected and shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001)."""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.vectors import unit_rows

_AXES, _BITS = 10, 6
# Grid width and maximum random shift in either direction, in standard deviations of a projection.
_SPAN, _SHIFT = 8.0, 0.5


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = list(coords.T.astype(np.int64, order="C"))
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= swap_mask | low_mask * level_bit
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code, which is decoded one bit at a time.
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


def _lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map vectors onto a sphere with an extra coordinate, reducing maximum inner product to nearest neighbour search."""
    scaled = np.clip(vectors / radius, -1, 1)
    return unit_rows(
        np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))])
    )


@dataclass(frozen=True)
class Curves:
    """A set of Hilbert curves, each defined by a projection onto the grid axes and a grid origin."""

    radius: float
    projections: np.ndarray
    origins: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int) -> "Curves":
        rng = np.random.default_rng(0)
        radius = float((sample * unit_rows(sample)).sum(axis=1).max()) or 1.0
        directions = rng.normal(size=(n_curves, sample.shape[1] + 1, _AXES))
        projected = _lift_to_sphere(sample, radius) @ directions
        std = np.maximum(projected.std(axis=1, keepdims=True), 1e-9)
        shifts = rng.uniform(-_SHIFT, _SHIFT, std.shape)
        origins = (projected.mean(axis=1, keepdims=True) / std + shifts) / _SPAN - 0.5
        return cls(radius, directions / (std * _SPAN), origins)

    @property
    def width(self) -> int:
        return self.projections.shape[1] - 1

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return one row per vector with its key on each curve. Query keys depend only on the vector's direction."""
        points = _lift_to_sphere(
            np.where(is_query[:, None], unit_rows(vectors) * self.radius, vectors),
            self.radius,
        )
        grid_coords = np.clip(
            (points @ self.projections - self.origins) * 2**_BITS, 0, 2**_BITS - 1
        )
        return np.column_stack([hilbert_keys(coords, _BITS) for coords in grid_coords])
