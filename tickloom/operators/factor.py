"""Compute the leading factor of the return matrix M (15-minute slots by symbols, missing returns set to zero).

The eigensolver works on vectors with one entry per slot, so a year needs at most 35,136 entries regardless of
the number of symbols. Each iteration multiplies a block of these vectors by M M' in one pass over the tiles.
No per-symbol data is ever collected or broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.tiles import TILE_RETURNS, Tiles
from tickloom.sources.workspace import checkpointed

# The eigenvalue's relative error is at most the relative residual, and usually about its square.
RESIDUAL_TOLERANCE = 1e-7
_MAX_VECTORS = 32
_KEPT_BLOCKS = 4
_MAX_PASSES = 500
_LOADINGS_SCHEMA = "symbol string, loading double, explained_share double"


def _iter_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return (tile for batch in batches for tile in batch.itertuples())


def _exposures(tile: tuple, slot_indices: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute M' times ``vector`` for a tile's symbols. ``slot_indices`` maps tile entries to ``vector`` indices."""
    return np.bincount(tile.columns, weights=tile.returns * vector[slot_indices])


def _sums_by_slot(df: DataFrame) -> pd.DataFrame:
    """Sum all other columns by ``slot`` and collect the result to pandas, indexed and sorted by slot."""
    sums = df.groupBy("slot").sum(*df.drop("slot").columns)
    return sums.toArrow().to_pandas().set_index("slot").sort_index()


def _gram_product(
    tiles: DataFrame, slots: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute M M' times ``vectors``, summing the per-tile products in a shuffle."""
    vector_cols = [f"v{i}" for i in range(vectors.shape[1])]
    broadcast_vectors = tiles.sparkSession.sparkContext.broadcast(vectors.T.copy())

    def multiply_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _iter_tiles(batches):
            slot_indices = slots.searchsorted(tile.slots)
            tile_slots, row_ids = np.unique(tile.slots, return_inverse=True)
            products = {
                name: np.bincount(
                    row_ids,
                    weights=tile.returns
                    * _exposures(tile, slot_indices, vector)[tile.columns],
                )
                for name, vector in zip(
                    vector_cols, broadcast_vectors.value, strict=True
                )
            }
            yield pd.DataFrame({"slot": tile_slots, **products})

    schema = ", ".join(["slot bigint", *(f"{name} double" for name in vector_cols)])
    product = _sums_by_slot(tiles.mapInPandas(multiply_tiles, schema)).to_numpy()
    broadcast_vectors.unpersist()
    return product


def _leading_eigenpair(tiles: DataFrame, slots: np.ndarray) -> tuple[float, np.ndarray]:
    """Find the leading eigenpair of M M' using restarted block Lanczos iteration.

    This converges in few passes even when the top eigenvalues are close.
    """
    # Use fewer vectors per pass for longer histories, so the broadcast is no larger than one tile.
    block_size = max(1, min(_MAX_VECTORS, len(slots), TILE_RETURNS // len(slots)))
    basis = products = np.empty((len(slots), 0))
    directions = np.random.default_rng(0).standard_normal((len(slots), block_size))
    for _ in range(_MAX_PASSES):
        new_block = np.linalg.qr(np.hstack([basis, directions])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, new_block])
        products = np.hstack([products, _gram_product(tiles, slots, new_block)])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ products)
        top_idx = np.argsort(-eigvals)[: _KEPT_BLOCKS * block_size]
        eigvals = eigvals[top_idx]
        basis = basis @ eigvecs[:, top_idx]
        products = products @ eigvecs[:, top_idx]
        directions = (products - basis * eigvals)[:, :block_size]
        if np.linalg.norm(directions[:, 0]) <= RESIDUAL_TOLERANCE * eigvals[0]:
            return float(eigvals[0]), basis[:, 0]
    raise RuntimeError(f"the leading factor did not settle in {_MAX_PASSES} passes")


def leading_factor(tiles: Tiles) -> DataFrame:
    """Return each symbol's loading on the first singular vector of M, and the share of M that the factor explains.

    The loadings have unit norm and a non-negative sum. The result is empty if all returns are zero.
    """
    tiles_df = checkpointed(tiles.rows)
    entries = tiles_df.select(
        F.inline(F.arrays_zip("slots", "returns")).alias("slot", "r")
    )
    sums_of_squares = _sums_by_slot(
        entries.withColumn("r", F.col("r") * F.col("r"))
    ).iloc[:, 0]
    if not sums_of_squares.any():
        return tiles_df.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)
    slots = sums_of_squares.index.to_numpy()
    eigenvalue, factor = _leading_eigenpair(tiles_df, slots)
    explained_share = eigenvalue / sums_of_squares.sum()

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _iter_tiles(batches):
            loading = _exposures(
                tile, slots.searchsorted(tile.slots), factor
            ) / np.sqrt(eigenvalue)
            yield pd.DataFrame(
                {
                    "symbol": tile.symbols,
                    "loading": loading,
                    "explained_share": explained_share,
                }
            )

    loadings = tiles_df.mapInPandas(compute_loadings, _LOADINGS_SCHEMA)
    sign = -1 if loadings.agg(F.sum("loading")).first()[0] < 0 else 1
    return loadings.withColumn("loading", F.col("loading") * sign)
