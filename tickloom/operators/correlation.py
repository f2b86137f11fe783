"""Exact pairwise correlations of symbols' quarter-hour returns, without materializing a row per pair.

Each pair is correlated over only the quarter-hours it shares, so no index or bound can prune pairs, and the
computation is quadratic in the number of symbols. It runs as matrix products on pairs of tiles. The spans of
a tile pair stream through one task, so the shuffle is linear in the length of the history. Each task
immediately reduces its products to the top-k peers or to a spanning forest of the correlation graph, so its
output is linear in its number of symbols even if all of them are correlated.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.components import component_roots
from tickloom.operators.joins import lookup_join
from tickloom.operators.tiles import Tiles
from tickloom.sources.workspace import checkpointed

MIN_SHARED_BINS = 30
LINK_CORRELATION = 0.6
RANK_DECIMALS = 9
# Returns are treated as constant if their variance is within rounding error relative to their mean square.
_VARIANCE_TOLERANCE = 1e-12
_MAX_TASKS = 50_000


class _Comparison(NamedTuple):
    """Correlation and overlap matrices of ``symbols`` by ``peers``. The correlation is NaN for invalid pairs."""

    symbols: np.ndarray
    peers: np.ndarray
    correlation: np.ndarray
    shared: np.ndarray

    def views(self) -> list["_Comparison"]:
        """Return this comparison and, if it covers two different tiles, its transpose."""
        if self.symbols is self.peers:
            return [self]
        return [
            self,
            _Comparison(self.peers, self.symbols, self.correlation.T, self.shared.T),
        ]


def _to_dense(
    tile: tuple, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tile's columns with data in ``slots``, their zero-filled returns matrix, and a presence mask."""
    entries = np.flatnonzero(np.isin(tile.slots, slots))
    columns, column_indices = np.unique(tile.columns[entries], return_inverse=True)
    returns, mask = np.zeros((2, len(slots), len(columns)))
    cells = slots.searchsorted(tile.slots[entries]), column_indices
    returns[cells], mask[cells] = tile.returns[entries], 1
    return columns, returns, mask


def _accumulate_pair_sums(sums: np.ndarray, left: tuple, right: tuple) -> None:
    """Add each symbol pair's sums of 1, a, b, a^2, b^2 and ab over a span's shared quarter-hours to ``sums``."""
    slots = np.intersect1d(left.slots, right.slots)
    (rows, a, mask_a), (columns, b, mask_b) = _to_dense(left, slots), _to_dense(
        right, slots
    )
    factors = (
        (mask_a, mask_b),
        (a, mask_b),
        (mask_a, b),
        (a * a, mask_b),
        (mask_a, b * b),
        (a, b),
    )
    for matrix, (lhs, rhs) in zip(sums, factors, strict=True):
        matrix[np.ix_(rows, columns)] += lhs.T @ rhs


def _compare_tiles(pair_rows: Iterable[tuple], min_shared: int) -> _Comparison | None:
    """Correlate two tiles, or one tile with itself, from rows sorted by span and tile.

    Returns None if the tiles share no span.
    """
    sums = None
    for _, rows in groupby(pair_rows, attrgetter("span")):
        span_rows = list(rows)
        if span_rows[0].partner == span_rows[-1].tile:
            left, right = span_rows[0], span_rows[-1]
            sums = (
                np.zeros((6, len(left.symbols), len(right.symbols)))
                if sums is None
                else sums
            )
            _accumulate_pair_sums(sums, left, right)
    if sums is None:
        return None
    n, a, b, aa, bb, ab = sums
    scaled_var_a = n * aa - a * a
    scaled_var_b = n * bb - b * b
    is_valid = (scaled_var_a > _VARIANCE_TOLERANCE * n * aa) & (
        scaled_var_b > _VARIANCE_TOLERANCE * n * bb
    )
    is_valid &= n >= min_shared
    if left is right:
        np.fill_diagonal(is_valid, False)
    correlation = (n * ab - a * b) / np.sqrt(
        np.where(is_valid, scaled_var_a * scaled_var_b, np.nan)
    )
    return _Comparison(
        left.symbols, right.symbols, correlation.clip(-1, 1), n.astype(np.int64)
    )


def _reduce_tile_pairs(
    tiles: Tiles,
    min_shared: int,
    reducer: Callable[[_Comparison], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Compare each unordered pair of tiles, including self-pairs, and apply ``reducer`` to each comparison."""

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples())
        for _, pair_rows in groupby(rows, attrgetter("low", "high")):
            if comparison := _compare_tiles(pair_rows, min_shared):
                yield reducer(comparison)

    tile_pairs = tiles.rows.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(tiles.count - 1)))
    )
    return (
        tile_pairs.withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .repartition(
            min(tiles.count * (tiles.count + 1) // 2, _MAX_TASKS), "low", "high"
        )
        .sortWithinPartitions("low", "high", "span", "tile")
        .mapInPandas(process_partition, schema)
    )


def _top_peers(view: _Comparison, top_k: int) -> pd.DataFrame:
    rounded = view.correlation.round(RANK_DECIMALS)
    # Peers are in code point order, so a stable sort breaks ties as the final ranking does. NaN sorts last.
    top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, :top_k]
    rows = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
    columns = top_indices.ravel()
    candidates = {
        "symbol": view.symbols[rows],
        "peer": view.peers[columns],
        "correlation": view.correlation[rows, columns],
        "rounded": rounded[rows, columns],
        "shared_bins": view.shared[rows, columns],
    }
    return pd.DataFrame(candidates).dropna()


def closest_peers(
    tiles: Tiles, top_k: int, min_shared: int = MIN_SHARED_BINS
) -> DataFrame:
    """Return the ``top_k`` peers with the highest return correlation for each symbol."""
    candidates = _reduce_tile_pairs(
        tiles,
        min_shared,
        lambda comparison: pd.concat(
            [_top_peers(view, top_k) for view in comparison.views()]
        ),
        "symbol string, peer string, correlation double, rounded double, shared_bins bigint",
    )
    rank_no = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("rounded"), "peer")
    )
    ranked = candidates.select(
        "symbol", rank_no.alias("rank_no"), "peer", "correlation", "shared_bins"
    )
    return ranked.where(F.col("rank_no") <= top_k)


def _spanning_stars(comparison: _Comparison, threshold: float) -> pd.DataFrame:
    """Return each linked symbol's degree and connected component root within this comparison."""
    nodes = np.union1d(comparison.symbols, comparison.peers)
    adjacency = np.zeros((len(nodes), len(nodes)), dtype=bool)
    for view in comparison.views():
        cells = np.ix_(nodes.searchsorted(view.symbols), nodes.searchsorted(view.peers))
        adjacency[cells] = view.correlation >= threshold

    degrees = adjacency.sum(axis=1)
    roots = np.full(len(nodes), -1)
    for start in np.flatnonzero(degrees):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return pd.DataFrame({"node": nodes, "other": nodes[roots], "links": degrees})[
        degrees > 0
    ]


def symbol_groups(
    tiles: Tiles,
    symbols: DataFrame,
    threshold: float = LINK_CORRELATION,
    min_shared: int = MIN_SHARED_BINS,
) -> DataFrame:
    """Group ``symbols`` into connected components, linking pairs whose correlation is at least ``threshold``.

    Each group is named after its lexicographically smallest symbol. Unlinked symbols form singleton groups.
    """
    star_edges = checkpointed(
        _reduce_tile_pairs(
            tiles,
            min_shared,
            lambda comparison: _spanning_stars(comparison, threshold),
            "node string, other string, links bigint",
        )
    )
    degrees = star_edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = degrees.join(
        component_roots(star_edges), "node", "left"
    ).withColumnRenamed("node", "symbol")
    members = symbols.join(linked, "symbol", "left").withColumn(
        "group_name", F.coalesce("root", "symbol")
    )
    sizes = linked.groupBy(F.coalesce("root", "symbol").alias("group_name")).agg(
        F.count("*").alias("group_size")
    )
    return (
        lookup_join(members, sizes, ["group_name"])
        .select("symbol", "group_name", "group_size", "links")
        .fillna({"group_size": 1, "links": 0})
    )
