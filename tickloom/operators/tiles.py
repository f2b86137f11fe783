"""Partitioning of the sparse return matrix (15-minute slots by symbols) into task-sized tiles.

A tile holds the returns for a subset of symbols. For single-tile operations, each tile is packed into one row, so
longer histories mean fewer symbols per tile. For pairwise operations, the tile count must not grow with history
length, so each tile is split into time spans instead. In both cases row size stays bounded as the data grows.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import hash_bucket
from tickloom.sources.workspace import checkpointed

TILE_RETURNS = 1_000_000
TILE_SYMBOLS = 1000
_TILE_SCHEMA = "tile int, span bigint, symbols array<string>, slots array<bigint>, columns array<int>, returns array<double>"


class Tiles(NamedTuple):
    """A tiled return matrix. ``rows`` has one row per non-empty (``tile``, ``span``), with tile IDs below ``count``.

    ``symbols`` lists all symbols in the tile, in code point order. The parallel arrays ``slots``, ``columns``
    (indices into ``symbols``) and ``returns`` hold the row's entries in chronological order.
    """

    rows: DataFrame
    count: int


def _pack_tile(returns: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    returns = returns.sort_values("slot")
    symbols = np.sort(members["symbols"].iloc[0])
    column_indices = pd.Index(symbols).get_indexer(returns["symbol"])
    entries = {
        "slots": returns["slot"].to_numpy(),
        "columns": column_indices,
        "returns": returns["r"].to_numpy(),
    }
    return pd.DataFrame([{**members.iloc[0], "symbols": symbols, **entries}])


def _build_tiles(returns: DataFrame, min_tiles: float, span: Column) -> Tiles:
    # Even for small inputs, create enough tiles for the tile pairs to use every core.
    num_tiles = math.ceil(
        max(
            min_tiles,
            math.sqrt(2 * returns.sparkSession.sparkContext.defaultParallelism),
        )
    )
    tiled = returns.withColumns(
        {"tile": hash_bucket(num_tiles, "symbol"), "span": span.cast("bigint")}
    )
    members = tiled.groupBy("tile").agg(
        F.collect_set("symbol").alias("symbols"), F.collect_set("span").alias("spans")
    )
    members = members.select("tile", F.explode("spans"), "symbols").toDF(
        "tile", "span", "symbols"
    )
    cogrouped = tiled.groupBy("tile", "span").cogroup(members.groupBy("tile", "span"))
    return Tiles(cogrouped.applyInPandas(_pack_tile, _TILE_SCHEMA), num_tiles)


def return_tiles(returns: DataFrame, symbols_per_tile: int = TILE_SYMBOLS) -> Tiles:
    """Hash-partition 15-minute returns by symbol into single-row tiles, sized by both symbol and entry count."""
    returns = checkpointed(returns)
    num_symbols, num_entries = returns.agg(
        F.approx_count_distinct("symbol"), F.count("*")
    ).first()
    return _build_tiles(
        returns,
        max(num_symbols / symbols_per_tile, num_entries / TILE_RETURNS),
        F.lit(0),
    )


def spanned_tiles(
    returns: DataFrame,
    symbols_per_tile: int = TILE_SYMBOLS,
    slots_per_span: int = TILE_RETURNS // TILE_SYMBOLS,
) -> Tiles:
    """Hash-partition returns by symbol into tiles sized by symbol count only, with one row per tile and time span."""
    returns = checkpointed(returns)
    (num_symbols,) = returns.agg(F.approx_count_distinct("symbol")).first()
    return _build_tiles(
        returns, num_symbols / symbols_per_tile, F.floor(F.col("slot") / slots_per_span)
    )
