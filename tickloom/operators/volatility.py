"""GARCH(1,1) with variance targeting, fitted per symbol by maximum likelihood.

Let V be the symbol's mean squared return. The conditional variance of return t is ``V + alpha * s[t]``, where
the *surplus* s (the discounted sum of excess squared returns) starts at 0 and follows
``s[t+1] = beta * s[t] + r[t]^2 - V``. The recurrence is linear, so a history can be processed in parallel blocks:
compute each block's contribution to the surplus, derive each block's initial surplus with a prefix scan, then
evaluate the log-likelihood of all candidate parameters per block. Candidates come from a coarse grid search,
followed by a fine grid search around each symbol's best point.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.returns import SLOTS_PER_DAY
from tickloom.sources.workspace import checkpointed

MIN_RETURNS = 50
BLOCK_SLOTS = 28 * SLOTS_PER_DAY

# Parameters are stored as integers in units of 1/200. The coarse grid uses every tenth value (multiples of 0.05).
_GRID_STEPS = 200
_COARSE_STRIDE = 10


def _surpluses(
    returns: np.ndarray,
    mean_square: float,
    betas: np.ndarray,
    initial_surplus: np.ndarray,
) -> np.ndarray:
    """Compute the surplus before each return and after the last one, with one row per beta."""
    surplus = np.column_stack(
        [initial_surplus, np.tile(returns**2 - mean_square, (len(betas), 1))]
    )
    shift = 1
    while shift < surplus.shape[1]:
        surplus[:, shift:] += (betas[:, None] / _GRID_STEPS) ** shift * surplus[
            :, :-shift
        ]
        shift *= 2
    return surplus


def _added_surplus(blocks: pd.DataFrame) -> pd.Series:
    return pd.Series(
        _surpluses(
            block.returns, block.mean_square, block.betas, np.zeros(len(block.betas))
        )[:, -1]
        for block in blocks.itertuples()
    )


def _starting_surpluses(
    betas: pd.Series, lengths: pd.Series, added: pd.Series
) -> pd.Series:
    """Compute each block's initial surplus in a single pass over each symbol's block summaries."""
    initial_surpluses = []
    for symbol_betas, *block_summaries in zip(betas, lengths, added, strict=True):
        surpluses = [np.zeros(len(symbol_betas))]
        for length, contribution in zip(*block_summaries, strict=True):
            surpluses.append(
                surpluses[-1] * (symbol_betas / _GRID_STEPS) ** length + contribution
            )
        initial_surpluses.append(surpluses[:-1])
    return pd.Series(initial_surpluses)


def _score_block(block: tuple) -> dict[str, np.ndarray]:
    surplus = _surpluses(block.returns, block.mean_square, block.betas, block.start)
    alpha_idx, beta_idx = np.nonzero(
        np.add.outer(block.alphas, block.betas) < _GRID_STEPS
    )
    variance = (
        block.mean_square
        + block.alphas[alpha_idx, None] / _GRID_STEPS * surplus[beta_idx]
    )
    fitted_variance = variance[:, :-1]
    return {
        "alpha": block.alphas[alpha_idx],
        "beta": block.betas[beta_idx],
        "log_likelihood": -(
            np.log(2 * np.pi * fitted_variance) + block.returns**2 / fitted_variance
        ).sum(axis=1)
        / 2,
        "next_variance": variance[:, -1].copy(),
    }


def _score_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(map(_score_block, blocks.itertuples()))


def _best_candidates(blocks: DataFrame) -> DataFrame:
    """Select each symbol's maximum-likelihood pair from ``alphas`` and ``betas``, subject to stationarity."""
    contribution = F.pandas_udf(_added_surplus, "array<double>")(
        F.struct("returns", "mean_square", "betas")
    )
    summary = F.struct(
        "block", F.size("returns").alias("length"), contribution.alias("added")
    )
    initial_surpluses = F.pandas_udf(_starting_surpluses, "array<array<double>>")(
        "betas", "history.length", "history.added"
    )
    score_udf = F.pandas_udf(
        _score_blocks,
        "alpha array<int>, beta array<int>, log_likelihood array<double>, next_variance array<double>",
    )
    scores = (
        blocks.withColumn("summary", summary)
        .groupBy("symbol", "betas")
        .agg(F.sort_array(F.collect_list("summary")).alias("history"))
        .withColumns({"block": F.col("history.block"), "start": initial_surpluses})
        .select("symbol", F.inline(F.arrays_zip("block", "start")))
        .join(blocks, ["symbol", "block"])
        # Blocks are small but expensive to score, so the partition count must not be based on data size.
        .repartition(
            blocks.sparkSession.sparkContext.defaultParallelism, "symbol", "block"
        )
        .withColumn(
            "scores",
            score_udf(F.struct("returns", "mean_square", "alphas", "betas", "start")),
        )
        .select("symbol", "block", "scores.*")
    )
    candidates = (
        scores.select(
            "symbol",
            "block",
            F.inline(F.arrays_zip("alpha", "beta", "log_likelihood", "next_variance")),
        )
        .groupBy("symbol", "alpha", "beta")
        .agg(
            F.sum("log_likelihood").alias("log_likelihood"),
            F.max_by("next_variance", "block").alias("next_variance"),
        )
    )
    best = F.min(
        F.struct(
            -F.col("log_likelihood"), "alpha", "beta", "log_likelihood", "next_variance"
        )
    )
    return (
        candidates.groupBy("symbol").agg(best.alias("best")).select("symbol", "best.*")
    )


def _fine_grid_around(name: str) -> Column:
    return F.sequence(
        F.greatest(F.col(name) - _COARSE_STRIDE, F.lit(0)),
        F.least(F.col(name) + _COARSE_STRIDE, F.lit(_GRID_STEPS - 1)),
    )


def garch_models(returns: DataFrame, block_slots: int = BLOCK_SLOTS) -> DataFrame:
    """Fit GARCH(1,1) for each symbol with enough 15-minute returns, and forecast the one-step-ahead variance."""
    packed_returns = checkpointed(
        returns.groupBy(
            "symbol", F.floor(F.col("slot") / block_slots).alias("block")
        ).agg(
            F.sort_array(F.collect_list(F.struct("slot", "r")))["r"].alias("returns"),
            F.sum(F.col("r") * F.col("r")).alias("squares"),
        )
    )
    num_observations = F.sum(F.size("returns"))
    symbol_stats = (
        packed_returns.groupBy("symbol")
        .agg(
            num_observations.alias("observations"),
            (F.sum("squares") / num_observations).alias("mean_square"),
        )
        .where((F.col("observations") >= MIN_RETURNS) & (F.col("mean_square") > 0))
    )
    blocks = packed_returns.join(symbol_stats, "symbol")

    coarse_grid = F.lit(list(range(0, _GRID_STEPS, _COARSE_STRIDE)))
    coarse_fit = checkpointed(
        _best_candidates(
            blocks.withColumns({"alphas": coarse_grid, "betas": coarse_grid})
        )
    )
    fine_grid = coarse_fit.select(
        "symbol",
        _fine_grid_around("alpha").alias("alphas"),
        _fine_grid_around("beta").alias("betas"),
    )
    return symbol_stats.join(
        _best_candidates(blocks.join(fine_grid, "symbol")), "symbol"
    ).select(
        *symbol_stats.columns,
        *[(F.col(name) / _GRID_STEPS).alias(name) for name in ("alpha", "beta")],
        "log_likelihood",
        "next_variance",
    )
