"""Co-movement analysis across symbols, based on quarter-hour returns."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import correlation, factor, market, portfolio
from tickloom.operators.bars import distinct_symbols
from tickloom.operators.returns import quarter_hour_returns
from tickloom.operators.tiles import return_tiles, spanned_tiles
from tickloom.sources.datasets import MINUTE_BARS
from tickloom.sources.tables import write_table
from tickloom.sources.workspace import new_scratch_path


def _load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_hour_returns(MINUTE_BARS.load(spark, data_dir))


def backtest_portfolio(
    spark: SparkSession, source: str, target: str, cost: float = 0.0001
) -> DataFrame:
    """Write daily results for a long-short portfolio of all symbols, weighted by the previous trading day's returns."""
    return write_table(
        portfolio.daily_results(
            quarter_hour_returns(MINUTE_BARS.read(spark, source)), cost
        ),
        target,
    )


def backtest_return_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the previous-day return signal, reporting daily gross and net returns and compounded equity."""
    return backtest_portfolio(
        spark, MINUTE_BARS.path(data_dir), new_scratch_path(spark, "backtest")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's returns on those of the rest of the market."""
    return market.betas(_load_returns(spark, data_dir))


def pooled_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pooled regression of all symbols' returns on three lagged returns and the previous day's return."""
    return market.pooled_lag_model(_load_returns(spark, data_dir))


def most_correlated_symbols(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the ``count`` most correlated peers for each symbol."""
    return correlation.closest_peers(
        spanned_tiles(_load_returns(spark, data_dir)), count
    )


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph."""
    symbols = distinct_symbols(MINUTE_BARS.load(spark, data_dir))
    return correlation.symbol_groups(
        spanned_tiles(_load_returns(spark, data_dir)), symbols
    )


def leading_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's loading on the common factor that explains the most variation in returns."""
    return factor.leading_factor(return_tiles(_load_returns(spark, data_dir)))
