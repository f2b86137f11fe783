"""Tests comparing approximate quantiles and distinct counts with exact results."""

import numpy as np
from pytest import approx

from tests.comparison import run_sql_to_pandas, to_sorted_pandas
from tickloom.plans import index, index_sql, trades, trades_sql


def assert_quantiles_within_tolerance(
    estimates: list, probabilities: list[float], values: np.ndarray
) -> None:
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert (values < estimate).mean() <= probability + 0.005 and (
            values <= estimate
        ).mean() >= probability - 0.005


def test_approx_trade_quantiles(spark, data_dir):
    result = to_sorted_pandas(trades.approx_trade_quantiles(spark, data_dir), "ticker")
    expected = run_sql_to_pandas(trades_sql.PRICES_AND_SIZES, data_dir)
    for row, (ticker, prices, sizes) in zip(
        result.itertuples(), expected.to_numpy(), strict=True
    ):
        assert (row.ticker, row.trades) == (ticker, len(prices))
        assert_quantiles_within_tolerance(
            [row.price_p01, row.price_p50, row.price_p99], [0.01, 0.5, 0.99], prices
        )
        assert_quantiles_within_tolerance(
            [row.size_p50, row.size_p99], [0.5, 0.99], sizes
        )


def test_approx_distinct_trades(spark, data_dir):
    result = to_sorted_pandas(
        index.approx_distinct_trades(spark, data_dir), "grain", "period_start"
    )
    expected = run_sql_to_pandas(index_sql.EXACT_DISTINCT_COUNTS, data_dir)
    for row, expected_row in zip(
        result.to_numpy().tolist(), expected.to_numpy().tolist(), strict=True
    ):
        assert row[:3] == expected_row[:3]
        assert row[3:] == approx(expected_row[3:], rel=0.05, abs=2)
