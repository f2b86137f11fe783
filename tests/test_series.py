"""Tests that partitioned time series and graph operators match their unpartitioned equivalents."""

from random import Random

import pandas as pd
import pytest
from pytest import approx

from tests.building import (
    MICROSECOND,
    MINUTE,
    at,
    make_bar,
    create_dataset_df,
    write_dataset_file,
)
from tests.comparison import (
    assert_same_rows,
    run_sql,
    run_sql_to_pandas,
    to_sorted_pandas,
)
from tickloom.functions.clock import bin_start
from tickloom.operators import correlation
from tickloom.operators.bars import latest_bars, priced_bars, distinct_symbols
from tickloom.operators.components import component_roots
from tickloom.operators.indicators import exponential_averages
from tickloom.operators.joins import as_of_join
from tickloom.operators.returns import quarter_hour_returns
from tickloom.operators.tiles import spanned_tiles
from tickloom.plans import bar_history, bar_history_sql, bar_series, market_sql
from tickloom.plans.bar_series_sql import ORDERED_CLOSES
from tickloom.sources.datasets import MINUTE_BARS


def assert_ewma_matches_pandas(ewma_df, data_dir: str, **spans: float) -> None:
    closes = run_sql_to_pandas(ORDERED_CLOSES, data_dir).groupby("symbol").close_price
    result = to_sorted_pandas(ewma_df, "symbol", "bar_time")
    for column, span in spans.items():
        assert result[column].to_numpy() == approx(
            closes.ewm(span=span, adjust=False).mean().to_numpy(), rel=1e-10
        )


def test_smoothed_close(spark, data_dir):
    assert_ewma_matches_pandas(
        bar_series.smoothed_close(spark, data_dir), data_dir, ema_fast=15, ema_slow=390
    )


def test_ewma_is_numerically_stable_for_extreme_spans(spark, awkward_dir):
    spans = {"short": 1.01, "long": 1e6}
    ewma_df = exponential_averages(
        priced_bars(MINUTE_BARS.load(spark, awkward_dir)), spans
    )
    assert_ewma_matches_pandas(ewma_df, awkward_dir, **spans)


@pytest.mark.parametrize("count", [1, 4, 5, 100])
def test_latest_bars_limit_applies_across_days(spark, count):
    timestamps = [at(day, hour) for day in (17, 18, 20) for hour in range(4)]
    bars_df = create_dataset_df(
        spark,
        MINUTE_BARS,
        [make_bar("ACME", ts, 1.0) for ts in timestamps]
        + [make_bar("OLD", at(1), 1.0)],
    )
    assert list(to_sorted_pandas(latest_bars(bars_df, count), "bar_time").bar_time) == [
        at(1),
        *timestamps[-count:],
    ]


def test_revision_history_of_frequently_fetched_bar_spans_blocks(
    spark, tmp_path, either_path
):
    rng = Random(0)
    closes = [
        close
        for _ in range(40)
        for close in [rng.choice([1.0, 2.0, None])] * rng.randint(1, 30)
    ]
    write_dataset_file(
        tmp_path,
        MINUTE_BARS,
        [make_bar("ACME", at(19), close, 1000 * i) for i, close in enumerate(closes)]
        * 2,
    )
    expected = run_sql(bar_history_sql.REVISION_HISTORY, tmp_path)
    assert expected.num_rows > 20
    assert_same_rows(bar_history.bar_revision_history(spark, str(tmp_path)), expected)


def test_as_of_join_matches_pandas(spark):
    rng = Random(0)
    minutes_by_key = {
        "dense": range(200),
        "sparse": [59, 60, 119, 5000],
        "unasked": [3],
    }
    history = pd.DataFrame(
        [
            (key, at(19) + minute * MINUTE, rng.random())
            for key in minutes_by_key
            for minute in minutes_by_key[key]
        ],
        columns=["key", "known_at", "value"],
    )
    timestamps = [
        at(19) + m * MINUTE + offset * MICROSECOND
        for m in [*range(-2, 250), 5000, 9000]
        for offset in (-1, 0, 1)
    ]
    events = pd.DataFrame(
        [(key, ts) for ts in timestamps for key in ("dense", "new", "sparse")],
        columns=["key", "at"],
    )
    joined_df = as_of_join(
        spark.createDataFrame(events), spark.createDataFrame(history), "key", "at"
    )
    expected = pd.merge_asof(
        events,
        history.sort_values("known_at"),
        left_on="at",
        right_on="known_at",
        by="key",
    )
    assert to_sorted_pandas(joined_df, "at", "key").value.equals(expected.value)


def test_correlations_across_multiple_tiles(spark, awkward_dir):
    bars_df = MINUTE_BARS.load(spark, awkward_dir)
    tiles = spanned_tiles(
        quarter_hour_returns(bars_df), symbols_per_tile=2, slots_per_span=20
    )
    assert tiles.count > 4
    assert_same_rows(
        correlation.closest_peers(tiles, 3),
        run_sql(market_sql.MOST_CORRELATED_SYMBOLS, awkward_dir),
    )
    groups_df = correlation.symbol_groups(tiles, distinct_symbols(bars_df))
    assert_same_rows(groups_df, run_sql(market_sql.SYMBOL_GROUPS, awkward_dir))


def test_tile_count_and_size_do_not_grow_with_history_length(spark):
    shapes = []
    for num_slots in (1_000, 25_000):
        tiles = spanned_tiles(
            spark.range(300 * num_slots).selectExpr(
                "string(id % 300) symbol", "id div 300 slot", "1d r"
            )
        )
        shapes.append(
            (tiles.count, *tiles.rows.selectExpr("max(size(returns))").first())
        )
    assert shapes[0] == shapes[1]


def test_connected_components_of_long_chains(spark):
    nodes = Random(0).sample(range(1000), 300)
    chains = nodes[:250], nodes[250:]
    edges = pd.DataFrame(
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        columns=["node", "other"],
    )
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert dict(component_roots(spark.createDataFrame(edges)).collect()) == expected


def test_bin_width_must_evenly_divide_a_day():
    with pytest.raises(ValueError, match="7 minutes"):
        bin_start("bar_time", 7)
