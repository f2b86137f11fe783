"""Tests comparing trained models with brute-force references and with baselines on held-out data."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.building import MINUTE, SECOND, at, make_bar, write_dataset_file
from tests.comparison import run_sql, run_sql_to_pandas, to_sorted_pandas
from tickloom.operators import clustering, factor, robust, volatility
from tickloom.operators.returns import quarter_hour_returns
from tickloom.operators.tiles import return_tiles
from tickloom.plans import market, models
from tickloom.plans.market_sql import BIN_RETURNS
from tickloom.plans.models_sql import HELD_OUT_DIRECTIONS, SESSION_VOLUMES
from tickloom.sources.datasets import INDEXED_TRADES, MINUTE_BARS
from tickloom.sources.tables import read_table


def assert_is_leading_factor(loadings_df, data_dir: str) -> None:
    matrix = (
        run_sql_to_pandas(BIN_RETURNS, data_dir)
        .pivot(index="bin_start", columns="symbol", values="r")
        .fillna(0)
    )
    result = to_sorted_pandas(loadings_df, "symbol")
    eigenvalues = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert list(result.symbol) == list(matrix.columns)
    assert np.linalg.norm(result.loading) == approx(1) and result.loading.sum() >= 0
    assert np.linalg.norm(matrix.to_numpy() @ result.loading) ** 2 == approx(
        eigenvalues[0]
    )
    assert result.explained_share.to_numpy() == approx(
        eigenvalues[0] / eigenvalues.sum()
    )


def test_leading_factor(spark, data_dir):
    assert_is_leading_factor(market.leading_return_factor(spark, data_dir), data_dir)


def test_leading_factor_across_multiple_tiles(spark, awkward_dir):
    tiles = return_tiles(
        quarter_hour_returns(MINUTE_BARS.load(spark, awkward_dir)), symbols_per_tile=2
    )
    assert_is_leading_factor(factor.leading_factor(tiles), awkward_dir)


def evaluate_garch(returns: pd.Series, alpha, beta) -> tuple:
    """Return the log-likelihood and one-step-ahead variance from the GARCH(1,1) recursion."""
    long_run_variance = variance = (returns**2).mean()
    log_likelihood = 0
    for r in returns:
        log_likelihood = (
            log_likelihood - (np.log(2 * np.pi * variance) + r * r / variance) / 2
        )
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * r * r + beta * variance
        )
    return log_likelihood, variance


def assert_are_garch_fits(fits_df, data_dir: str) -> None:
    result = to_sorted_pandas(fits_df).set_index("symbol")
    returns_by_symbol = {
        symbol: r
        for symbol, r in run_sql_to_pandas(BIN_RETURNS, data_dir).groupby("symbol").r
        if len(r) >= 50 and r.any()
    }
    param_grid = np.array(
        [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    ).T
    assert sorted(result.index) == sorted(returns_by_symbol)
    for fit in result.itertuples():
        returns = returns_by_symbol[fit.Index]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        expected = (
            len(returns),
            (returns**2).mean(),
            *evaluate_garch(returns, fit.alpha, fit.beta),
        )
        assert (
            fit.observations,
            fit.mean_square,
            fit.log_likelihood,
            fit.next_variance,
        ) == approx(expected)
        assert (
            fit.log_likelihood >= evaluate_garch(returns, *param_grid)[0].max() - 1e-6
        )


def test_volatility_model(spark, data_dir):
    assert_are_garch_fits(models.fit_volatility_model(spark, data_dir), data_dir)


def test_volatility_model_across_multiple_blocks(spark, awkward_dir):
    returns_df = quarter_hour_returns(MINUTE_BARS.load(spark, awkward_dir))
    assert_are_garch_fits(
        volatility.garch_models(returns_df, block_slots=20), awkward_dir
    )


def best_kmeans_cost(features: np.ndarray, num_clusters: int) -> float:
    """Return the lowest within-cluster sum of squares over 1,000 random k-means restarts."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(1000):
        centroids = rng.choice(features, num_clusters, replace=False)
        for _ in range(8):
            distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [features[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_volume_clusters(spark, data_dir, tmp_path):
    bars = run_sql_to_pandas(SESSION_VOLUMES, data_dir)
    volumes = bars.pivot_table("volume", "symbol", "clock", aggfunc="sum", fill_value=0)
    profiles = volumes.div(volumes.sum(axis=1), axis=0)

    assignments_df = models.cluster_symbols(
        spark, MINUTE_BARS.path(data_dir), str(tmp_path)
    )
    result = to_sorted_pandas(assignments_df, "symbol").set_index("symbol")
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    assert dict(result.total_volume) == dict(volumes.sum(axis=1))
    assert set(result.cluster_no) == {0, 1, 2, 3}
    assert list(result.squared_distance) == approx(
        list(((profiles - centroids[result.cluster_no]) ** 2).sum(axis=1))
    )
    assert result.squared_distance.sum() <= 1.05 * best_kmeans_cost(
        profiles.to_numpy(), 4
    )
    assert np.stack(
        to_sorted_pandas(
            read_table(spark, f"{tmp_path}/mean_shapes"), "cluster_no"
        ).mean_shape
    ) == approx(centroids)


def test_forecast_error_is_within_tolerance_of_baseline(spark, sample_dir, tmp_path):
    returns = run_sql_to_pandas(BIN_RETURNS, sample_dir)
    lagged = returns.assign(bin_start=returns.bin_start + timedelta(days=1)).rename(
        columns={"r": "before"}
    )
    pairs = returns.merge(lagged, how="left").fillna({"before": 0})
    training = pairs[pairs.bin_start < at(19)]
    held_out = pairs[pairs.bin_start >= at(19)]
    slope = (training.r @ training.before) / (training.before @ training.before)
    baseline_error = ((held_out.r - slope * held_out.before) ** 2).sum()

    predictions_df = models.forecast_returns(
        spark, MINUTE_BARS.path(sample_dir), str(tmp_path), at(19).date()
    )
    result = to_sorted_pandas(predictions_df, "symbol", "bin_start")
    model_error = ((result.actual - result.predicted).to_numpy() ** 2).sum()
    assert list(result.actual) == approx(list(held_out.r))
    assert model_error <= 1.05 * baseline_error
    assert read_table(spark, f"{tmp_path}/report").first()[:3] == approx(
        (len(held_out), model_error, baseline_error)
    )


def test_forecast_error_is_within_tolerance_on_volatile_autocorrelated_returns(
    spark, tmp_path
):
    rng, bars = np.random.default_rng(0), []
    for symbol in range(15):
        returns = rng.normal(0, 0.08, 25)
        for day in (16, 17, 18, 19, 20):
            returns = 0.8 * returns + rng.normal(0, 0.048, 25)
            closes = 100 * np.cumprod([1, *(1 + returns)])
            bars += [
                make_bar(f"S{symbol}", at(day, 14) + 15 * i * MINUTE, close)
                for i, close in enumerate(closes)
            ]
    models.forecast_returns(
        spark,
        write_dataset_file(tmp_path, MINUTE_BARS, bars),
        f"{tmp_path}/out",
        at(19).date(),
    )
    report = read_table(spark, f"{tmp_path}/out/report").first()
    assert report.examples == 750 and report.model_error <= 1.05 * report.baseline_error


def test_fits_raise_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(robust, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        robust._refit(np.arange(5.0), np.array([-1.0, -2.0, 9.0, -3.0, -3.0]), 0.5)
    monkeypatch.setattr(clustering, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        models.cluster_volume_shapes(spark, awkward_dir)


def test_saved_model_scores_later_days_without_retraining(spark, awkward_dir, tmp_path):
    source_path = MINUTE_BARS.path(awkward_dir)
    initial = to_sorted_pandas(
        models.forecast_returns(spark, source_path, f"{tmp_path}/a", at(19).date()),
        "symbol",
        "bin_start",
    )
    saved_model = read_table(spark, f"{tmp_path}/a/report").first().model
    rescored_df = models.forecast_returns(
        spark, source_path, f"{tmp_path}/b", at(20).date(), saved_model
    )
    assert list(to_sorted_pandas(rescored_df, "symbol", "bin_start").predicted) == list(
        initial.predicted[initial.bin_start >= at(20)]
    )


def test_classifier_accuracy_is_within_tolerance_of_baseline(
    spark, sample_dir, tmp_path
):
    held_out = run_sql_to_pandas(HELD_OUT_DIRECTIONS, sample_dir)
    baseline_accuracy = (held_out.went_up == held_out.called_up).mean()

    predictions_df = models.classify_directions(
        spark, MINUTE_BARS.path(sample_dir), str(tmp_path), at(19).date()
    )
    result = to_sorted_pandas(predictions_df, "symbol", "bin_start")
    accuracy = (result.went_up == result.predicted_up).mean()
    assert list(result.went_up) == list(held_out.went_up)
    assert result.probability_up.between(0, 1).all() and result.predicted_up.equals(
        result.probability_up > 0.5
    )
    assert accuracy >= baseline_accuracy - 0.04
    assert read_table(spark, f"{tmp_path}/report").first()[:3] == approx(
        (len(held_out), accuracy, baseline_accuracy)
    )


@pytest.mark.parametrize(
    "query, column, changed_from, unaffected_before",
    [
        (models.forecast_next_day_returns, "predicted", at(19), at(20)),
        (models.classify_next_bin_direction, "probability_up", at(19, 16), at(19, 16)),
    ],
    ids=["forecast", "classifier"],
)
def test_predictions_have_no_lookahead_bias(
    spark, awkward_dir, tmp_path, query, column, changed_from, unaffected_before
):
    perturbed_bars_sql = f"""
        SELECT * REPLACE (close_price * if(bar_time < '{changed_from}', 1, 2 + sin(epoch(bar_time))) AS close_price)
        FROM minute_bars"""
    write_dataset_file(
        tmp_path,
        MINUTE_BARS,
        [
            tuple(row.values())
            for row in run_sql(perturbed_bars_sql, awkward_dir).to_pylist()
        ],
    )
    original, perturbed = (
        to_sorted_pandas(query(spark, input_dir), "symbol", "bin_start")
        for input_dir in (awkward_dir, str(tmp_path))
    )
    before_cutoff = original.bin_start < unaffected_before
    assert before_cutoff.any() and list(perturbed[column][before_cutoff]) == approx(
        list(original[column][before_cutoff])
    )
    assert list(perturbed[column][~before_cutoff]) != approx(
        list(original[column][~before_cutoff])
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = Random(0)
    minutes = [at(19, 15) + i * MINUTE for i in range(120)]
    normal_trades = [
        (
            "ACME",
            rng.gauss(70, 0.05),
            rng.randint(1, 3),
            rng.choice([50, 100, 200]),
            minute + second * SECOND,
        )
        for minute in minutes
        for second in range(0, 60, 2)
    ]
    normal_trades += [
        ("DEAR", 7000.0, 9, 100_000, at(19, 3, minute)) for minute in range(20)
    ] + [("ONCE", 5.0, 1, 1, at(19))]
    anomalies = [
        ("price", ("ACME", 77.0, 1, 100, at(19, 16))),
        ("price", ("ACME", None, 1, 100, at(19, 16))),
        ("size", ("ACME", 70.0, 1, 100_000, at(19, 16))),
        ("size", ("ACME", 70.0, 1, -5, at(19, 16))),
        ("exchange", ("ACME", 70.0, 9, 100, at(19, 16))),
        ("exchange", ("ACME", 70.0, None, 100, at(19, 16))),
        ("hour", ("ACME", 70.0, 1, 100, at(19, 3))),
    ]
    trades = [trade for _, trade in anomalies] + normal_trades
    write_dataset_file(
        tmp_path,
        INDEXED_TRADES,
        [(doc_id, *trade) for doc_id, trade in enumerate(trades)],
    )
    write_dataset_file(
        tmp_path, MINUTE_BARS, [make_bar("ACME", minute, 70.0) for minute in minutes]
    )

    scores = to_sorted_pandas(
        models.score_unusual_trades(spark, str(tmp_path)), "doc_id"
    )
    assert len(scores) == len(trades) and np.isfinite(scores.score).all()
    assert scores.score[: len(anomalies)].min() > scores.score[len(anomalies) :].max()
    assert list(scores.main_reason[: len(anomalies)]) == [
        reason for reason, _ in anomalies
    ]
