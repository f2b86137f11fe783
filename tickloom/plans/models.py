"""Forecasting, clustering, volatility and anomaly detection models built from the full history."""

import logging
import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_day_start
from tickloom.operators import anomalies, clustering, forecasting
from tickloom.operators.bars import current_bars, priced_bars
from tickloom.operators.returns import quarter_hour_returns
from tickloom.operators.volatility import garch_models
from tickloom.sources.datasets import INDEXED_TRADES, MINUTE_BARS
from tickloom.sources.tables import write_table
from tickloom.sources.workspace import new_scratch_path, staged

log = logging.getLogger(__name__)

# By default, the queries train on all data before this date.
HOLDOUT_START_DATE = date(2024, 12, 19)


def _split_train_test(
    examples: DataFrame, held_out_from: date
) -> tuple[DataFrame, DataFrame]:
    is_training = F.col("bin_start") < utc_day_start(held_out_from)
    return examples.filter(is_training), examples.filter(~is_training)


def _save_model(model: PipelineModel, target: str) -> str:
    """Save the model to a unique path, since earlier versions may still be in use for scoring."""
    model_path = f"{target}/models/{uuid.uuid4()}"
    model.save(model_path)
    return model_path


def _report_holdout_metrics(metrics: DataFrame, model: str, target: str) -> None:
    report = write_table(metrics.withColumn("model", F.lit(model)), f"{target}/report")
    log.info("held-out results: %s", report.first().asDict())


def forecast_returns(
    spark: SparkSession,
    source: str,
    target: str,
    held_out_from: date,
    model: str | None = None,
) -> DataFrame:
    """Train a quarter-hour return forecasting model on data before ``held_out_from`` and score the rest.

    Writes the model and the ``predictions`` and ``report`` tables under ``target``, and returns
    ``predictions``. The report contains the model path and the holdout errors of the model and a baseline.
    Pass a saved model's path as ``model`` to score with it instead of training a new one.
    """
    with staged(
        forecasting.return_examples(
            quarter_hour_returns(MINUTE_BARS.read(spark, source))
        )
    ) as examples:
        training, holdout = _split_train_test(examples, held_out_from)
        model = model or _save_model(forecasting.fit_return_model(training), target)
        scored = forecasting.predict_returns(PipelineModel.load(model), holdout)
        predictions = write_table(scored, f"{target}/predictions")
        _report_holdout_metrics(
            forecasting.return_errors(predictions, training), model, target
        )
    return predictions


def classify_directions(
    spark: SparkSession,
    source: str,
    target: str,
    held_out_from: date,
    model: str | None = None,
) -> DataFrame:
    """Train a classifier for whether the next quarter-hour's mean close rises, and score from ``held_out_from`` on.

    Saves and reuses models like ``forecast_returns``, but reports accuracy instead of error.
    """
    with staged(
        forecasting.direction_examples(priced_bars(MINUTE_BARS.read(spark, source)))
    ) as examples:
        training, holdout = _split_train_test(examples, held_out_from)
        model = model or _save_model(forecasting.fit_direction_model(training), target)
        scored = forecasting.predict_directions(PipelineModel.load(model), holdout)
        predictions = write_table(scored, f"{target}/predictions")
    _report_holdout_metrics(forecasting.direction_accuracy(predictions), model, target)
    return predictions


def cluster_symbols(
    spark: SparkSession, source: str, target: str, clusters: int = 4
) -> DataFrame:
    """Cluster symbols by intraday volume profile, writing ``members`` and ``mean_shapes`` tables under ``target``."""
    volume_profiles = clustering.volume_shapes(
        current_bars(MINUTE_BARS.read(spark, source))
    )
    members = write_table(
        clustering.cluster_shapes(volume_profiles, clusters), f"{target}/members"
    )
    write_table(clustering.cluster_means(members), f"{target}/mean_shapes")
    return members


def model_volatility(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write each symbol's GARCH(1,1) parameters and variance forecast for the next quarter-hour."""
    return write_table(
        garch_models(quarter_hour_returns(MINUTE_BARS.read(spark, source))), target
    )


def score_trades(spark: SparkSession, trades: str, bars: str, target: str) -> DataFrame:
    """Build a baseline for each ticker and use it to compute an anomaly score for every indexed trade.

    Writes the ``profiles``, ``habits`` and ``scores`` tables under ``target``, and returns ``scores``.
    """
    documents = INDEXED_TRADES.read(spark, trades)
    closes = priced_bars(MINUTE_BARS.read(spark, bars))
    with staged(anomalies.trade_features(documents, closes)) as features:
        profiles = write_table(
            anomalies.ticker_profiles(features), f"{target}/profiles"
        )
        frequencies = write_table(
            anomalies.ticker_frequencies(features), f"{target}/habits"
        )
        return write_table(
            anomalies.score_trades(features, profiles, frequencies), f"{target}/scores"
        )


def forecast_next_day_returns(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return actual and predicted returns for the holdout period."""
    target = new_scratch_path(spark, "forecast")
    predictions = forecast_returns(
        spark, MINUTE_BARS.path(data_dir), target, held_out_from
    )
    return predictions.select("symbol", "bin_start", "actual", "predicted")


def classify_next_bin_direction(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return actual and predicted price directions for the holdout period."""
    target = new_scratch_path(spark, "directions")
    predictions = classify_directions(
        spark, MINUTE_BARS.path(data_dir), target, held_out_from
    )
    return predictions.drop(*forecasting.DIRECTION_FEATURES)


def cluster_volume_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's cluster assignment and distance from the cluster centroid."""
    return cluster_symbols(
        spark, MINUTE_BARS.path(data_dir), new_scratch_path(spark, "clusters")
    ).drop("shape")


def fit_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility model for each symbol."""
    return model_volatility(
        spark, MINUTE_BARS.path(data_dir), new_scratch_path(spark, "volatility")
    )


def score_unusual_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indexed trade with its anomaly score (higher is more anomalous) and the main reason for it."""
    target = new_scratch_path(spark, "scores")
    return score_trades(
        spark, INDEXED_TRADES.path(data_dir), MINUTE_BARS.path(data_dir), target
    )
