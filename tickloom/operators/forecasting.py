"""Feature engineering, training and holdout evaluation for the return and direction models, pooled across symbols."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    QUARTER_HOUR,
    time_bucket,
    time_bucket_start,
    utc_day,
)
from tickloom.operators.ordered import in_overlapping_blocks
from tickloom.operators.returns import SLOTS_PER_DAY

RETURN_FEATURES = ["last_session", "earlier_session"]
DIRECTION_FEATURES = ["ends_above_mean", "end_position", "trend"]
# The mean close must increase by more than this threshold to count as an upward move.
MIN_RISE = 1e-6
_DAYS_PER_WEEK = 7


def return_examples(returns: DataFrame) -> DataFrame:
    """Build one example per 15-minute return (``actual``), with lag features from the same time on earlier days.

    ``last_session`` is the previous day's return (``day_before``), falling back to Friday's on a Monday. If it is
    missing, ``earlier_session`` is the latest such return in the past week, which handles holidays and thin
    trading. Missing features are filled with zero.
    """
    time_cols = {
        "day": F.floor(F.col("slot") / SLOTS_PER_DAY),
        "clock": F.pmod("slot", F.lit(SLOTS_PER_DAY)),
    }
    time_of_day_window = Window.partitionBy("symbol", "clock").orderBy("day")
    bin_start = time_bucket_start(F.col("slot"), QUARTER_HOUR)

    def latest_return(start_offset: int, end_offset: int) -> Column:
        return F.last("r").over(
            time_of_day_window.rangeBetween(start_offset, end_offset)
        )

    last_session = F.coalesce(
        latest_return(-1, -1),
        F.when(F.weekday(utc_day(bin_start)) == 0, latest_return(-3, -3)),
    )
    lag_features = {
        "day_before": latest_return(-1, -1),
        "last_session": last_session,
        "earlier_session": F.when(
            last_session.isNull(), latest_return(-_DAYS_PER_WEEK, -2)
        ),
    }
    return returns.withColumns(time_cols).select(
        "symbol",
        bin_start.alias("bin_start"),
        F.col("r").alias("actual"),
        *[F.zeroifnull(feature).alias(name) for name, feature in lag_features.items()],
    )


def direction_examples(bars: DataFrame) -> DataFrame:
    """Build one example per 15-minute bucket, labelled ``went_up`` if the next bucket's mean close is higher.

    Buckets not immediately followed by another are dropped. Features use only the current bucket and are
    normalised by its price range, so symbols of any price and volatility can share a model.
    """
    close = F.col("close_price")
    bucketed_bars = bars.withColumn("slot", time_bucket("bar_time", QUARTER_HOUR))
    bucket_stats = (
        in_overlapping_blocks(
            bucketed_bars, F.col("slot"), width=SLOTS_PER_DAY, reach=1
        )
        .repartition("symbol", "block")
        .groupBy("symbol", "block", "slot")
        .agg(
            F.avg(close).alias("mean"),
            F.min_by(close, "bar_time").alias("first"),
            F.max_by(close, "bar_time").alias("last"),
            (F.max(close) - F.min(close)).alias("range"),
        )
    )
    next_mean = F.max("mean").over(
        Window.partitionBy("symbol", "block").orderBy("slot").rangeBetween(1, 1)
    )
    last_minus_mean = F.col("last") - F.col("mean")
    features = [
        (last_minus_mean > MIN_RISE).cast("double"),
        F.try_divide(last_minus_mean, "range"),
        F.try_divide(F.col("last") - F.col("first"), "range"),
    ]
    # A day's last bucket appears in two blocks, but is labelled only in the second, which has the next bucket.
    return bucket_stats.select(
        "symbol",
        time_bucket_start(F.col("slot"), QUARTER_HOUR).alias("bin_start"),
        (next_mean - F.col("mean") > MIN_RISE).alias("went_up"),
        *[
            F.zeroifnull(feature).alias(name)
            for name, feature in zip(DIRECTION_FEATURES, features, strict=True)
        ],
    ).filter(F.col("went_up").isNotNull())


def _with_neutral_prior(
    examples: DataFrame, feature_cols: list[str], label: Column, classes: int
) -> DataFrame:
    """Select features and label, adding a zero-feature pseudo-observation per class so any input can be fitted."""
    prior = examples.sparkSession.range(0, classes, numPartitions=1).select(
        *[F.lit(0.0)] * len(feature_cols), "id"
    )
    return examples.select(*feature_cols, label.cast("double").alias("label")).union(
        prior
    )


def fit_return_model(examples: DataFrame) -> PipelineModel:
    """Fit a linear regression without an intercept, solving the normal equations in one pass."""
    training = _with_neutral_prior(
        examples, RETURN_FEATURES, F.col("actual"), classes=1
    )
    assembler = VectorAssembler(inputCols=RETURN_FEATURES, outputCol="features")
    return Pipeline(
        stages=[assembler, LinearRegression(fitIntercept=False, solver="normal")]
    ).fit(training)


def fit_direction_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression with light L2 regularisation."""
    training = _with_neutral_prior(
        examples, DIRECTION_FEATURES, F.col("went_up"), classes=2
    )
    assembler = VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=1e-3, tol=1e-4)]
    ).fit(training)


def predict_returns(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the model's forecast as ``predicted``."""
    return model.transform(examples).select(
        *examples.columns, F.col("prediction").alias("predicted")
    )


def predict_directions(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add ``probability_up`` and the predicted label ``predicted_up``."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability_up")
    scored = model.transform(examples).select(*examples.columns, probability)
    return scored.withColumn("predicted_up", F.col("probability_up") > 0.5)


def return_errors(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the model and a baseline.

    The baseline scales the previous day's return by a least-squares slope fitted on ``training``.
    """
    actual = F.col("actual")
    day_before = F.col("day_before")
    slope = (
        training.agg(
            F.try_divide(F.sum(actual * day_before), F.sum(day_before**2))
        ).first()[0]
        or 0.0
    )
    return predictions.agg(
        F.count("*").alias("examples"),
        F.sum((actual - F.col("predicted")) ** 2).alias("model_error"),
        F.sum((actual - slope * day_before) ** 2).alias("baseline_error"),
    )


def direction_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and a baseline.

    The baseline predicts an upward move whenever a bucket closes above its mean.
    """

    def accuracy(prediction: Column) -> Column:
        return F.avg((prediction == F.col("went_up")).cast("double"))

    return predictions.agg(
        F.count("*").alias("examples"),
        accuracy(F.col("predicted_up")).alias("model_accuracy"),
        accuracy(F.col("ends_above_mean") > 0).alias("baseline_accuracy"),
    )
