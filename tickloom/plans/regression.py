"""Two-day regression of a day's prices on the previous day's returns, and its variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import QUARTER_HOUR, bin_start
from tickloom.operators import day_pairs, regression
from tickloom.operators.bars import distinct_symbols
from tickloom.operators.day_pairs import MODEL_COLUMNS, day_profiles, fit_by_position
from tickloom.operators.messages import timed_trades
from tickloom.operators.profiling import column_profile
from tickloom.operators.regression import LINE_COLUMNS
from tickloom.operators.returns import returns_on_days, simple_returns
from tickloom.operators.robust import huber_lines
from tickloom.plans.bar_history import load_history
from tickloom.sources.broker import read_topics
from tickloom.sources.datasets import BAR_RESPONSES, MINUTE_BARS, TOPIC_RECORDS
from tickloom.sources.tables import write_table
from tickloom.sources.workspace import checkpointed, new_scratch_path

# Default (predictor day, target day) for the queries.
DEFAULT_DAY_PAIR = date(2024, 12, 19), date(2024, 12, 20)


def _build_day_pairs(
    bars: DataFrame,
    days: tuple[date, date],
    bin_minutes: int = QUARTER_HOUR,
    newest_first: bool = False,
) -> DataFrame:
    return day_pairs.select_day_pairs(
        day_profiles(returns_on_days(bars, days, newest_first), bin_minutes), *days
    )


def _select_coefficients(models: DataFrame, bars: DataFrame) -> DataFrame:
    return day_pairs.with_unfitted_symbols(
        models.select("symbol", *MODEL_COLUMNS), distinct_symbols(bars)
    )


def _fit_models(
    spark: SparkSession, data_dir: str, days: tuple[date, date]
) -> DataFrame:
    return fit_by_position(_build_day_pairs(MINUTE_BARS.load(spark, data_dir), days))


def _compute_fitted_values(models: DataFrame) -> DataFrame:
    return regression.fitted_values(models).select(
        "symbol", "pair_no", "y_bin", "x", "y", "fitted", "residual"
    )


def analyse_day_pair(
    spark: SparkSession,
    source: str,
    target: str,
    predictor_day: date,
    target_day: date,
    bin_minutes: int = QUARTER_HOUR,
    newest_first: bool = False,
) -> DataFrame:
    """Fit the two-day model for each symbol and write the results as tables under ``target``.

    Writes ``column_profile``, ``fitted_values``, ``coefficients`` and the summary tables ``coefficient_tests``,
    ``fit_quality`` and ``residual_diagnostics``. Returns ``coefficients``, where symbols that cannot be
    fitted have a status giving the reason. With ``newest_first``, returns are computed in the
    provider's bar order instead of chronological order.
    """
    bars = MINUTE_BARS.read(spark, source)
    write_table(column_profile(bars), f"{target}/column_profile")
    models = checkpointed(
        fit_by_position(
            _build_day_pairs(
                bars, (predictor_day, target_day), bin_minutes, newest_first
            )
        )
    )
    write_table(_compute_fitted_values(models), f"{target}/fitted_values")
    write_table(regression.coefficient_tests(models), f"{target}/coefficient_tests")
    write_table(regression.fit_quality(models), f"{target}/fit_quality")
    write_table(
        regression.residual_diagnostics(models), f"{target}/residual_diagnostics"
    )
    return write_table(_select_coefficients(models, bars), f"{target}/coefficients")


def backfill_models(
    spark: SparkSession, source: str, target: str, bin_minutes: int = QUARTER_HOUR
) -> DataFrame:
    """Write one two-day model per symbol and pair of its consecutive trading days, partitioned by target day."""
    profiles = day_profiles(
        simple_returns(MINUTE_BARS.read(spark, source)), bin_minutes
    )
    pairs = day_pairs.consecutive_day_pairs(profiles).filter(
        F.col("predictor_day").isNotNull()
    )
    keys = ["symbol", "target_day", "predictor_day"]
    return write_table(
        fit_by_position(pairs, keys).select(*keys, "x_bins", "y_bins", *LINE_COLUMNS),
        target,
        "target_day",
    )


def day_pair_regression(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Return each symbol's two-day model, or a status explaining why it could not be fitted."""
    return analyse_day_pair(
        spark, MINUTE_BARS.path(data_dir), new_scratch_path(spark, "analysis"), *days
    )


def responses_to_regression(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Load the bar history from raw provider responses and fit the two-day models on it."""
    history = load_history(
        spark, BAR_RESPONSES.path(data_dir), new_scratch_path(spark, "history")
    )
    return _select_coefficients(
        fit_by_position(_build_day_pairs(history, days)), history
    )


def newest_first_regression(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Fit the two-day models on bars in the provider's order, for comparison with analyses that skip sorting."""
    bars = MINUTE_BARS.load(spark, data_dir)
    return _select_coefficients(
        fit_by_position(_build_day_pairs(bars, days, newest_first=True)), bars
    )


def pair_days_by_position(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Return the model's input bins paired by position, showing where the days differ in length or time of day."""
    return day_pairs.pair_by_position(
        _build_day_pairs(MINUTE_BARS.load(spark, data_dir), days)
    )


def regression_fitted_values(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Return fitted close prices and residuals."""
    return _compute_fitted_values(_fit_models(spark, data_dir, days))


def regression_coefficient_tests(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Return standard errors, t-statistics, p-values and 95% confidence intervals for the coefficients."""
    return regression.coefficient_tests(_fit_models(spark, data_dir, days))


def regression_fit_quality(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Return goodness-of-fit statistics: R-squared, F-test, log-likelihood, AIC and BIC."""
    return regression.fit_quality(_fit_models(spark, data_dir, days))


def regression_residual_diagnostics(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Return residual normality and autocorrelation diagnostics, and the condition number."""
    return regression.residual_diagnostics(_fit_models(spark, data_dir, days))


def robust_day_pair_regression(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Refit the two-day models with Huber loss."""
    return huber_lines(_fit_models(spark, data_dir, days))


def time_of_day_regression(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Fit the model on bins aligned by time of day without zero fill, which also handles thinly traded symbols."""
    bars = MINUTE_BARS.load(spark, data_dir)
    return day_pairs.fit_by_clock(_build_day_pairs(bars, days), distinct_symbols(bars))


def topic_trades_regression(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = DEFAULT_DAY_PAIR
) -> DataFrame:
    """Fit the time-of-day model on minute closes aggregated from topic trades under a single ``pull_id``."""
    closes = checkpointed(
        timed_trades(read_topics(spark, TOPIC_RECORDS.path(data_dir)))
        .filter(F.col("price") > 0)
        .groupBy(
            F.col("ticker").alias("symbol"), bin_start("date_time", 1).alias("bar_time")
        )
        .agg(F.max(F.struct("date_time", "price"))["price"].alias("close_price"))
        .withColumn("pull_id", F.lit(0))
    )
    models = day_pairs.fit_by_clock(
        _build_day_pairs(closes, days), distinct_symbols(closes)
    )
    return models.withColumnRenamed("symbol", "ticker")


def consecutive_day_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the two-day models for all consecutive trading days in the history."""
    return backfill_models(
        spark, MINUTE_BARS.path(data_dir), new_scratch_path(spark, "models")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare out-of-sample errors of the time-of-day model and a naive baseline that repeats the previous day."""
    return day_pairs.walk_forward_errors(
        day_profiles(simple_returns(MINUTE_BARS.load(spark, data_dir)))
    )
