"""The two-day model: regress one day's mean closes (``y``) on an earlier day's mean returns (``x``).

A *day profile* is one row per symbol and day holding the day's contiguous bins as an array. A *day pair* is a
row with two such arrays, ``predictor`` and ``target``; either is null if that day has no bars.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import DAY, QUARTER_HOUR, time_bucket
from tickloom.operators.bars import SYMBOL_DAY
from tickloom.operators.regression import LINE_COLUMNS, fit_lines, collect_points
from tickloom.operators.resampling import bin_means, fill_grid

MODEL_COLUMNS = ["status", "x_bins", "y_bins", *LINE_COLUMNS]


def day_profiles(returns: DataFrame, bin_minutes: int = QUARTER_HOUR) -> DataFrame:
    """Collect ``bins`` per symbol and day, from the first to the last non-empty bin. Means may be null."""
    mean_cols = {"sr": "sr", "close": "close_price"}
    bin_struct = F.struct(
        "bin_start",
        F.pmod(time_bucket("bin_start", bin_minutes), F.lit(DAY // bin_minutes))
        .cast("int")
        .alias("clock"),
        *[F.when(~F.col("empty"), F.col(name)).alias(name) for name in mean_cols],
    )
    grid = fill_grid(bin_means(returns, bin_minutes, mean_cols), bin_minutes)
    return grid.groupBy(*SYMBOL_DAY).agg(
        F.sort_array(F.collect_list(bin_struct)).alias("bins")
    )


def select_day_pairs(
    profiles: DataFrame, predictor_day: date, target_day: date
) -> DataFrame:
    """Return one day pair per symbol for the two given days."""

    def get_bins_for_day(day: date) -> Column:
        return F.first(F.when(F.col("bar_day") == day, F.col("bins")), ignorenulls=True)

    return profiles.groupBy("symbol").agg(
        get_bins_for_day(predictor_day).alias("predictor"),
        get_bins_for_day(target_day).alias("target"),
    )


def consecutive_day_pairs(profiles: DataFrame) -> DataFrame:
    """Return one day pair per symbol and ``target_day``, with its previous day with bars as ``predictor_day``."""
    symbol_window = Window.partitionBy("symbol").orderBy("bar_day")
    return profiles.select(
        "symbol",
        F.col("bar_day").alias("target_day"),
        F.lag("bar_day").over(symbol_window).alias("predictor_day"),
        F.lag("bins").over(symbol_window).alias("predictor"),
        F.col("bins").alias("target"),
    )


def pair_by_position(day_pairs: DataFrame) -> DataFrame:
    """Align both days' bins by index, padding the shorter day with nulls. Null means in existing bins become zero."""
    predictor_bin = F.col("pair.predictor")
    target_bin = F.col("pair.target")
    zipped = F.arrays_zip(
        *[F.coalesce(name, F.array()).alias(name) for name in ("predictor", "target")]
    )
    pair_cols = {
        "pair_no": F.col("pair_no") + 1,
        "x_bin": predictor_bin["bin_start"],
        "x": F.when(predictor_bin.isNotNull(), F.zeroifnull(predictor_bin["sr"])),
        "y_bin": target_bin["bin_start"],
        "y": F.when(target_bin.isNotNull(), F.zeroifnull(target_bin["close"])),
    }
    exploded = day_pairs.select("*", F.posexplode(zipped).alias("pair_no", "pair"))
    return exploded.withColumns(pair_cols).drop("predictor", "target", "pair")


def pair_by_clock(day_pairs: DataFrame) -> DataFrame:
    """Align each target bin with the predictor bin at the same time of day. Missing values stay null.

    ``x_close`` is the predictor bin's mean close.
    """
    predictor_bin = F.get(
        "predictor", F.col("bin.clock") - F.get("predictor", 0)["clock"]
    )
    return (
        day_pairs.withColumn("bin", F.explode_outer("target"))
        .withColumns(
            {
                "x": predictor_bin["sr"],
                "x_close": predictor_bin["close"],
                "y": F.col("bin.close"),
            }
        )
        .drop("predictor", "target", "bin")
    )


def fit_by_position(
    day_pairs: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Fit a regression per day pair with bins aligned by position. ``status`` gives the reason if there is no fit."""
    bin_counts = F.count("x").cast("int").alias("x_bins"), F.count("y").cast(
        "int"
    ).alias("y_bins")
    status = (
        F.when(F.least("x_bins", "y_bins") == 0, "missing_day")
        .when(F.col("x_bins") != F.col("y_bins"), "unequal_days")
        .when(F.col("slope").isNull(), "degenerate")
        .otherwise("ok")
    )
    return (
        fit_lines(pair_by_position(day_pairs), keys, *bin_counts, collect_points())
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == "ok", F.col(name))
                for name in LINE_COLUMNS
            }
        )
    )


def with_unfitted_symbols(models: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add a ``missing_day`` row for each of ``symbols`` that had no bins to fit."""
    return symbols.join(models, "symbol", "left").fillna(
        {"status": "missing_day", "x_bins": 0, "y_bins": 0}
    )


def fit_by_clock(day_pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one regression row for each of ``symbols``, fitted on the times of day where both days have a mean."""
    models = symbols.join(
        fit_lines(pair_by_clock(day_pairs), ["symbol"]), "symbol", "left"
    )
    return models.select(
        "symbol", F.zeroifnull("pairs").cast("int").alias("pairs"), *LINE_COLUMNS
    )


def walk_forward_errors(profiles: DataFrame) -> DataFrame:
    """Compute walk-forward RMSE and MAE for the model and a naive baseline.

    The model is fitted on two consecutive days and predicts the third from the second. The baseline repeats
    the second day's closes.
    """
    test_points = F.collect_list(F.struct("x", "x_close", "y")).alias("tested")
    models = fit_lines(
        pair_by_clock(consecutive_day_pairs(profiles)),
        ["symbol", "target_day"],
        test_points,
    )
    symbol_window = Window.partitionBy("symbol").orderBy("target_day")
    points = (
        models.withColumns(
            {name: F.lag(name).over(symbol_window) for name in ("intercept", "slope")}
        )
        .select(
            "symbol",
            F.col("target_day").alias("test_day"),
            "intercept",
            "slope",
            F.inline("tested"),
        )
        .dropna()
    )
    errors = {
        "model": F.col("intercept") + F.col("slope") * F.col("x") - F.col("y"),
        "naive": F.col("x_close") - F.col("y"),
    }
    return points.groupBy("symbol", "test_day").agg(
        F.count("*").cast("int").alias("points"),
        *[
            F.sqrt(F.avg(error**2)).alias(f"{name}_rmse")
            for name, error in errors.items()
        ],
        *[F.avg(F.abs(error)).alias(f"{name}_mae") for name, error in errors.items()],
    )
