"""Fitting and backtesting the seasonal models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockwright.models.seasonal_fit import fit_models
from stockwright.operators import seasonal_forecasts
from stockwright.operators.accuracy import error_report
from stockwright.operators.series import (
    to_seasonal_input,
    get_longest_series,
    filter_categories,
)
from stockwright.operators.splits import split_each_series, get_train_set
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import materialize
from stockwright.sources.tables import read_quantities


def fit_seasonal_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a piecewise-linear trend with weekly and yearly seasonality to every category.

    Writes ``seasonal_models``.
    """
    series = to_seasonal_input(read_quantities(spark, data_dir))
    return _fit_and_save(series, OutputFolder(spark, output_dir))


def seasonal_week_ahead(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, days: int = 7
) -> DataFrame:
    """Refit every category's seasonal model on its full history and forecast ``days`` ahead.

    Writes ``seasonal_models`` and ``seasonal_outlook``.
    """
    output = OutputFolder(spark, output_dir)
    models = fit_seasonal_models(spark, data_dir, output.path)
    return output.write_table(
        "seasonal_outlook", seasonal_forecasts.forecast_ahead(models, days)
    )


def seasonal_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Fit a seasonal model to the first 80% of each category's series and forecast the holdout.

    Writes ``seasonal_models``, ``seasonal_forecasts`` and the report ``seasonal_errors.csv``.
    """
    output = OutputFolder(spark, output_dir)
    daily = filter_categories(read_quantities(spark, data_dir), categories)
    forecasts = output.write_table("seasonal_forecasts", _backtest(daily, output))
    output.write_csv(
        "seasonal_errors", error_report(forecasts, "y", "yhat", ["category"])
    )
    return forecasts


def seasonal_backtest_longest_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the seasonal model on the category with the most observed days.

    Writes ``seasonal_models``, ``seasonal_forecasts.csv`` and the report ``seasonal_errors.csv``.
    """
    output = OutputFolder(spark, output_dir)
    daily = materialize(get_longest_series(read_quantities(spark, data_dir)))
    forecasts = output.write_csv(
        "seasonal_forecasts", _backtest(daily, output, "train_rmse")
    )
    output.write_csv(
        "seasonal_errors", error_report(forecasts, "y", "yhat", ["category"])
    )
    return forecasts


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal model at three cutoffs per category to check for stable accuracy."""
    return seasonal_forecasts.rolling_origin_errors(
        to_seasonal_input(read_quantities(spark, data_dir))
    )


def _fit_and_save(series: DataFrame, output: OutputFolder) -> DataFrame:
    return output.write_table("seasonal_models", fit_models(series).drop("train_mean"))


def _backtest(daily: DataFrame, output: OutputFolder, *model_columns: str) -> DataFrame:
    split = split_each_series(to_seasonal_input(daily), "ds")
    models = _fit_and_save(get_train_set(split), output)
    return seasonal_forecasts.forecast_holdout(split, models, *model_columns)
