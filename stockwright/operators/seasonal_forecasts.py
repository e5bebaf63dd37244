"""Forecasting with the trend and seasonality models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions import errors
from stockwright.functions.columns import floor_at_zero
from stockwright.models.seasonal import (
    COMPONENTS,
    predict_components,
    prepare_fitted_models,
)
from stockwright.models.seasonal_fit import fit_models
from stockwright.operators.splits import (
    get_holdout_set,
    rolling_origin_folds,
    get_train_set,
)


def predict_days(
    days: DataFrame, models: DataFrame, keys: Sequence[str] = ("category",)
) -> DataFrame:
    """Inner join each date ``ds`` to its model and add the unfloored prediction ``yhat``."""
    return predict_components(days.join(prepare_fitted_models(models), list(keys)))


def with_forecast(df: DataFrame, models: DataFrame, date_col: str) -> DataFrame:
    """Add the forecast, floored at 0, as ``seasonal_pred``. Drops categories without a model."""
    forecasts = predict_days(df.withColumn("ds", F.col(date_col)), models)
    return forecasts.select(*df.columns, floor_at_zero("yhat").alias("seasonal_pred"))


def decompose(series: DataFrame, models: DataFrame) -> DataFrame:
    """Decompose ``y`` into additive ``trend``, ``weekly``, ``yearly`` and ``remainder`` terms."""
    remainder = (F.col("y") - F.col("yhat")).alias("remainder")
    return predict_days(series, models).select(*series.columns, *COMPONENTS, remainder)


def forecast_holdout(
    split: DataFrame, models: DataFrame, *model_columns: str
) -> DataFrame:
    """Forecast the holdout set, flooring at 0 because demand cannot be negative."""
    forecasts = predict_days(get_holdout_set(split), models)
    floored_yhat = floor_at_zero("yhat").alias("yhat")
    return forecasts.select("category", "ds", "y", floored_yhat, *model_columns)


def forecast_ahead(models: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast ``horizon_days`` days past each model's last training date, floored at 0."""
    first_date = F.date_add("start_date", F.col("span_days") + 1)
    forecasts = _forecast_period(
        prepare_fitted_models(models), first_date, F.lit(horizon_days)
    )
    return forecasts.select("category", "ds", floor_at_zero("yhat").alias("yhat"))


def period_totals(periods: DataFrame, models: DataFrame) -> DataFrame:
    """Forecast ``total_demand`` per distinct ``category``, ``first_date`` and ``horizon_days``.

    Daily forecasts are floored at 0 before summing. Horizons with the same start date share a
    running total, so a frequently requested category only costs its longest horizon per date.
    """
    group_keys = ["category", "first_date"]
    horizons = periods.groupBy(*group_keys).agg(
        F.collect_set("horizon_days").alias("horizons")
    )
    with_models = horizons.join(prepare_fitted_models(models), "category")
    forecasts = _forecast_period(
        with_models, F.col("first_date"), F.array_max("horizons")
    ).select(
        *group_keys,
        F.col("step").alias("horizon_days"),
        F.array_contains("horizons", F.col("step")).alias("is_asked"),
        floor_at_zero("yhat").alias("demand"),
    )
    window = Window.partitionBy(*group_keys).orderBy("horizon_days")
    totals = forecasts.withColumn("total_demand", F.sum("demand").over(window))
    return totals.filter("is_asked").drop("is_asked", "demand")


def rolling_origin_errors(series: DataFrame) -> DataFrame:
    """Fit a model per category and fold, and return its test MAE and a training-mean baseline's."""
    keys = ["category", "fold"]
    folds = rolling_origin_folds(series, "ds")
    predictions = predict_days(
        get_holdout_set(folds), fit_models(get_train_set(folds), keys), keys
    )
    return predictions.groupBy(*keys).agg(
        F.max(F.date_add("start_date", "span_days")).alias("train_end"),
        F.max("train_rows").alias("train_rows"),
        F.count("*").alias("test_rows"),
        errors.mae("y", floor_at_zero("yhat")).alias("mae"),
        errors.mae("y", "train_mean").alias("baseline_mae"),
    )


def _forecast_period(
    models: DataFrame, first_date: Column, horizon_days: Column
) -> DataFrame:
    steps = models.withColumn(
        "step", F.explode(F.sequence(F.lit(1), horizon_days, F.lit(1)))
    )
    return predict_components(
        steps.withColumn("ds", F.date_add(first_date, F.col("step") - 1))
    )
