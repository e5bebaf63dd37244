"""Batch scoring and forecasting with the saved models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.columns import floor_at_zero
from stockwright.models.boosting import DEFAULT_BOOSTING
from stockwright.models.pipeline import as_pipeline
from stockwright.models.tree_expressions import compiled_prediction
from stockwright.models.tree_model import TreeModel
from stockwright.operators import tree_forecasts
from stockwright.operators.blending import FIXED_WEIGHT, blend
from stockwright.operators.model_rows import FEATURES
from stockwright.operators.rollup import DAY_KEYS
from stockwright.operators.seasonal_forecasts import predict_days, with_forecast
from stockwright.operators.series import (
    to_seasonal_input,
    filter_categories,
    add_missing_categories,
)
from stockwright.operators.splits import get_holdout_set, split_by_date
from stockwright.operators.tree_backtests import error_by_round
from stockwright.plans._inputs import load_model_and_scoring_rows
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import materialize
from stockwright.sources.tables import read_quantities, read_table


def score_boosted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Use the saved tree model to score every category and day with enough history.

    Writes ``tree_predictions``.
    """
    model, features = load_model_and_scoring_rows(spark, data_dir)
    prediction_col = compiled_prediction(model.trees, FEATURES)
    predictions = features.select(
        *DAY_KEYS, "quantity", prediction_col.alias("prediction")
    )
    return OutputFolder(spark, output_dir).write_table("tree_predictions", predictions)


def pipeline_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the saved tree model as a Spark ML pipeline, then reload it to score daily demand.

    Writes ``demand_pipeline``, which can be loaded with ``PipelineModel.load``.
    """
    output = OutputFolder(spark, output_dir)
    with output.replacing("demand_pipeline") as path:
        as_pipeline(TreeModel.load(spark, data_dir)).save(path)
    pipeline_model = PipelineModel.load(output.path_of("demand_pipeline"))
    scored = pipeline_model.transform(read_table(spark, data_dir, "demand_history"))
    return scored.select(*DAY_KEYS, "quantity", "prediction")


def latest_forecast(
    spark: SparkSession, data_dir: str, *, categories: Sequence[str] = ()
) -> DataFrame:
    """Return each category's current tree model forecast and last actual demand."""
    history = filter_categories(
        read_table(spark, data_dir, "demand_history"), categories
    )
    forecasts = tree_forecasts.current_forecasts(
        history, TreeModel.load(spark, data_dir)
    )
    return add_missing_categories(forecasts, categories)


def recursive_week_forecast(
    spark: SparkSession, data_dir: str, *, days: int = 7, categories: Sequence[str] = ()
) -> DataFrame:
    """Forecast each series ``days`` ahead, feeding tree model predictions back as inputs."""
    history = filter_categories(
        read_table(spark, data_dir, "demand_history"), categories
    )
    return tree_forecasts.recursive_forecasts(
        history, TreeModel.load(spark, data_dir), days
    )


def validation_curve(
    spark: SparkSession, data_dir: str, *, patience: int = DEFAULT_BOOSTING.patience
) -> DataFrame:
    """Compute the saved model's holdout error per boosting round and the early stopping point."""
    model, features = load_model_and_scoring_rows(spark, data_dir)
    holdout = get_holdout_set(split_by_date(materialize(features.drop("category"))))
    return error_by_round(holdout, model.trees, patience)


def score_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every observed day with its category's saved seasonal model."""
    series = to_seasonal_input(read_quantities(spark, data_dir))
    forecasts = predict_days(series, read_table(spark, data_dir, "seasonal_models"))
    return forecasts.select(
        *series.columns, "yhat", floor_at_zero("yhat").alias("yhat_clipped")
    )


def saved_models_blend(
    spark: SparkSession, data_dir: str, *, tree_weight: float = FIXED_WEIGHT
) -> DataFrame:
    """Blend the predictions of both saved models with a fixed tree weight (20% by default)."""
    model, features = load_model_and_scoring_rows(spark, data_dir)
    seasonal = with_forecast(
        features, read_table(spark, data_dir, "seasonal_models"), "order_date"
    )
    scored = tree_forecasts.with_prediction(seasonal, model.trees, "tree_pred")
    preds = scored.select(*DAY_KEYS, "quantity", "tree_pred", "seasonal_pred")
    return preds.withColumn("blend_pred", blend(tree_weight))


def blended_week_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 7,
    tree_weight: float = FIXED_WEIGHT
) -> DataFrame:
    """Forecast each series ``days`` ahead with a blend of both saved models."""
    forecasts = recursive_week_forecast(spark, data_dir, days=days)
    tree_df = forecasts.withColumnRenamed("prediction", "tree_pred")
    preds = with_forecast(
        tree_df, read_table(spark, data_dir, "seasonal_models"), "forecast_date"
    )
    return preds.withColumn("blend_pred", blend(tree_weight))
