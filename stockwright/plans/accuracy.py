"""Accuracy reports for stored forecasts and naive baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.errors import abs_pct_error
from stockwright.operators import accuracy
from stockwright.sources.tables import read_quantities, read_table


def attach_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join seasonal forecasts to actuals, clip them at zero and add absolute percentage error."""
    forecasts = read_table(spark, data_dir, "seasonal_forecasts")
    joined = accuracy.with_actuals(forecasts, read_quantities(spark, data_dir))
    return joined.withColumn("abs_pct_error", abs_pct_error("y", "yhat"))


def tree_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report WAPE, MAPE and MAE of the stored tree predictions, per category and overall."""
    predictions = read_table(spark, data_dir, "tree_forecasts")
    return accuracy.errors_by_scope(predictions, "quantity", "tree_pred")


def monthly_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's error and bias by category and month to detect forecast degradation."""
    predictions = read_table(spark, data_dir, "tree_forecasts")
    tree_errors = accuracy.monthly_errors(
        predictions, "order_date", "quantity", "tree_pred"
    )
    seasonal_errors = accuracy.monthly_errors(
        attach_actuals(spark, data_dir), "ds", "y", "yhat"
    )
    return tree_errors.select(F.lit("tree").alias("model_name"), "*").unionByName(
        seasonal_errors.withColumn("model_name", F.lit("seasonal"))
    )


def worst_predictions(
    spark: SparkSession, data_dir: str, *, count: int = accuracy.WORST_ROWS
) -> DataFrame:
    """List the stored tree predictions with the largest percentage error."""
    predictions = read_table(spark, data_dir, "tree_forecasts")
    return accuracy.largest_errors(predictions, "tree_pred", count)


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive forecasts on each series' holdout set as a baseline for fitted models."""
    return accuracy.baseline_errors(read_quantities(spark, data_dir))
