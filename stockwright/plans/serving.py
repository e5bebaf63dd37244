"""Batch serving of forecasts, stock plans and the planning dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.stock import DEFAULT_POLICY, StockPolicy
from stockwright.models.tree_model import TreeModel
from stockwright.operators import requests
from stockwright.operators.series import TOP_CATEGORIES
from stockwright.operators.stock_plans import demand_summary, plan_best_sellers
from stockwright.operators.tree_forecasts import current_forecasts
from stockwright.plans._inputs import load_current_history
from stockwright.plans.scoring import latest_forecast
from stockwright.sources.order_exports import DEFAULT_EXPORT_FORMAT, ExportFormat
from stockwright.sources.scratch import materialize
from stockwright.sources.tables import read_quantities, read_table


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all logged forecast requests using the saved tree model."""
    request_log = read_table(
        spark, data_dir, "forecast_requests", "request_id", "category"
    )
    return requests.serve_forecasts(request_log, latest_forecast(spark, data_dir))


def answer_horizon_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total demand over each request's horizon using the seasonal models."""
    request_log = read_table(spark, data_dir, "forecast_requests")
    return requests.serve_horizon_forecasts(
        request_log, read_table(spark, data_dir, "seasonal_models")
    )


def answer_plan_requests(
    spark: SparkSession, data_dir: str, *, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Serve all logged stock plan requests, each with its own lead time, service level and costs.

    ``policy`` provides defaults for any parameters that a request omits.
    """
    request_log = read_table(spark, data_dir, "plan_requests")
    summary = demand_summary(read_quantities(spark, data_dir))
    return requests.serve_plans(request_log, summary, policy).drop("requested_at")


def series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each known or requested category can be planned, forecast and blended."""
    request_logs = [
        read_table(spark, data_dir, name, "request_id", "category")
        for name in ["forecast_requests", "plan_requests"]
    ]
    return requests.category_statuses(
        read_table(spark, data_dir, "demand_history", "category"),
        request_logs,
        read_table(spark, data_dir, "tree_forecasts"),
        read_table(spark, data_dir, "seasonal_forecasts"),
    )


def planning_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: StockPolicy = DEFAULT_POLICY,
    top_categories: int = TOP_CATEGORIES,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Return stock plans and current forecasts for the best sellers, using the latest orders."""
    history = materialize(load_current_history(spark, data_dir, export).drop("sales"))
    plans = plan_best_sellers(history, policy, top_categories).select(
        "category",
        "units_rank",
        "avg_daily_demand",
        "safety_stock",
        "reorder_point",
        "economic_order_quantity",
        F.col("status").alias("plan_status"),
    )
    # Safe to broadcast: at most top_categories rows.
    plans = F.broadcast(materialize(plans))
    best_seller_history = history.join(plans, "category", "left_semi")
    forecasts = current_forecasts(best_seller_history, TreeModel.load(spark, data_dir))
    return plans.join(
        forecasts.withColumnRenamed("status", "forecast_status"), "category"
    )
