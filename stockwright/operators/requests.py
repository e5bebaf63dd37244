"""Serve logged requests. Each request gets one response row, with a status if it cannot be served.

Results are computed once per distinct lookup key and joined back to the requests, which may be
heavily skewed toward one category. Category names must match exactly.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions import status
from stockwright.functions.columns import nan_to_null, sum_or_zero
from stockwright.functions.stock import DEFAULT_POLICY, StockPolicy
from stockwright.models.seasonal import prepare_fitted_models
from stockwright.operators.blending import align_forecasts
from stockwright.operators.lookup import salted_lookup_join
from stockwright.operators.model_rows import MIN_FORECAST_DAYS
from stockwright.operators.seasonal_forecasts import period_totals
from stockwright.operators.stock_plans import MIN_PLAN_DAYS, history_status, plan_stock

DEFAULT_HORIZON_DAYS = 7
MAX_HORIZON_DAYS = 365


def serve_forecasts(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each request to the current forecast for its category."""
    unique_requests = requests.select("request_id", "category").distinct()
    responses = salted_lookup_join(
        unique_requests, forecasts, ["category"], "request_id"
    )
    return responses.select("request_id", *forecasts.columns).fillna(
        {"status": status.NOT_FOUND}
    )


def serve_plans(
    requests: DataFrame, summary: DataFrame, defaults: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Plan stock for each request from its policy parameters and its category's demand summary."""
    request_policy = StockPolicy(
        **{
            name: F.coalesce(nan_to_null(name), F.lit(default))
            for name, default in vars(defaults).items()
        }
    )
    enriched_requests = salted_lookup_join(
        requests.distinct(), summary, ["category"], "request_id"
    )
    return plan_stock(
        enriched_requests, ["request_id", "requested_at", "category"], request_policy
    )


def serve_horizon_forecasts(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Sum the seasonal forecast over each request's horizon, starting the day after the request."""
    period_keys = ["category", "first_date", "horizon_days"]
    is_valid = F.col("horizon_days").between(1, MAX_HORIZON_DAYS)
    request_periods = requests.select(
        "request_id",
        "category",
        F.date_add(F.col("requested_at").cast("date"), 1).alias("first_date"),
        F.coalesce("horizon_days", F.lit(DEFAULT_HORIZON_DAYS)).alias("horizon_days"),
    )
    periods = request_periods.select(period_keys).distinct()
    totals = period_totals(periods.filter(is_valid), models).withColumn(
        "status", F.lit(status.OK)
    )
    invalid = periods.filter(~is_valid).join(
        prepare_fitted_models(models), "category", "left_semi"
    )
    results = totals.unionByName(
        invalid.withColumn("status", F.lit(status.INVALID_PARAMETERS)),
        allowMissingColumns=True,
    )
    return salted_lookup_join(
        request_periods.distinct(), results, period_keys, "request_id"
    ).select(
        "request_id",
        "category",
        "horizon_days",
        F.when(F.col("status") == status.OK, F.col("first_date")).alias("first_date"),
        "total_demand",
        F.coalesce("status", F.lit(status.NOT_FOUND)).alias("status"),
    )


def category_statuses(
    daily: DataFrame,
    request_logs: list[DataFrame],
    tree: DataFrame,
    seasonal: DataFrame,
) -> DataFrame:
    """Return the plan, forecast and blend status of each known or requested category."""
    request_counts = [
        log.groupBy("category").agg(F.count_distinct("request_id").alias("requests"))
        for log in request_logs
    ]
    day_counts = daily.groupBy("category").agg(F.count("*").alias("observed_days"))
    forecast_counts = (
        align_forecasts(tree, seasonal, "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("tree_days"),
            F.count(F.col("tree_pred") + F.col("seasonal_pred")).alias("pairs"),
        )
    )
    partial_counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [*request_counts, day_counts, forecast_counts],
    )
    counts = partial_counts.groupBy("category").agg(
        *(
            sum_or_zero(name).alias(name)
            for name in partial_counts.columns
            if name != "category"
        )
    )
    is_known = F.col("category").isNotNull() & (
        F.col("requests") + F.col("observed_days") > 0
    )
    return counts.filter(is_known).select(
        "category",
        "requests",
        "observed_days",
        history_status(MIN_PLAN_DAYS).otherwise(status.OK).alias("plan_status"),
        history_status(MIN_FORECAST_DAYS).otherwise(status.OK).alias("forecast_status"),
        F.when(F.col("tree_days") == 0, status.NOT_FOUND)
        .when(F.col("pairs") == 0, status.NO_OVERLAP)
        .otherwise(status.OK)
        .alias("blend_status"),
    )
