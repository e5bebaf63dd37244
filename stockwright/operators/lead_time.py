"""Validation of formula-based reorder points against observed lead-time demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.stock import DEFAULT_POLICY, StockPolicy
from stockwright.operators.profiles import QUANTILE_ACCURACY
from stockwright.operators.series import fill_missing_dates
from stockwright.operators.splits import split_each_series
from stockwright.operators.stock_plans import (
    MIN_PLAN_DAYS,
    plan_columns,
    summary_aggregates,
)


def lead_time_demand(daily_df: DataFrame, window_days: int) -> DataFrame:
    """Fill missing dates and add ``window_demand``, the sum over ``window_days`` ending each day.

    The demand is null until the series has a full window.
    """
    window = (
        Window.partitionBy("category")
        .orderBy("order_date")
        .rowsBetween(1 - window_days, 0)
    )
    demand = F.when(
        F.count("*").over(window) == window_days, F.sum("quantity").over(window)
    )
    return fill_missing_dates(daily_df).withColumn("window_demand", demand)


def holdout_coverage(
    daily_df: DataFrame, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Measure how often a reorder point fitted on training days covers holdout lead-time demand."""
    demand_df = lead_time_demand(split_each_series(daily_df), policy.lead_time_days)
    train_quantity = F.when(~F.col("is_test") & ~F.col("is_filled"), F.col("quantity"))
    is_holdout = F.datediff("order_date", "train_end") >= policy.lead_time_days
    # A series has at most one window per day, so collect_list is bounded and avoids a second pass.
    summary_df = demand_df.groupBy("category").agg(
        *summary_aggregates(train_quantity),
        F.collect_list(F.when(is_holdout, F.col("window_demand"))).alias("demands"),
    )
    covered_demands = F.filter(
        "demands", lambda demand: demand <= F.col("reorder_point")
    )
    return _with_reorder_point(summary_df, policy).select(
        "category",
        "reorder_point",
        F.size("demands").cast("bigint").alias("window_count"),
        F.size(covered_demands).cast("bigint").alias("covered_windows"),
        F.try_divide(F.size(covered_demands), F.size("demands")).alias("coverage"),
        F.array_max("demands").alias("peak_demand"),
    )


def estimate_p95_demand(
    daily_df: DataFrame, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each category's approximate 95th percentile lead-time demand and its reorder point."""
    demand = F.col("window_demand").cast("double")
    demand_df = lead_time_demand(daily_df, policy.lead_time_days)
    summary_df = demand_df.groupBy("category").agg(
        *summary_aggregates(F.when(~F.col("is_filled"), F.col("quantity"))),
        F.count(demand).alias("window_count"),
        F.percentile_approx(demand, 0.95, QUANTILE_ACCURACY).alias("demand_p95"),
    )
    reorder_points_df = _with_reorder_point(summary_df, policy)
    return reorder_points_df.select(
        "category", "window_count", "demand_p95", "reorder_point"
    )


def _with_reorder_point(summary_df: DataFrame, policy: StockPolicy) -> DataFrame:
    eligible_df = summary_df.filter(F.col("observed_days") >= MIN_PLAN_DAYS)
    return eligible_df.withColumn(
        "reorder_point", plan_columns(policy)["reorder_point"]
    )
