"""Inventory planning jobs: safety stock, reorder points and order quantities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockwright.functions.stock import DEFAULT_POLICY, SAFETY_FACTORS, StockPolicy
from stockwright.operators import blending, lead_time, stock_plans
from stockwright.operators.order_lines import build_brand_order_lines
from stockwright.operators.policy_replay import simulate_policy
from stockwright.operators.rollup import daily_sum
from stockwright.operators.series import (
    TOP_CATEGORIES,
    filter_categories,
    add_missing_categories,
)
from stockwright.operators.stock_plans import POLICY_COLUMNS, demand_summary, plan_stock
from stockwright.plans._inputs import read_forecast_pairs, read_parsed_lines
from stockwright.sources.order_exports import DEFAULT_EXPORT_FORMAT, ExportFormat
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.tables import read_quantities, read_table


def inventory_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: StockPolicy = DEFAULT_POLICY,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Compute safety stock, reorder point and economic order quantity for every category."""
    daily = filter_categories(read_quantities(spark, data_dir), categories)
    return add_missing_categories(
        plan_stock(demand_summary(daily), policy=policy), categories
    )


def top_inventory_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: StockPolicy = DEFAULT_POLICY,
    top_categories: int = TOP_CATEGORIES,
) -> DataFrame:
    """Compute reorder points and order quantities for the best-selling categories.

    Writes ``inventory_plan.csv``, sorted by units sold in descending order.
    """
    plans = stock_plans.plan_best_sellers(
        read_quantities(spark, data_dir), policy, top_categories
    )
    return OutputFolder(spark, output_dir).write_csv("inventory_plan", plans)


def stock_policy_backtest(
    spark: SparkSession, data_dir: str, *, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Simulate each category's plan on holdout demand and report lost sales, orders and cost."""
    return simulate_policy(read_quantities(spark, data_dir), policy)


def inventory_policy_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    service_levels: Sequence[float] = tuple(SAFETY_FACTORS),
    lead_times: Sequence[int] = (3, 7, 14, 30),
) -> DataFrame:
    """Compute safety stock and reorder point over a grid of service levels and lead times."""
    summary = demand_summary(read_quantities(spark, data_dir))
    return stock_plans.evaluate_policy_grid(summary, service_levels, lead_times)


def product_market_inventory_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: StockPolicy = DEFAULT_POLICY,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Compute an inventory plan per product and market directly from order lines."""
    keys = ["product_id", "market"]
    lines = read_parsed_lines(
        spark, data_dir, *keys, "order_ts", "quantity", export=export
    )
    summary = demand_summary(daily_sum(lines, keys, "quantity"), keys)
    return plan_stock(summary, [*keys, "observed_days"], policy)


def brand_top_inventory_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: StockPolicy = DEFAULT_POLICY,
    top_categories: int = TOP_CATEGORIES,
) -> DataFrame:
    """Compute inventory plans for the best-selling brands from normalised order tables."""
    tables = [
        read_table(spark, data_dir, name) for name in ["lineitem", "orders", "part"]
    ]
    daily = daily_sum(build_brand_order_lines(*tables), ["category"], "quantity")
    return stock_plans.plan_best_sellers(daily, policy, top_categories)


def inventory_plan_calendar_days(
    spark: SparkSession, data_dir: str, *, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute inventory plans with missing dates zero-filled to avoid overstating sparse demand."""
    summary = stock_plans.calendar_day_summary(read_quantities(spark, data_dir))
    plans = plan_stock(summary, ["category", "observed_days", "calendar_days"], policy)
    return plans.drop(*POLICY_COLUMNS)


def monthly_plan_history(
    spark: SparkSession, data_dir: str, *, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Backfill each category's inventory plan as of each month end."""
    summaries = stock_plans.month_end_summaries(read_quantities(spark, data_dir))
    plans = plan_stock(summaries, ["category", "plan_month", "observed_days"], policy)
    return plans.drop(*POLICY_COLUMNS)


def forecast_driven_plan(
    spark: SparkSession, data_dir: str, *, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute inventory plans from the blended forecast and its error instead of raw demand."""
    summary = blending.summarize_forecasts(
        blending.apply_best_weights(read_forecast_pairs(spark, data_dir))
    )
    plans = plan_stock(summary, ["category", "observed_days"], policy)
    return plans.withColumnRenamed("observed_days", "pairs").drop(*POLICY_COLUMNS)


def reorder_point_coverage(
    spark: SparkSession, data_dir: str, *, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Measure how often each reorder point covers actual lead-time demand in the holdout set."""
    return lead_time.holdout_coverage(read_quantities(spark, data_dir), policy)


def approx_lead_time_demand(
    spark: SparkSession, data_dir: str, *, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the 95th percentile of lead-time demand to validate the analytical reorder point."""
    return lead_time.estimate_p95_demand(read_quantities(spark, data_dir), policy)
