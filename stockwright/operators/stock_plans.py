"""Stock plans: summarize the demand of each series, then apply a policy to the summary.

A summary has ``observed_days``, ``mean_quantity`` and ``std_quantity``. The summary functions
differ in which days they include.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions import status, stock
from stockwright.functions.columns import (
    ColumnOrName,
    round_to_tenth,
    round_float_noise,
)
from stockwright.functions.dates import month_start
from stockwright.functions.stock import DEFAULT_POLICY, StockPolicy
from stockwright.operators.series import TOP_CATEGORIES, best_sellers

MIN_PLAN_DAYS = 10
POLICY_COLUMNS = ("lead_time_days", "service_level")


def summary_aggregates(quantity: ColumnOrName = "quantity") -> list[Column]:
    """Return the count, sum, mean and sample standard deviation of non-null daily quantities."""
    return [
        F.count(quantity).alias("observed_days"),
        F.sum(quantity).alias("total_quantity"),
        F.try_divide(F.sum(quantity), F.count(quantity)).alias("mean_quantity"),
        F.stddev_samp(quantity).alias("std_quantity"),
    ]


def demand_summary(daily: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Summarize each series over its observed days."""
    return daily.groupBy(*keys).agg(*summary_aggregates())


def calendar_day_summary(daily: DataFrame) -> DataFrame:
    """Summarize each series over all its ``calendar_days``, treating missing days as zero demand.

    The pooled variance formula accounts for the zeros, so no rows are generated for them.
    """
    observed_stats = daily.groupBy("category").agg(
        *summary_aggregates(),
        F.var_pop("quantity").alias("variance"),
        (F.datediff(F.max("order_date"), F.min("order_date")) + 1)
        .cast("bigint")
        .alias("span"),
    )
    days, span = F.col("observed_days"), F.col("span")
    sum_squares = days * (
        F.col("variance") + F.col("mean_quantity") ** 2 * (span - days) / span
    )
    return observed_stats.select(
        "category",
        "observed_days",
        span.alias("calendar_days"),
        (F.col("total_quantity") / span).alias("mean_quantity"),
        F.sqrt(F.try_divide(sum_squares, span - 1)).alias("std_quantity"),
    )


def month_end_summaries(daily: DataFrame) -> DataFrame:
    """Summarize each category's cumulative history as of the end of each observed ``plan_month``."""
    monthly = daily.groupBy(
        "category", month_start("order_date").alias("plan_month")
    ).agg(
        F.count("*").alias("days"),
        F.sum("quantity").alias("units"),
        F.var_pop("quantity").alias("variance"),
    )
    window = Window.partitionBy("category").orderBy("plan_month")
    cumulative = monthly.withColumns(
        {
            "observed_days": F.sum("days").over(window),
            "all_units": F.sum("units").over(window),
        }
    )
    days, units = F.col("days"), F.col("units")
    total_days = F.col("observed_days")
    total_units = F.col("all_units")
    # Each month adds its within-month sum of squares and a term for its deviation from the prior
    # mean. All terms are non-negative, which avoids catastrophic cancellation on large quantities.
    mean_delta = units / days - F.try_divide(total_units - units, total_days - days)
    between_variance = F.coalesce(
        mean_delta**2 * (total_days - days) / total_days, F.lit(0.0)
    )
    sum_squares = F.sum(days * (F.col("variance") + between_variance)).over(window)
    return cumulative.select(
        "category",
        "plan_month",
        "observed_days",
        (total_units / total_days).alias("mean_quantity"),
        F.sqrt(F.try_divide(sum_squares, total_days - 1)).alias("std_quantity"),
    )


def history_status(min_days: int) -> Column:
    """Return an error status if ``observed_days`` is 0, null or below ``min_days``, else null."""
    days = F.coalesce("observed_days", F.lit(0))
    return F.when(days == 0, status.NOT_FOUND).when(
        days < min_days, status.INSUFFICIENT_HISTORY
    )


def plan_columns(policy: StockPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Build the plan expressions over a summary. Measures are null unless the status is ``ok``."""
    mean = F.col("mean_quantity")
    std = F.col("std_quantity")
    error_status = history_status(MIN_PLAN_DAYS).when(
        policy.is_invalid(), status.INVALID_PARAMETERS
    )
    is_ok = error_status.isNull()
    return {
        "avg_daily_demand": F.when(is_ok, round_to_tenth(mean)),
        "demand_std": F.when(is_ok, round_to_tenth(round_float_noise(std))),
        "lead_time_days": F.lit(policy.lead_time_days).cast("int"),
        "service_level": F.lit(policy.service_level).cast("double"),
        "safety_stock": F.when(is_ok, stock.safety_stock(std, policy)),
        "reorder_point": F.when(is_ok, stock.reorder_point(mean, std, policy)),
        "economic_order_quantity": F.when(
            is_ok, stock.economic_order_quantity(mean, policy)
        ),
        "annual_demand_estimate": F.when(is_ok, F.rint(stock.annual_demand(mean))),
        "status": F.coalesce(error_status, F.lit(status.OK)),
    }


def plan_stock(
    summary: DataFrame,
    keep_cols: Sequence[str] = ("category",),
    policy: StockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return ``keep_cols`` followed by the stock plan columns for each summary row."""
    plan_exprs = [column.alias(name) for name, column in plan_columns(policy).items()]
    return summary.select(*keep_cols, *plan_exprs)


def plan_best_sellers(
    daily: DataFrame,
    policy: StockPolicy = DEFAULT_POLICY,
    top_categories: int = TOP_CATEGORIES,
) -> DataFrame:
    """Plan stock for the top categories by units sold, ordered by ``units_rank``."""
    top_summary = best_sellers(demand_summary(daily), top_categories)
    return plan_stock(top_summary, ["category", "units_rank"], policy).orderBy(
        "units_rank"
    )


def evaluate_policy_grid(
    summary: DataFrame, service_levels: Sequence[float], lead_times: Sequence[int]
) -> DataFrame:
    """Compute safety stock and reorder point per eligible category, service level and lead time."""
    param_grid = [
        F.struct(
            F.lit(level).alias("service_level"), F.lit(days).alias("lead_time_days")
        )
        for level, days in product(service_levels, lead_times)
    ]
    eligible = summary.filter(F.col("observed_days") >= MIN_PLAN_DAYS)
    plans = plan_stock(
        eligible.select("*", F.inline(F.array(*param_grid))),
        policy=StockPolicy(F.col("lead_time_days"), F.col("service_level")),
    )
    z_score = stock.service_level_z(F.col("service_level")).alias("z")
    return plans.select(
        "category",
        "service_level",
        "lead_time_days",
        z_score,
        "safety_stock",
        "reorder_point",
    )


def diff_plans(old_plans: DataFrame, new_plans: DataFrame) -> DataFrame:
    """Compare each new plan to the old one. ``change_kind`` is added, changed or unchanged."""
    old_values = old_plans.select(
        "category", F.struct("reorder_point", "economic_order_quantity").alias("old")
    )
    is_same = F.col("old") == F.struct("reorder_point", "economic_order_quantity")
    kind = (
        F.when(F.col("old").isNull(), "added")
        .when(is_same, "unchanged")
        .otherwise("changed")
    )
    return new_plans.join(old_values, "category", "left").select(
        "category",
        F.col("old.reorder_point").alias("old_reorder_point"),
        "reorder_point",
        F.col("old.economic_order_quantity").alias("old_economic_order_quantity"),
        "economic_order_quantity",
        "status",
        kind.alias("change_kind"),
    )
