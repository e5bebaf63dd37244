"""Backtest a reorder policy by simulating it against holdout demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.stock import DAYS_PER_YEAR, DEFAULT_POLICY, StockPolicy
from stockwright.operators.series import fill_missing_dates
from stockwright.operators.splits import split_each_series
from stockwright.operators.stock_plans import plan_stock, summary_aggregates

_TOTAL_FIELDS = [
    "demand_units",
    "lost_units",
    "orders_placed",
    "stockout_days",
    "stock_days",
]


def simulate_policy(
    daily: DataFrame, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build a stock plan from each series' training rows and simulate it over the holdout period.

    Initial stock is the reorder level plus one order quantity, both rounded up. Unmet demand is
    lost, and returns count as zero demand. Series without an order quantity are excluded.
    """
    if policy.lead_time_days < 1:
        raise ValueError("lead_time_days must be positive")
    is_holdout = F.col("order_date") > F.col("train_end")
    daily_demand = F.struct(
        "order_date", F.greatest("quantity", F.lit(0)).alias("demand")
    )
    by_category = fill_missing_dates(split_each_series(daily)).groupBy("category")
    summary = by_category.agg(
        *summary_aggregates(
            F.when(~is_holdout & ~F.col("is_filled"), F.col("quantity"))
        ),
        F.sort_array(F.collect_list(F.when(is_holdout, daily_demand)))["demand"].alias(
            "demands"
        ),
    )
    plans = plan_stock(summary, ["category", "demands"], policy).select(
        "category",
        F.ceil("reorder_point").alias("reorder_level"),
        F.ceil("economic_order_quantity").alias("order_quantity"),
        F.size("demands").cast("bigint").alias("replay_days"),
        "demands",
    )
    final_state = F.aggregate(
        "demands", _initial_state(policy.lead_time_days), _next_state
    )
    simulated = plans.filter(F.col("order_quantity") > 0).select(
        "*", F.inline(F.array(final_state))
    )
    holding_cost = policy.holding_cost_per_unit * F.col("stock_days") / DAYS_PER_YEAR
    return simulated.withColumns(
        {
            "fill_rate": 1 - F.try_divide("lost_units", "demand_units"),
            "mean_stock": F.col("stock_days") / F.col("replay_days"),
            "total_cost": policy.order_cost * F.col("orders_placed") + holding_cost,
        }
    ).drop("demands", "stock", "position", "due", "stock_days")


def _initial_state(lead_time_days: int) -> Column:
    """Build the initial state. ``due`` is arrivals per day; ``position`` is stock plus on-order."""
    stock = F.col("reorder_level") + F.col("order_quantity")
    zero = F.lit(0).cast("bigint")
    return _build_state(
        stock, stock, F.array_repeat(zero, lead_time_days), [zero] * len(_TOTAL_FIELDS)
    )


def _next_state(state: Column, demand: Column) -> Column:
    available = state["stock"] + state["due"][0]
    sold = F.least(available, demand)
    stock = available - sold
    position = state["position"] - sold
    lost = demand - sold
    shortfall = F.col("reorder_level") - position
    lot_size = F.col("order_quantity")
    ordered = F.when(
        shortfall >= 0, shortfall - shortfall % lot_size + lot_size
    ).otherwise(0)
    due = F.concat(F.slice(state["due"], 2, F.size(state["due"])), F.array(ordered))
    increments = [
        demand,
        lost,
        (ordered > 0).cast("bigint"),
        (lost > 0).cast("bigint"),
        stock,
    ]
    totals = [state[name] + amount for name, amount in zip(_TOTAL_FIELDS, increments)]
    return _build_state(stock, position + ordered, due, totals)


def _build_state(
    stock: Column, position: Column, due: Column, totals: list[Column]
) -> Column:
    fields = zip(
        ["stock", "position", "due", *_TOTAL_FIELDS], [stock, position, due, *totals]
    )
    return F.struct(*(value.alias(name) for name, value in fields))
