import math
import random
import statistics

import pytest

from stockwright.functions.columns import round_to_tenth
from stockwright.functions.stock import StockPolicy
from stockwright.operators.stock_plans import (
    calendar_day_summary,
    demand_summary,
    month_end_summaries,
    plan_best_sellers,
    plan_stock,
)
from stockwright.plans.inventory import stock_policy_backtest, top_inventory_plan
from tests.support import DAILY_SCHEMA, read_csv_folder, daily_rows, load_daily_series


def build_stock_plan(spark, quantities, **policy_kwargs):
    daily_df = spark.createDataFrame(daily_rows("a", quantities), DAILY_SCHEMA)
    return plan_stock(
        demand_summary(daily_df), policy=StockPolicy(**policy_kwargs)
    ).first()


def test_default_plan(spark):
    assert build_stock_plan(spark, range(1, 11)) == (
        "a",
        5.5,
        3.0,
        7,
        0.95,
        13.2,
        51.7,
        316.8,
        2008.0,
        "ok",
    )


@pytest.mark.parametrize(
    ("level", "expected"), [(0.90, 10.3), (0.97, 15.1), (0.99, 18.7), (0.98, 13.2)]
)
def test_safety_stock_depends_on_service_level(spark, level, expected):
    plan = build_stock_plan(spark, range(1, 11), service_level=level)
    assert (plan.service_level, plan.safety_stock) == (level, expected)


def test_order_quantity_requires_positive_demand_and_holding_cost(spark):
    for plan in [
        build_stock_plan(spark, [5] * 10, holding_cost_per_unit=0),
        build_stock_plan(spark, [-5] * 10),
    ]:
        assert (plan.status, plan.economic_order_quantity) == ("ok", None)


def test_short_history_or_invalid_policy_returns_status_and_null_reorder_point(spark):
    short_history_plan = build_stock_plan(spark, range(9), order_cost=-1)
    invalid_plan = build_stock_plan(spark, range(10), order_cost=-1)
    assert (short_history_plan.status, short_history_plan.reorder_point) == (
        "insufficient_history",
        None,
    )
    assert (invalid_plan.status, invalid_plan.reorder_point) == (
        "invalid_parameters",
        None,
    )


def test_round_to_tenth_rounds_half_to_even(spark):
    values_df = spark.createDataFrame(
        [(0.25,), (0.35,), (8.25,), (15.149999999999999,)], "x double"
    )
    assert [row[0] for row in values_df.select(round_to_tenth("x")).collect()] == [
        0.2,
        0.4,
        8.2,
        15.2,
    ]


def test_safety_stock_at_rounding_tie_is_independent_of_row_order(spark):
    # The variance is 7, so the safety stock is exactly 1.65 * 7 = 11.55.
    quantities = [96, 104, 96, 104, 99, 101, 99, 101, 99, 101, 100]
    permutations = [
        random.Random(seed).sample(quantities, len(quantities)) for seed in range(40)
    ]
    rows = [
        row
        for index, permutation in enumerate(permutations)
        for row in daily_rows(str(index), permutation)
    ]
    daily_df = spark.createDataFrame(rows, DAILY_SCHEMA)
    for summarise in [demand_summary, calendar_day_summary, month_end_summaries]:
        assert {
            row.safety_stock for row in plan_stock(summarise(daily_df)).collect()
        } == {11.6}


def test_best_sellers_break_ties_by_category_name(spark):
    daily_df = spark.createDataFrame(
        daily_rows("b", [6]) + daily_rows("a", [2, 4]), DAILY_SCHEMA
    )
    assert [
        row.category for row in plan_best_sellers(daily_df, top_categories=1).collect()
    ] == ["a"]


def test_plan_is_written_in_rank_order_and_overwritten_on_rerun(
    spark, sample_data, output_dir
):
    for top_n in [15, 4]:
        top_inventory_plan(spark, sample_data, output_dir, top_categories=top_n)
        assert list(read_csv_folder(output_dir, "inventory_plan").units_rank) == [
            *range(1, top_n + 1)
        ]


def simulate_inventory(demands: list[int], reorder_point: int, lot_size: int) -> tuple:
    on_hand = reorder_point + lot_size
    orders = {}
    lost_sales = []
    stock_levels = []
    for today, demand in enumerate(demands):
        on_hand += orders.get(today - 7, 0)
        lost_sales.append(max(demand - on_hand, 0))
        on_hand = max(on_hand - demand, 0)
        stock_levels.append(on_hand)
        inventory_position = on_hand + sum(
            units for order_day, units in orders.items() if order_day > today - 7
        )
        if inventory_position <= reorder_point:
            orders[today] = lot_size * (
                (reorder_point - inventory_position) // lot_size + 1
            )
    fill_rate = 1 - sum(lost_sales) / sum(demands) if sum(demands) else None
    counts = (
        len(demands),
        sum(demands),
        sum(lost_sales),
        len(orders),
        sum(map(bool, lost_sales)),
    )
    return (
        *counts,
        fill_rate,
        statistics.fmean(stock_levels),
        50 * len(orders) + 2 * sum(stock_levels) / 365,
    )


def test_policy_backtest_matches_daily_simulation(spark, data):
    expected = {}
    for category, history in load_daily_series(data).items():
        train_size = 4 * (len(history) - 1) // 5 + 1
        train_quantities = [row["quantity"] for row in history[:train_size]]
        if train_size >= 10 and (train_mean := statistics.fmean(train_quantities)) > 0:
            safety_stock = (
                round(10 * 1.65 * statistics.stdev(train_quantities) * math.sqrt(7))
                / 10
            )
            reorder_point = math.ceil(round(10 * (train_mean * 7 + safety_stock)) / 10)
            lot_size = math.ceil(round(10 * math.sqrt(365 * train_mean * 50)) / 10)
            train_end = history[train_size - 1]["order_date"]
            quantity_by_offset = {
                (row["order_date"] - train_end).days: row["quantity"] for row in history
            }
            demands = [
                max(quantity_by_offset.get(step + 1, 0), 0)
                for step in range(max(quantity_by_offset))
            ]
            expected[category] = pytest.approx(
                (
                    reorder_point,
                    lot_size,
                    *simulate_inventory(demands, reorder_point, lot_size),
                ),
                rel=1e-12,
            )
    assert {
        row[0]: row[1:] for row in stock_policy_backtest(spark, data).collect()
    } == expected
