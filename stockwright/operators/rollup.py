"""Aggregate order lines to one row per series and day. Days without orders are omitted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import nan_to_null, sum_or_zero
from stockwright.operators.order_lines import filter_valid_lines

DAY_KEYS = ["category", "order_date"]
DAY_MEASURES = ["quantity", "sales", "avg_discount_rate", "late_delivery_risk"]
LINE_COLUMNS = [
    "category",
    "order_ts",
    "quantity",
    "sales",
    "discount_rate",
    "late_delivery_risk",
]

# A line is late-arriving if its export was loaded more than this many days after the order date.
LATENESS_THRESHOLD_DAYS = 1


def _additive_aggregates() -> dict[str, Column]:
    return {
        "quantity": sum_or_zero("quantity"),
        "sales": sum_or_zero(nan_to_null("sales")),
        "discount_sum": F.sum(nan_to_null("discount_rate")),
        "discount_count": F.count(nan_to_null("discount_rate")),
        "late_risk_sum": F.sum("late_delivery_risk"),
        "late_risk_count": F.count("late_delivery_risk"),
        "line_count": F.count("*"),
    }


def _mean_columns() -> dict[str, Column]:
    return {
        "avg_discount_rate": F.try_divide("discount_sum", "discount_count"),
        "late_delivery_risk": F.try_divide("late_risk_sum", "late_risk_count"),
    }


def daily_totals(
    lines: DataFrame, with_arrivals: bool = False, **extra_aggs: Column
) -> DataFrame:
    """Aggregate daily demand, keeping the sums and counts needed to merge means across loads.

    ``with_arrivals`` adds each day's count of late-arriving lines and its latest load time.
    ``extra_aggs`` are additional aggregates, which must be additive across loads.
    """
    aggs = _additive_aggregates() | extra_aggs
    if with_arrivals:
        delay_days = F.datediff(F.col("loaded_at").cast("date"), "order_date")
        aggs["late_lines"] = F.count_if(delay_days > LATENESS_THRESHOLD_DAYS)
        aggs["last_loaded_at"] = F.max("loaded_at")
    by_day = filter_valid_lines(lines, "category").groupBy(*DAY_KEYS)
    return by_day.agg(*(expr.alias(name) for name, expr in aggs.items())).withColumns(
        _mean_columns()
    )


def merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Combine stored and new daily totals and recompute the means."""
    aggs = [
        (F.max(name) if name == "last_loaded_at" else F.sum(name)).alias(name)
        for name in new.columns
        if name not in [*DAY_KEYS, *_mean_columns()]
    ]
    return (
        stored.unionByName(new)
        .groupBy(*DAY_KEYS)
        .agg(*aggs)
        .withColumns(_mean_columns())
    )


def demand_from_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the daily demand columns: keys, quantity and sales sums, and unweighted mean rates."""
    return totals.select(*DAY_KEYS, *DAY_MEASURES, *extra_columns)


def roll_up(lines: DataFrame) -> DataFrame:
    """Aggregate lines with a category and a valid timestamp into daily demand per category."""
    return demand_from_totals(daily_totals(lines))


def daily_sum(lines: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Sum one measure per day by arbitrary series keys, such as product and market."""
    value = (
        nan_to_null(measure)
        if dict(lines.dtypes)[measure] == "double"
        else F.col(measure)
    )
    by_day = filter_valid_lines(lines, *keys).groupBy(*keys, "order_date")
    return by_day.agg(sum_or_zero(value).alias(measure))


def replace_nan_with_null(daily: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_columns = [name for name, data_type in daily.dtypes if data_type == "double"]
    return daily.withColumns({name: nan_to_null(name) for name in double_columns})


def init_stored_history(history: DataFrame) -> DataFrame:
    """Prepare history for :func:`restate`: replace NaN with null and set ``origin`` to ``kept``."""
    return replace_nan_with_null(history).withColumn("origin", F.lit("kept"))


def restate(stored: DataFrame, new_days: DataFrame) -> DataFrame:
    """Upsert ``new_days`` into ``stored`` by category and date, fully replacing matched rows.

    ``origin`` marks each row as kept, inserted or replaced. It is relative to the original history,
    so the upsert is idempotent.
    """
    updates = new_days.select(*DAY_KEYS, F.struct(*DAY_MEASURES).alias("new"))
    has_update = F.col("new").isNotNull()
    origin = (
        F.when(~has_update, F.col("origin"))
        .when(F.col("origin").isin("kept", "replaced"), "replaced")
        .otherwise("inserted")
    )
    measures = [
        F.when(has_update, F.col("new")[name]).otherwise(F.col(name)).alias(name)
        for name in DAY_MEASURES
    ]
    return stored.join(updates, DAY_KEYS, "full").select(
        *DAY_KEYS, *measures, origin.alias("origin")
    )
