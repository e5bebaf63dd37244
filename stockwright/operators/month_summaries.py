"""Monthly aggregates per category, for planning and forecasting without the full daily history.

Each month stores the count, sum and variance of its daily quantities, which can be pooled into
series-level statistics. Only months within the forecast lookback also retain their ``days``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.dates import month_start
from stockwright.operators.model_rows import MIN_FORECAST_DAYS, SAME_DAY_RATES
from stockwright.sources.scratch import materialize

MONTH_KEYS = ["category", "order_month"]
SIZE_COLUMNS = ["item_count", "observed_days", "total_quantity"]


def distinct_month_keys(daily_df: DataFrame) -> DataFrame:
    """Return the distinct (category, month) keys of the daily rows."""
    return daily_df.select("category", _order_month()).distinct()


def summarize_months(daily_totals_df: DataFrame) -> DataFrame:
    """Aggregate daily totals by category and month, collecting up to 31 rows into ``days``."""
    return daily_totals_df.groupBy("category", _order_month()).agg(
        F.sum("line_count").alias("item_count"),
        F.count("*").alias("observed_days"),
        F.sum("quantity").alias("total_quantity"),
        F.var_pop("quantity").alias("variance"),
        F.collect_list(F.struct("order_date", "quantity", *SAME_DAY_RATES)).alias(
            "days"
        ),
    )


def refresh_month_summaries(
    stored_df: DataFrame,
    changed_keys_df: DataFrame,
    load_daily_totals: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refresh the stored summaries for months with inserted, deleted or updated daily rows.

    ``load_daily_totals`` returns the daily totals for at least the requested months. Months outside
    ``changed_keys_df`` are requested only if deleting recent days has moved a series' forecast
    lookback into a month whose ``days`` were already pruned.
    """

    def recompute_months(existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        recomputed_df = summarize_months(load_daily_totals(keys_df)).join(
            keys_df, MONTH_KEYS, "left_semi"
        )
        return existing_df.join(keys_df, MONTH_KEYS, "left_anti").unionByName(
            recomputed_df
        )

    recency_window = Window.partitionBy("category").orderBy(F.desc("order_month"))
    later_day_count = F.sum("observed_days").over(recency_window) - F.col(
        "observed_days"
    )
    flagged_df = materialize(
        recompute_months(stored_df, changed_keys_df)
        .withColumn("is_recent", later_day_count < MIN_FORECAST_DAYS)
        .withColumn("days", F.when(F.col("is_recent"), F.col("days")))
    )
    backfill_keys_df = flagged_df.filter(
        F.col("is_recent") & F.col("days").isNull()
    ).select(*MONTH_KEYS)
    summaries_df = flagged_df.drop("is_recent")
    return (
        summaries_df
        if backfill_keys_df.isEmpty()
        else recompute_months(summaries_df, backfill_keys_df)
    )


def pooled_summary(monthly_df: DataFrame) -> DataFrame:
    """Return per-category totals and the mean and sample standard deviation of daily quantity."""
    series_window = Window.partitionBy("category")
    day_count = F.col("observed_days")
    quantity = F.col("total_quantity")
    mean_diff = quantity / day_count - F.sum(quantity).over(series_window) / F.sum(
        day_count
    ).over(series_window)
    sum_squares_df = monthly_df.withColumn(
        "squares", day_count * (F.col("variance") + mean_diff**2)
    )
    return sum_squares_df.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in SIZE_COLUMNS),
        (F.sum(quantity) / F.sum(day_count)).alias("mean_quantity"),
        F.sqrt(F.try_divide(F.sum("squares"), F.sum(day_count) - 1)).alias(
            "std_quantity"
        ),
    )


def recent_days(monthly_df: DataFrame) -> DataFrame:
    """Return each category's latest daily rows, covering at least the forecast lookback."""
    return monthly_df.select("category", F.inline("days"))


def _order_month() -> Column:
    return month_start("order_date").alias("order_month")
