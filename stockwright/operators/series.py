"""Filtering and reshaping daily time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions import status
from stockwright.operators.order_lines import filter_valid_lines
from stockwright.operators.ranking import top_k

# Number of best-selling categories covered by the dashboard and the tree model.
TOP_CATEGORIES = 15


def best_seller_order() -> list[Column]:
    """Return the sort order: total quantity descending, with ties broken by category name."""
    return [F.desc("total_quantity"), F.asc("category")]


def best_sellers(totals: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top ``k`` rows by ``total_quantity``, ranked in ``units_rank``."""
    return top_k(totals, best_seller_order(), k, "units_rank")


def top_categories_by_line_count(lines: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` categories by number of order lines with a valid timestamp."""
    by_category = filter_valid_lines(lines, "category").groupBy("category")
    counts = by_category.agg(F.count("*").alias("line_count"))
    return top_k(counts, [F.desc("line_count"), "category"], k, "lines_rank")


def filter_categories(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Filter to ``categories``, or keep all rows if empty. The filter is pushed down to the scan."""
    return df.filter(F.col("category").isin(*categories)) if categories else df


def add_missing_categories(results: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Add a row with status ``not_found`` for each requested category missing from ``results``."""
    if not categories:
        return results
    requested = create_categories_df(results.sparkSession, categories)
    return requested.join(results, "category", "left").fillna(
        {"status": status.NOT_FOUND}
    )


def create_categories_df(spark: SparkSession, categories: Sequence[str]) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.lit(sorted(set(categories)))).alias("category")
    )


def get_top_category(daily: DataFrame, agg_expr: Column) -> DataFrame:
    """Return one row with the category that maximizes ``agg_expr``, breaking ties by name."""
    aggregated = daily.groupBy("category").agg(agg_expr.alias("size"))
    return aggregated.orderBy(F.desc("size"), "category").limit(1).select("category")


def get_top_series(daily: DataFrame, agg_expr: Column) -> DataFrame:
    return daily.join(
        F.broadcast(get_top_category(daily, agg_expr)), "category", "left_semi"
    )


def get_longest_series(daily: DataFrame) -> DataFrame:
    """Return the rows of the category with the most observed days."""
    return get_top_series(daily, F.count("*"))


def to_seasonal_input(daily: DataFrame) -> DataFrame:
    """Convert daily demand to the seasonal model's input schema: date ``ds`` and target ``y``."""
    return daily.select(
        "category", F.col("order_date").alias("ds"), F.col("quantity").alias("y")
    )


def get_last_n_rows(daily: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` rows per category. Each task drops older rows before the shuffle."""
    window = Window.partitionBy("category").orderBy(F.desc("order_date"))
    ranked = daily.withColumn("_age", F.row_number().over(window))
    return ranked.filter(F.col("_age") <= n).drop("_age")


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Add a row with quantity 0 and ``is_filled`` set for each missing date within a series.

    All other columns are forward-filled from the previous observed row.
    """
    window = Window.partitionBy("category").orderBy("order_date")
    next_date = F.lead("order_date").over(window)
    days_covered = F.coalesce(F.datediff(next_date, "order_date"), F.lit(1))
    exploded = daily.withColumn("_days", days_covered).withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.col("_days") - 1))
    )
    is_filled = F.col("_offset") > 0
    filled_columns = {
        "order_date": F.date_add("order_date", "_offset"),
        "quantity": F.when(is_filled, 0).otherwise(F.col("quantity")),
        "is_filled": is_filled,
    }
    return exploded.withColumns(filled_columns).drop("_days", "_offset")
