"""Chronological train/test splits, so models are only evaluated after their training period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import explode_alternatives

TRAIN_PERCENT = 80
FOLD_PERCENTS = (70, 80, 90)


def percentile_row_count(percent: int, row_count: Column) -> Column:
    """Return how many of ``row_count`` sorted rows are at or before the interpolated percentile."""
    return F.call_function("div", percent * (row_count - 1), F.lit(100)) + 1


def find_train_cutoff(
    df: DataFrame, date_col: str = "order_date", train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Return one row with ``train_end``, the latest date at or before the rows' date percentile.

    The percentile is exact. It uses row counts per date, so its input is bounded by the date range.
    """
    date_counts = df.groupBy(F.unix_date(date_col).alias("day")).count()
    summary = date_counts.agg(
        F.percentile("day", train_percent / 100, F.col("count")).alias("cutoff"),
        F.collect_list("day").alias("days"),
    )
    # An exact cutoff is a multiple of 0.01 days, so rounding only removes floating-point noise.
    last_day = F.array_max(F.filter("days", lambda day: day <= F.round("cutoff", 2)))
    return summary.select(F.date_from_unix_date(last_day).alias("train_end"))


def split_by_date(
    df: DataFrame, date_col: str = "order_date", train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add a ``train_end`` cutoff shared by all series and flag later rows with ``is_test``."""
    with_cutoff = df.withColumn(
        "train_end", find_train_cutoff(df, date_col, train_percent).scalar()
    )
    return with_cutoff.withColumn("is_test", F.col(date_col) > F.col("train_end"))


def split_each_series(
    df: DataFrame, date_col: str = "order_date", train_percent: int = TRAIN_PERCENT
) -> DataFrame:
    """Add a ``train_end`` cutoff per category and flag later rows with ``is_test``."""
    train_size = percentile_row_count(train_percent, F.col("_length"))
    last_train_date = F.when(F.col("_place") == train_size, F.col(date_col))
    return _with_series_position(df, date_col).select(
        *df.columns,
        F.max(last_train_date).over(Window.partitionBy("category")).alias("train_end"),
        (F.col("_place") > train_size).alias("is_test"),
    )


def rolling_origin_folds(
    df: DataFrame,
    date_col: str = "order_date",
    train_percents: Sequence[int] = FOLD_PERCENTS,
) -> DataFrame:
    """Replicate each row for every ``fold`` that uses it and add ``is_test``.

    Each fold trains on its percentage of a series and tests on the rows up to the next fold's
    cutoff. The last fold tests on all remaining rows.
    """
    cutoffs = [
        percentile_row_count(percent, F.col("_length"))
        for percent in [*train_percents, 100]
    ]
    fold_bounds = {
        fold: {"_train_rows": cutoffs[fold - 1], "_used_rows": cutoffs[fold]}
        for fold in range(1, len(cutoffs))
    }
    exploded = _with_series_position(df, date_col).select(
        "*", explode_alternatives("fold", fold_bounds)
    )
    is_test = F.col("_place") > F.col("_train_rows")
    fold_rows = exploded.filter(F.col("_place") <= F.col("_used_rows"))
    return fold_rows.select(*df.columns, "fold", is_test.alias("is_test"))


def get_train_set(split: DataFrame) -> DataFrame:
    return split.filter(~F.col("is_test")).drop("train_end", "is_test")


def get_holdout_set(split: DataFrame) -> DataFrame:
    return split.filter("is_test").drop("train_end", "is_test")


def _with_series_position(df: DataFrame, date_col: str) -> DataFrame:
    window = Window.partitionBy("category").orderBy(date_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "_place": F.row_number().over(window),
            "_length": F.count("*").over(unbounded_window),
        }
    )
