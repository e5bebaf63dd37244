"""Calendar, lag and rolling-mean features for daily series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stockwright.functions.columns import nan_to_null
from stockwright.functions.dates import calendar_parts
from stockwright.operators.series import get_last_n_rows

LAGS = (1, 7, 14, 30)
MEAN_WINDOWS = (7, 30)

# Maximum number of preceding rows that a row's features can depend on.
LOOKBACK_ROWS = max(*LAGS, *MEAN_WINDOWS)


def add_history_features(
    daily_df: DataFrame,
    keys: Sequence[str] = ("category",),
    date_col: str = "order_date",
    target: str = "quantity",
) -> DataFrame:
    """Add ``lag_k`` and ``rolling_mean_n`` of the target, null until there is enough history.

    Both count rows of the series, not calendar days, and exclude the current row's target.
    """
    series_window = Window.partitionBy(*keys).orderBy(date_col)
    is_integral = isinstance(daily_df.schema[target].dataType, IntegralType)
    value = F.col(target) if is_integral else nan_to_null(target)
    lags = {
        f"lag_{lag}": F.lag(value, lag).over(series_window).cast("double")
        for lag in LAGS
    }
    rolling_means = {
        f"rolling_mean_{window_size}": _trailing_mean(
            value, series_window, window_size, is_integral
        )
        for window_size in MEAN_WINDOWS
    }
    return daily_df.withColumns(lags | rolling_means)


def _trailing_mean(
    value: Column, series_window: WindowSpec, window_size: int, is_integral: bool
) -> Column:
    # Spark recomputes a sliding frame's sum for every row, while a difference of running totals
    # takes constant time. It is exact only for integral types, so others use the sliding frame.
    preceding_frame = series_window.rowsBetween(Window.unboundedPreceding, -1)
    excluded_frame = series_window.rowsBetween(
        Window.unboundedPreceding, -window_size - 1
    )
    count = F.count(value).over(preceding_frame) - F.count(value).over(excluded_frame)
    if is_integral:
        total = F.sum(value).over(preceding_frame) - F.coalesce(
            F.sum(value).over(excluded_frame), F.lit(0)
        )
    else:
        total = F.sum(value).over(series_window.rowsBetween(-window_size, -1))
    return F.when(count == window_size, total / window_size)


def add_features(
    daily_df: DataFrame,
    keys: Sequence[str] = ("category",),
    date_col: str = "order_date",
    target: str = "quantity",
) -> DataFrame:
    """Add calendar parts, lags and rolling means to a table with one row per series and day."""
    calendar_features = calendar_parts(date_col)
    features_df = add_history_features(daily_df, keys, date_col, target).withColumns(
        calendar_features
    )
    return features_df.select(
        *dict.fromkeys([*daily_df.columns, *calendar_features, *features_df.columns])
    )


def compute_incremental_features(
    stored_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Compute features for incoming rows dated after their category's last stored date.

    Only the last ``LOOKBACK_ROWS`` of each stored series are shuffled, since no feature needs more.
    """
    lookback_df = get_last_n_rows(stored_df.select(*incoming_df.columns), LOOKBACK_ROWS)
    combined_df = lookback_df.withColumn("_is_new", F.lit(False)).unionByName(
        incoming_df.withColumn("_is_new", F.lit(True))
    )
    is_new = F.col("_is_new")
    date = F.col("order_date")
    last_stored_date = F.max(F.when(~is_new, date)).over(Window.partitionBy("category"))
    is_stale = F.coalesce(is_new & (date <= last_stored_date), F.lit(False))
    filtered_df = combined_df.withColumn("_is_stale", is_stale).filter(
        ~F.col("_is_stale")
    )
    return add_features(filtered_df).filter(is_new).drop("_is_new", "_is_stale")
