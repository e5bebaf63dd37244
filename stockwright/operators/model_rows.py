"""Preparation of training and scoring data for the tree model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import zero_if_missing
from stockwright.operators.features import LOOKBACK_ROWS, add_features
from stockwright.operators.ranking import with_global_rank, top_k
from stockwright.operators.series import TOP_CATEGORIES, best_sellers, get_last_n_rows

# The tree model's features. Order matters: splits reference them by index.
FEATURES = (
    "category_code",
    "day_of_week",
    "is_weekend",
    "month",
    "week_of_year",
    "lag_1",
    "lag_7",
    "lag_14",
    "rolling_mean_7",
    "rolling_mean_30",
    "avg_discount_rate",
    "late_delivery_risk",
)

# These are measured on the predicted day itself, so they add look-ahead bias to a backtest.
SAME_DAY_RATES = ("avg_discount_rate", "late_delivery_risk")
FEATURES_KNOWN_AHEAD = tuple(name for name in FEATURES if name not in SAME_DAY_RATES)

UNSEEN_CATEGORY_CODE = -1
MIN_DAILY_UNITS = 15
MIN_FORECAST_DAYS = LOOKBACK_ROWS + 1


@dataclass(frozen=True)
class TrainingScope:
    """Row filters and feature selection for training. ``None`` disables a filter.

    Low-volume days are excluded by default because percentage errors are unreliable near zero.
    """

    top_categories: int | None = TOP_CATEGORIES
    min_quantity: int | None = MIN_DAILY_UNITS
    same_day_rates: bool = True

    @property
    def features(self) -> tuple[str, ...]:
        return FEATURES if self.same_day_rates else FEATURES_KNOWN_AHEAD

    def keeps_day(self) -> Column:
        return (
            F.lit(True)
            if self.min_quantity is None
            else F.col("quantity") >= self.min_quantity
        )


DEFAULT_SCOPE = TrainingScope()


def build_category_index(df: DataFrame, key: str = "category") -> DataFrame:
    """Assign each distinct value of ``key`` a zero-based code, in Unicode code point order."""
    return with_global_rank(df.select(key).distinct(), [key], f"{key}_code", first=0)


def build_training_category_index(
    daily_df: DataFrame, scope: TrainingScope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the index of categories that have at least one day within the training scope."""
    if scope.top_categories is None:
        return build_category_index(daily_df.filter(scope.keeps_day()))
    totals_df = daily_df.groupBy("category").agg(
        F.sum("quantity").alias("total_quantity"),
        F.bool_or(scope.keeps_day()).alias("has_days"),
    )
    top_categories_df = (
        best_sellers(totals_df, scope.top_categories)
        .filter("has_days")
        .select("category")
    )
    ranked_df = top_k(top_categories_df, ["category"], scope.top_categories, "place")
    return ranked_df.select("category", (F.col("place") - 1).alias("category_code"))


def extend_category_index(index_df: DataFrame, df: DataFrame) -> DataFrame:
    """Append unseen categories from ``df`` to the index, assigning the next codes in name order."""
    next_code = index_df.agg(F.zeroifnull(F.max("category_code") + 1)).scalar()
    new_categories_df = build_category_index(df.join(index_df, "category", "left_anti"))
    code = (F.col("category_code") + next_code).cast("int")
    return index_df.unionByName(new_categories_df.withColumn("category_code", code))


def encode(df: DataFrame, index_df: DataFrame, key: str = "category") -> DataFrame:
    """Add each row's ``<key>_code``, using -1 for values missing from the index."""
    return df.join(index_df, key, "left").fillna({f"{key}_code": UNSEEN_CATEGORY_CODE})


def training_rows(
    daily_df: DataFrame,
    scope: TrainingScope = DEFAULT_SCOPE,
    index_df: DataFrame | None = None,
) -> DataFrame:
    """Return complete in-scope rows, encoded by default with :func:`build_training_category_index`.

    Low-volume days are filtered out before features are built, so lags and means skip them.
    """
    if index_df is None:
        index_df = build_training_category_index(daily_df, scope)
    if scope.top_categories is not None:
        index_df = F.broadcast(index_df)
    in_scope_df = daily_df.filter(scope.keeps_day()).join(index_df, "category")
    return drop_incomplete_rows(add_features(in_scope_df), scope.features)


def build_scoring_rows(
    daily_df: DataFrame, index_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build a scoring row for each category and day with enough history; missing rates become 0."""
    return drop_incomplete_rows(
        encode(_scoring_features(daily_df), index_df), FEATURES, *extra_columns
    )


def get_latest_scoring_rows(daily_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return each category's latest scoring row; features are null where history is too short."""
    features_df = _scoring_features(get_last_n_rows(daily_df, MIN_FORECAST_DAYS))
    latest_df = encode(get_last_n_rows(features_df, 1), index_df)
    return latest_df.select("category", "order_date", "quantity", *FEATURES)


def fill_missing_rates(daily_df: DataFrame) -> DataFrame:
    """Fill missing discount and late-delivery rates with 0, as scoring expects."""
    return daily_df.withColumns(
        {name: zero_if_missing(name) for name in SAME_DAY_RATES}
    )


def drop_incomplete_rows(
    features_df: DataFrame, features: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Select the key, model and extra columns, dropping rows missing the quantity or a feature."""
    selected_df = features_df.select(
        "category", "order_date", "quantity", *features, *extra_columns
    )
    return selected_df.dropna(subset=["quantity", *features])


def _scoring_features(daily_df: DataFrame) -> DataFrame:
    return fill_missing_rates(add_features(daily_df))
