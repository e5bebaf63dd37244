"""Feature attributions (Shapley values) and feature importance for the tree model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import double_array, explode_alternatives
from stockwright.models.shapley import base_value, shapley_values
from stockwright.models.trees import Tree
from stockwright.operators.model_rows import FEATURES
from stockwright.operators.tree_forecasts import with_prediction

# Absolute attributions within this tolerance are treated as tied.
ATTRIBUTION_TOLERANCE = 1e-9


def with_attributions(df: DataFrame, trees: list[Tree]) -> DataFrame:
    """Add the model's ``base_value`` and an ``attributions`` array in ``FEATURES`` order."""
    attributions = shapley_values(trees, double_array(FEATURES))
    return df.withColumns(
        {"attributions": attributions, "base_value": F.lit(base_value(trees))}
    )


def explode_attributions(attributions_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot to one row per feature with its value and attribution, for a summary plot."""
    features = explode_alternatives("feature", _value_and_attribution_columns())
    return attributions_df.select(
        "category", "order_date", features, "base_value", *extra_columns
    )


def rank_features(
    attributions_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Rank features by mean absolute attribution, per group or over all rows."""
    means = {
        name: {"mean_abs_attribution": F.avg(F.abs(attribution))}
        for name, attribution in _attribution_columns().items()
    }
    ranked_df = attributions_df.groupBy(*group_keys).agg(
        F.count("*").alias("explained_rows"),
        _explode_ranked_features(means, "mean_abs_attribution"),
    )
    return ranked_df.filter(F.col("explained_rows") > 0).select(
        *group_keys,
        "entry.feature",
        "explained_rows",
        "entry.mean_abs_attribution",
        (F.col("place") + 1).alias("importance_rank"),
    )


def summarise_features(attributions_df: DataFrame) -> DataFrame:
    """Summarize each feature's attribution magnitude, range and correlation with its value.

    ``value_correlation`` is positive if high values raise the forecast, null if either is constant.
    """
    stddev_product = F.stddev_pop("feature_value") * F.stddev_pop("attribution")
    correlation = F.try_divide(
        F.covar_pop("feature_value", "attribution"), stddev_product
    )
    grouped = explode_attributions(attributions_df).groupBy("feature")
    return grouped.agg(
        F.count("*").alias("explained_rows"),
        F.avg(F.abs("attribution")).alias("mean_abs_attribution"),
        F.min("attribution").alias("lowest_attribution"),
        F.max("attribution").alias("highest_attribution"),
        correlation.alias("value_correlation"),
    )


def get_top_features(df: DataFrame, trees: list[Tree], top_n: int) -> DataFrame:
    """Return the ``top_n`` features by absolute attribution for each input row."""
    attributions_df = with_attributions(with_prediction(df, trees), trees)
    ranked_df = attributions_df.select(
        "*", _explode_ranked_features(_value_and_attribution_columns(), "attribution")
    )
    return ranked_df.filter(F.col("place") < top_n).select(
        "category",
        (F.col("place") + 1).alias("driver_rank"),
        "order_date",
        "entry.feature",
        "entry.feature_value",
        "entry.attribution",
        "prediction",
    )


def with_main_feature(df: DataFrame, trees: list[Tree]) -> DataFrame:
    """Add ``main_feature`` and ``main_attribution`` for each row's largest absolute attribution.

    Ties are broken by feature name, ascending.
    """
    candidates = (
        F.when(
            F.abs(attribution) >= F.col("strongest") - ATTRIBUTION_TOLERANCE,
            F.struct(
                F.lit(name).alias("main_feature"), attribution.alias("main_attribution")
            ),
        )
        for name, attribution in sorted(_attribution_columns().items())
    )
    max_magnitude = F.greatest(
        F.array_max("attributions"), -F.array_min("attributions")
    )
    attributions_df = with_attributions(df, trees).withColumn(
        "strongest", max_magnitude
    )
    return attributions_df.withColumn("main", F.coalesce(*candidates)).select(
        *df.columns, "main.*"
    )


def _attribution_columns() -> dict[str, Column]:
    return {name: F.col("attributions")[index] for index, name in enumerate(FEATURES)}


def _value_and_attribution_columns() -> dict[str, dict[str, Column]]:
    return {
        name: {"feature_value": F.col(name).cast("double"), "attribution": attribution}
        for name, attribution in _attribution_columns().items()
    }


def _explode_ranked_features(
    features: dict[str, dict[str, Column]], sort_field: str
) -> Column:
    """Explode to ``place`` and ``entry``, by descending absolute ``sort_field``, then by name."""
    entries = [
        F.struct(
            (-F.abs(fields[sort_field])).alias("order"),
            F.lit(name).alias("feature"),
            *(value.alias(field) for field, value in fields.items()),
        )
        for name, fields in features.items()
    ]
    return F.posexplode(F.sort_array(F.array(*entries))).alias("place", "entry")
