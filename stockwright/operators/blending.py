"""Weighted averages of the tree and seasonal forecasts. A weight is always the tree model's share.

A *pair* is a day on which a category has both forecasts: ``category``, ``order_date``, the actual
``quantity``, ``tree_pred`` and ``seasonal_pred``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions import errors, status
from stockwright.functions.columns import evaluate_once, floor_at_zero, nan_to_null
from stockwright.functions.dates import month_start
from stockwright.operators.accuracy import side_by_side
from stockwright.operators.profiles import monthly_means
from stockwright.operators.splits import split_each_series

# Candidate weights for the grid search, and the fallback when there is no holdout to tune on.
WEIGHT_GRID = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7)
FIXED_WEIGHT = 0.2

# Scores within this tolerance are tied, so floating-point error cannot determine the weight.
WAPE_TOLERANCE = 1e-9


def blend(weight: Column | float) -> Column:
    return weight * F.col("tree_pred") + (1 - weight) * F.col("seasonal_pred")


def align_forecasts(
    tree_df: DataFrame, seasonal_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join both models' forecasts on category and date. Only the seasonal one is floored at 0."""
    tree_pred_df = tree_df.select(
        "category",
        "order_date",
        "quantity",
        nan_to_null("tree_pred").alias("tree_pred"),
    )
    seasonal_pred_df = seasonal_df.select(
        "category",
        F.col("ds").alias("order_date"),
        floor_at_zero("yhat").alias("seasonal_pred"),
    )
    return tree_pred_df.join(seasonal_pred_df, ["category", "order_date"], how)


def pair_forecasts(tree_df: DataFrame, seasonal_df: DataFrame) -> DataFrame:
    return align_forecasts(tree_df, seasonal_df).dropna(
        subset=["tree_pred", "seasonal_pred"]
    )


def score_blends(
    aligned_df: DataFrame, weights: Sequence[float] = WEIGHT_GRID
) -> DataFrame:
    """Return one row per category, with the error metrics of every blend over its pairs."""
    is_pair = F.col("tree_pred").isNotNull() & F.col("seasonal_pred").isNotNull()
    actual = F.when(is_pair, F.col("quantity"))
    return aligned_df.groupBy("category").agg(
        F.count("quantity").alias("tree_days"),
        F.count_if(is_pair).alias("pairs"),
        _grid_wapes(actual, weights).alias("wapes"),
        _weight_score_map(
            weights, lambda weight: errors.mape(actual, blend(weight))
        ).alias("mapes"),
        errors.wape(actual, "tree_pred").alias("tree_wape"),
        errors.wape(actual, "seasonal_pred").alias("seasonal_wape"),
    )


def explode_weight_scores(scores_df: DataFrame) -> DataFrame:
    """Return WAPE and MAPE per category and weight, excluding categories without pairs."""
    exploded_df = scores_df.filter(F.col("pairs") > 0).select(
        "*", F.explode("wapes").alias("weight", "wape")
    )
    mape = F.col("mapes")[F.col("weight")]
    return exploded_df.select("category", "weight", "pairs", "wape", mape.alias("mape"))


def select_best_weights(
    scores_df: DataFrame, weights: Sequence[float] = WEIGHT_GRID
) -> DataFrame:
    """Return the best weight and each model's standalone WAPE per category.

    The weight is tuned and scored in-sample, so ``best_wape`` is optimistic. Use
    :func:`evaluate_out_of_sample` for a holdout estimate.
    """
    return scores_df.withColumn("best_weight", _best_weight("wapes", weights)).select(
        "category",
        "pairs",
        "best_weight",
        F.col("wapes")[F.col("best_weight")].alias("best_wape"),
        "tree_wape",
        "seasonal_wape",
        F.when(F.col("tree_days") == 0, status.NOT_FOUND)
        .when(F.col("pairs") == 0, status.NO_OVERLAP)
        .otherwise(status.OK)
        .alias("status"),
    )


def build_monthly_review(
    categories_df: DataFrame,
    daily_df: DataFrame,
    pairs_df: DataFrame,
    best_weights_df: DataFrame,
) -> DataFrame:
    """Return monthly demand per category, with the WAPE of both models and the selected blend.

    A category with neither demand nor pairs gets one row with a null month.
    """
    weights_df = categories_df.join(
        best_weights_df.select("category", "status", "best_weight"), "category", "left"
    )
    month = month_start("order_date").alias("order_month")
    grouped = pairs_df.join(weights_df, "category").groupBy("category", month)
    scores_df = grouped.agg(
        F.count("*").alias("pairs"),
        errors.wape("quantity", "tree_pred").alias("tree_wape"),
        errors.wape("quantity", "seasonal_pred").alias("seasonal_wape"),
        errors.wape("quantity", blend(F.col("best_weight"))).alias("blend_wape"),
    )
    monthly_df = monthly_means(daily_df).join(
        scores_df, ["category", "order_month"], "full"
    )
    return (
        weights_df.join(monthly_df, "category", "left")
        .select(
            *monthly_df.columns[:2], "status", "best_weight", *monthly_df.columns[2:]
        )
        .fillna({"status": status.NOT_FOUND, "observed_days": 0, "pairs": 0})
    )


def apply_best_weights(
    pairs_df: DataFrame, weights: Sequence[float] = WEIGHT_GRID
) -> DataFrame:
    """Add each category's best ``weight`` and ``blend_pred``; drop categories without a weight."""
    category_window = Window.partitionBy("category")

    def category_wape(weight: float) -> Column:
        total_abs_error = F.sum(F.abs(F.col("quantity") - blend(weight))).over(
            category_window
        )
        return F.try_divide(
            100 * total_abs_error, F.sum("quantity").over(category_window)
        )

    scores_df = pairs_df.withColumn("wapes", _weight_score_map(weights, category_wape))
    best_weight = evaluate_once(_best_weight("wapes", weights)).alias("weight")
    weighted_df = scores_df.select(*pairs_df.columns, best_weight).dropna(
        subset="weight"
    )
    return weighted_df.withColumn("blend_pred", blend(F.col("weight")))


def evaluate_out_of_sample(
    pairs_df: DataFrame, weights: Sequence[float] = WEIGHT_GRID
) -> DataFrame:
    """Tune each category's weight on its earlier pairs and evaluate it on the later ones."""
    is_test = F.col("is_test")
    train_actual = F.when(~is_test, F.col("quantity"))
    test_actual = F.when(is_test, F.col("quantity"))
    split_df = split_each_series(pairs_df)
    scores_df = split_df.groupBy("category").agg(
        F.count_if(~is_test).alias("fit_pairs"),
        F.count_if(is_test).alias("test_pairs"),
        _grid_wapes(train_actual, weights).alias("fit_wapes"),
        _grid_wapes(test_actual, weights).alias("test_wapes"),
        errors.wape(test_actual, "tree_pred").alias("tree_wape"),
        errors.wape(test_actual, "seasonal_pred").alias("seasonal_wape"),
    )
    evaluated_df = scores_df.filter(F.col("test_pairs") > 0)
    best_weights_df = evaluated_df.withColumn(
        "weight", _best_weight("fit_wapes", weights)
    )
    return best_weights_df.select(
        "category",
        "fit_pairs",
        "test_pairs",
        "weight",
        F.col("test_wapes")[F.col("weight")].alias("blend_wape"),
        "tree_wape",
        "seasonal_wape",
    )


def find_optimal_weights(
    pairs_df: DataFrame, weights: Sequence[float] = WEIGHT_GRID
) -> DataFrame:
    """Return each category's exact optimal weight in [0, 1], along with the best grid WAPE.

    A day's absolute error is ``|tree_pred - seasonal_pred| * |weight - zero_error_weight|``. The
    sum is minimized at the median of the zero-error weights, weighted by absolute forecast gap.
    """
    gap = F.col("tree_pred") - F.col("seasonal_pred")
    zero_error_weight = F.try_divide(F.col("quantity") - F.col("seasonal_pred"), gap)
    daily_weights_df = pairs_df.withColumn(
        "exact", F.least(F.greatest(zero_error_weight, F.lit(0.0)), F.lit(1.0))
    )
    cumulative_window = Window.partitionBy("category").orderBy("exact")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_median = 2 * F.sum(F.abs(gap)).over(cumulative_window) >= F.sum(
        F.abs(gap)
    ).over(full_window)
    candidates_df = daily_weights_df.withColumn(
        "candidate", F.when(reaches_median, F.col("exact"))
    )
    weighted_df = candidates_df.withColumn(
        "weight", F.min("candidate").over(full_window)
    )
    scores_df = weighted_df.groupBy("category").agg(
        F.count("*").alias("pairs"),
        F.min("weight").alias("weight"),
        errors.wape("quantity", blend(F.col("weight"))).alias("best_wape"),
        F.array_min(F.map_values(_grid_wapes(F.col("quantity"), weights))).alias(
            "grid_wape"
        ),
        F.sum("quantity").alias("demand"),
    )
    return scores_df.filter(F.col("demand") > 0).drop("demand")


def compare_models(
    blended_df: DataFrame, fixed_weight: float = FIXED_WEIGHT
) -> DataFrame:
    """Compute pooled error metrics for both models and both blends on the same rows."""
    forecasts = {
        "tree": F.col("tree_pred"),
        "seasonal": F.col("seasonal_pred"),
        "fixed_blend": blend(fixed_weight),
        "best_blend": F.col("blend_pred"),
    }
    counts = {"categories": F.count_distinct("category"), "pairs": F.count("*")}
    return blended_df.agg(side_by_side("model_name", forecasts, **counts))


def summarize_forecasts(blended_df: DataFrame) -> DataFrame:
    """Summarize demand for stock planning: mean forecast and forecast error standard deviation."""
    return blended_df.groupBy("category").agg(
        F.count("*").alias("observed_days"),
        F.avg("blend_pred").alias("mean_quantity"),
        F.stddev_samp(F.col("quantity") - F.col("blend_pred")).alias("std_quantity"),
    )


def _weight_score_map(
    weights: Sequence[float], score_fn: Callable[[float], Column]
) -> Column:
    """Build a map column from each weight to its score."""
    return F.map_from_arrays(
        F.lit([*map(float, weights)]), F.array(*map(score_fn, weights))
    )


def _grid_wapes(actual: Column, weights: Sequence[float]) -> Column:
    return _weight_score_map(weights, lambda weight: errors.wape(actual, blend(weight)))


def _best_weight(wapes_col: str, weights: Sequence[float]) -> Column:
    """Return the smallest weight tied for the lowest WAPE, or null if every WAPE is null."""
    threshold = F.array_min(F.map_values(wapes_col)) + WAPE_TOLERANCE
    sorted_weights = sorted(map(float, weights))
    return F.coalesce(
        *(F.when(F.col(wapes_col)[w] <= threshold, w) for w in sorted_weights)
    )
