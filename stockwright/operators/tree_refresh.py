"""Incrementally update a saved tree model by adding trees instead of retraining from scratch.

Each tree takes several passes over its training rows, so a refresh fits only the saved model's
residuals on recent days. The latest days are held out from training, giving an unbiased check of
whether the refreshed model should replace the saved one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.columns import double_array
from stockwright.models.boosting import DEFAULT_BOOSTING, BoostingSettings
from stockwright.models.tree_model import TreeModel
from stockwright.models.trees import prediction
from stockwright.operators import model_rows
from stockwright.operators.model_rows import DEFAULT_SCOPE, TrainingScope
from stockwright.operators.splits import get_holdout_set, split_by_date
from stockwright.operators.tree_backtests import boost_without_holdout
from stockwright.sources.filesystem import Folder
from stockwright.sources.scratch import materialize

RECENT_DAYS = 365


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. ``model`` is the refreshed model if ``is_promoted``, else the saved one.

    ``holdout`` contains the latest rows with ``saved_prediction`` and ``refreshed_prediction``.
    """

    model: TreeModel
    holdout: DataFrame
    added_trees: int
    is_promoted: bool


def refresh_trees(
    daily: DataFrame,
    saved: TreeModel,
    scope: TrainingScope = DEFAULT_SCOPE,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    recent_days: int = RECENT_DAYS,
    folder: Folder | None = None,
) -> RefreshResult:
    """Continue boosting a saved model on the earliest 80% of rows in the last ``recent_days`` days.

    Lag features still use older history. Existing trees and category codes are unchanged, and newly
    in-scope categories get the next codes. The refreshed model is promoted only if it has lower
    squared error than the saved model on the remaining 20%, so never when the holdout is empty.
    """
    if recent_days < 1:
        raise ValueError("recent_days must be positive")
    feature_indices = (node.feature_index or 0 for tree in saved.trees for node in tree)
    if max(feature_indices, default=0) >= len(scope.features):
        raise ValueError("The saved model splits on features that the scope leaves out")
    features = double_array(scope.features)
    categories = materialize(
        model_rows.build_training_category_index(daily, scope).select("category")
    )
    category_index = materialize(
        model_rows.extend_category_index(saved.dictionary, categories)
    )
    df = model_rows.training_rows(
        daily, scope, categories.join(category_index, "category")
    )
    age_days = F.datediff(daily.agg(F.max("order_date")).scalar(), "order_date")
    recent = df.filter(age_days < recent_days).withColumn(
        "start", prediction(saved.trees, features)
    )
    split = split_by_date(materialize(recent))

    fit = boost_without_holdout(
        split, scope.features, settings, folder=folder, start="start"
    )
    refreshed = TreeModel([*saved.trees, *fit.trees[1:]], category_index)

    holdout = get_holdout_set(split).drop("start")
    for name, model in {
        "saved_prediction": saved,
        "refreshed_prediction": refreshed,
    }.items():
        encoded = model_rows.encode(holdout.drop("category_code"), model.dictionary)
        holdout = encoded.withColumn(name, prediction(model.trees, features))
    holdout = materialize(holdout)
    error_reduction = _squared_error("saved_prediction") - _squared_error(
        "refreshed_prediction"
    )
    (is_promoted,) = holdout.agg(F.zeroifnull(F.sum(error_reduction)) > 0).first()
    return RefreshResult(
        refreshed if is_promoted else saved, holdout, fit.best_round, is_promoted
    )


def _squared_error(prediction_col: str) -> Column:
    return (F.col("quantity") - F.col(prediction_col)) ** 2
