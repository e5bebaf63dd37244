"""Tests for saved tree model forecasts and explanations against row-by-row reference results."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from stockwright.models import shapley, trees
from stockwright.models.tree_model import TreeModel
from stockwright.operators.attributions import with_attributions
from stockwright.operators.model_rows import FEATURES, SAME_DAY_RATES, encode
from stockwright.plans import explanations
from stockwright.plans.features import training_table
from stockwright.plans.scoring import blended_week_forecast, recursive_week_forecast
from stockwright.sources.outputs import OutputFolder
from tests import brute_force
from tests.awkward_tables import random_tree
from tests.support import (
    assert_same_rows,
    group_rows,
    collect_rows,
    load_daily_series,
    run_sql_statement,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def attributions(spark, data):
    return collect_rows(explanations.tree_attributions(spark, data))


def test_attributions_match_exact_shapley_values(data, attributions):
    model = brute_force.read_saved_trees(data)
    by_day = group_rows(attributions, "category", "order_date")
    for row in random.Random(1).sample(run_sql_statement(data, "scoring_table"), 25):
        actual = by_day[row["category"], row["order_date"]]
        expected = brute_force.exact_shapley_values(model, row)
        assert {f["feature"]: f["attribution"] for f in actual} == approx(
            expected, abs=1e-10, rel=0
        )
        assert all(f["feature_value"] == row[f["feature"]] for f in actual)


def test_attributions_and_base_value_sum_to_prediction(data, attributions):
    totals = {
        key: features[0]["base_value"]
        + sum(feature["attribution"] for feature in features)
        for key, features in group_rows(attributions, "category", "order_date").items()
    }
    scored_rows = run_sql_statement(data, "score_boosted")
    predictions = {
        (row["category"], row["order_date"]): row["prediction"] for row in scored_rows
    }
    assert len(attributions) == 12 * len(predictions)
    assert totals == approx(predictions, abs=1e-9, rel=0)


@pytest.mark.parametrize("table_budget", [shapley.MAX_TABLE_VALUES, 0])
def test_deep_tree_predictions_and_shapley_values_match_reference(
    spark, monkeypatch, table_budget
):
    monkeypatch.setattr(shapley, "MAX_TABLE_VALUES", table_budget)
    rng = random.Random(3)
    model = [
        [trees.Node(*node) for node in random_tree(rng, depth)] for depth in [0, 7, 9]
    ]
    vectors = [
        ([float(rng.choice([0, 2, 40, 60])) for _ in FEATURES],) for _ in range(3)
    ]
    scored_df = spark.createDataFrame(vectors, "x array<double>").select(
        "x",
        trees.prediction(model, F.col("x")),
        shapley.shapley_values(model, F.col("x")),
    )
    reference_trees = [[node._asdict() for node in tree] for tree in model]
    for vector, predicted, shap_values in scored_df.collect():
        row = dict(zip(FEATURES, vector))
        assert predicted == approx(brute_force.predict(reference_trees, row))
        assert shap_values == approx(
            [*brute_force.exact_shapley_values(reference_trees, row).values()],
            abs=1e-10,
            rel=0,
        )


def test_importance_ranks_mean_absolute_attributions(spark, data, attributions):
    expected = []
    for category, rows in group_rows(attributions, "category").items():
        means = {
            feature: float(np.mean([abs(row["attribution"]) for row in feature_rows]))
            for feature, feature_rows in group_rows(rows, "feature").items()
        }
        expected += [
            {
                "category": category,
                "feature": feature,
                "explained_rows": len(rows) // 12,
                "mean_abs_attribution": means[feature],
                "importance_rank": rank,
            }
            for rank, feature in enumerate(
                sorted(means, key=lambda f: (-means[f], f)), start=1
            )
        ]
    assert_same_rows(explanations.feature_importance_by_category(spark, data), expected)


def test_attribution_summary_reports_range_and_correlation_per_feature(
    spark, data, attributions
):
    by_feature = group_rows(attributions, "feature")
    summary = explanations.attribution_summary(spark, data).collect()
    assert sorted(row.feature for row in summary) == sorted(FEATURES)
    for row in summary:
        feature_values = np.array(
            [record["feature_value"] for record in by_feature[row.feature]]
        )
        shap_values = np.array(
            [record["attribution"] for record in by_feature[row.feature]]
        )
        expected = [
            len(feature_values),
            np.abs(shap_values).mean(),
            shap_values.min(),
            shap_values.max(),
        ]
        assert list(row[1:]) == approx(
            [*expected, np.corrcoef(feature_values, shap_values)[0, 1]]
        )


def test_forecast_drivers_are_top_features_of_latest_row(spark, data, attributions):
    model = brute_force.read_saved_trees(data)
    by_day = group_rows(attributions, "category", "order_date")
    expected = []
    for row in run_sql_statement(data, "latest_scoring_rows"):
        features = by_day[row["category"], row["order_date"]]
        top_features = sorted(
            features, key=lambda f: (-abs(f["attribution"]), f["feature"])
        )[:3]
        expected += [
            {
                "category": row["category"],
                "driver_rank": rank,
                "order_date": row["order_date"],
                **{
                    name: feature[name]
                    for name in ["feature", "feature_value", "attribution"]
                },
                "prediction": brute_force.predict(model, row),
            }
            for rank, feature in enumerate(top_features, start=1)
        ]
    assert_same_rows(explanations.latest_forecast_drivers(spark, data), expected)


def test_sampled_importance_approximates_full_training_set(spark, data, output_dir):
    model = TreeModel.load(spark, data)
    encoded_df = encode(
        training_table(spark, data).drop("category_code"), model.dictionary
    )
    abs_attributions = np.abs(
        [
            row["attributions"]
            for row in collect_rows(with_attributions(encoded_df, model.trees))
        ]
    )
    sample_size = min(2000, len(abs_attributions))

    result_df = explanations.explain_boosted(spark, data, output_dir)
    ranking = result_df.orderBy("importance_rank").collect()

    assert [row.importance_rank for row in ranking] == list(range(1, 13))
    assert ranking == sorted(
        ranking, key=lambda row: (-row.mean_abs_attribution, row.feature)
    )
    for row in ranking:
        values = abs_attributions[:, FEATURES.index(row.feature)]
        tolerance = (
            5 * values.std() / np.sqrt(sample_size)
            if sample_size < len(abs_attributions)
            else 0
        )
        assert row.mean_abs_attribution == approx(
            values.mean(), abs=tolerance + 1e-9, rel=0
        )
        assert row.sampled_rows == sample_size
    assert len(read_parquet_rows(output_dir, "sample_attributions")) == 12 * sample_size


def test_recursive_week_forecast_uses_predictions_as_history(spark, data):
    model = brute_force.read_saved_trees(data)
    codes = {
        row["category"]: row["category_code"]
        for row in read_parquet_rows(data, "saved_codes")
    }
    expected = []
    for category, daily_rows in load_daily_series(data).items():
        history = [record["quantity"] for record in daily_rows]
        for step in range(1, 8 if len(daily_rows) >= 30 else 0):
            date = daily_rows[-1]["order_date"] + timedelta(step)
            row = {
                "category_code": codes.get(category, -1),
                "day_of_week": date.weekday(),
                "is_weekend": date.weekday() >= 5,
                "month": date.month,
                "week_of_year": date.isocalendar().week,
                **{f"lag_{lag}": history[-lag] for lag in [1, 7, 14]},
                **{
                    f"rolling_mean_{window}": sum(history[-window:]) / window
                    for window in [7, 30]
                },
                **{
                    rate: np.nan_to_num(daily_rows[-1][rate] or 0.0)
                    for rate in SAME_DAY_RATES
                },
            }
            history.append(brute_force.predict(model, row))
            expected.append(
                dict(
                    category=category,
                    step=step,
                    forecast_date=date,
                    prediction=history[-1],
                )
            )
    assert_same_rows(recursive_week_forecast(spark, data), expected)


def test_blended_week_forecast_combines_tree_and_seasonal_predictions(spark, data):
    models = group_rows(read_parquet_rows(data, "seasonal_models"), "category")
    expected = []
    for row in collect_rows(recursive_week_forecast(spark, data)):
        for model in models.get(row["category"], []):
            tree_pred = row.pop("prediction")
            seasonal_pred = max(
                brute_force.predict_seasonal(model, row["forecast_date"]), 0.0
            )
            predictions = {"tree_pred": tree_pred, "seasonal_pred": seasonal_pred}
            expected.append(
                row
                | predictions
                | {"blend_pred": 0.2 * tree_pred + 0.8 * seasonal_pred}
            )
    assert_same_rows(blended_week_forecast(spark, data), expected)


def test_model_save_load_round_trip(spark, awkward_data, output_dir):
    model = TreeModel.load(spark, awkward_data)
    model.save(OutputFolder(spark, output_dir))
    loaded = TreeModel.load(spark, output_dir)
    assert loaded.trees == model.trees
    assert_same_rows(loaded.dictionary, model.dictionary)


def test_load_rejects_model_exceeding_max_nodes(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="at most 100 nodes"):
        TreeModel.load(spark, awkward_data)


def test_diagnostics_export_each_holdout_row_with_its_main_feature(
    spark, awkward_data, output_dir
):
    rows = collect_rows(
        explanations.holdout_diagnostics(spark, awkward_data, output_dir)
    )
    exported = group_rows(rows, "category", "order_date")
    model = brute_force.read_saved_trees(awkward_data)
    features = group_rows(
        run_sql_statement(awkward_data, "demand_features"), "category", "order_date"
    )
    scoring_rows = run_sql_statement(awkward_data, "scoring_table")
    train_end = sorted(row["order_date"] for row in scoring_rows)[
        4 * (len(scoring_rows) - 1) // 5
    ]
    holdout = [row for row in scoring_rows if row["order_date"] > train_end]
    assert len(rows) == len(exported) == len(holdout)
    for row in holdout[::5]:
        key, shap_values = (
            row["category"],
            row["order_date"],
        ), brute_force.exact_shapley_values(model, row)
        main_feature = min(
            shap_values, key=lambda name: (-abs(shap_values[name]), name)
        )
        predicted = brute_force.predict(model, row)
        actual = row["quantity"]
        abs_pct_error = 100 * abs(actual - predicted) / actual if actual else None
        expected = (
            features[key][0]
            | row
            | {"prediction": predicted, "abs_pct_error": abs_pct_error}
        )
        expected |= {
            "main_feature": main_feature,
            "main_attribution": shap_values[main_feature],
        }
        (exported_row,) = exported[key]
        assert exported_row == approx({name: expected[name] for name in exported_row})
