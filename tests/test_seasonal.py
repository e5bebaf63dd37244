import math
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pytest import approx

from stockwright.models.seasonal_fit import fit_series
from stockwright.plans import seasonal_training
from stockwright.plans.explanations import seasonal_components
from tests.brute_force import predict_seasonal
from tests.support import (
    read_csv_folder,
    day,
    group_rows,
    collect_rows,
    load_daily_series,
    run_sql_statement,
    read_parquet_rows,
)

EPOCH = date(1970, 1, 1)


def fit_local_model(rows: list[dict]) -> dict:
    """Fit a seasonal model to the given daily rows without Spark."""
    epoch_days = np.array([(row["order_date"] - EPOCH).days for row in rows])
    model = fit_series(epoch_days, np.array([row["quantity"] for row in rows]))
    changepoints = [
        {"t_start": start, "delta": delta} for start, delta in model["changepoints"]
    ]
    return model | {"start_date": rows[0]["order_date"], "changepoints": changepoints}


def least_squares_rmse(days: np.ndarray, quantities: np.ndarray) -> float:
    periods = [7 / n for n in range(1, 4)] + [365.25 / n for n in range(1, 11)]
    angles = 2 * np.pi * days[:, None] / periods
    design = np.column_stack(
        [days**0, (days - days[0]) / 1000, np.sin(angles), np.cos(angles)]
    )
    return math.sqrt(
        np.mean((design @ np.linalg.lstsq(design, quantities)[0] - quantities) ** 2)
    )


def test_recovers_synthetic_changepoint_and_seasonality():
    t = np.arange(1096)
    signal = 60 + 0.02 * t + 0.03 * np.maximum(t - 400, 0)
    signal += 8 * np.sin(2 * np.pi * t / 7) + 12 * np.sin(2 * np.pi * t / 365.25)
    dates = [date(2020, 1, 1) + timedelta(offset) for offset in range(len(t))]
    maes = []
    for seed in range(1, 21):
        observed = np.round(signal + np.random.default_rng(seed).normal(0, 2, len(t)))
        model = fit_local_model(
            [{"order_date": d, "quantity": q} for d, q in zip(dates[:876], observed)]
        )
        maes.append(
            np.abs(
                [predict_seasonal(model, d) for d in dates[876:]] - signal[876:]
            ).mean()
        )
        assert (
            sum(
                abs(changepoint["delta"]) > 0.01
                for changepoint in model["changepoints"]
            )
            <= 8
        )
    # MAE must average under a quarter of the noise standard deviation and always stay under half.
    assert np.mean(maes) < 0.5 and max(maes) < 1


@pytest.mark.parametrize(
    "shape",
    [
        lambda t, noise: 10**6 * t,
        lambda t, noise: 10**9 + np.round(noise),
        lambda t, noise: 1000 * (t % 7),
        lambda t, noise: 10**7 * (t == t[200]),
        lambda t, noise: np.round(-40 + 9 * noise),
    ],
)
@pytest.mark.parametrize("days_open_per_year", [365, 100])
def test_long_series_rmse_is_comparable_to_least_squares(shape, days_open_per_year):
    t = np.array(
        [offset for offset in range(1500) if offset % 365 < days_open_per_year][:400]
    )
    quantities = shape(t, np.random.default_rng(2).normal(size=len(t)))
    rmse = fit_series(18000 + t, quantities)["train_rmse"]
    assert rmse <= 1e-6 + 1.02 * least_squares_rmse(18000 + t, quantities)


def forecast_next_days(
    offsets: np.ndarray, quantities: np.ndarray, horizon: int
) -> np.ndarray:
    model = fit_local_model(
        [{"order_date": day(t), "quantity": q} for t, q in zip(offsets, quantities)]
    )
    return np.array(
        [
            predict_seasonal(model, day(offsets[-1] + step + 1))
            for step in range(horizon)
        ]
    )


def test_forecasts_are_stable_for_product_sold_100_days_per_year():
    t = np.array([offset for offset in range(1195) if offset % 365 < 100])
    for seed in range(200):
        quantities = np.round(np.random.default_rng(seed).normal(50, 7, len(t)))
        assert np.abs(forecast_next_days(t, quantities, 30) - 50).max() < 15
        rmse = fit_series(18000 + t, quantities)["train_rmse"]
        assert rmse <= 1.02 * least_squares_rmse(18000 + t, quantities)


@pytest.mark.parametrize("rows", range(15, 23))
def test_forecasts_weekly_seasonality_consistently_across_history_lengths(rows):
    signal = np.resize([20, 25, 30, 35, 60, 110, 90], rows + 7)
    samples = signal[:rows] + np.random.default_rng(0).normal(0, 1, (20, rows))
    forecasts = np.array(
        [forecast_next_days(np.arange(rows), observed, 7) for observed in samples]
    )
    # A forecast without weekly seasonality would have an MAE of 29.
    assert np.abs(forecasts - signal[rows:]).mean() < 2.5


def test_fit_falls_back_to_mean_when_solver_fails():
    with patch("numpy.linalg.solve", side_effect=np.linalg.LinAlgError):
        model = fit_series(np.array([1, 2, 9]), np.array([2, 4, 6]))
    assert (model["status"], model["intercept"] * model["y_scale"], model["slope"]) == (
        "ok",
        4,
        0,
    )


def test_each_category_has_model_row_that_reproduces_train_rmse(spark, data):
    series = load_daily_series(data)
    models = collect_rows(seasonal_training.fit_seasonal_models(spark, data))
    assert sorted(model["category"] for model in models) == sorted(series)
    for model in models:
        dates = [row["order_date"] for row in series[model["category"]]]
        quantities = np.array([row["quantity"] for row in series[model["category"]]])
        if len(dates) < 2:
            assert list(model.values())[1:] == [
                len(dates),
                "insufficient_history",
                *[None] * 9,
            ]
            continue
        scaling = [dates[0], (dates[-1] - dates[0]).days, np.abs(quantities).max() or 1]
        assert list(model.values())[1:6] == [len(dates), "ok", *scaling]
        assert (len(model["weekly"]), len(model["yearly"])) == (6, 20)
        max_t_start = (dates[int(0.8 * len(dates))] - dates[0]).days / model[
            "span_days"
        ]
        assert len(model["changepoints"]) <= 25
        assert all(
            0 < changepoint["t_start"] <= max_t_start
            for changepoint in model["changepoints"]
        )
        errors = [predict_seasonal(model, ds) for ds in dates] - quantities
        assert model["train_rmse"] == approx(math.sqrt(np.mean(errors**2)), abs=1e-6)


def test_week_ahead_forecasts_next_seven_days_per_series(spark, data, output_dir):
    forecast_df = seasonal_training.seasonal_week_ahead(spark, data, output_dir)
    result = group_rows(collect_rows(forecast_df), "category")
    models = group_rows(read_parquet_rows(output_dir, "seasonal_models"), "category")
    series = {
        category: history
        for category, history in load_daily_series(data).items()
        if len(history) >= 2
    }
    assert sorted(result) == sorted(series)
    for category, history in series.items():
        next_week = [
            history[-1]["order_date"] + timedelta(step) for step in range(1, 8)
        ]
        forecasts = {row["ds"]: row["yhat"] for row in result[category]}
        assert forecasts == approx(
            {ds: max(predict_seasonal(models[category][0], ds), 0) for ds in next_week}
        )
        recent_mean = np.mean([row["quantity"] for row in history[-30:]])
        if len({row["quantity"] for row in history}) == 1:
            assert set(forecasts.values()) == {max(recent_mean, 0)}
        if len(history) >= 730:
            assert np.mean([*forecasts.values()]) == approx(recent_mean, rel=0.35)


def test_backtest_forecasts_each_holdout_from_its_own_training_rows(
    spark, data, output_dir
):
    result = collect_rows(seasonal_training.seasonal_backtest(spark, data, output_dir))
    expected = {}
    for category, history in load_daily_series(data).items():
        train_size = 4 * (len(history) - 1) // 5 + 1
        if train_size >= 2:
            model = fit_local_model(history[:train_size])
            for row in history[train_size:]:
                forecast = max(predict_seasonal(model, row["order_date"]), 0)
                expected[category, row["order_date"], row["quantity"]] = forecast
    assert {(r["category"], r["ds"], r["y"]): r["yhat"] for r in result} == approx(
        expected
    )
    assert set(read_csv_folder(output_dir, "seasonal_errors").category) == {
        key[0] for key in expected
    }


def test_each_fold_is_fitted_on_its_training_window(spark, data):
    folds_df = seasonal_training.rolling_origin_backtest(spark, data)
    result = group_rows(collect_rows(folds_df), "category", "fold")
    for category, history in load_daily_series(data).items():
        cutoffs = [(6 + fold) * (len(history) - 1) // 10 + 1 for fold in [1, 2, 3, 4]]
        for fold, (start, end) in enumerate(zip(cutoffs, cutoffs[1:]), start=1):
            if start < 2 or start == end:
                continue
            (metrics,) = result.pop((category, fold))
            model, test_rows = fit_local_model(history[:start]), history[start:end]
            actuals = np.array([row["quantity"] for row in test_rows])
            forecasts = [
                max(predict_seasonal(model, row["order_date"]), 0) for row in test_rows
            ]
            train_mean = np.mean([row["quantity"] for row in history[:start]])
            assert list(metrics.values())[2:5] == [
                history[start - 1]["order_date"],
                start,
                end - start,
            ]
            assert metrics["mae"] == approx(
                np.abs(actuals - forecasts).mean(), abs=1e-5
            )
            assert metrics["baseline_mae"] == approx(
                np.abs(actuals - train_mean).mean()
            )
    assert not result


def test_long_series_forecasts_beat_mean_baseline_in_every_fold(spark, sample_data):
    folds_df = seasonal_training.rolling_origin_backtest(spark, sample_data).filter(
        "train_rows >= 365"
    )
    for rows in group_rows(collect_rows(folds_df), "fold").values():
        total_abs_error = sum(row["mae"] * row["test_rows"] for row in rows)
        assert total_abs_error < 0.9 * sum(
            row["baseline_mae"] * row["test_rows"] for row in rows
        )


def test_components_match_additive_model_terms(spark, data):
    models = group_rows(read_parquet_rows(data, "seasonal_models"), "category")
    result = collect_rows(seasonal_components(spark, data))
    assert len(result) == len(run_sql_statement(data, "score_seasonal"))
    for row in result:
        (model,) = models[row["category"]]
        ablations = [{"weekly": [], "yearly": []}, {"yearly": []}, {}]
        expected_cumsum = [
            *(
                predict_seasonal(model | overrides, row["ds"])
                for overrides in ablations
            ),
            row["y"],
        ]
        components = [row[name] for name in ["trend", "weekly", "yearly", "remainder"]]
        assert np.allclose(np.cumsum(components), expected_cumsum, rtol=1e-9, atol=1e-6)
