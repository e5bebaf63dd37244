from pathlib import Path

import pytest

from stockwright.catalog import all_jobs
from stockwright.cli import build_parser, main
from stockwright.functions.stock import StockPolicy
from stockwright.plans import end_to_end
from stockwright.plans.inventory import inventory_plan
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    group_rows,
    collect_rows,
    run_sql_statement,
    read_parquet_rows,
    wape,
)


def test_ensemble_blends_holdout_forecasts_and_outperforms_rolling_mean(
    spark, sample_data, output_dir
):
    blended = collect_rows(end_to_end.ensemble_backtest(spark, sample_data, output_dir))
    tree_forecasts = read_csv_folder(output_dir, "tree_forecasts")
    tree_forecasts["order_date"] = tree_forecasts.order_date.astype(
        "datetime64[s]"
    ).dt.date
    tree_forecasts.to_parquet(Path(output_dir) / "tree_forecasts.parquet")
    assert_same_rows(blended, run_sql_statement(output_dir, "blended_forecast"))

    features = group_rows(
        run_sql_statement(sample_data, "training_table"), "category", "order_date"
    )
    baseline = [
        features[row["category"], row["order_date"]][0]["rolling_mean_30"]
        for row in blended
    ]
    actuals = [row["quantity"] for row in blended]
    assert wape(actuals, [row["blend_pred"] for row in blended]) < 0.8 * wape(
        actuals, baseline
    )


def test_full_run_rejects_output_dir_with_existing_demand_history(spark, awkward_data):
    with pytest.raises(ValueError, match="demand_history"):
        end_to_end.full_run_from_orders(spark, awkward_data, awkward_data)


def test_cli_builds_inventory_plan_from_csv_exports(
    spark, sample_data, tmp_path, capsys
):
    exports = [
        file["file_bytes"] for file in read_parquet_rows(sample_data, "order_files")
    ]
    (tmp_path / "order_lines.csv").mkdir()
    for index, content in enumerate(filter(None, exports)):
        (tmp_path / "order_lines.csv" / f"{index}.csv").write_bytes(content)
    path_args = ["--data", str(tmp_path), "--output", str(tmp_path)]

    main(["daily_demand", *path_args])
    main(
        [
            "inventory_plan",
            *path_args,
            "--lead-time-days",
            "3",
            "--service-level",
            "0.99",
        ]
    )

    expected_demand_df = all_jobs()["order_files_to_daily_demand"](spark, sample_data)
    assert_same_rows(read_parquet_rows(tmp_path, "daily_demand"), expected_demand_df)
    expected_plan_df = inventory_plan(spark, str(tmp_path), policy=StockPolicy(3, 0.99))
    assert_same_rows(
        read_parquet_rows(tmp_path / "results", "inventory_plan"), expected_plan_df
    )
    assert "reorder_point" in capsys.readouterr().out


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    usage = build_parser().format_help()
    assert [
        name for name in all_jobs() if f"`{name}`" not in readme or name not in usage
    ] == []
