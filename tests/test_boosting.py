import math
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx
from stockwright.models.tree_model import TreeModel
from stockwright.operators.model_rows import FEATURES
from stockwright.plans.explanations import fitted_model_attributions
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.tables import read_table
from tests.support import day, run_sql_statement, wape


def make_synthetic_rows(signal_strength: float) -> list[dict]:
    """Generate rows whose quantity depends on the first two of three features."""
    rng = np.random.default_rng(5)
    return [
        {
            "category": "a",
            "order_date": day(index),
            "quantity": int(
                50 + signal_strength * (3 * x[0] + 9 * (x[1] > 4)) + rng.normal(0, 3)
            ),
            "is_test": index >= 400,
            **dict(zip(FEATURES, x)),
        }
        for index, x in enumerate(rng.integers(0, 9, (500, 3)).tolist())
    ]


def split_model_rows(data_dir: str) -> tuple[list[dict], list[dict]]:
    train_end = run_sql_statement(data_dir, "chronological_split")[0]["train_end"]
    rows = sorted(run_sql_statement(data_dir, "training_table"), key=key_of)
    return [r for r in rows if r["order_date"] <= train_end], [
        r for r in rows if r["order_date"] > train_end
    ]


def key_of(row: dict) -> tuple:
    return row["category"], row["order_date"]


def test_load_rejects_partially_saved_model(spark, awkward_data, output_dir):
    model = TreeModel.load(spark, awkward_data)
    output = OutputFolder(spark, output_dir)
    model.save(output)
    assert TreeModel.load(spark, output_dir).trees == model.trees

    def write_codes_only(name, df):
        return (
            OutputFolder.write_table(output, name, df)
            if name == "saved_codes"
            else None
        )

    with patch.object(output, "write_table", write_codes_only):
        model.save(output)
    with pytest.raises(ValueError, match="different models"):
        TreeModel.load(spark, output_dir)
