"""Slow, obvious versions of what the jobs compute, one row at a time."""

import csv
import io
import math
import re
from datetime import date, datetime
from itertools import combinations

from stockwright.operators.model_rows import FEATURES
from tests.support import read_parquet_rows


def read_saved_trees(folder: str) -> list[list[dict]]:
    rows = sorted(
        read_parquet_rows(folder, "boosted_trees"), key=lambda row: row["tree_id"]
    )
    return [row["nodes"] for row in rows]


def find_leaf_index(tree: list[dict], row: dict) -> int:
    position = 0
    while tree[position]["leaf_value"] is None:
        position = _next_child_index(tree[position], row)
    return position


def predict(trees: list[list[dict]], row: dict) -> float:
    return sum(tree[find_leaf_index(tree, row)]["leaf_value"] for tree in trees)


def _next_child_index(node: dict, row: dict) -> int:
    goes_left = row[FEATURES[node["feature_index"]]] <= node["threshold"]
    return node["left_child" if goes_left else "right_child"]


def tree_expected_value(
    tree: list[dict], row: dict, known: frozenset[int], position: int = 0
) -> float:
    """A tree's expected value when only some features of the row are known."""
    node = tree[position]
    if node["leaf_value"] is not None:
        return node["leaf_value"]
    if node["feature_index"] in known:
        return tree_expected_value(tree, row, known, _next_child_index(node, row))
    children = [node["left_child"], node["right_child"]]
    return (
        sum(
            tree[c]["cover"] * tree_expected_value(tree, row, known, c)
            for c in children
        )
        / node["cover"]
    )


def exact_shapley_values(trees: list[list[dict]], row: dict) -> dict[str, float]:
    """Shapley values by their definition, over all coalitions of the features each tree uses."""
    values = dict.fromkeys(FEATURES, 0.0)
    for tree in trees:
        players = {node["feature_index"] for node in tree} - {None}
        sizes = range(len(players) + 1)
        coalitions = [
            frozenset(some) for size in sizes for some in combinations(players, size)
        ]
        worths = {known: tree_expected_value(tree, row, known) for known in coalitions}
        for known in coalitions:
            for player in players - known:
                orderings = len(players) * math.comb(len(players) - 1, len(known))
                values[FEATURES[player]] += (
                    worths[known | {player}] - worths[known]
                ) / orderings
    return values


def predict_seasonal(model: dict, day: date) -> float:
    time = (day - model["start_date"]).days / model["span_days"]
    total = model["intercept"] + model["slope"] * time
    total += sum(
        c["delta"] * max(time - c["t_start"], 0) for c in model["changepoints"]
    )
    for name, period in [("weekly", 7), ("yearly", 365.25)]:
        for index, coefficient in enumerate(model[name]):
            angle = (
                2 * math.pi * (index // 2 + 1) * (day - date(1970, 1, 1)).days / period
            )
            total += coefficient * (math.cos(angle) if index % 2 else math.sin(angle))
    return model["y_scale"] * total


def order_time(text: str | None) -> datetime | None:
    parts = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?):(\d\d)", text or "", re.ASCII
    )
    if parts is None:
        return None
    month, day, year, hour, minute = map(int, parts.groups())
    try:
        return datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def parse_export_lines(content: bytes | None) -> list[dict]:
    """The order lines of one export, by Python's own CSV reader."""

    def whole(text: str | None, bits: int) -> int | None:
        is_valid = (
            re.fullmatch(r"-?[0-9]+", text or "") and -(2**bits) <= int(text) < 2**bits
        )
        return int(text) if is_valid else None

    def decimal(text: str | None) -> float | None:
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") else None

    return [
        {
            "category": record["Category Name"] or None,
            "order_ts": record["order date (DateOrders)"] or None,
            "quantity": whole(record["Order Item Quantity"], 63),
            "sales": decimal(record["Sales"]),
            "discount_rate": decimal(record["Order Item Discount Rate"]),
            "late_delivery_risk": whole(record["Late_delivery_risk"], 31),
        }
        for record in csv.DictReader(
            io.StringIO((content or b"").decode("latin-1"), newline="")
        )
    ]
