"""Schemas of the jobs' input tables."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Schema = dict[str, str]

TREE_NODES_TYPE = (
    "array<struct<feature_index:int,threshold:double,left_child:int,right_child:int,"
    "leaf_value:double,cover:bigint>>"
)

TABLE_SCHEMAS: dict[str, Schema] = {
    "order_lines": {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "order_ts": "string",
        "category": "string",
        "product_id": "bigint",
        "market": "string",
        "quantity": "bigint",
        "sales": "double",
        "discount_rate": "double",
        "late_delivery_risk": "int",
        "buyer_note": "string",
        "loaded_at": "timestamp_ntz",
    },
    "order_files": {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "demand_history": {
        "category": "string",
        "order_date": "date",
        "quantity": "bigint",
        "sales": "double",
        "avg_discount_rate": "double",
        "late_delivery_risk": "double",
    },
    "tree_forecasts": {
        "category": "string",
        "order_date": "date",
        "quantity": "bigint",
        "tree_pred": "double",
    },
    "seasonal_forecasts": {"category": "string", "ds": "date", "yhat": "double"},
    "boosted_trees": {"tree_id": "bigint", "nodes": TREE_NODES_TYPE},
    "saved_codes": {"category": "string", "category_code": "int"},
    "seasonal_models": {
        "category": "string",
        "start_date": "date",
        "span_days": "int",
        "y_scale": "double",
        "intercept": "double",
        "slope": "double",
        "changepoints": "array<struct<t_start:double,delta:double>>",
        "weekly": "array<double>",
        "yearly": "array<double>",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "category": "string",
        "horizon_days": "int",
    },
    "plan_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "category": "string",
        "lead_time_days": "int",
        "service_level": "double",
        "order_cost": "double",
        "holding_cost_per_unit": "double",
    },
    "lineitem": {"l_orderkey": "bigint", "l_partkey": "bigint", "l_quantity": "double"},
    "orders": {"o_orderkey": "bigint", "o_orderdate": "timestamp_ntz"},
    "part": {"p_partkey": "bigint", "p_brand": "string"},
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers and Arrow functions."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}" for name, data_type in schema.items()
    )


def arrow_schema(schema: Schema) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(schema)))


def require_columns(
    source: str, available: Iterable[str], required: Iterable[str]
) -> None:
    """Raise a ValueError naming the source and its missing required columns, if there are any."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise ValueError(f"{source} lacks the needed columns: {', '.join(missing)}")
