"""Validation, cleaning and deduplication of order lines before aggregation."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.columns import (
    evaluate_once,
    is_missing,
    explode_alternatives,
    sum_or_zero,
)
from stockwright.functions.dates import MONTH_FIRST, parse_order_time
from stockwright.operators.lookup import salted_lookup_join
from stockwright.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Maximum number of item ids to broadcast. Larger sets use a shuffle join.
MAX_BROADCAST_ITEMS = 2_000_000


def with_order_time(lines_df: DataFrame, time_format: str = MONTH_FIRST) -> DataFrame:
    """Add ``order_time`` and ``order_date``, null where ``order_ts`` is not a valid timestamp.

    A non-string ``order_ts`` is treated as already parsed.
    """
    if dict(lines_df.dtypes)["order_ts"] == "string":
        order_time = evaluate_once(parse_order_time("order_ts", time_format))
    else:
        order_time = F.col("order_ts").cast("timestamp_ntz")
    parsed_df = lines_df.withColumn("order_time", order_time)
    return parsed_df.withColumn("order_date", F.col("order_time").cast("date"))


def with_parsed_times(lines_df: DataFrame, time_format: str) -> DataFrame:
    """Convert ``order_ts`` to a timestamp, so downstream steps do not need its format."""
    parsed_df = with_order_time(lines_df, time_format)
    return parsed_df.withColumn("order_ts", F.col("order_time")).drop(
        "order_time", "order_date"
    )


def filter_valid_lines(lines_df: DataFrame, *keys: str) -> DataFrame:
    """Keep lines with a valid timestamp and no nulls in the key columns."""
    for key in keys:
        lines_df = lines_df.filter(F.col(key).isNotNull())
    return with_order_time(lines_df).filter(F.col("order_time").isNotNull())


def _rejection_rules() -> dict[str, Column]:
    is_time_missing = F.coalesce("order_ts", F.lit("")) == ""
    return {
        "missing_time": is_time_missing,
        "malformed_time": ~is_time_missing & F.col("order_time").isNull(),
        "missing_category": F.col("category").isNull(),
    }


def _warning_rules() -> dict[str, Column]:
    late_flag = F.col("late_delivery_risk")
    return {
        "missing_quantity": F.col("quantity").isNull(),
        "nonpositive_quantity": F.col("quantity") <= 0,
        "missing_sales": is_missing("sales"),
        "missing_discount": is_missing("discount_rate"),
        "bad_late_flag": late_flag.isNull() | ~late_flag.isin(0, 1),
    }


def validate_lines(lines_df: DataFrame, time_format: str = MONTH_FIRST) -> DataFrame:
    """Add the order time and ``reject_reason``: the first rejection rule a line fails, or null."""
    return with_reject_reason(with_order_time(lines_df, time_format))


def with_reject_reason(parsed_df: DataFrame) -> DataFrame:
    reasons = [
        F.when(condition, reason) for reason, condition in _rejection_rules().items()
    ]
    return parsed_df.withColumn("reject_reason", F.coalesce(*reasons))


def warn_if_no_valid_lines(
    lines_df: DataFrame, result_df: DataFrame, time_format: str
) -> None:
    """Warn if non-empty input produced no rows, which usually indicates the wrong time format."""
    if result_df.isEmpty() and not lines_df.isEmpty():
        logger.warning(
            "No order line has a category and a time in the format %s", time_format
        )


def accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reject_reason").isNotNull())


def count_validation_failures(validated_df: DataFrame) -> DataFrame:
    """Return one row per check, with its failure count and whether a failure rejects the line."""
    rejection_rules = _rejection_rules()
    checks = {**rejection_rules, **_warning_rules()}
    failures_df = validated_df.agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    # Aggregate separately so that the distinct count shuffles only the ids.
    item_count_df = validated_df.agg(F.count_distinct("order_item_id").alias("items"))
    combined_df = failures_df.unionByName(item_count_df, allowMissingColumns=True)
    counts_df = combined_df.agg(
        *(F.max(name).alias(name) for name in combined_df.columns)
    )
    report = {
        name: {
            "failed_rows": F.col(name),
            "total_rows": F.col("total_rows"),
            "rejects": F.lit(name in rejection_rules),
        }
        for name in [*checks, "repeated_item"]
    }
    counts_df = counts_df.withColumn(
        "repeated_item", F.col("total_rows") - F.col("items")
    )
    return counts_df.select(explode_alternatives("check_name", report))


def get_latest_versions(
    lines_df: DataFrame, item_slice: Column | None = None
) -> DataFrame:
    """Return the last loaded row per order item. Each task deduplicates before the shuffle.

    If given ``item_slice``, a bucket expression on the item id, lines are repartitioned by it
    instead and sorted only after the shuffle. Each bucket is output by one task, in item id order.
    """
    return (
        _with_version_rank(lines_df, item_slice).filter(F.col("_age") == 1).drop("_age")
    )


def merge_versions(
    stored: DataFrame, delivered: DataFrame, item_slice: Column | None = None
) -> DataFrame:
    """Upsert ``delivered`` into ``stored``, keeping each item's latest version from either side."""
    return get_latest_versions(stored.unionByName(delivered), item_slice)


def compute_version_changes(
    stored: DataFrame, delivered: DataFrame, item_slice: Column | None = None
) -> DataFrame:
    """Return newly current versions, plus the ones they supersede flagged as ``is_withdrawn``."""
    incoming_df = delivered.withColumn("is_withdrawn", F.lit(False))
    combined_df = incoming_df.unionByName(
        stored.withColumn("is_withdrawn", F.lit(True))
    )
    # Break ties in favor of the stored version, so redelivering a line is idempotent.
    ranked_df = _with_version_rank(combined_df, item_slice, F.desc("is_withdrawn"))
    return ranked_df.filter((F.col("_age") == 1) != F.col("is_withdrawn")).drop("_age")


def find_redelivered_versions(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the stored versions that ``delivered`` may supersede, matching on item id only."""
    if stored.isEmpty():
        return stored
    matched_ids_df = stored.select(_item()).join(
        delivered.select(_item()), "_item", "left_semi"
    )
    return stored.join(
        _broadcast_if_small(materialize(matched_ids_df)),
        _item_join_condition(),
        "left_semi",
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of :func:`compute_version_changes`. Only updated items need merging."""
    updated_ids_df = _broadcast_if_small(changes.filter("is_withdrawn").select(_item()))
    incoming_df = changes.filter(~F.col("is_withdrawn")).select(*stored.columns)
    single_version_df = stored.unionByName(incoming_df).join(
        updated_ids_df, _item_join_condition(), "left_anti"
    )
    conflicting_dfs = (
        df.join(updated_ids_df, _item_join_condition(), "left_semi")
        for df in [stored, incoming_df]
    )
    return single_version_df.unionByName(merge_versions(*conflicting_dfs))


def _with_version_rank(
    lines_df: DataFrame, item_slice: Column | None, *tiebreakers: Column
) -> DataFrame:
    """Rank each item's versions in ``_age``, starting at 1 for the latest."""
    recency_window = Window.orderBy(F.desc("loaded_at"), *tiebreakers)
    if item_slice is None:
        item_window = recency_window.partitionBy("order_item_id")
        return lines_df.withColumn("_age", F.row_number().over(item_window))
    partitioned_df = lines_df.withColumn("_slice", item_slice).repartition("_slice")
    item_window = recency_window.partitionBy("_slice", "order_item_id")
    return partitioned_df.withColumn("_age", F.row_number().over(item_window)).drop(
        "_slice"
    )


def _item() -> Column:
    """Return a null-safe join key. Null ids collide with item 0, but no rows are lost."""
    return F.zeroifnull("order_item_id").alias("_item")


def _item_join_condition() -> Column:
    return F.zeroifnull("order_item_id") == F.col("_item")


def _broadcast_if_small(item_ids_df: DataFrame) -> DataFrame:
    return (
        F.broadcast(item_ids_df)
        if item_ids_df.count() <= MAX_BROADCAST_ITEMS
        else item_ids_df
    )


def measure_redelivery_impact(lines_df: DataFrame) -> DataFrame:
    """Compare each category's line count and quantity before and after deduplication."""
    delivered_df = lines_df.withColumn("is_current", F.lit(False))
    combined_df = delivered_df.unionByName(
        get_latest_versions(lines_df).withColumn("is_current", F.lit(True))
    )
    is_current = F.col("is_current")
    quantity = F.col("quantity")
    grouped = filter_valid_lines(combined_df, "category").groupBy("category")
    totals_df = grouped.agg(
        F.count_if(~is_current).alias("delivered_lines"),
        F.count_if(is_current).alias("current_items"),
        sum_or_zero(F.when(~is_current, quantity)).alias("delivered_quantity"),
        sum_or_zero(F.when(is_current, quantity)).alias("current_quantity"),
    )
    excess_quantity = F.col("delivered_quantity") - F.col("current_quantity")
    return totals_df.withColumn(
        "inflation_pct", 100 * F.try_divide(excess_quantity, "current_quantity")
    )


def build_brand_order_lines(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame
) -> DataFrame:
    """Build order lines from normalized order tables, using each part's brand as the category.

    Lines without a brand or an order date are dropped. Hot part and order keys are salted by source
    partition id, so even identical rows are spread across buckets.
    """
    # try_cast alone would accept exactly 2**63 and clamp it to the maximum bigint.
    quantity = F.when(
        F.col("l_quantity") < 2.0**63, F.col("l_quantity").try_cast("bigint")
    )
    brands_df = part.select(
        F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("category")
    )
    order_times_df = orders.select(
        F.col("o_orderkey").alias("l_orderkey"), F.col("o_orderdate").alias("order_ts")
    )
    valid_df = lineitem.dropna(subset=["l_partkey", "l_orderkey"])
    enriched_df = valid_df.withColumn("lot", F.spark_partition_id())
    for key, lookup_df in [("l_partkey", brands_df), ("l_orderkey", order_times_df)]:
        enriched_df = salted_lookup_join(
            enriched_df,
            lookup_df,
            [key],
            "lot",
            key_counts=valid_df.groupBy(key).count(),
        )
    lines_df = enriched_df.select("category", "order_ts", quantity.alias("quantity"))
    return lines_df.dropna(subset=["category", "order_ts"])
