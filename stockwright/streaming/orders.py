"""Streaming jobs for order files and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import sum_or_zero
from stockwright.functions.dates import MONTH_FIRST, month_number
from stockwright.operators import order_lines, rollup
from stockwright.operators.series import TOP_CATEGORIES, best_sellers
from stockwright.sources.order_exports import parse_order_files
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import cached
from stockwright.sources.stored_table import (
    DEFAULT_LAYOUT,
    AppendTable,
    StoredTable,
    TableLayout,
)
from stockwright.sources.tables import ensure_parallelism, read_table
from stockwright.streaming.runner import (
    DEFAULT_BATCH_COUNT,
    LiveTable,
    create_live_table,
    replay,
)


def live_file_ledger(
    files: DataFrame, output: OutputFolder, time_format: str = MONTH_FIRST
) -> LiveTable:
    """Validate incoming files and route records to ``accepted_records`` or ``rejected_records``.

    The returned table, ``file_ledger``, has one summary row per file, including empty files.
    """
    records = order_lines.validate_lines(parse_order_files(files))
    accepted = AppendTable(
        output, "accepted_records", order_lines.accepted(records).schema
    )
    rejected = AppendTable(
        output, "rejected_records", order_lines.rejected(records).schema
    )
    ledger = AppendTable(
        output, "file_ledger", _build_ledger_rows(files, records).schema
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        parsed = parse_order_files(ensure_parallelism(batch))
        with cached(order_lines.validate_lines(parsed, time_format)) as validated:
            order_lines.warn_if_no_valid_lines(
                validated, order_lines.accepted(validated), time_format
            )
            accepted.write(order_lines.accepted(validated), batch_name)
            rejected.write(order_lines.rejected(validated), batch_name)
            ledger.write(_build_ledger_rows(batch, validated), batch_name)

    return create_live_table(files, ledger, process_batch)


def _build_ledger_rows(files: DataFrame, validated: DataFrame) -> DataFrame:
    is_accepted = F.col("reject_reason").isNull()
    accepted_date = F.when(is_accepted, F.col("order_date"))
    file_stats = validated.groupBy("file_id").agg(
        F.count("*").alias("record_count"),
        F.count_if(is_accepted).alias("accepted"),
        F.count_if(~is_accepted).alias("rejected"),
        F.sum(F.when(is_accepted, F.col("quantity"))).alias("quantity"),
        F.min(accepted_date).alias("first_date"),
        F.max(accepted_date).alias("last_date"),
    )
    entries = files.select("file_id", "file_name").join(file_stats, "file_id", "left")
    return entries.fillna(0, ["record_count", "accepted", "rejected", "quantity"])


def live_daily_totals(
    lines: DataFrame, output: OutputFolder, time_format: str = MONTH_FIRST
) -> LiveTable:
    """Merge each batch into ``live_daily_totals``, rewriting only the affected month partitions."""
    schema = rollup.daily_totals(lines).schema
    totals = StoredTable(
        output, "live_daily_totals", schema, month_number("order_date")
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(
            rollup.daily_totals(order_lines.with_parsed_times(batch, time_format))
        ) as batch_totals:
            order_lines.warn_if_no_valid_lines(batch, batch_totals, time_format)
            totals.merge(batch_totals, rollup.merge_totals, batch_name)

    return create_live_table(lines, totals, process_batch)


def live_best_sellers(
    lines: DataFrame,
    output: OutputFolder,
    top_categories: int = TOP_CATEGORIES,
    time_format: str = MONTH_FIRST,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> LiveTable:
    """Publish ``best_sellers`` after each batch, counting only the latest version of each item.

    ``category_units`` is updated incrementally: an amendment subtracts the item's old version and
    adds the new one. Each batch touches only the id ranges of ``item_versions`` that it contains.
    """
    versions = order_lines.with_order_time(lines, time_format).select(
        "order_item_id",
        "loaded_at",
        F.when(F.col("order_time").isNotNull(), F.col("category")).alias("category"),
        "quantity",
    )
    units = _add_up(_to_unit_deltas(versions, 1), _to_unit_deltas(versions, -1))
    items = StoredTable(output, "item_versions", versions.schema, layout.by_item())
    totals = StoredTable(output, "category_units", units.schema)
    ranking = StoredTable(output, "best_sellers", best_sellers(units).schema)

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(order_lines.get_latest_versions(batch)) as incoming:
            order_lines.warn_if_no_valid_lines(
                incoming, _to_unit_deltas(incoming, 1), time_format
            )
            existing = items.read_parts_of(incoming).join(
                incoming, "order_item_id", "left_semi"
            )
            merged = order_lines.merge_versions(existing, incoming)
            # Update the totals first: computing the deltas requires the old item versions.
            totals.merge(
                _to_unit_deltas(merged, 1).unionByName(_to_unit_deltas(existing, -1)),
                _add_up,
                batch_name,
            )
            items.merge(incoming, order_lines.merge_versions, batch_name)
        ranking.write(best_sellers(totals.read(), top_categories), batch_name)

    return create_live_table(versions, ranking, process_batch)


def _to_unit_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return versions.filter(F.col("category").isNotNull()).select(
        "category",
        F.lit(sign).alias("item_count"),
        (sign * F.col("quantity")).alias("total_quantity"),
    )


def _add_up(stored: DataFrame, changes: DataFrame) -> DataFrame:
    sums = [
        sum_or_zero(column).alias(column) for column in ["item_count", "total_quantity"]
    ]
    return (
        stored.unionByName(changes)
        .groupBy("category")
        .agg(*sums)
        .filter(F.col("item_count") > 0)
    )


def stream_order_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
    time_format: str = MONTH_FIRST,
) -> DataFrame:
    """Ingest order exports as a stream and return a ledger with one summary row per file."""
    output = OutputFolder(spark, output_dir)
    files = read_table(
        spark, data_dir, "order_files", "file_id", "file_name", "file_bytes"
    )
    stream = replay(files, output, "order_files", batches)
    return live_file_ledger(stream, output, time_format).catch_up()


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
    time_format: str = MONTH_FIRST,
) -> DataFrame:
    """Incrementally update daily demand per category from a stream of order lines."""
    output = OutputFolder(spark, output_dir)
    lines = read_table(spark, data_dir, "order_lines", *rollup.LINE_COLUMNS)
    stream = replay(lines, output, "order_lines", batches)
    totals = live_daily_totals(stream, output, time_format).catch_up()
    return rollup.demand_from_totals(totals, "line_count")


def stream_top_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCH_COUNT,
    time_format: str = MONTH_FIRST,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Update the best-selling categories from a stream with duplicate and amended order lines."""
    output = OutputFolder(spark, output_dir)
    columns = ["order_item_id", "loaded_at", "category", "order_ts", "quantity"]
    lines = read_table(spark, data_dir, "order_lines", *columns)
    stream = replay(lines, output, "order_items", batches)
    return live_best_sellers(
        stream, output, time_format=time_format, layout=layout
    ).catch_up()
