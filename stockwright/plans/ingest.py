"""Ingestion jobs that turn raw orders into the daily demand table used by downstream jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import MONTH_FIRST, month_start
from stockwright.operators import order_lines, profiles, time_formats
from stockwright.operators.rollup import DAY_KEYS, LINE_COLUMNS, roll_up
from stockwright.sources.order_exports import (
    DEFAULT_EXPORT_FORMAT,
    ExportFormat,
    parse_order_files,
    parse_raw_records,
)
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import cached
from stockwright.sources.series_tables import write_bucketed_series
from stockwright.sources.tables import ensure_parallelism, read_table, read_all_columns

logger = logging.getLogger(__name__)


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw Latin-1 order exports into typed order lines."""
    files = read_table(spark, data_dir, "order_files", "file_id", "file_bytes")
    return parse_order_files(ensure_parallelism(files))


def raw_export_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, count: int = 5
) -> DataFrame:
    """Profile each raw export column: missing and distinct counts, numeric and timestamp ranges.

    Writes ``export_profile``, plus the first ``count`` full records to ``export_preview``.
    """
    files = read_table(spark, data_dir, "order_files", "file_id", "file_bytes")
    records = parse_raw_records(ensure_parallelism(files))
    output = OutputFolder(spark, output_dir)
    profile = output.write_table("export_profile", profiles.column_profiles(records))
    n_records, n_columns = profile.agg(F.max("record_count"), F.count("*")).first()
    logger.info("The exports have %d records of %d columns", n_records or 0, n_columns)
    preview = (
        records.filter(F.col("record_no") > 0)
        .orderBy("file_id", "record_no")
        .limit(count)
    )
    for record in output.write_table("export_preview", preview).collect():
        logger.info("%.1000s", list(zip(record.header, record.fields)))
    return profile


def order_files_to_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    time_format: str = MONTH_FIRST,
) -> DataFrame:
    """Aggregate raw order exports into the daily demand CSV.

    Writes ``daily_demand.csv``. Invalid records go to ``rejected_records`` with a reject reason.
    """
    output = OutputFolder(spark, output_dir)
    with cached(
        order_lines.validate_lines(read_order_files(spark, data_dir), time_format)
    ) as validated:
        output.write_table("rejected_records", order_lines.rejected(validated))
        accepted = order_lines.accepted(validated).withColumn(
            "order_ts", F.col("order_time")
        )
        return output.write_csv(
            "daily_demand", _with_weekday(roll_up(accepted)).orderBy(*DAY_KEYS)
        )


def parse_order_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
    strict: bool = False,
) -> DataFrame:
    """Parse order timestamps and derive the order date and month.

    Writes lines with malformed timestamps to ``malformed_times``. If there are any and ``strict``
    is set, raises ``ValueError`` after the write.
    """
    columns = ["order_item_id", "category", "order_ts"]
    lines = read_table(spark, data_dir, "order_lines", *columns, export=export)
    validated = order_lines.validate_lines(lines, export.time_format)
    malformed = OutputFolder(spark, output_dir).write_table(
        "malformed_times", validated.filter(F.col("reject_reason") == "malformed_time")
    )
    if strict and (line := malformed.first()):
        raise ValueError(
            f"Order item {line.order_item_id} has a malformed time: {line.order_ts!r}"
        )
    return validated.dropna(subset="order_time").select(
        "order_item_id",
        "category",
        "order_time",
        "order_date",
        month_start("order_date").alias("order_month"),
    )


def order_time_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    time_format: str = "",
) -> DataFrame:
    """Detect each monthly export's timestamp format and aggregate all exports into daily demand.

    Writes ``daily_demand`` and ``malformed_times``. If given, ``time_format`` overrides detection
    for all exports.
    """
    lines = read_table(spark, data_dir, "order_lines", *LINE_COLUMNS, "loaded_at")
    return roll_up_exports(lines, OutputFolder(spark, output_dir), time_format)


def roll_up_exports(
    lines: DataFrame, output: OutputFolder, time_format: str = ""
) -> DataFrame:
    """Process ``lines`` as in :func:`order_time_formats` and return a per-export parsing report."""
    exports = lines.withColumn(
        "export_month", month_start(F.col("loaded_at").cast("date"))
    )
    with cached(
        time_formats.parse_by_export(exports, "export_month", time_format)
    ) as parsed:
        output.write_table("malformed_times", time_formats.malformed_lines(parsed))
        daily = roll_up(parsed.withColumn("order_ts", F.col("order_time")))
        output.write_table("daily_demand", _with_weekday(daily))
        report = time_formats.parsing_report(parsed, "export_month")
        report = output.write_table("time_formats", report)
    for row in report.filter(F.col("parsed_lines") == 0).collect():
        logger.warning(
            "No order time of the export of %s could be parsed", row.export_month
        )
    return report


def order_line_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Validate order lines and count the failures by type.

    Writes each line to either ``accepted_lines`` or, with a reject reason, ``rejected_lines``.
    """
    required_columns = ["order_item_id", *LINE_COLUMNS]
    lines = read_all_columns(
        spark, data_dir, "order_lines", *required_columns, export=export
    )
    output = OutputFolder(spark, output_dir)
    validated = order_lines.validate_lines(lines, export.time_format)
    accepted = output.write_table("accepted_lines", order_lines.accepted(validated))
    rejected = output.write_table("rejected_lines", order_lines.rejected(validated))
    written = accepted.unionByName(rejected, allowMissingColumns=True)
    if written.count() != lines.count():
        raise RuntimeError("Accepted and rejected lines do not add up to the input")
    return order_lines.count_validation_failures(written)


def daily_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
    buckets: int | None = None,
) -> DataFrame:
    """Aggregate order lines into one daily demand series per category.

    Writes ``daily_demand``. Redelivered lines are not deduplicated. If ``buckets`` is set, the
    table is bucketed by category so that downstream jobs avoid a shuffle.
    """
    lines = read_table(spark, data_dir, "order_lines", *LINE_COLUMNS, export=export)
    daily = _with_weekday(
        roll_up(order_lines.with_parsed_times(lines, export.time_format))
    )
    output = OutputFolder(spark, output_dir)
    if buckets:
        daily = write_bucketed_series(output, "daily_demand", daily, buckets)
    else:
        daily = output.write_table("daily_demand", daily)
    order_lines.warn_if_no_valid_lines(lines, daily, export.time_format)
    return daily


def daily_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the daily table as sorted CSV and read it back losslessly.

    Writes ``daily_export.csv``.
    """
    history = read_table(spark, data_dir, "demand_history")
    return OutputFolder(spark, output_dir).write_csv(
        "daily_export", history.orderBy(*DAY_KEYS)
    )


def _with_weekday(daily: DataFrame) -> DataFrame:
    return daily.withColumn("day_of_week", F.weekday("order_date"))
