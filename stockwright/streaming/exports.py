"""Aggregate daily demand from an export stream with mixed time formats and duplicate deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.dates import ISO, MONTH_FIRST, month_number
from stockwright.operators import order_lines, rollup, time_formats
from stockwright.sources.order_exports import parse_order_files
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.scratch import cached
from stockwright.sources.stored_table import AppendTable, StoredTable
from stockwright.sources.tables import read_table
from stockwright.streaming.runner import (
    DEFAULT_BATCH_COUNT,
    LiveTable,
    create_live_table,
    replay,
)

logger = logging.getLogger(__name__)

# day_first must be set explicitly, since it is indistinguishable from month_first for days 1-12.
CANDIDATE_TIME_FORMATS = (MONTH_FIRST, ISO)

# Maximum number of per-export warnings logged for a batch. The ledger records every export.
_MAX_EXPORT_WARNINGS = 20


def live_export_demand(files: DataFrame, output: OutputFolder) -> LiveTable:
    """Merge each new export (``file_name``, ``file_bytes``) into ``export_totals``.

    Exports are deduplicated on both columns. An optional ``time_format`` column sets an export's
    format. Otherwise, iso is used if it parses more timestamps than month_first, the default.
    Rejected records go to ``quarantined_records`` with a reject reason, and ``export_ledger``
    tracks record counts per delivery.
    """
    explicit_format = (
        F.col("time_format") if "time_format" in files.columns else F.lit(None)
    )
    dedup_key = F.to_json(F.array("file_name", F.sha2("file_bytes", 256)))
    exports = files.select(
        F.sha2(dedup_key, 256).alias("delivery"),
        *[
            "file_name",
            "file_bytes",
            explicit_format.cast("string").alias("time_format"),
        ],
    )
    schema_template = _validate_records(_records(exports), exports, [MONTH_FIRST])
    ledger = AppendTable(
        output, "export_ledger", _build_ledger_rows(exports, schema_template).schema
    )
    quarantine = AppendTable(output, "quarantined_records", schema_template.schema)
    totals = StoredTable(
        output,
        "export_totals",
        _aggregate_daily_totals(schema_template).schema,
        month_number("order_date"),
    )

    def process_batch(batch: DataFrame, commit_name: str) -> None:
        unprocessed = batch.dropDuplicates(["delivery"]).join(
            ledger.read(), "delivery", "left_anti"
        )
        with cached(unprocessed) as new_exports, cached(
            _records(new_exports)
        ) as records:
            with cached(_resolve_time_formats(new_exports, records)) as export_formats:
                distinct_formats = [
                    row[0]
                    for row in export_formats.select("time_format").distinct().collect()
                ]
                validated = _validate_records(
                    records, export_formats, distinct_formats or [MONTH_FIRST]
                )
                quarantine.write(order_lines.rejected(validated), commit_name)
                with cached(_aggregate_daily_totals(validated)) as daily_totals:
                    totals.merge(daily_totals, rollup.merge_totals, commit_name)
                # Commit the ledger last: a retry skips any deliveries already recorded in it.
                with cached(
                    _build_ledger_rows(export_formats, validated)
                ) as ledger_entries:
                    _warn_unparsed_exports(ledger_entries)
                    ledger.write(ledger_entries, commit_name)

    return create_live_table(exports, totals, process_batch)


def backfill_export_demand(
    files: DataFrame, output: OutputFolder, batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    """Replay a table of exports through :func:`live_export_demand`, and return daily demand."""
    totals = live_export_demand(
        replay(files, output, "exports", batches), output
    ).catch_up()
    return rollup.demand_from_totals(totals, "line_count", "delivery_count")


def stream_export_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    time_format: str = "",
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Update daily demand from a stream of exports, deduplicating repeated deliveries.

    The time format is detected per export, unless ``time_format`` sets it for all of them.
    """
    files = read_table(spark, data_dir, "order_files", "file_name", "file_bytes")
    files_with_format = files.withColumn(
        "time_format", F.lit(time_format or None).cast("string")
    )
    return backfill_export_demand(
        files_with_format, OutputFolder(spark, output_dir), batches
    )


def _records(exports: DataFrame) -> DataFrame:
    records = parse_order_files(exports.withColumnRenamed("delivery", "file_id"))
    return records.withColumnRenamed("file_id", "delivery")


def _resolve_time_formats(exports: DataFrame, records: DataFrame) -> DataFrame:
    detected_formats = time_formats.detect_time_formats(
        records, "delivery", CANDIDATE_TIME_FORMATS
    )
    joined = exports.join(
        detected_formats.withColumnRenamed("time_format", "recognised"),
        "delivery",
        "left",
    )
    resolved_format = F.coalesce("time_format", "recognised", F.lit(MONTH_FIRST))
    return joined.select("delivery", "file_name", resolved_format.alias("time_format"))


def _validate_records(
    records: DataFrame, exports: DataFrame, formats: list[str]
) -> DataFrame:
    records_with_format = records.join(
        exports.select("delivery", "file_name", "time_format"), "delivery"
    )
    parsed = time_formats.parse_by_named_format(records_with_format, formats)
    return order_lines.with_reject_reason(parsed)


def _aggregate_daily_totals(validated: DataFrame) -> DataFrame:
    accepted_lines = order_lines.accepted(validated).withColumn(
        "order_ts", F.col("order_time")
    )
    return rollup.daily_totals(
        accepted_lines, delivery_count=F.count_distinct("delivery")
    )


def _build_ledger_rows(exports: DataFrame, validated: DataFrame) -> DataFrame:
    record_counts = validated.groupBy("delivery").agg(
        F.count("*").alias("record_count"),
        F.count("order_time").alias("parsed_times"),
        F.count("reject_reason").alias("quarantined"),
    )
    export_metadata = exports.select("delivery", "file_name", "time_format")
    return export_metadata.join(record_counts, "delivery", "left").fillna(0)


def _warn_unparsed_exports(ledger_entries: DataFrame) -> None:
    unparsed = ledger_entries.filter(
        (F.col("record_count") > 0) & (F.col("parsed_times") == 0)
    )
    for entry in unparsed.take(_MAX_EXPORT_WARNINGS):
        logger.warning(
            "No order time of the export %s could be parsed as %s; its %d records are quarantined",
            *[entry.file_name, entry.time_format, entry.record_count],
        )
