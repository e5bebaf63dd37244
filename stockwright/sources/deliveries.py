"""An idempotent ingestion log for delivered order line files.

A delivery is a file identified by its name and content. Ingesting it again from any folder is a
no-op. Any other file is a new delivery, and its lines count even if they duplicate earlier ones.
Cumulative exports are the exception: new files that contain every line of an earlier delivery,
without being an exact copy, restate that delivery, so only their additional lines count.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.functions.dates import month_number
from stockwright.operators.lookup import salted_lookup_join
from stockwright.sources.filesystem import Folder
from stockwright.sources.loads import row_hash, split_into_loads
from stockwright.sources.scratch import materialize
from stockwright.sources.stored_table import AppendTable, StoredTable

logger = logging.getLogger(__name__)

# Above this many new files, the file list is joined to the lines with a shuffle, not a broadcast.
MAX_BROADCAST_FILES = 200_000

_DELIVERY_DDL = "delivery struct<file_name:string, content:struct<lines:bigint, digest:decimal(38)>>"


class DeliveryLog:
    """Manages ``counted_lines``, partitioned by ``loaded_at`` month, and its ``deliveries`` ledger."""

    def __init__(self, output: Folder, line_schema: StructType):
        self._columns = line_schema.names
        log_schema = StructType([*line_schema, *StructType.fromDDL(_DELIVERY_DDL)])
        self._lines = AppendTable(
            output, "counted_lines", log_schema, month_number("loaded_at")
        )
        ledger_schema = StructType.fromDDL(f"{_DELIVERY_DDL}, counted_lines bigint")
        self._ledger = AppendTable(output, "deliveries", ledger_schema)

    def take_in(
        self, file_scan: DataFrame, loads: int, cumulative: bool = True
    ) -> None:
        """Append the new lines from a file scan to the log, to be applied in ``loads`` batches.

        If ``cumulative`` is false, files are never treated as restatements of earlier deliveries.
        """
        if file_scan.isEmpty():
            return
        metadata = file_scan.metadataColumn("_metadata")
        lines = file_scan.select(*self._columns, metadata["file_path"].alias("path"))
        incoming = materialize(_fingerprint_files(lines, self._columns))
        ingested = self.ledger()
        new_files = incoming.join(ingested, "delivery", "left_anti")
        if not (file_count := new_files.count()):
            return
        new_lines = _with_delivery(lines, new_files, file_count)
        if cumulative and self._lines.applied():
            content = F.col("delivery.content").alias("content")
            unmatched_deliveries = ingested.select("*", content).join(
                incoming.select(content), "content", "left_anti"
            )
            new_lines = self._without_restated(new_lines, unmatched_deliveries)
        self._lines.write(
            new_lines, f"intake-{len(self._lines.applied()) + 1}-in-{loads}"
        )

    def ledger(self) -> DataFrame:
        """Update the ledger and return the line count of each ``delivery`` that added lines."""
        for name, lines in self._lines.changes_not_in(self._ledger):
            counts = lines.groupBy("delivery").agg(F.count("*").alias("counted_lines"))
            self._ledger.write(counts, name)
        return self._ledger.read()

    def loads_not_in(self, table: StoredTable) -> Iterator[tuple[str, DataFrame]]:
        """Yield the name and lines of each load pending for ``table``, in ``loaded_at`` order.

        The last load of an ingestion takes the ingestion's name, so applying it marks all as done.
        """
        for ingestion_name, lines in self._lines.changes_not_in(table):
            loads = split_into_loads(lines, int(ingestion_name.rpartition("-")[2]))
            for number, load in enumerate(loads, start=1):
                name = (
                    ingestion_name
                    if number == len(loads)
                    else f"{ingestion_name}-load-{number}"
                )
                if name not in table.applied():
                    yield name, load.lines

    def _without_restated(
        self, new_lines: DataFrame, prior_deliveries: DataFrame
    ) -> DataFrame:
        """Subtract the lines of each prior delivery that is fully contained in ``new_lines``."""
        if prior_deliveries.isEmpty():
            return new_lines
        line = F.struct(*self._columns).alias("line")
        copies = F.count("*").alias("copies")
        incoming_counts = new_lines.groupBy(line, "delivery").agg(copies)
        logged_counts = (
            self._lines.read_parts_of(new_lines).groupBy(line, "delivery").agg(copies)
        )
        incoming_totals = incoming_counts.groupBy("line").agg(
            F.sum("copies").alias("available")
        )
        overlap = materialize(logged_counts.join(incoming_totals, "line"))
        matched_counts = overlap.groupBy("delivery").agg(
            F.sum(F.least("copies", "available")).alias("counted_lines")
        )
        restated = materialize(
            matched_counts.join(
                prior_deliveries, ["delivery", "counted_lines"], "left_semi"
            )
        )
        if restated.isEmpty():
            return new_lines
        logger.warning(
            "The new files restate %d earlier deliveries, whose %d lines are not counted again",
            *restated.agg(F.count("*"), F.sum("counted_lines")).first(),
        )
        duplicates = overlap.join(restated, "delivery", "left_semi").groupBy("line")
        running_total = F.sum("copies").over(
            Window.partitionBy("line").orderBy("delivery")
        )
        remaining = incoming_counts.join(
            duplicates.agg(F.sum("copies").alias("repeats")), "line", "left"
        ).select(
            "line",
            "delivery",
            F.least("copies", running_total - F.zeroifnull("repeats")).alias("copies"),
        )
        copy_index = F.explode(F.sequence(F.lit(1), "copies"))
        return remaining.filter(F.col("copies") > 0).select(
            "line.*", "delivery", copy_index
        )


def _fingerprint_files(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Return each file's ``path`` and ``delivery`` fingerprint. The digest ignores line order."""
    digest = F.sum(row_hash(lines, columns).cast("decimal(38)")).alias("digest")
    content = F.struct(F.count("*").alias("lines"), digest).alias("content")
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    return lines.groupBy("path").agg(F.struct(file_name, content).alias("delivery"))


def _with_delivery(lines: DataFrame, files: DataFrame, file_count: int) -> DataFrame:
    if file_count <= MAX_BROADCAST_FILES:
        return lines.join(F.broadcast(files), "path")
    counts = files.select("path", F.col("delivery.content.lines").alias("count"))
    joined = salted_lookup_join(
        lines, files, ["path"], F.spark_partition_id(), key_counts=counts
    )
    return joined.dropna(subset="delivery")
