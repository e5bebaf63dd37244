"""Helpers for writing streams to stored tables and replaying tables as streams."""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stockwright.sources.loads import content_digest
from stockwright.sources.outputs import OutputFolder
from stockwright.sources.partitioned import write_unsorted
from stockwright.sources.scratch import cached
from stockwright.sources.stored_table import StoredTable

DEFAULT_BATCH_COUNT = 3

# Callback taking a micro-batch and its name. The name is stable when a restart retries the batch.
ApplyBatch = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class LiveTable:
    """A stored table and its stream writer. Call ``writer.start()`` to run continuously."""

    table: StoredTable
    writer: DataStreamWriter

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table's contents."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.table.read()


def create_live_table(
    stream: DataFrame,
    table: StoredTable,
    process_batch: ApplyBatch,
    state_mode: str | None = None,
) -> LiveTable:
    """Create a live table updated by ``process_batch``, with its checkpoint next to the table.

    ``state_mode`` is the output mode of a stream that uses Spark's state store.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, f"batch-{batch_id}")

    def run_stateful_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark commits state when a batch is fully consumed. That must happen exactly once, even
        # if the batch has already been written to the table.
        with cached(batch, eager=True):
            run_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(
        run_stateful_batch if state_mode else run_batch
    )
    writer = writer.outputMode(state_mode or "append")
    return LiveTable(
        table, writer.option("checkpointLocation", f"{table.path}.progress")
    )


def replay(df: DataFrame, output: OutputFolder, name: str, batches: int) -> DataFrame:
    """Replay a table as a stream of roughly ``batches`` unordered micro-batches, for backfills.

    Each row is staged to a file once, so a restarted job sees the files it has already read and a
    later run picks up only new rows. Raises ValueError if staged rows were changed or removed
    in the source.
    """
    landing_dir = f"{name}.replay"
    if (new_rows := _find_unstaged_rows(df, output, landing_dir)) is not None:
        load_id = uuid.uuid4().hex
        bucketed = new_rows.withColumn(
            "hand", F.monotonically_increasing_id() % batches
        )
        write_unsorted(bucketed, "hand", output.path_of(f"{name}.dealing/{load_id}"))
        output.move(f"{name}.dealing/{load_id}", f"{landing_dir}/{load_id}")
    file_count = len(output.find(f"{landing_dir}/*/*/*.parquet"))
    reader = output.spark.readStream.schema(df.schema).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=max(1, math.ceil(file_count / batches)),
    )
    return reader.parquet(output.path_of(landing_dir))


def _find_unstaged_rows(
    df: DataFrame, output: OutputFolder, landing_dir: str
) -> DataFrame | None:
    """Return the rows not yet staged in ``landing_dir``, or None if it already matches ``df``."""
    if not output.has(landing_dir):
        return df
    reader = output.spark.read.schema(df.schema).option("recursiveFileLookup", True)
    staged = reader.parquet(output.path_of(landing_dir))
    if content_digest(staged) == content_digest(df):
        return None
    if not staged.exceptAll(df).isEmpty():
        raise ValueError(
            f"{output.path} was fed rows that are gone or changed; use a new folder"
        )
    return df.exceptAll(staged)
