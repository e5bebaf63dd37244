"""Store a corpus as shards and reshard it with minimal data movement.

A sharded folder contains Parquet files, each belonging to one shard, and versioned manifests that
list them. Resharding writes replacements for the files that lose blocks, then commits a new
manifest. Existing files are immutable, so concurrent readers are unaffected and an interrupted run
leaves the previous manifest in effect.

A block is a narrow range of text hashes. The flow problem is solved from the shard totals and the
large duplicate groups (at most 200 per new shard), and blocks are then assigned by cumulative size.
Apart from file names, the data collected to the driver thus scales with shard count, not shard size.
"""

import math
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.llm.frames import checkpoint
from stockwright.llm.transfers import (
    LARGE_GROUP_SHARE,
    DuplicateGroup,
    TransferPlan,
    plan_transfers,
    compute_shard_quotas,
)
from stockwright.operators.lookup import MAX_SALTED_KEYS
from stockwright.sources.filesystem import Folder

MIN_FILES_PER_SHARD = 4
BLOCK_BITS = 20

# Manifests with more files than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_FILES = 1_000_000

_ADDED_COLUMNS = ["size", "shard", "slot"]


class ShardedCorpus:
    """A sharded corpus stored in one folder. Concurrent writers are not supported.

    Rows keep their columns and gain ``size`` (UTF-8 byte length of the text plus 1, or 1 for null),
    ``shard`` and ``slot``. Duplicate rows and null ids are preserved. Identical texts are co-located
    unless their combined size is too large for any shard. The last column of each file is the text
    hash, named so that it does not collide with an input column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def write(
        self, docs: DataFrame, n_shards: int, file_bytes: int = 1 << 28
    ) -> "ShardedCorpus":
        """Write documents sharded by text hash. Hash variance and duplicates can cause skew."""
        if n_shards < 1:
            raise ValueError("n_shards must be positive")
        rows = docs.drop(*_ADDED_COLUMNS).select(
            F.struct("*").alias("row"),
            (F.zeroifnull(F.octet_length("text")).cast("bigint") + 1).alias("size"),
            F.xxhash64("text").alias("text_hash"),
        )
        rows = rows.withColumn(
            "shard", F.pmod("text_hash", F.lit(n_shards)).cast("int")
        )
        group_sizes = checkpoint(
            rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
        )
        (total_bytes,) = group_sizes.agg(F.sum("size")).first()
        if total_bytes is None:
            return self._commit(self._write_empty(rows))
        shard_bytes = total_bytes // n_shards + 1
        files_per_shard = max(math.ceil(shard_bytes / file_bytes), MIN_FILES_PER_SHARD)
        partitioned = _repartition_into_files(
            rows, group_sizes, n_shards, files_per_shard, shard_bytes
        )
        return self._commit(self._write_files(partitioned))

    def reshard(
        self, capacities: Sequence[float], costs: np.ndarray | None = None
    ) -> "ShardedCorpus":
        """Rebalance into one shard per capacity, sized proportionally to within one block.

        Shard ids are stable; a shard with capacity 0 or beyond the end of the list is emptied. See
        :func:`plan_transfers` for ``costs``. Only files containing a moved block are rewritten.
        """
        files = _collect_file_names(self._manifest())
        stored = self._scan(files)
        shard_sizes = dict(stored.groupBy("shard").agg(F.sum("size")).collect())
        quotas = compute_shard_quotas(sum(shard_sizes.values()), capacities)
        if not shard_sizes:
            return self
        groups = stored.groupBy("shard", "text_hash").agg(
            F.sum("size").alias("size"), F.count("*")
        )
        large_groups = groups.filter(
            F.col("size") > float(LARGE_GROUP_SHARE * quotas.max())
        ).collect()
        old_sizes = [shard_sizes.get(shard, 0) for shard in range(max(shard_sizes) + 1)]
        plan = plan_transfers(
            old_sizes, quotas, [DuplicateGroup(*row) for row in large_groups], costs
        )
        transfers = checkpoint(
            _plan_block_transfers(_assign_blocks(stored, plan), plan.amounts)
        )

        def route_rows(rows: DataFrame) -> DataFrame:
            return _with_destination(_assign_blocks(rows, plan), transfers)

        affected_files = _collect_file_names(
            route_rows(stored).filter(F.col("destination") != F.col("shard"))
        )
        if not affected_files:
            return self
        resharded = route_rows(self._scan(affected_files)).withColumn(
            "shard", F.col("destination")
        )
        return self._commit(
            sorted(set(files) - set(affected_files)) + self._write_files(resharded)
        )

    def read(self) -> DataFrame:
        """Return all rows, with ``slot`` as a contiguous zero-based index within each shard."""
        manifest = self._manifest()
        files = _collect_file_names(manifest)
        offsets = manifest.select("file", "first_slot")
        if len(files) <= MAX_BROADCAST_FILES:
            offsets = F.broadcast(offsets)
        slot = (F.col("first_slot") + F.col("row_index")).alias("slot")
        return (
            self._scan(files)
            .join(offsets, "file")
            .select("row.*", "size", "shard", slot)
        )

    def _write_files(self, rows: DataFrame) -> list[str]:
        """Write one file for each partition and shard, without a shuffle."""
        data_dir = self._new_name("data")
        flattened = _to_storage_schema(rows)
        partition_col = _unique_column_name("of_shard", flattened.columns)
        writer = flattened.withColumn(partition_col, F.col("shard")).write.partitionBy(
            partition_col
        )
        writer.parquet(self.folder.path_of(data_dir), compression="zstd")
        return self.folder.find(f"{data_dir}/*/*.parquet")

    def _write_empty(self, rows: DataFrame) -> list[str]:
        """Write a single empty file to preserve the schema of an empty corpus."""
        data_dir = self._new_name("data")
        _to_storage_schema(rows).limit(0).write.parquet(
            self.folder.path_of(f"{data_dir}/empty")
        )
        return self.folder.find(f"{data_dir}/empty/*.parquet")

    def _scan(self, files: list[str]) -> DataFrame:
        """Read user columns as a ``row`` struct, plus storage columns, ``file`` and row index."""
        stored = self.spark.read.parquet(*map(self.folder.path_of, files))
        *user_cols, size, shard, text_hash = (
            f"`{name.replace('`', '``')}`" for name in stored.columns
        )
        metadata = stored.metadataColumn("_metadata")
        return stored.select(
            F.struct(*user_cols).alias("row"),
            *[size, shard, F.col(text_hash).alias("text_hash")],
            F.substring_index(metadata["file_path"], "/", -3).alias("file"),
            metadata["row_index"].alias("row_index"),
        )

    def _commit(self, files: list[str]) -> "ShardedCorpus":
        """Write the next manifest version."""
        file_names = self.spark.createDataFrame(pa.table({"file": files}))
        counts = file_names.join(
            self._scan(files).groupBy("file", "shard").count(), "file", "left"
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy("shard").orderBy("file")
        )
        manifest = counts.withColumn("first_slot", cumulative_count - F.col("count"))
        manifest.write.parquet(self.folder.path_of(self._new_name("manifest")))
        return self

    def _manifest(self) -> DataFrame:
        success_markers = self.folder.find("manifest-*/_SUCCESS")
        if not success_markers:
            raise FileNotFoundError(f"{self.folder.path} holds no shards")
        return self.spark.read.parquet(
            self.folder.path_of(success_markers[-1].split("/")[0])
        )

    def _new_name(self, kind: str) -> str:
        return (
            f"{kind}-{len(self.folder.find('manifest-*')):06d}-{uuid.uuid4().hex[:8]}"
        )


def shard_documents(docs: DataFrame, path: str, n_shards: int) -> DataFrame:
    """Write the documents to shards of nearly equal size and return the stored rows."""
    corpus = ShardedCorpus(docs.sparkSession, path).write(docs, n_shards)
    return corpus.reshard([1] * n_shards).read()


def _repartition_into_files(
    rows: DataFrame,
    group_sizes: DataFrame,
    n_shards: int,
    files_per_shard: int,
    shard_bytes: int,
) -> DataFrame:
    """Repartition by shard and hash range, salting oversized groups across the next partitions."""
    n_salts = F.ceil(F.col("size") * files_per_shard / shard_bytes).alias("n_pieces")
    skewed_keys = group_sizes.select("text_hash", n_salts).filter(F.col("n_pieces") > 1)
    salted_keys = skewed_keys.orderBy(F.desc("n_pieces"), "text_hash").limit(
        MAX_SALTED_KEYS
    )
    salt_hash = F.xxhash64("row.doc_id", F.spark_partition_id())
    salt = F.pmod(salt_hash, F.coalesce("n_pieces", F.lit(1)))
    file_index = F.shiftright(
        _block_id(F.col("text_hash")) * files_per_shard, BLOCK_BITS
    )
    n_files = n_shards * files_per_shard
    partition_id = (
        (F.col("shard") * files_per_shard + file_index + salt) % n_files
    ).cast("int")
    assigned = rows.join(F.broadcast(salted_keys), "text_hash", "left").withColumn(
        "number", partition_id
    )
    partitioned = assigned.repartitionById(n_files, "number")
    return partitioned.sortWithinPartitions("shard", "text_hash", "row.doc_id")


def _assign_blocks(stored: DataFrame, plan: TransferPlan) -> DataFrame:
    """Add each row's ``block`` and, for large groups, the destination shard as ``placed``.

    Blocks are keyed by text hash, except in oversized groups, which are split by id and row index.
    """
    placement_rows = [
        (group.shard, group.text_hash, target) for group, target in plan.placed.items()
    ]
    placements = _create_small_dataframe(
        stored.sparkSession, placement_rows, ["shard", "text_hash", "placed"]
    )
    is_oversized = F.col("text_hash").isin(
        [group.text_hash for group in plan.oversized]
    )
    key = F.when(is_oversized, F.xxhash64("row.doc_id", "row_index")).otherwise(
        F.col("text_hash")
    )
    blocks = stored.withColumn("block", _block_id(key))
    return blocks.join(F.broadcast(placements), ["shard", "text_hash"], "left")


def _plan_block_transfers(blocks: DataFrame, amounts: np.ndarray) -> DataFrame:
    """Return one row per planned transfer, with the range of source blocks assigned to it."""
    ends = amounts.cumsum(axis=1)
    byte_ranges = [
        (*pair, ends[pair] - amounts[pair], ends[pair])
        for pair in zip(*amounts.nonzero())
    ]
    flow = _create_small_dataframe(
        blocks.sparkSession, byte_ranges, ["old", "new", "from_byte", "to_byte"]
    )
    unassigned = blocks.filter(F.col("placed").isNull())
    block_sizes = unassigned.groupBy("shard", "block").agg(F.sum("size").alias("size"))
    cumulative_size = F.sum("size").over(Window.partitionBy("shard").orderBy("block"))
    midpoints = block_sizes.withColumn("middle", cumulative_size - F.col("size") / 2)
    in_byte_range = F.expr("shard = old AND from_byte <= middle AND middle < to_byte")
    by_transfer = midpoints.join(F.broadcast(flow), in_byte_range).groupBy("old", "new")
    return by_transfer.agg(
        F.min("block").alias("first_block"), F.max("block").alias("last_block")
    )


def _with_destination(blocks: DataFrame, transfers: DataFrame) -> DataFrame:
    in_block_range = F.expr("shard = old AND block BETWEEN first_block AND last_block")
    routed = blocks.join(F.broadcast(transfers), in_block_range, "left")
    return routed.withColumn("destination", F.coalesce("placed", "new").cast("int"))


def _block_id(hash_col: Column) -> Column:
    return F.shiftrightunsigned(hash_col, 64 - BLOCK_BITS)


def _to_storage_schema(rows: DataFrame) -> DataFrame:
    name = _unique_column_name("text_hash", rows.schema["row"].dataType.names)
    return rows.select("row.*", "size", "shard", F.col("text_hash").alias(name))


def _unique_column_name(name: str, existing: Sequence[str]) -> str:
    return (
        _unique_column_name(f"{name}_", existing)
        if name in map(str.lower, existing)
        else name
    )


def _collect_file_names(rows: DataFrame) -> list[str]:
    return sorted(row.file for row in rows.select("file").distinct().collect())


def _create_small_dataframe(
    spark: SparkSession, rows: list[tuple], names: list[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))
