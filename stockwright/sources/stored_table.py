"""Parquet tables updated through atomic commits.

Each commit writes its rows to a new folder ``<version>.<attempt>.<name>`` and then adds a commit
marker. Nothing is modified in place, so the table stays consistent if a write is interrupted.
Named commits are idempotent. Only one writer at a time is supported.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.sources.filesystem import Folder
from stockwright.sources.partitioned import write_unsorted

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]

COMMIT_MARKER = "_COMMITTED"
_PARTITION_COLUMN = "part"

# Partition numbers given as a plain Column are taken modulo this limit (ten years of months), so
# outlier dates cannot create an unbounded number of folders.
MAX_PARTITIONS = 120

# Maximum number of tasks that can process one item id range in parallel.
SLICES_PER_PARTITION = 8


class PartitionSpec(NamedTuple):
    """A partitioning scheme not capped by ``MAX_PARTITIONS``. Tables persist its ``label``."""

    number: Column
    label: str


@dataclass(frozen=True)
class TableLayout:
    """Partition granularity of stored tables. A table's layout is fixed by its first commit.

    Choose values that give partitions between a hundred megabytes and a few gigabytes.
    """

    items_per_part: int = 1 << 20
    category_parts: int = 16

    def __post_init__(self):
        if min(self.items_per_part, self.category_parts) < 1:
            raise ValueError("items_per_part and category_parts must be positive")

    def by_item(self) -> PartitionSpec:
        """Partition by item id range.

        Ids increase over time, so new items go to new partitions without rewriting old ones.
        """
        partition_id = F.call_function(
            "div", F.col("order_item_id"), F.lit(self.items_per_part)
        )
        return PartitionSpec(partition_id, f"{self.items_per_part}-items")

    def item_slice(self) -> Column:
        """Return a shuffle key of finer item id ranges that also clusters rows by partition."""
        items_per_slice = math.ceil(self.items_per_part / SLICES_PER_PARTITION)
        return F.call_function("div", F.col("order_item_id"), F.lit(items_per_slice))

    def by_category(self) -> PartitionSpec:
        partition_id = F.pmod(F.xxhash64("category"), F.lit(self.category_parts))
        return PartitionSpec(partition_id, f"{self.category_parts}-category-groups")


DEFAULT_LAYOUT = TableLayout()


class _CommittedTable:
    """Base class for ``AppendTable`` and ``StoredTable``.

    ``part`` is an integer partition expression, such as a row's month number. Without it, the table
    has a single partition. All versions of a row must map to the same partition.

    Rows are shuffled by partition before writing, unless the caller sets ``clustered`` to indicate
    that each task already holds rows from only a few partitions.
    """

    def __init__(
        self,
        parent: Folder,
        name: str,
        schema: StructType,
        part: Column | PartitionSpec | None = None,
    ):
        self.path = parent.path_of(name)
        self._folder = Folder(parent.spark, self.path)
        self._schema = schema
        self._part = None if part is None else _partition_value(part)
        self._layout_marker = (
            f"_PARTS-{part.label}" if isinstance(part, PartitionSpec) else None
        )
        for commit in self._commits()[:1] if self._layout_marker else []:
            if not self._folder.has(f"{commit}/{self._layout_marker}"):
                raise ValueError(
                    f"{self.path} is not divided into parts of {part.label}"
                )

    def applied(self) -> list[str]:
        """Return the names of the applied commits, oldest first."""
        return [commit.split(".", 2)[2] for commit in self._commits()]

    def read(self) -> DataFrame:
        return self._read(self._live_folders())

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        return self._read(self._folders_touched_by(df))

    def is_in_parts_of(self, df: DataFrame) -> Column:
        """Return a predicate matching the partitions that the rows of ``df`` map to."""
        return (
            F.lit(True)
            if self._part is None
            else self._part.isin(sorted(self._parts_of(df)))
        )

    def write(
        self, df: DataFrame, name: str | None = None, *, clustered: bool = False
    ) -> None:
        """Write ``df`` as a single commit."""
        if name not in self.applied():
            self._commit(df, name, [], clustered)

    def live_paths(self) -> list[str]:
        """Return the Parquet folders in the table's current snapshot."""
        return [self._folder.path_of(folder) for folder in self._live_folders()]

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted partition folders for a retention job to remove."""
        unused = set(self._folder.find(f"*/{_PARTITION_COLUMN}=*")) - set(
            self._live_folders()
        )
        return [self._folder.path_of(folder) for folder in sorted(unused)]

    def _commit(
        self,
        df: DataFrame,
        name: str | None,
        replaced_folders: list[str],
        clustered: bool,
    ) -> None:
        version = (
            max((int(commit.split(".")[0]) for commit in self._commits()), default=0)
            + 1
        )
        commit = f"{version:010d}.{uuid.uuid4().hex[:8]}.{name or 'unnamed'}"
        df = df.select(*self._schema.names)
        if self._part is None:
            df.write.parquet(self._folder.path_of(f"{commit}/{_PARTITION_COLUMN}=all"))
        elif clustered:
            write_unsorted(
                df.withColumn(_PARTITION_COLUMN, self._part),
                _PARTITION_COLUMN,
                self._folder.path_of(commit),
            )
        else:
            rebalanced = df.withColumn(_PARTITION_COLUMN, self._part).hint(
                "rebalance", _PARTITION_COLUMN
            )
            rebalanced.write.partitionBy(_PARTITION_COLUMN).parquet(
                self._folder.path_of(commit)
            )
        if replaced_folders:
            # A partition that is now empty needs a tombstone to supersede its previous version.
            written_folders = self._folder.find(f"{commit}/{_PARTITION_COLUMN}=*")
            for part in set(map(_parse_partition_value, replaced_folders)) - set(
                map(_parse_partition_value, written_folders)
            ):
                self._folder.touch(f"{commit}/{_PARTITION_COLUMN}={part}/_EMPTY")
        if self._layout_marker:
            self._folder.touch(f"{commit}/{self._layout_marker}")
        self._folder.touch(f"{commit}/{COMMIT_MARKER}")

    def _commits(self) -> list[str]:
        return [
            marker.split("/")[0] for marker in self._folder.find(f"*/{COMMIT_MARKER}")
        ]

    def _live_folders(self) -> list[str]:
        commits = set(self._commits())
        folders = self._folder.find(f"*/{_PARTITION_COLUMN}=*")
        return [folder for folder in folders if folder.split("/")[0] in commits]

    def _folders_touched_by(self, df: DataFrame) -> list[str]:
        live_folders = self._live_folders()
        if not live_folders or self._part is None:
            return live_folders
        affected_partitions = self._parts_of(df)
        return [
            folder
            for folder in live_folders
            if _parse_partition_value(folder) in affected_partitions
        ]

    def _parts_of(self, df: DataFrame) -> set[str]:
        return {part for (part,) in df.select(self._part).distinct().collect()}

    def _read(self, folders: list[str]) -> DataFrame:
        spark = self._folder.spark
        if not folders:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return spark.range(1).select(columns).limit(0)
        return spark.read.schema(self._schema).parquet(
            *map(self._folder.path_of, folders)
        )


class AppendTable(_CommittedTable):
    """An append-only table containing the rows of all its commits."""

    def changes_not_in(
        self, downstream: _CommittedTable
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield the name and rows of each commit ``downstream`` has not applied, oldest first."""
        applied = set(downstream.applied())
        for commit, name in zip(self._commits(), self.applied()):
            if name not in applied:
                yield name, self._read(
                    self._folder.find(f"{commit}/{_PARTITION_COLUMN}=*")
                )


class StoredTable(_CommittedTable):
    """A copy-on-write table in which each commit replaces the affected partitions."""

    def merge(
        self,
        updates: DataFrame,
        combine: CombineFn,
        name: str | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Replace the affected partitions with ``combine(stored, updates)``.

        Partitioned tables evaluate ``updates`` more than once, so cache it if it is expensive.
        """
        if name not in self.applied():
            affected_folders = self._folders_touched_by(updates)
            self._commit(
                combine(self._read(affected_folders), updates),
                name,
                affected_folders,
                clustered,
            )

    def upsert(
        self, updates: DataFrame, keys: Sequence[str], name: str | None = None
    ) -> None:
        """Insert ``updates``, fully replacing any stored rows with matching keys."""

        def merge_by_key(stored: DataFrame, new: DataFrame) -> DataFrame:
            combined = new.withColumn("_age", F.lit(0)).unionByName(
                stored.withColumn("_age", F.lit(1))
            )
            latest_row = F.min_by(F.struct(*self._schema.names), "_age").alias("row")
            return combined.groupBy(*keys).agg(latest_row).select("row.*")

        self.merge(updates, merge_by_key, name)

    def _live_folders(self) -> list[str]:
        return list(
            {
                _parse_partition_value(folder): folder
                for folder in super()._live_folders()
            }.values()
        )


def _partition_value(part: Column | PartitionSpec) -> Column:
    partition_id = (
        part.number
        if isinstance(part, PartitionSpec)
        else F.pmod(part, F.lit(MAX_PARTITIONS))
    )
    return F.zeroifnull(partition_id).cast("string")


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition(f"/{_PARTITION_COLUMN}=")[2]
