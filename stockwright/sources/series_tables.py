"""Read-optimized daily tables, bucketed by category and sorted within each bucket.

Windows, model fits and joins by category need no shuffle. A lookup for one category opens a single
bucket file, where Bloom filters and the sort order let Parquet skip nearly all other rows.
The files are plain Parquet, and a marker file alongside them records the bucket count.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.filesystem import Folder
from stockwright.sources.outputs import OutputFolder

# About 128 MB of daily rows.
ROWS_PER_BUCKET = 16_000_000
MAX_BUCKETS = 1 << 16

_BUCKET_MARKER_PREFIX = "_buckets-"
_SORT_COLUMNS = ["category", "order_date"]
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 2000,
    "parquet.bloom.filter.enabled#category": True,
    "parquet.bloom.filter.expected.ndv#category": 20_000,
}


def choose_bucket_count(daily: DataFrame) -> int:
    """Return a power of two large enough to use all cores and roughly meet ``ROWS_PER_BUCKET``."""
    parallelism = daily.sparkSession.sparkContext.defaultParallelism
    min_buckets = max(daily.count() / ROWS_PER_BUCKET, parallelism)
    return min(1 << math.ceil(math.log2(min_buckets)), MAX_BUCKETS)


def write_bucketed_series(
    output: OutputFolder, name: str, daily: DataFrame, num_buckets: int
) -> DataFrame:
    """Write ``<name>.parquet`` with one sorted file per bucket, and read it back."""
    writer = daily.repartition(num_buckets, "category").write.options(
        **_PARQUET_OPTIONS
    )
    writer = writer.bucketBy(num_buckets, "category").sortBy(*_SORT_COLUMNS)
    with output.replacing(f"{name}.parquet") as path, _temp_table_name(
        output.spark
    ) as table:
        folder = Folder(output.spark, path)
        writer.saveAsTable(table, format="parquet", path=folder.uri())
        if folder.find("*.parquet"):
            folder.touch(f"{_BUCKET_MARKER_PREFIX}{num_buckets}")
        else:
            # Empty input produces no bucket files, so write an empty file to preserve the schema.
            daily.limit(0).write.parquet(path, mode="append")
    return read_parquet(output.spark, output.path_of(f"{name}.parquet"))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, registering its bucket spec with Spark if it has one."""
    df = spark.read.parquet(path)
    folder = Folder(spark, path)
    markers = folder.find(f"{_BUCKET_MARKER_PREFIX}*")
    if not markers:
        return df
    location = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (category) SORTED BY ({', '.join(_SORT_COLUMNS)}) "
            f"INTO {int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX))} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark requires a catalog entry for bucketing.

    The table is dropped on exit, which leaves its data files in place.
    """
    name = f"series_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
