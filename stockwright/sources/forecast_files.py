"""Reader for single-series forecast files, which have no category column."""

import posixpath
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.sources.csv_tables import read_strict_csv
from stockwright.sources.filesystem import Folder, literal_path
from stockwright.sources.schemas import TABLE_SCHEMAS, to_ddl

# The actuals column, y, is read as a string and ignored, so malformed values cannot fail a job.
_FORECAST_SCHEMA = {"ds": "date", "y": "string", "yhat": "double"}

# Above this many paths, Spark runs a file listing job with one task per path.
MAX_INDIVIDUAL_PATHS = 32

# A series has at most one row per day, so its file is far smaller than Spark's task sizing assumes.
FILES_PER_TASK = 1_000


def read_series_forecasts(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Read each category's ``ds,y,yhat`` file or folder as ``seasonal_forecasts`` in one scan."""
    if not files:
        return spark.createDataFrame([], to_ddl(TABLE_SCHEMAS["seasonal_forecasts"]))
    paths = list(_qualify_paths(spark, files.values()))
    category_lookup = spark.createDataFrame(
        pa.table({"category": list(files), "path": paths})
    )
    records = read_strict_csv(
        spark,
        sorted(map(literal_path, _collapse_paths(spark, paths))),
        _FORECAST_SCHEMA,
    )
    encoded = F.replace(
        records.metadataColumn("_metadata")["file_path"], F.lit("+"), F.lit("%2B")
    )
    file_path = F.regexp_replace(F.url_decode(encoded), r"\A(\w+):///", "$1:/")
    file_or_folder = F.explode(
        F.array(file_path, F.regexp_replace(file_path, r"/[^/]*\z", ""))
    )
    forecasts = records.select("ds", "yhat", file_or_folder.alias("path"))
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, len(files) // FILES_PER_TASK
    )
    return (
        forecasts.coalesce(num_partitions)
        .join(category_lookup, "path")
        .select(*TABLE_SCHEMAS["seasonal_forecasts"])
    )


def _qualify_paths(spark: SparkSession, paths: Iterable[str]) -> Iterator[str]:
    """Yield fully qualified paths, with one file system lookup per folder."""
    get_uri = cache(lambda path: Folder(spark, path).uri())
    for path in map(str, paths):
        folder, name = posixpath.split(path)
        is_entry = name not in {"", ".", ".."} and not folder.endswith(":")
        yield (
            posixpath.join(get_uri(folder or "."), name) if is_entry else get_uri(path)
        )


def _collapse_paths(spark: SparkSession, paths: Iterable[str]) -> Iterator[str]:
    """Deduplicate paths, replacing a large set of files with their folder if it has no others."""
    by_folder = defaultdict(set)
    for path in paths:
        by_folder[path[: path.rindex("/") + 1]].add(path)
    for folder, children in by_folder.items():
        names = set(map(posixpath.basename, children))
        can_collapse = len(children) > MAX_INDIVIDUAL_PATHS and Folder(
            spark, folder
        ).holds_only(names)
        yield from [folder] if can_collapse else children
