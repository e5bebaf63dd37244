"""Locate and read input tables by name from a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.sources.csv_tables import read_csv
from stockwright.sources.filesystem import Folder
from stockwright.sources.order_exports import (
    DEFAULT_EXPORT_FORMAT,
    HEADERS,
    ExportFormat,
    read_order_csv,
)
from stockwright.sources.outputs import find_output
from stockwright.sources.schemas import TABLE_SCHEMAS, to_ddl, require_columns
from stockwright.sources.series_tables import read_parquet
from stockwright.sources.stored_table import StoredTable

# If a table is missing, fall back to the first of these upstream job outputs that exists.
_FALLBACK_TABLES = {
    "demand_history": [
        "daily_demand",
        "merged_demand",
        "current_demand",
        "daily_totals",
        "live_daily_totals",
        "export_totals",
    ],
    "order_lines": ["current_order_lines"],
}


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    *columns: str,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Read the given columns of a table (all by default), cast to their declared types.

    The source is ``<data_dir>/<table>.parquet`` or ``<table>.csv`` (a file or a folder), or a
    stored table. Outputs follow the same naming convention, so one job's output folder can be the
    next job's data folder. ``export`` sets the format options for ``order_lines.csv``.
    """
    required_cols = columns or tuple(TABLE_SCHEMAS[table])
    return read_all_columns(
        spark, data_dir, table, *required_cols, export=export
    ).select(*required_cols)


def read_all_columns(
    spark: SparkSession,
    data_dir: str,
    table: str,
    *required_cols: str,
    export: ExportFormat = DEFAULT_EXPORT_FORMAT,
) -> DataFrame:
    """Read all columns of a table, validating and casting the required ones."""
    df = _open_table(Folder(spark, data_dir), table, export)
    require_columns(table, df.columns, required_cols)
    actual_types = dict(df.dtypes)
    declared_types = TABLE_SCHEMAS[table]
    cols_to_cast = [
        name for name in required_cols if actual_types[name] != declared_types[name]
    ]
    return df.withColumns(
        {name: F.col(name).cast(declared_types[name]) for name in cols_to_cast}
    )


def read_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily quantities per category used for planning."""
    return read_table(
        spark, data_dir, "demand_history", "category", "order_date", "quantity"
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if the scan has too few partitions to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _open_table(folder: Folder, table: str, export: ExportFormat) -> DataFrame:
    name = _locate(folder, table)
    path = folder.path_of(name)
    reader = folder.spark.read
    if path.endswith(".parquet"):
        return read_parquet(folder.spark, path)
    if not path.endswith(".csv"):
        stored = StoredTable(
            folder, name, StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table]))
        )
        return (
            stored.read()
            if stored.read().isEmpty()
            else reader.parquet(*stored.live_paths())
        )
    if table == "order_lines":
        return read_order_csv(folder.spark, path, export)
    df = read_csv(folder.spark, path, TABLE_SCHEMAS[table])
    # Tables that other tools derived from the exports still use the exports' category header.
    return df.withColumnRenamed(HEADERS["category"], "category")


def _locate(folder: Folder, table: str) -> str:
    for name in [table, *_FALLBACK_TABLES.get(table, [])]:
        candidates = (
            find_output(folder, f"{name}.{extension}")
            for extension in ["parquet", "csv"]
        )
        matches = list(filter(None, candidates))
        if len(matches) > 1:
            raise ValueError(
                f"{folder.path} holds both {' and '.join(matches)}; keep only one"
            )
        if matches:
            return matches[0]
        if name != table and folder.has(name):
            return name
    raise FileNotFoundError(
        f"{folder.path} holds neither {table}.parquet nor {table}.csv"
    )
