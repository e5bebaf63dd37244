"""Readers and a writer for UTF-8 CSV with a header, configured for lossless round trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.columns import nan_to_null
from stockwright.sources.csv_records import read_records
from stockwright.sources.schemas import Schema, to_ddl

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and the empty string as "". Spark reads both as null unless
# nullValue is overridden. This sentinel is a Unicode noncharacter and is rejected on write.
_NULL_SENTINEL = chr(0xFFFF)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder, preserving row order. NaN is written as null."""
    checks = {"double": nan_to_null, "string": _fail_on_null_sentinel}
    checked_columns = {
        name: checks[dtype](name) for name, dtype in df.dtypes if dtype in checks
    }
    df.withColumns(checked_columns).write.options(**_CSV_OPTIONS).csv(path)


def _fail_on_null_sentinel(name: str) -> Column:
    error = F.raise_error(f"{name} is U+FFFF alone, which CSV would give back as null")
    return F.when(F.col(name) == _NULL_SENTINEL, error).otherwise(F.col(name))


def read_csv(spark: SparkSession, path: str, types: Schema) -> DataFrame:
    """Read CSV, applying the declared types by column name. Other columns are read as strings."""
    return read_records(spark, path, types, mode="FAILFAST", nullValue=_NULL_SENTINEL)


def read_strict_csv(
    spark: SparkSession, path: str | list[str], schema: Schema
) -> DataFrame:
    """Read CSV files whose header matches the schema exactly. Any mismatch fails the job.

    Each file is read by a single task, which suits files that were written by a single task.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=_NULL_SENTINEL,
    )
    return reader.schema(to_ddl(schema)).csv(path)
