"""Write partitioned Parquet without a shuffle."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# A task that sees more partition values than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 40

# Approximate amount of data each open file buffers in memory before flushing.
ROW_GROUP_BYTES = 16 << 20


def write_unsorted(df: DataFrame, partition_col: str, path: str) -> None:
    """Write ``<path>/<partition_col>=<value>`` using concurrent output file writers.

    This avoids Spark's default per-task sort by partition column, whose memory use grows with the
    task's input.
    """
    spark = df.sparkSession
    view = f"unsorted_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view)
    try:
        writer = _clone_session_for_write(spark).table(f"{database}.{view}").write
        writer.partitionBy(partition_col).option(
            "parquet.block.size", ROW_GROUP_BYTES
        ).parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view)


def _clone_session_for_write(spark: SparkSession) -> SparkSession:
    """Clone the session with concurrent output file writers enabled.

    Changing this setting on the shared session would break writes in other threads.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES + 1)
    return session
