"""Spark session setup with performance tuning. None of these settings affects job results."""

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the call site of every column expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation on, compiling generated code makes a network request per candidate class.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_OVERRIDABLE_CONFIG = {
    # Keep streaming state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Let window functions on tables bucketed by category skip the sort as well as the shuffle.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("stockwright").config(
        map=_STARTUP_CONFIG | (settings or {})
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _OVERRIDABLE_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
