"""Shared scratch space for intermediate results that must survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    A local session without one gets a temporary folder. A cluster must name its own, since no
    other machine could read a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stockwright-")
    if urlsplit(checkpoint_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path for this run under the checkpoint directory."""
    return posixpath.join(ensure_checkpoint_dir(spark), f"run-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost blocks are recomputed.

    ``eager`` populates the whole cache up front instead of on first read.
    """
    try:
        rows.persist()
        if eager:
            rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
