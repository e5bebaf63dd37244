"""The output folder for a job's tables, models and reports."""

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.csv_tables import read_strict_csv, write_csv
from stockwright.sources.filesystem import Folder
from stockwright.sources.scratch import new_run_folder

BACKUP_MARKER = "_replaced"


class OutputFolder(Folder):
    """A job's named outputs. The path defaults to a new folder in the shared scratch space.

    Overwriting an output leaves the others untouched. Each write returns a DataFrame backed by the
    written files, so downstream steps avoid recomputing it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path or new_run_folder(spark))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet``."""
        with self.replacing(f"{name}.parquet") as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(
            self.path_of(f"{name}.parquet")
        )

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.csv`` with a header, preserving row order."""
        with self.replacing(f"{name}.csv") as path:
            write_csv(df, path)
        return read_strict_csv(self.spark, self.path_of(f"{name}.csv"), dict(df.dtypes))

    def is_complete(self, file_name: str) -> bool:
        """Return whether the output has a ``_SUCCESS`` marker."""
        return self.has(f"{file_name}/_SUCCESS")

    @contextmanager
    def replacing(self, file_name: str) -> Iterator[str]:
        """Yield an unused path to write to, then publish its content as the output ``file_name``.

        An existing output stays in place until the new one is complete, and is then backed up under
        ``_replaced``, so neither a failed run nor a wrong output path causes data loss.
        """
        if not self.has(file_name):
            yield self.path_of(file_name)
            return
        backup_dir = f"{BACKUP_MARKER}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
        yield self.path_of(f"{backup_dir}/new/{file_name}")
        self.move(file_name, f"{backup_dir}/{file_name}")
        self.move(f"{backup_dir}/new/{file_name}", file_name)
        self.spark.catalog.refreshByPath(self.path_of(file_name))


def find_output(folder: Folder, file_name: str) -> str | None:
    """Return an output's relative path, or None if it does not exist.

    Falls back to the staging path if ``OutputFolder.replacing`` was interrupted between its moves.
    """
    if folder.has(file_name):
        return file_name
    for backup_path in folder.find(f"{BACKUP_MARKER}/*/{file_name}")[-1:]:
        if folder.has(
            staging_path := f"{posixpath.dirname(backup_path)}/new/{file_name}"
        ):
            return staging_path
    return None
