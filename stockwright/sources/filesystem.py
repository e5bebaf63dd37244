"""Path operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

import posixpath
import re
from collections.abc import Set

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A folder on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def path_of(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        filesystem, path = self._locate(self.path)
        return filesystem.makeQualified(path).toString()

    def has(self, name: str) -> bool:
        filesystem, path = self._locate(self.path_of(name))
        return filesystem.exists(path)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        filesystem, path = self._locate(self.path_of(name))
        filesystem.create(path).close()

    def move(self, name: str, new_name: str) -> None:
        filesystem, source = self._locate(self.path_of(name))
        _, target = self._locate(self.path_of(new_name))
        filesystem.mkdirs(target.getParent())
        if not filesystem.rename(source, target):
            raise OSError(f"Could not move {source} to {target}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        filesystem, path = self._locate(
            posixpath.join(literal_path(self.path), pattern)
        )
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in filesystem.globStatus(path) or []
        )
        return sorted("/".join(name.split("/")[-depth:]) for name in matches)

    def holds_only(self, file_names: Set[str]) -> bool:
        """Return whether a scan of this folder reads exactly these files, without per-file calls."""
        filesystem, path = self._locate(self.path)
        if not filesystem.isDirectory(path):
            return False
        jvm = self.spark._jvm
        entries = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            filesystem.listStatus(path)
        )
        listing = jvm.scala.Predef.genericWrapArray(entries).mkString("\0")
        names = map(posixpath.basename, listing.split("\0"))
        visible = {
            name for name in names if not name.startswith(".") and name != "_SUCCESS"
        }
        return (
            visible == file_names
            and filesystem.getContentSummary(path).getDirectoryCount() == 1
        )

    def _locate(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
