"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

# Listings skip names with these prefixes, as Spark does when reading tables.
_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_of = self._apache("hadoop.fs.Path")
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List non-hidden direct children, fetching all names from the JVM in one transfer."""
        if not self._files.exists(self._path):
            return []
        paths = self._apache("hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        path_iterator = self._apache("commons.collections4.iterators.ArrayIterator")(
            paths
        )
        listing = self._apache("commons.lang3.StringUtils").join(path_iterator, "\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return [name for name in names if not name.startswith(_HIDDEN_PREFIXES)]

    def touch(self, name: str) -> None:
        """Create an empty file in this directory."""
        self._files.create(self._path_of(self._path, name), False).close()

    def _apache(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.{class_name}")


class TemporaryFolder(Folder):
    """Context manager that creates a unique directory under ``parent`` and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def __enter__(self) -> str:
        self._files.mkdirs(self._path)
        return self.path

    def __exit__(self, *error: object) -> None:
        self._files.delete(self._path, True)
