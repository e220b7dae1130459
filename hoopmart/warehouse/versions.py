"""Commit markers that make multi-file writes atomic."""

from pyspark.sql import SparkSession

from hoopmart.folders import Folder


class VersionStore:
    """Tracks ``<path>/version=<n>/attempt=<id>`` directories, visible only once committed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._markers = Folder(spark, f"{path}/_committed")

    def folder(self, version: int, attempt_id: str) -> str:
        return f"{self.path}/version={version}/attempt={attempt_id}"

    def committed(self) -> dict[int, str]:
        """Map each committed version to its directory."""
        commits = (name.split("-") for name in self._markers.names())
        return {
            int(version): self.folder(version, attempt_id)
            for version, attempt_id in commits
        }

    def latest(self) -> int:
        return max(self.committed(), default=0)

    def add(self, version: int, attempt_id: str) -> None:
        """Commit a written directory. Fails if another writer committed this or a later version."""
        if self.latest() >= version:
            raise FileExistsError(f"{self.path} already has version {version}")
        self._markers.touch(f"{version}-{attempt_id}")
