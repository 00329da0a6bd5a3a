"""Helpers for small marker and log files on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder of small JSON documents, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_of(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._files.exists(self._path_of(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size of the folder in bytes, including subfolders."""
        return self._files.getContentSummary(self._root).getLength()

    def read(self, name: str) -> dict:
        """Read and parse the JSON document called ``name``."""
        stream = self._files.open(self._path_of(self._root, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, name: str, document: dict) -> None:
        """Write a JSON document atomically, raising ``FileExistsError`` if ``name`` exists."""
        temp_path = self._path_of(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._path_of(self._root, name)
        ):
            raise FileExistsError(
                f"{self._root.toString()}/{name} was written by another job"
            )
