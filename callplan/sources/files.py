"""Hadoop file system operations that PySpark does not expose."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(path)
        self._files = self._folder.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, matching the prefix of file paths reported by Spark."""
        return self._files.makeQualified(self._folder).toString().rstrip("/")

    def names(self) -> list[str]:
        if not self._files.exists(self._folder):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self._folder, name))

    def empty_files(self) -> Iterator[str]:
        """Recursively yield the relative paths of zero-byte files, without holding the listing in memory."""
        statuses = self._files.listFiles(self._folder, True)
        root_prefix = f"{self.uri}/"
        while statuses.hasNext():
            status = statuses.next()
            if status.getLen() == 0:
                yield status.getPath().toString().removeprefix(root_prefix)

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path(self._folder, name))) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(self._folder, f"{uuid.uuid4().hex}.draft")
        target_path = self._path(self._folder, name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was created by another run"
            )

    def delete(self) -> None:
        """Delete the folder recursively. Intended only for the current run's scratch tables."""
        self._files.delete(self._folder, True)
