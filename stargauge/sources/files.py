"""Small-file operations using the Hadoop FileSystem API, so they work on any path Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern under this directory."""
        paths = [
            status.getPath().toString()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._fs.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"Could not create {self.path}/{name}; is another writer at work?"
            )

    def create_empty(self) -> str:
        """Create the directory and return its :attr:`uri`. If it already exists, it must be empty."""
        if self.last_name("*"):
            raise FileExistsError(f"{self.path} is not empty.")
        self._fs.mkdirs(self._root)
        return self.uri

    def new_scratch_folder(self) -> str:
        """Create a uniquely named temporary subdirectory that Hadoop deletes when the application exits."""
        name = f"stargauge-scratch-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def signature(self) -> list[tuple]:
        """Return the path, modification time, size and file count of each glob match, for change detection."""
        entries = []
        for status in self._fs.globStatus(self._root) or ():
            path = status.getPath()
            summary = self._fs.getContentSummary(path)
            entries.append(
                (
                    str(path),
                    status.getModificationTime(),
                    summary.getLength(),
                    summary.getFileCount(),
                )
            )
        return sorted(entries)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
