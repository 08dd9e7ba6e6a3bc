"""File operations not covered by the DataFrame API, for any file system that Spark is configured to use."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Entry names are relative to it, and existing entries are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def uri_of(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return self._files.makeQualified(self._entry(name)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._entry(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )

    def create(self, name: str) -> None:
        """Create a subdirectory if it doesn't exist."""
        self._files.mkdirs(self._entry(name))

    def partition_values(self, name: str, column: str) -> list[str]:
        """Return the values of the Hive-style `column=value` partitions in a subdirectory."""
        return [
            entry.removeprefix(f"{column}=")
            for entry in self.list(name)
            if entry.startswith(f"{column}=")
        ]

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target already exists."""
        target = self._entry(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._entry(name), target
        ):
            error_type = FileExistsError if self._files.exists(target) else OSError
            raise error_type(
                f"could not move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. If concurrent writers use the same name, only one succeeds."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.getScheme() != "file":
            self.move(temp_name, name)
            return
        # A local rename could overwrite a concurrent writer's file, whereas a hard link fails if the target exists.
        try:
            os.link(
                *(
                    self._files.makeQualified(self._entry(entry)).toUri().getPath()
                    for entry in (temp_name, name)
                )
            )
        except OSError:
            # Either the target exists, in which case `move` also raises, or hard links are unsupported.
            self.move(temp_name, name)
        finally:
            self._files.delete(self._entry(temp_name), False)

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))
