"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class DiskUsage(NamedTuple):
    files: int
    size: int


class Folder:
    """A folder on local disk, HDFS or an object store. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._file_system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._path_class(self.child(name))

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def find(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        matches = (
            self._file_system.globStatus(
                self._path_class(f"{literal(self.path)}/{pattern}")
            )
            or []
        )
        return [status.getPath().toString() for status in matches]

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern, without fetching the matches from the JVM."""
        return bool(
            self._file_system.globStatus(
                self._path_class(f"{literal(self.path)}/{pattern}")
            )
        )

    def usage(self) -> DiskUsage:
        """Return the count and total size in bytes of the data files, including those in subfolders."""
        summary = self._file_system.getContentSummary(self._path_class(self.path))
        has_success_marker = summary.getDirectoryCount() and self.has("_SUCCESS")
        return DiskUsage(
            summary.getFileCount() - has_success_marker, summary.getLength()
        )

    def make_folder(self, name: str) -> None:
        self._file_system.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        stream = self._file_system.create(self._locate(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def claim(self, folder_name: str, file_name: str, text: str) -> bool:
        """Atomically create a folder containing one file. Return False if another writer created it first.

        A file rename can overwrite a concurrent writer's file. A folder rename cannot: it either fails or moves
        the source inside the existing folder.
        """
        staging_dir = f"{folder_name}.{uuid.uuid4().hex}.draft"
        self.create_text(f"{staging_dir}/{file_name}", text)
        is_renamed = self._file_system.rename(
            self._locate(staging_dir), self._locate(folder_name)
        )
        if not is_renamed and not self.has(folder_name):
            raise OSError(
                f"could not rename {self.child(staging_dir)} to {folder_name}"
            )
        return is_renamed and not self.has(
            f"{folder_name}/{staging_dir.rpartition('/')[2]}"
        )

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or folder, raising `FileExistsError` if the destination exists."""
        if self.has(new_name):
            raise FileExistsError(self.child(new_name))
        if not self._file_system.rename(self._locate(old_name), self._locate(new_name)):
            raise OSError(f"could not rename {self.child(old_name)} to {new_name}")

    def create_temporary(self) -> TemporaryFolder:
        """Create a uniquely named subfolder that is deleted on application exit, unless removed earlier."""
        return TemporaryFolder(
            self._file_system, self._locate(f"portledger-{uuid.uuid4().hex}")
        )


class TemporaryFolder:
    """A temporary folder owned by this application. No other kind of folder is ever deleted."""

    def __init__(self, file_system, hadoop_path):
        self._file_system = file_system
        self._location = hadoop_path
        self.path: str = hadoop_path.toString()
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
