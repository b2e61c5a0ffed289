"""Small-file and directory operations on any Hadoop-compatible file system."""

import os
from collections.abc import Sequence
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return self._fs.makeQualified(self._resolve(name)).toString()

    def subfolder(self, name: str) -> "Folder":
        """Return a `Folder` for a subdirectory."""
        return Folder(self.spark, self.child(name))

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def is_folder(self, name: str) -> bool:
        """Return whether the entry is an existing directory."""
        return self._fs.isDirectory(self._resolve(name))

    def any_match(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._fs.globStatus(self._resolve(pattern)))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        statuses = self._fs.listStatus(self._resolve(name))
        return sorted(status.getPath().getName() for status in statuses)

    def contents(self, name: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of a subdirectory."""
        summary = self._fs.getContentSummary(self._resolve(name))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, name: str) -> None:
        """Create a subdirectory and its parents if they do not exist."""
        self._fs.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file, returning an empty string if it does not exist."""
        if not (self.is_folder("") and self.exists(name)):
            return ""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file."""
        stream = self._fs.create(self._resolve(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(
                f"could not rename {self.child(name)} to {self.child(new_name)}"
            )

    def try_rename(self, name: str, new_name: str) -> bool:
        """Like `rename`, but return whether it succeeded, since another process may win the race."""
        try:
            return self._fs.rename(self._resolve(name), self._resolve(new_name))
        except Py4JJavaError:
            return False

    def try_link(self, name: str, source_dirs: Sequence[str]) -> bool:
        """Hard-link the data files in `source_dirs` into a new subdirectory, without copying data.

        Return whether linking succeeded. The subdirectory is created atomically.
        """
        if self._fs.getUri().getScheme() != "file":
            return False
        temp_dir = self._local_path(self.child(f"{name}-links"))
        try:
            temp_dir.mkdir(parents=True)
            for index, source_dir in enumerate(source_dirs):
                for file in self._local_path(source_dir).iterdir():
                    if not file.name.startswith((".", "_")):
                        os.link(file, temp_dir / f"{index}-{file.name}")
            temp_dir.rename(self._local_path(self.child(name)))
        except OSError:
            return False
        return True

    def _local_path(self, path: str) -> Path:
        return Path(self._fs.makeQualified(self._hadoop_path(path)).toUri().getPath())

    def _resolve(self, name: str):
        return self._hadoop_path(self.child(name))
