"""File access on local disks, HDFS and object stores.

:class:`Folder` runs on the driver and resolves paths the same way Spark does. Executor tasks have no JVM
gateway, so they use Arrow file systems with URIs that :class:`Folder` has resolved.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching each name from the JVM, as ``inputFiles`` does."""
    return len(df._jdf.inputFiles())


def get_input_file_names(df: DataFrame) -> str:
    """Return the input file names of ``df``, fetched from the JVM as a single string."""
    return df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.arrayToString(
        df._jdf.inputFiles()
    )


class Folder:
    """Driver-side access to a directory that may not exist yet. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._as_path(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(root).toString()

    def _path(self, name: str):
        return self._as_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(name))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def file_version(self, name: str) -> str | None:
        """Return a version string that changes when the file is rewritten, or None for a directory."""
        status = self._system.getFileStatus(self._path(name))
        return (
            f"{self.uri}/{name} {status.getLen()} {status.getModificationTime()}"
            if status.isFile()
            else None
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._path(_make_temp_path(name))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Only use this on directories created by the current run."""
        self._system.delete(self._path(name), True)


def _make_temp_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")


class TaskFolder:
    """Executor-side access to the directory at a :attr:`Folder.uri`."""

    def __init__(self, uri: str):
        scheme, _, location = uri.partition(":")
        if scheme == "file":
            self._system = arrow_fs.LocalFileSystem()
            self._root = "/" + location.lstrip("/")
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self._system, self._root = arrow_fs.FileSystem.from_uri(
                f"{scheme}:{quote(location, safe='/:@')}"
            )

    def list(
        self, name: str = "", recursive: bool = False
    ) -> Iterator[tuple[str, arrow_fs.FileInfo]]:
        """Yield every entry of a subdirectory, including hidden and empty ones, with its path relative to the root."""
        for entry in self._system.get_file_info(
            arrow_fs.FileSelector(f"{self._root}/{name}", recursive=recursive)
        ):
            yield entry.path.removeprefix(self._root).lstrip("/"), entry

    def open(self, name: str) -> BinaryIO:
        return self._system.open_input_file(f"{self._root}/{name}")

    def save(self, name: str, write: Callable[[BinaryIO], None]) -> None:
        """Write to a hidden temporary file and rename it, so readers never see a partial file.

        A lost, retried or duplicated task leaves either the previous file or a complete new one.
        """
        path = f"{self._root}/{name}"
        temp_path = _make_temp_path(path)
        self._system.create_dir(self._root)
        stream = self._system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        )
        try:
            with stream:
                write(stream)
        except Exception:
            self._system.delete_file(temp_path)
            raise
        self._system.move(temp_path, path)
