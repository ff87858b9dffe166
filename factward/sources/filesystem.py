"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a local or distributed file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("Path")(path)
        self._files = self._path.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def modified_at(self) -> int:
        """Return the modification time of this file, or of the newest file in this folder, in epoch milliseconds."""
        statuses = self._files.listStatus(self._path)
        return max(
            (status.getModificationTime() for status in statuses if status.isFile()),
            default=0,
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``, relative to this folder."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}")) or ()
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write ``value`` to a temporary file and rename it, so readers never see a partial write."""
        temp_path = self._path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
        temp_file = Location(self.spark, temp_path.toString())
        temp_file.write_bytes(json.dumps(value).encode())
        temp_file.move_onto(self)

    def read_json(self) -> Any:
        if not self.exists():
            raise FileNotFoundError(self.path)
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def move_onto(self, target: Location) -> None:
        """Rename this file to ``target``, overwriting any existing file. Raise if ``target`` is a folder."""
        if target._files.isDirectory(target._path):
            raise IsADirectoryError(target.path)
        if not self._files.rename(self._path, target._path):
            rename_enum = self._hadoop("Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop("FileContext").getFileContext(
                self._files.getUri(), self._settings
            )
            context.rename(self._path, target._path, options)

    def _new_folder(self, prefix: str) -> Location:
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder._files.mkdirs(folder._path)
        return folder

    def new_folder_until_exit(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._new_folder(prefix)
        folder._files.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        folder = self._new_folder(prefix)
        try:
            yield folder
        finally:
            folder._files.delete(folder._path, True)
