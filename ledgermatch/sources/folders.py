"""File and directory operations on any Hadoop-compatible file system, such as HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, addressed by path or URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> "Location":
        return Location(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def resolve(self, path: str) -> str:
        """Resolve a relative path against this directory. URIs are returned unchanged."""
        return path if urlsplit(path).scheme else (self / path).path

    def relative(self, uri: str) -> str:
        """Return ``uri`` relative to this directory (the inverse of ``resolve``)."""
        return uri.replace(":///", ":/", 1).removeprefix(f"{self.path}/")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """List the names of the entries in this directory."""
        return [
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.hadoop_path)
        ]

    def make_folder(self) -> "Location":
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def new_subfolder(self, prefix: str) -> "Location":
        return (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator["Location"]:
        """Yield a new subdirectory and delete it when the context exits."""
        temp_dir = self.new_subfolder(prefix)
        try:
            yield temp_dir
        finally:
            temp_dir.file_system.delete(temp_dir.hadoop_path, True)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target`` without overwriting an existing file or directory."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Write to a temporary file and rename it into place, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)
