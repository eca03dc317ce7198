"""Read and write small documents and list directories on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from scorewarden.errors import ContractError, ScorewardenError
from scorewarden.session import resolve_output_dir


def to_strict_json(document: Any, indent: int | None = 2) -> str:
    """Serialize to JSON with sorted keys and a trailing newline. Raise ``ContractError`` on NaN or infinity."""
    try:
        return (
            json.dumps(document, indent=indent, sort_keys=True, allow_nan=False) + "\n"
        )
    except ValueError as error:
        raise ContractError(
            f"the document can't be written as strict JSON: {error}"
        ) from error


class Location:
    """A file or directory accessed through the Hadoop file system for its URI. Provides no delete operations."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    @classmethod
    def for_output(cls, spark: SparkSession, output_dir: str | None) -> Location:
        return cls(spark, resolve_output_dir(spark, output_dir))

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the location is only accessible through Hadoop."""
        fs, path = self._resolve()
        uri = fs.makeQualified(path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def as_folder(self) -> Location:
        """Create the directory if it doesn't exist, and return this location."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def read_text(self) -> str | None:
        """Return the file's content, or None if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def read_json(self) -> Any:
        content = self.read_text()
        if content is None:
            raise ContractError(f"{self} is missing")
        try:
            return json.loads(content)
        except ValueError as error:
            raise ContractError(f"{self} is not readable: {error}") from error

    def write_text(self, content: str) -> None:
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def write_json(self, document: Any, indent: int | None = 2) -> None:
        self.write_text(to_strict_json(document, indent))

    def create_json(self, document: Any) -> None:
        """Atomically create a JSON file. Raise ``ScorewardenError`` if it already exists."""
        staging_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        staging_file.write_json(document, indent=None)
        staging_file.publish_as(self)

    def publish_as(self, target: Location) -> None:
        """Rename this staged file or directory to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise ScorewardenError(f"another job has written {target} in the meantime")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Use the raw local file system, because checksum sidecar files would make a hand-edited document unreadable.
        return (fs.getRawFileSystem() if fs.getScheme() == "file" else fs), path
