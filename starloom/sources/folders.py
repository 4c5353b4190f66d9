"""Manage folders and small JSON records on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the Hadoop FileSystem API using the session's credentials."""

    uri: str
    _files: Any
    _as_path: Any

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        """Return a Folder for the given path or URI, which does not have to exist yet."""
        path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = path_class(str(location))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(fs.makeQualified(path).toString(), fs, path_class)

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}", self._files, self._as_path)

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._as_path(self.uri))
        return self

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._as_path(self.uri))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._as_path(self.uri))
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each data file in the folder."""
        statuses = self._files.listStatus(self._as_path(self.uri))
        return [
            s.getLen()
            for s in statuses
            if not s.getPath().getName().startswith(("_", "."))
        ]

    def last_record_number(self) -> int:
        """Return the latest record number (1-based), or 0 if there are no records."""
        statuses = self._files.globStatus(self._as_path(f"{self.uri}/[0-9]*.json"))
        return (
            int(statuses[-1].getPath().getName().removesuffix(".json"))
            if statuses
            else 0
        )

    def record(self, number: int) -> Any:
        """Read and parse a JSON record, or return None if ``number`` is 0."""
        if not number:
            return None
        stream = self._files.open(self._record_path(number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append_record(self, value: Any) -> None:
        """Append a JSON record atomically, never overwriting an existing one."""
        temp_path = self._as_path(f"{self.uri}/_{uuid.uuid4().hex}")
        target_path = self._record_path(self.last_record_number() + 1)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another job is writing to {self.uri}")

    def _record_path(self, number: int) -> Any:
        return self._as_path(f"{self.uri}/{number:010d}.json")


class TemporaryFolder(Folder):
    """A temporary folder owned by this application. Only this Folder type supports deletion."""

    @classmethod
    def under(cls, parent: Folder, prefix: str) -> TemporaryFolder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = cls(
            f"{parent.uri}/{prefix}-{uuid.uuid4().hex}", parent._files, parent._as_path
        )
        folder.create()
        folder._files.deleteOnExit(folder._as_path(folder.uri))
        return folder

    def remove(self) -> None:
        """Delete the folder and all of its contents immediately."""
        self._files.delete(self._as_path(self.uri), True)
        self._files.cancelDeleteOnExit(self._as_path(self.uri))
