"""Directory and small-file utilities for Hadoop-compatible file systems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(parent: str, name: str) -> str:
    """Append `name` to the `parent` path or URI."""
    return f"{str(parent).rstrip('/')}/{name}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def read_text(spark: SparkSession, path: str | Path) -> str:
    """Read a small UTF-8 file from a URI or a local path on the driver."""
    if not re.match(r"\w\w+:/", str(path)):
        return Path(path).read_bytes().decode("utf-8-sig")
    file_system, hadoop_path = _locate(spark, str(path))
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    if file_system.isDirectory(hadoop_path):
        raise IsADirectoryError(path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


class Folder:
    """A directory accessed with the session's Hadoop configuration. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._file_system, self._location = _locate(spark, self.path)

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, join_path(self.path, name))

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_directory(self) -> bool:
        return self._file_system.isDirectory(self._location)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def write_text(self, name: str, text: str) -> str:
        """Write a new small text file in this directory and return its URI."""
        hadoop_path = self._file_system.makeQualified(self.child(name)._location)
        with closing(self._file_system.create(hadoop_path, False)) as stream:
            stream.write(text.encode())
        return hadoop_path.toString()

    def rename_to(self, target: "Folder") -> None:
        """Rename this directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"'{target.path}' exists already")
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not rename '{self.path}' to '{target.path}'")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new hidden staging subdirectory and delete it on exit.

        Callers write output there and rename it once complete, so readers never see partial
        output. This guarantee requires a file system with atomic directory renames.
        """
        staging_dir = TempFolder(self.spark, self.path, "_staging")
        try:
            yield staging_dir.create()
        finally:
            staging_dir.discard()


class TempFolder(Folder):
    """A uniquely named temporary directory that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, join_path(parent, f"{label}-{uuid.uuid4().hex}"))

    def discard(self) -> None:
        self._file_system.delete(self._location, True)
