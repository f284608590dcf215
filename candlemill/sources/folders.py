"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "1000000d")


@dataclass(frozen=True)
class Folder:
    """A folder that may not exist yet. Handles only paths and small metadata files, not table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system().exists(self._hadoop_path())

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system rather than HDFS or an object store."""
        return self._file_system().getUri().getScheme() == "file"

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._file_system().mkdirs(self._hadoop_path())
        return self

    def names(self, prefix: str) -> list[str]:
        """Return the sorted child names that start with ``prefix``, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        child_paths = self._paths(self._file_system().listStatus(self._hadoop_path()))
        names = (path.rpartition("/")[2] for path in child_paths)
        return sorted(name for name in names if name.startswith(prefix))

    def names_holding(self, pattern: str, child_name: str) -> set[str]:
        """Return the names of subfolders that match a glob and contain ``child_name``, without listing each one."""
        statuses = self._file_system().globStatus(
            (self / pattern / child_name)._hadoop_path()
        )
        return {
            path.split("/")[-2]
            for path in self._paths(statuses)
            if path.endswith(f"/{child_name}")
        }

    def staging(self) -> ManagedFolder:
        """Return a unique staging folder to write to before publishing. Spark readers skip ``_`` folders."""
        return ManagedFolder(self.spark, (self / "_staging" / uuid.uuid4().hex).path)

    def publish_as(self, target: Folder) -> None:
        """Rename this folder so that all its files appear under ``target`` atomically."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system().rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def write_note(self, name: str, text: str) -> None:
        """Write a new small text file atomically, so readers never see a partial write."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system().create(temp_file._hadoop_path(), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.publish_as(self / name)

    def read_note(self, name: str) -> str | None:
        """Read a text file written by :meth:`write_note`, or return None if it is missing."""
        metadata_file = self / name
        if not metadata_file.exists():
            return None
        stream = self._file_system().open(metadata_file._hadoop_path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _paths(self, statuses: JavaObject | None) -> list[str]:
        """Fetch paths from the JVM as one ``{a,b}`` string, since a Py4J call per path is slow for long lists."""
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._java_class("org.apache.commons.lang3.ArrayUtils")
            .toString(paths)
            .strip("{}")
            .split(",")
        )

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)

    def _hadoop_path(self) -> JavaObject:
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self) -> JavaObject:
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Folder):
    """A uniquely named folder created by this application. Only managed folders are ever deleted."""

    def child(self, name: str) -> ManagedFolder:
        """Return a subfolder that is also managed by the application."""
        return ManagedFolder(self.spark, (self / name).path)

    def moved_to(self, target: Folder) -> ManagedFolder:
        """Rename this folder to ``target``, which must not exist, and return the renamed folder."""
        self.publish_as(target)
        return ManagedFolder(self.spark, target.path)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system().delete(self._hadoop_path(), True)


class TemporaryFolder(ManagedFolder):
    """A folder that is created on initialization and deleted no later than application exit."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, (parent / f"{label}-{uuid.uuid4().hex}").path)
        self.create()
        self._file_system().deleteOnExit(self._hadoop_path())
