"""Paths on whatever file system Spark is configured for."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder path on HDFS, an object store or a mounted disk. The folder need not exist."""

    spark: SparkSession
    path: str

    def __post_init__(self) -> None:
        if not self.path or not self.path.strip():
            raise ValueError("no folder was given")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        head, slash, _ = self.path.rstrip("/").rpartition("/")
        return Folder(self.spark, head or slash or ".")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def encoded_path(self) -> str:
        """Return the URI-encoded absolute path."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().getRawPath()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, so Spark's readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid a Py4J call per entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self.file_system.listStatus(self.hadoop_path)
        )
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")
