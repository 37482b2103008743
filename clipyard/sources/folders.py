"""Helpers for accessing the cluster's shared file system and materializing intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for directory operations that the DataFrame API doesn't provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._location = self._new_path(self.path)
        self._files = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, for use by other file system clients."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._location).getLength()

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._files.getFileStatus(self._location).isFile()

    def move_into(self, name: str, subfolder: str) -> None:
        """Move an entry into a subdirectory, creating the subdirectory if needed."""
        target_dir = self._new_path(self._location, subfolder)
        self._files.mkdirs(target_dir)
        if not self._files.rename(
            self._new_path(self._location, name), self._new_path(target_dir, name)
        ):
            raise OSError(f"could not move {self.path}/{name} into {subfolder}")

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._location).getModificationTime()

    def create_until_exit(self) -> None:
        """Create the directory and mark it for deletion on application exit. Raise FileExistsError if it exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._new_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._new_path(self._location, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._new_path(self._location, name)):
            raise OSError(f"could not create {self.path}/{name}")


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the cluster names in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clipyard-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/clipyard/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in a new shared directory that is deleted on application exit."""
    folder = Folder(spark, new_shared_path(spark, "scratch"))
    folder.create_until_exit()
    return f"{folder.path}/rows"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write an intermediate result to shared storage as Parquet and read it back.

    This truncates the lineage, and the result survives executor loss. Downstream steps benefit from column and
    partition pruning, and the optimizer gets accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)
