"""Helpers for paths and temporary storage on Spark's configured file system."""

import json
import tempfile
import time
import uuid
from contextlib import closing
from copy import copy
from functools import lru_cache
from urllib.parse import quote, unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


@lru_cache(maxsize=16)
def _get_java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


@lru_cache(maxsize=4096)
def _get_fs_and_path(context: SparkContext, path: str):
    """Return the Hadoop FileSystem and Path for ``path``. Cached to avoid several JVM calls per micro-batch."""
    hadoop_path = _get_java_class(context, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return _get_java_class(self.spark.sparkContext, class_name)

    def _hadoop(self):
        return _get_fs_and_path(self.spark.sparkContext, self.path)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not use Spark's default file system."""
        fs, path = self._hadoop()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def file_size(self) -> int:
        """Return the file size in bytes, or 0 if the path is not a file."""
        fs, path = self._hadoop()
        return fs.getFileStatus(path).getLen() if fs.isFile(path) else 0

    def modified_second(self) -> float:
        """Return the modification time in epoch seconds, or 0 if the path does not exist."""
        fs, path = self._hadoop()
        statuses = fs.globStatus(path)
        return statuses[0].getModificationTime() / 1000 if statuses else 0

    def touch(self, mtime: float | None = None) -> None:
        """Create the folder if it is missing and set its modification time, which defaults to now."""
        fs, path = self._hadoop()
        fs.mkdirs(path)
        self.set_modified(time.time() if mtime is None else mtime)

    def set_modified(self, mtime: float) -> None:
        """Set the modification time of a file or folder, in epoch seconds."""
        fs, path = self._hadoop()
        fs.setTimes(path, int(mtime * 1000), -1)

    def names(self) -> list[str]:
        """Return the sorted entry names, skipping hidden entries as Spark's readers do."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        # Concatenate in the JVM, since one call per entry is slow for a table with thousands of batches.
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(entries).mkString("\n")
        names = (entry.rpartition("/")[2] for entry in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        fs, path = self._hadoop()
        with closing(fs.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, content: dict) -> None:
        """Atomically create a small JSON file."""
        temp_file = Folder(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        fs, path = temp_file._hadoop()
        with closing(fs.create(path)) as stream:
            stream.write(json.dumps(content).encode())
        temp_file.move_to(self)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder so that its files appear atomically at ``target``."""
        fs, source = self._hadoop()
        _, destination = target._hadoop()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")


class OwnFolder(Folder):
    """A uniquely named folder owned by the current run. Only owned folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def commit_as(self, target: Folder) -> "OwnFolder":
        """Move the folder to its final path and return a handle to the new location."""
        self.move_to(target)
        committed = copy(self)
        committed.path = target.path
        return committed

    def remove(self) -> None:
        fs, path = self._hadoop()
        fs.delete(path, True)

    def keep_until_exit(self) -> "OwnFolder":
        """Create the folder and mark it for deletion on application exit."""
        fs, path = self._hadoop()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return self


def folder_name(table: str) -> str:
    """Escape a table name from configuration data into a safe, non-hidden folder name."""
    escaped = quote(table, safe="").replace(".", "%2E")
    return "%5F" + escaped[1:] if escaped.startswith("_") else escaped or "%"


def table_name(folder: str) -> str:
    """Decode a table name escaped by :func:`folder_name`."""
    return "" if folder == "%" else unquote(folder)


def create_temp_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """A new folder in the shared space named by ``spark.checkpoint.dir``, kept until the application ends."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        context.setCheckpointDir(checkpoint_dir)
    return OwnFolder(Folder(spark, checkpoint_dir), prefix).keep_until_exit()


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared temporary storage and read it back.

    This truncates the lineage in a way that survives executor loss, makes repeated scans cheap, and
    gives the optimizer accurate size statistics.
    """
    return _write_and_reload(rows, create_temp_folder(rows.sparkSession, "stage"))


class IterationCheckpointer:
    """Like :func:`materialize`, but for iterative algorithms: only the latest checkpoint is retained."""

    def __init__(self):
        self._folder: OwnFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, create_temp_folder(
            rows.sparkSession, "pass"
        )
        checkpointed = _write_and_reload(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return checkpointed
