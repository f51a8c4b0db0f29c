"""Hadoop file system helpers and scratch space shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A Hadoop FileSystem wrapper for file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the file system Spark resolves for the path."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """List the sorted names of direct children; empty if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def file_stamps(self) -> dict[str, str]:
        """Return each data file's size and modification time, recursively, by relative path."""

        def walk(status: object, relative_path: str) -> Iterator[tuple[str, str]]:
            if not status.isDirectory():
                yield relative_path, f"{status.getLen()} bytes at {status.getModificationTime()}"
                return
            for entry in self._files.listStatus(status.getPath()):
                if not (name := entry.getPath().getName()).startswith(("_", ".")):
                    yield from walk(entry, f"{relative_path}/{name}")

        return dict(walk(self._files.getFileStatus(self._path), ""))

    def rename(self, name: str, new_name: str) -> None:
        """Move an entry to a new relative path, failing if the target already exists."""
        source, target = (self._to_path(self._path, path) for path in (name, new_name))
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"Another writer has created {target.toString()}")

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        matches = self._files.globStatus(self._to_path(self._path, pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f".{name}.{uuid4().hex}"
        stream = self._files.create(self._to_path(self._path, temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def create_scratch(self, prefix: str) -> str:
        """Create a subfolder that is deleted when its ``scratch_scope`` or the application ends."""
        scratch_path = self._to_path(self._path, f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(scratch_path)
        if scope := _scratch_scope.get():
            scope.callback(self._files.delete, scratch_path, True)
        else:
            self._files.deleteOnExit(scratch_path)
        return scratch_path.toString()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="clickledger-", ignore_cleanup_errors=True
    )


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, for this application only."""
    return Folder(spark, _get_shared_root(spark)).create_scratch(prefix)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Long-running streams need this."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back, so it is computed only once.

    The result has truncated lineage, survives executor loss and has a known size.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
