"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from tabmill.workspace import resolve_hadoop_path, unique_name


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths against its warehouse folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths exists, so that a job can fail fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists.")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return an iterator over the paths matching a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_hidden_files(
    spark: SparkSession, folder: str, extensions: Sequence[str]
) -> list[tuple[str, int]]:
    """Return the name and modification time (ms) of files with these extensions that Spark skips as hidden."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{folder}/[_.]*.{{{','.join(extensions)}}}"
    )
    statuses = file_system.globStatus(hadoop_path) or ()
    return [
        (status.getPath().getName(), status.getModificationTime())
        for status in statuses
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, failing if the target already exists."""
    require_absent(spark, target)
    file_system, source_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique folder path under ``parent`` and delete that folder on exit."""
    folder = f"{parent}/{unique_name(purpose)}"
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


class CreatedFolderTracker:
    """Tracks the folders created by this run, so that cleanup never deletes a pre-existing folder."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def claim(self, folder: str) -> str:
        """Track ``folder`` if it does not exist yet, and return its path. Call this before writing to it."""
        if not exists(self._spark, folder):
            self._made.add(folder)
        return folder

    def remove(self, folder: str) -> None:
        """Delete ``folder`` if this run created it; otherwise do nothing."""
        if folder in self._made:
            self._made.remove(folder)
            file_system, hadoop_path = resolve_hadoop_path(self._spark, folder)
            file_system.delete(hadoop_path, True)
