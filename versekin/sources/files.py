"""Hadoop FileSystem helpers that work on any file system Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Marker file that Spark creates after a successful write. Also marks a release as complete.
SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing found at {path}")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint made of the fully qualified path and its modification time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getPath().toString()}@{status.getModificationTime()}"


def create_temp_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that is deleted on application exit. It must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"Could not make a new folder at {folder}")
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder under ``parent``, and delete it on context exit."""
    folder = create_temp_folder(spark, f"{parent}/{purpose}-{uuid.uuid4().hex}")
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        if fs.delete(hadoop_path, True):
            fs.cancelDeleteOnExit(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the success marker to indicate that the folder is fully written."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.create(marker_path).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def change_suffix(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename a job's output files so that their suffix matches their actual format."""
    fs, _ = _get_filesystem_and_path(spark, folder)
    for name in children(spark, folder):
        if name.endswith(old_suffix):
            names = name, name.removesuffix(old_suffix) + new_suffix
            if not fs.rename(
                *(
                    _get_filesystem_and_path(spark, f"{folder}/{filename}")[1]
                    for filename in names
                )
            ):
                raise OSError(f"Could not rename {name} in {folder}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
