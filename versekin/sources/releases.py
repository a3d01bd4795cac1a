"""Atomic multi-table publishing through versioned releases.

Each run writes its tables to a new folder under ``releases/`` and commits it with a success marker.
Readers resolve each table to the latest committed release that contains it, so they never see a
partial run. Previous releases are retained for jobs that are still reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from versekin.sources import files


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@contextmanager
def new_release(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new release path to write tables to, and commit it if the block succeeds."""
    existing_releases = files.children(spark, f"{folder}/releases")
    version = (
        int(existing_releases[-1].partition("-")[0]) + 1 if existing_releases else 1
    )
    release = f"{folder}/releases/{version:08d}-{uuid.uuid4().hex[:8]}"
    yield release
    files.mark_complete(spark, release)


class PublishedTables:
    """Snapshot of a folder's published tables. Releases take precedence over unversioned tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        root = f"{folder}/releases"
        paths = (f"{root}/{name}" for name in files.children(spark, root))
        self.releases = [path for path in paths if files.is_complete(spark, path)]

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path_of(name))

    def home_of(self, name: str) -> str:
        """Return the folder that contains the table's current version."""
        for release in reversed(self.releases):
            if files.exists(self.spark, table_path(release, name)):
                return release
        return self.folder

    def path_of(self, name: str) -> str:
        """Return the path of the table's current version."""
        return table_path(self.home_of(name), name)

    def version_of(self, name: str) -> str:
        """Return a fingerprint that changes whenever the table is replaced."""
        return files.get_path_fingerprint(
            self.spark, files.require_path(self.spark, self.path_of(name))
        )

    def read(self, name: str) -> DataFrame:
        """Read the table, or raise ``FileNotFoundError`` if it does not exist."""
        return self.spark.read.parquet(
            files.require_path(self.spark, self.path_of(name))
        )
