"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from versekin.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Use small row groups so that a file can be split across many tasks.
_COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(2**23)}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="versekin-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder for intermediate results that is deleted on application exit."""
    return files.create_temp_folder(spark, new_scratch_path(spark, prefix))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to avoid recomputation and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with its row count, for sizing the next step."""
    checkpointed = checkpoint(df)
    return checkpointed, checkpointed.count()


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and clean up its upstream shuffle files.

    The files would otherwise stay on executor disks until garbage collection triggers cleanup.
    """
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch data that this thread materialised within the block.

    Results used after the block must not depend on that data.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def materialise(df: DataFrame) -> DataFrame:
    """Materialise a large DataFrame without leaving shuffle files behind.

    Within a ``scratch_scope``, write compressed Parquet, which is smaller than a checkpoint.
    DataFrames with shuffle dependencies are always checkpointed, because a write cannot release
    their shuffle files.
    """
    spark, scope = df.sparkSession, _scope.get()
    if scope is None or b"Shuffled" in df.rdd.toDebugString():
        return checkpoint_and_release_shuffle(df)
    folder = scope.enter_context(
        files.short_lived(spark, get_shared_folder(spark), "aside")
    )
    df.write.options(**_COMPACT_PARQUET_OPTIONS).parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def stage(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing a Parquet staging table and reading it back.

    Unlike a checkpoint, this gives the planner accurate size statistics. Iterative self-joins
    need them, because size estimates multiply on every iteration.
    """
    path = f"{scratch_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
