"""Ranking and row numbering without shuffling a whole table or group into one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from versekin.functions.scores import COSINE_SCALE, quantize
from versekin.functions.vectors import constant_array
from versekin.operators.shuffles import skew_join
from versekin.sources.workspace import checkpoint

Columns = Sequence[Column | str]

# monotonically_increasing_id stores the row offset in this many low bits, the partition id above.
_PARTITION_ID_SHIFT = 33


def rank_within(group_by: Columns, order_by: Columns) -> Column:
    """Number the rows of each group from 1. Use only for groups that are known to be small."""
    return row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))


def top_k(
    df: DataFrame,
    group_by: Columns,
    order_by: Columns,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark limits every group to ``k`` rows per task before the shuffle, so groups may be any size.
    """
    return df.withColumn(output_col, rank_within(group_by, order_by)).filter(
        col(output_col) <= k
    )


def closest_first(scale: float = COSINE_SCALE) -> list[Column]:
    """Return the sort order for recommendations: quantized cosine descending, then id ascending."""
    return [quantize(col("cosine"), scale).desc(), col("similar_id")]


def number_rows(df: DataFrame, order_by: Columns, output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must have no ties.

    The table is range-partitioned and each task numbers its own rows. Only one row count per
    partition is collected, to compute the partition offsets.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _PARTITION_ID_SHIFT)
    row_offset = col(output_col) % (1 << _PARTITION_ID_SHIFT)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.withColumn(
        output_col, constant_array(list(offsets), "bigint")[partition_id] + row_offset
    )


def number_within(
    df: DataFrame, group_by: Sequence[str], order_by: Columns, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, supporting groups too large for a single task."""
    numbered = number_rows(df, [*group_by, *order_by], output_col)
    group_offsets = numbered.groupBy(*group_by).agg(F.min(output_col).alias("_start"))
    joined = skew_join(numbered, group_offsets, group_by)
    return joined.withColumn(output_col, col(output_col) - col("_start") + 1).drop(
        "_start"
    )
