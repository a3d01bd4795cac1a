"""Aggregate song vectors into one vector per artist, visitor or other group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, size

from versekin.functions.vectors import NORM_EPSILON, length, unit, vector_sum


def sum_vectors(df: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Return each group's row count as ``n_songs`` and its vector sum as ``total``."""
    total = vector_sum("vector", dimensions).alias("total")
    return df.groupBy(key).agg(count("*").alias("n_songs"), total)


def unit_profiles(df: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Return each group's normalized vector sum as (id, vector), dropping near-zero sums."""
    totals = sum_vectors(df, key, dimensions).filter(length("total") >= NORM_EPSILON)
    return totals.select(col(key).alias("id"), unit("total").alias("vector"))


def get_dimensions(vectors: DataFrame) -> int:
    """Return the vector dimensionality of a materialized table, or 1 if it is empty."""
    first_row = vectors.select(size("vector")).first()
    return first_row[0] if first_row else 1
