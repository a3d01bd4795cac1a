"""Conversions between cosine similarity, distances and the user-facing match score."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rint, sqrt, when

Number = TypeVar("Number", float, Column)

# Rankings compare values to nine decimal places, so ties are broken by id and not by float error.
# Squared distance is 2 - 2 * cosine, so ranking by it needs twice the resolution in the cosine.
COSINE_SCALE = 1e9
SQUARED_DISTANCE_SCALE = 2e9


def quantize(value: Column, scale: float = COSINE_SCALE) -> Column:
    """Scale the value and round to the nearest integer, for use as a sort key."""
    return rint(value * scale)


def round_score(value: Column | str) -> Column:
    """Round to the six decimal places used in published tables."""
    return F.round(value, 6)


def cosine_distance(cosine: Number) -> Number:
    """Return ``1 - cosine``. This also converts a cosine distance back to a similarity."""
    return 1 - cosine


def euclidean_to_cosine(distance: Number) -> Number:
    """Convert the Euclidean distance between unit vectors to cosine similarity."""
    return 1 - distance * distance / 2


def cosine_to_euclidean(cosine: Column) -> Column:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return when(cosine >= 1, 0.0).otherwise(sqrt(2 - 2 * cosine))


def match_score(cosine: Column) -> Column:
    """Convert cosine similarity to an integer percentage from 0 to 100.

    Round to three decimal places before truncating, otherwise an exact duplicate could score 99.
    """
    percent = floor(F.round(cosine * 100, 3))
    return when(cosine <= 0, 0).when(cosine >= 1, 100).otherwise(percent).cast("int")
