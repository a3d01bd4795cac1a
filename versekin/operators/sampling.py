"""Deterministic fixed-size sampling."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, substring

from versekin.defaults import SAMPLE_SIZE, SEED
from versekin.operators.shuffles import get_parallelism
from versekin.sources.workspace import checkpoint

CALIBRATION_ROWS = 1000

_DIGITS_PER_PASS = 3
_MD5_DIGITS = 32
_ROWS_PER_TASK = 1000

# The z-score for a one-sided 99% confidence level.
_CONFIDENCE_Z_SCORE = 2.33


def draw_sample(
    df: DataFrame, key: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows from a table with a unique ``key``, or all if there are fewer.

    Rows are selected in order of the MD5 of "seed:key", so the sample is independent of row order
    and partitioning, and a larger sample contains every smaller one. The table is never sorted:
    counting keys by hash prefix finds the cutoff, and only the sampled rows are shuffled.
    """
    if size < 1:
        raise ValueError(f"A sample needs at least one row, not {size}")
    key_hash = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    cutoff, remaining = "", size
    while len(cutoff) < _MD5_DIGITS:
        prefix = substring(key_hash, 1, len(cutoff) + _DIGITS_PER_PASS)
        prefix_counts = df.filter(key_hash.startswith(cutoff)).groupBy(prefix).count()
        for cutoff, count in sorted(prefix_counts.collect()):
            if count >= remaining:
                break
            remaining -= count
        else:
            return df
        if count == remaining:
            break
    sample = df.filter(substring(key_hash, 1, len(cutoff)) <= cutoff)
    return sample.repartition(min(get_parallelism(df), 1 + size // _ROWS_PER_TASK), key)


def sample_calibration_queries(
    df: DataFrame, size: int = CALIBRATION_ROWS
) -> DataFrame:
    """Sample queries for evaluating an approximate search, independently of any training sample."""
    return checkpoint(draw_sample(df, "id", size, seed=-SEED))


class RecallEstimate(NamedTuple):
    """Recall measured on a sample (``share``) and its effective sample size (``observations``)."""

    share: float
    observations: float

    @classmethod
    def of(cls, ground_truth: DataFrame, retrieved: DataFrame) -> RecallEstimate:
        """Measure the recall of the ``retrieved`` (id, similar_id) pairs against ``ground_truth``.

        Hits and misses within a query are correlated, so each query counts as a single
        observation, weighted by its number of true matches.
        """
        join_keys = ["id", "similar_id"]
        outcomes = ground_truth.join(
            retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
        )
        per_query = outcomes.groupBy("id").agg(
            F.count("*").alias("n"), F.count("hit").alias("hits")
        )
        sums = per_query.selectExpr("sum(n)", "sum(double(n) * n)", "sum(hits)")
        total, sum_of_squares, hits = sums.first()
        return cls(hits / total, total**2 / sum_of_squares) if total else cls(0, 0)

    @property
    def assured(self) -> float:
        """The lower bound of the Wilson score interval (Wilson 1927) for the true recall."""
        if not self.observations:
            return 0.0
        z2_over_n = _CONFIDENCE_Z_SCORE**2 / self.observations
        margin = math.sqrt(z2_over_n * self.share * (1 - self.share) + z2_over_n**2 / 4)
        return (self.share + z2_over_n / 2 - margin) / (1 + z2_over_n)

    def could_assure(self, target_recall: float) -> bool:
        """Return whether the sample is large enough to confirm ``target_recall`` given no misses."""
        return self._replace(share=1).assured >= target_recall
