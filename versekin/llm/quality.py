"""Document quality scoring by pairwise ranking (Bradley and Terry 1952).

A document's strength is a weighted sum of its features, and the probability that it is preferred to
another is the logistic function of their difference in strength. Preferences determine only these
differences, so the quality threshold is chosen afterwards as a quantile of the corpus's strengths.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
    zip_with,
)

from versekin.llm.batches import map_texts, to_utf8_bytes
from versekin.llm.linear import fit_logistic, sigmoid
from versekin.llm.rows import sanitize_text
from versekin.llm.shingles import build_shingle_set, hash_words
from versekin.operators.ordering import number_rows
from versekin.operators.shuffles import skew_join
from versekin.sources.workspace import stage

PAIRS_PER_DOCUMENT = 4
PENALTY = 0.01

# Byte classes whose relative frequencies are features. All other bytes, including non-ASCII ones,
# form one additional class.
_BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
]
_BYTE_CLASSES += list(string.punctuation)
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)
_REPETITION_NGRAM_SIZES = (1, 2, 5)

# Strengths are binned to bound the size of their histogram. Out-of-range values are clipped to the
# first or last bin.
_BINS_PER_UNIT = 100
_MAX_STRENGTH = 500

_FEATURES_TYPE = pa.list_(pa.float32())


def extract_quality_features(text: Column | str) -> Column:
    """Return a feature array for the full text's length, character distribution and repetition.

    Ratios are square-root transformed to distinguish a small amount of noise from none. Null or
    empty text yields all zeros.
    """

    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_compute_text_features, to_utf8_bytes(texts))), _FEATURES_TYPE
        )

    return map_texts(extract_batch, _FEATURES_TYPE, sanitize_text(text))


def build_preference_pairs(
    labelled: DataFrame, pairs_per_document: int = PAIRS_PER_DOCUMENT
) -> DataFrame:
    """Build (winner, loser) feature pairs from (doc_id, features, label), preferring label 1 to 0.

    Both classes are numbered in pseudorandom order, and each majority-class row is paired
    round-robin with the next ``pairs_per_document`` minority-class rows. This uses every row and
    keeps the number of pairs linear. Input with only one class yields no pairs.
    """
    rows = labelled.select(
        "features", "label", xxhash64("doc_id").alias("lot")
    ).dropna()
    rows = number_rows(rows, ["label", "lot", "features"], "number")
    class_counts = {0: 0, 1: 0} | dict(rows.groupBy("label").count().collect())
    minority_label, majority_label = sorted(class_counts, key=class_counts.get)
    label_to_col = {0: "loser", 1: "winner"}
    n_keys = max(class_counts[minority_label], 1)
    minority_rows = rows.filter(col("label") == minority_label).select(
        col("features").alias(label_to_col[minority_label]),
        (col("number") % n_keys).alias("seat"),
    )
    join_keys = [
        (col("number") * pairs_per_document + i) % n_keys
        for i in range(pairs_per_document)
    ]
    majority_rows = rows.filter(col("label") == majority_label).select(
        col("features").alias(label_to_col[majority_label]),
        explode(array(join_keys)).alias("seat"),
    )
    return skew_join(majority_rows, minority_rows, ["seat"]).select("winner", "loser")


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model with one weight per feature. Without weights, every strength is zero."""

    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, pairs: DataFrame, penalty: float = PENALTY) -> QualityRanker:
        """Minimise the logistic loss on the feature differences of all (winner, loser) rows."""
        difference = zip_with("winner", "loser", lambda a, b: a - b).alias("difference")
        differences = stage(pairs.dropna(subset=["winner", "loser"]).select(difference))
        if differences.isEmpty():
            return cls()
        training_data = differences.select(
            array_to_vector(col("difference")).alias("features"), lit(1).alias("label")
        )
        return cls(
            tuple(fit_logistic(training_data, penalty, intercept=False)[0].tolist())
        )

    def strength(self, features: Column) -> Column:
        """Compute the Bradley-Terry strength. Only its ordering and differences are meaningful."""
        terms = (
            features[i] * weight for i, weight in enumerate(self.weights) if weight
        )
        return sum(terms, lit(0.0))


@dataclass(frozen=True)
class StrengthDistribution:
    """Histogram of a corpus's strengths: the non-empty bins and their cumulative row counts."""

    steps: np.ndarray
    rows_up_to: np.ndarray

    @classmethod
    def of(cls, scored: DataFrame) -> StrengthDistribution:
        """Build the histogram from every row's ``strength``."""
        counts = (
            scored.groupBy(_get_strength_bin().alias("step"))
            .count()
            .toArrow()
            .sort_by("step")
        )
        return cls(counts["step"].to_numpy(), counts["count"].to_numpy().cumsum())

    def quantile(self, fraction: float) -> float:
        """Return a threshold with as many rows below it as ``fraction`` allows.

        Tied rows are never split; they stay above the threshold.
        """
        if not len(self.steps):
            return 0.0
        n_bins_below = self.rows_up_to.searchsorted(
            round(fraction * self.rows_up_to[-1]), "right"
        )
        edges = np.r_[self.steps[0] - 2, self.steps, self.steps[-1] + 2]
        threshold = (
            float(edges[n_bins_below] + 1 + edges[n_bins_below + 1])
            / 2
            / _BINS_PER_UNIT
        )
        return threshold if abs(threshold) <= _MAX_STRENGTH else threshold * math.inf

    def best_share(self, labelled: DataFrame) -> float:
        """Return the corpus rejection rate that misclassifies the fewest (strength, label) rows.

        If several thresholds tie, the middle one is used. Returns 0 if no row has label 0.
        """
        gain = F.sum(1 - 2 * col("label")).alias("gain")
        bin_gains = (
            labelled.dropna(subset="label")
            .groupBy(_get_strength_bin().alias("step"))
            .agg(gain)
        )
        bin_gains = bin_gains.toArrow().sort_by("step")
        bins = bin_gains["step"].to_numpy()
        cumulative_gains = bin_gains["gain"].to_numpy().cumsum()
        if not len(self.steps) or cumulative_gains.max(initial=0) <= 0:
            return 0.0
        best_indices = np.flatnonzero(cumulative_gains == cumulative_gains.max())
        threshold_bin = bins[best_indices[len(best_indices) // 2] :][:2].mean()
        n_rejected = np.append(0, self.rows_up_to)[
            self.steps.searchsorted(threshold_bin, "right")
        ]
        return float(n_rejected / self.rows_up_to[-1])


def quality_score(
    strength: Column, threshold: float, score_at_threshold: float = 0.5
) -> Column:
    """Map strength to an increasing 0-1 score equal to ``score_at_threshold`` at ``threshold``."""
    return sigmoid(
        strength - threshold + math.log(score_at_threshold / (1 - score_at_threshold))
    )


def _get_strength_bin() -> Column:
    clipped = greatest(least("strength", lit(_MAX_STRENGTH)), lit(-_MAX_STRENGTH))
    return floor(clipped * _BINS_PER_UNIT)


def _compute_text_features(text: bytes) -> np.ndarray:
    words = hash_words(text)
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    lines = text.split(b"\n")
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    repeat_counts = [
        max(len(words) - n + 1 - len(build_shingle_set(words, n)), 0)
        for n in _REPETITION_NGRAM_SIZES
    ]
    repetition_ratios = [
        *np.divide(repeat_counts, n_words),
        np.count_nonzero(words[1:] == words[:-1]) / n_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
    ]
    ratios = np.append(
        np.bincount(_BYTE_TO_CLASS, byte_counts) / n_bytes, repetition_ratios
    )
    return np.append(np.sqrt(ratios), math.log1p(len(words)) / 10).astype(np.float32)
