"""Toxicity scoring with a linear classifier over naive Bayes features (Wang and Manning 2012).

Each feature is a binary indicator for a character n-gram, scaled by its log-count ratio between
toxic and clean texts. Using presence rather than frequency keeps a single insult from being diluted
in a long document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from versekin.llm.batches import (
    group_values_by_row,
    map_texts,
    release_memory,
    slice_by_bytes,
)
from versekin.llm.linear import fit_logistic, sigmoid
from versekin.llm.ngrams import KeyCounter, count_ngrams
from versekin.llm.rows import sanitize_text
from versekin.sources.workspace import stage

GRAM_SIZES = range(4, 9)
MAX_FEATURES = 4096
PENALTY = 0.5

_SMOOTHING = 0.2
_NGRAM_COUNT_BUFFER_SIZE = 2**20

# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
_MIN_CHI_SQUARED = 10.83

_TRAINING_SCHEMA = StructType().add("features", VectorUDT()).add("label", "integer")


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, in ascending order, with their log-count ratios and weights."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_col: str = "text",
        label_col: str = "label",
        max_features: int = MAX_FEATURES,
        penalty: float = PENALTY,
    ) -> ToxicityModel:
        """Fit the model on all rows with a non-null label (1 for toxic, 0 for clean).

        Selects the n-grams most significantly overrepresented in toxic texts, breaking ties by
        hash. If none qualify, as with empty or single-class input, the model always predicts the
        smoothed fraction of toxic rows. Null text is treated as empty. Rows are not deduplicated.
        """
        label = (col(label_col).cast("int") > 0).cast("int").alias("label")
        train_df = stage(
            labelled_df.select(sanitize_text(text_col).alias("text"), label).dropna()
        )
        class_counts = dict(train_df.groupBy("label").count().collect())
        n_clean = class_counts.get(0, 0)
        n_toxic = class_counts.get(1, 0)
        ngrams = np.empty(0, np.int64)
        ratios = np.empty(0)
        if n_clean and n_toxic:
            ngrams, ratios = _log_count_ratios(train_df, n_clean, n_toxic, max_features)
        if not len(ngrams):
            return cls(ngrams, ratios, ratios, math.log((n_toxic + 1) / (n_clean + 1)))
        examples = _build_training_examples(train_df, ngrams, ratios)
        return cls(ngrams, ratios, *fit_logistic(examples, penalty, intercept=True))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null and empty texts match no n-grams."""

        def compute_log_odds(texts: pa.Array) -> pa.Array:
            row_indices, feature_indices = _find_ngram_matches(texts, self.grams)
            weighted_sums = np.bincount(
                row_indices, (self.ratios * self.weights)[feature_indices], len(texts)
            )
            return pa.array(weighted_sums + self.intercept)

        return sigmoid(map_texts(compute_log_odds, pa.float64(), sanitize_text(text)))


def _log_count_ratios(
    train_df: DataFrame, n_clean: int, n_toxic: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus's top toxic n-grams by G-test statistic and their log-count ratios."""
    counts = train_df.mapInArrow(
        _count_document_frequencies, "gram bigint, toxic bigint, clean bigint"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts = stage(counts.groupBy("gram").agg(*sum_exprs))
    toxic_total, clean_total = (total or 1 for total in counts.agg(*sum_exprs).first())
    toxic = col("toxic")
    clean = col("clean")
    prior = _SMOOTHING / (toxic_total + clean_total)
    ratio = log((toxic / toxic_total + prior) / (clean / clean_total + prior))

    def log_likelihood(doc_freq: Column, n_docs: int) -> Column:
        return sum(
            zeroifnull(k * log(k / n_docs)) for k in (doc_freq, n_docs - doc_freq)
        )

    per_class_ll = log_likelihood(toxic, n_toxic) + log_likelihood(clean, n_clean)
    g_statistic = 2 * (per_class_ll - log_likelihood(toxic + clean, n_toxic + n_clean))
    candidates = counts.select(
        "gram", ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    candidates = candidates.where(
        (col("ratio") > 0) & (col("evidence") > _MIN_CHI_SQUARED)
    )
    top_features = (
        candidates.orderBy(desc("evidence"), "gram")
        .limit(max_features)
        .toArrow()
        .sort_by("gram")
    )
    return top_features["gram"].to_numpy(), top_features["ratio"].to_numpy()


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and clean texts containing each n-gram in a partition."""

    def to_record_batch(counter: KeyCounter) -> pa.RecordBatch:
        keys, counts = counter.totals()
        toxic_counts = counts * (keys & 1)
        return pa.record_batch(
            {"gram": keys >> 1, "toxic": toxic_counts, "clean": counts - toxic_counts}
        )

    counter = KeyCounter()
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            row_indices, ngrams, _ = count_ngrams(batch["text"][row_slice], GRAM_SIZES)
            labels = batch["label"][row_slice].to_numpy()
            counter.add(
                *np.unique(ngrams << 1 | labels[row_indices], return_counts=True)
            )
            if counter.size > _NGRAM_COUNT_BUFFER_SIZE:
                yield to_record_batch(counter)
                counter = KeyCounter()
        release_memory()
    yield to_record_batch(counter)


def _build_training_examples(
    train_df: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Convert each labelled text to a sparse vector of the log-count ratios of its n-grams."""
    schema = to_arrow_schema(_TRAINING_SCHEMA)

    def vectorise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            row_indices, feature_indices = _find_ngram_matches(chunk["text"], ngrams)
            fields = [
                np.zeros(len(chunk), np.int8),
                np.full(len(chunk), len(ngrams), np.int32),
                group_values_by_row(
                    feature_indices.astype(np.int32), row_indices, len(chunk)
                ),
                group_values_by_row(ratios[feature_indices], row_indices, len(chunk)),
            ]
            vectors = pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)
            yield pa.record_batch([vectors, chunk["label"]], schema)

    return train_df.mapInArrow(vectorise, _TRAINING_SCHEMA)


def _find_ngram_matches(
    texts: pa.Array, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, feature indices) for the given n-grams that occur in each text."""
    row_indices, matched_ngrams, _ = count_ngrams(texts, GRAM_SIZES, wanted=ngrams)
    return row_indices, ngrams.searchsorted(matched_ngrams)
