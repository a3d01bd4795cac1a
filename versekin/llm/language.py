"""Language identification using rank-order profiles (Cavnar and Trenkle 1994).

A profile ranks the most frequent character n-grams. The distance between a text and a language is
the out-of-place measure: the sum of rank differences between the text's profile and the language's,
with the maximum penalty for n-grams missing from the language profile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from versekin.llm.batches import map_texts, slice_by_bytes
from versekin.llm.ngrams import NGRAM_BITS, KeyCounter, count_ngrams
from versekin.llm.rows import sanitize_text
from versekin.operators.ordering import top_k

UNDETERMINED = "und"
NGRAM_SIZES = range(1, 4)
NGRAMS_PER_PROFILE = 1000
MAX_LANGUAGES = 1000

# Below this score, a text has almost no overlap with any fitted language profile.
MIN_SCORE = 0.1

_MAX_COUNTER_SIZE = 2**20
_TRAINING_BYTES = 2**20
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted n-gram profiles. ``ranks`` has one row per language, with -1 for missing n-grams."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        size: int = NGRAMS_PER_PROFILE,
    ) -> LanguageProfiles:
        """Rank the ``size`` most frequent n-grams of each language across all labeled texts.

        Counts are pre-aggregated before the shuffle, and only the profiles are collected to the
        driver. Duplicate rows are counted each time they occur. Ties are broken by n-gram hash.
        """
        labeled_docs = docs.select(
            col(lang_col).cast("string").alias("lang"),
            sanitize_text(text_col).alias("text"),
        ).filter("lang IS NOT NULL")
        counts = labeled_docs.mapInArrow(
            _count_by_language, "lang string, gram bigint, count bigint"
        )
        counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        top_ngrams = top_k(counts, ["lang"], [desc("count"), "gram"], size)
        if labeled_docs.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"{lang_col} names over {MAX_LANGUAGES} languages")
        top_ngrams = top_ngrams.toArrow()
        languages, rows = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
        ngrams, columns = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
        ranks = np.full(
            (len(languages), len(ngrams) + 1), -1, np.min_scalar_type(-size)
        )
        ranks[rows, columns] = top_ngrams["rank"].to_numpy() - 1
        return cls(languages.tolist(), np.append(ngrams, 2**NGRAM_BITS), ranks, size)

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the nearest ``lang`` and its ``score``.

        The score is 1 at distance 0 and 0 at the maximum distance. Ties go to the language that
        sorts first. Null texts and texts without letters get "und" with a score of 0, as does
        every text if no languages were fitted.
        """
        return map_texts(self._guess, _PREDICTION_TYPE, sanitize_text(text))

    def accepts(self, text: Column | str, min_score: float = MIN_SCORE) -> Column:
        """Check that the text has a letter and, if profiles exist, scores above ``min_score``."""
        if not self.languages:
            return sanitize_text(text).rlike(r"\p{L}")
        return self.identify(text)["score"] > min_score

    def _guess(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), _PREDICTION_TYPE)
        rows, ngrams, ranks = _build_profiles(texts, self.size)
        columns = self.grams.searchsorted(ngrams)
        columns[self.grams[columns] != ngrams] = -1
        distances = np.empty((len(self.languages), len(texts)))
        for distance, profile in zip(distances, self.ranks):
            expected_ranks = profile[columns]
            penalties = np.where(
                expected_ranks < 0, self.size, np.abs(expected_ranks - ranks)
            )
            distance[:] = np.bincount(rows, penalties, len(texts))
        max_distances = np.bincount(rows, minlength=len(texts)) * self.size
        scores = (max_distances - distances.min(axis=0)) / np.maximum(max_distances, 1)
        nearest_langs = pa.array(self.languages).take(distances.argmin(axis=0))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        fields = [
            pc.if_else(has_letter, nearest_langs, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]
        return pa.StructArray.from_arrays(fields, type=_PREDICTION_TYPE)


def _build_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, n-gram, rank) arrays for the ``size`` most frequent n-grams of each text."""
    rows, ngrams, counts = count_ngrams(texts, NGRAM_SIZES)
    frequency_order = ((rows << 32) - counts).argsort(kind="stable")
    ranks = np.arange(len(rows)) - rows.searchsorted(np.arange(len(texts)))[rows]
    in_profile = ranks < size
    return rows[in_profile], ngrams[frequency_order[in_profile]], ranks[in_profile]


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters: dict[str, KeyCounter] = defaultdict(KeyCounter)

    def flush_counters() -> Iterator[pa.RecordBatch]:
        while counters:
            language, counter = counters.popitem()
            ngrams, counts = counter.totals()
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "gram": ngrams, "count": counts})

    for batch in batches:
        for batch_slice in slice_by_bytes(batch["text"], _TRAINING_BYTES):
            texts_by_language = defaultdict(list)
            for row in batch[batch_slice].to_pylist():
                texts_by_language[row["lang"]].append(row["text"])
            for language, texts in texts_by_language.items():
                _, ngrams, counts = count_ngrams(
                    pa.array([" ".join(texts)]), NGRAM_SIZES
                )
                counters[language].add(ngrams, counts)
            if sum(counter.size for counter in counters.values()) > _MAX_COUNTER_SIZE:
                yield from flush_counters()
    yield from flush_counters()
