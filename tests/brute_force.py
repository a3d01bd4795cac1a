"""Reference implementations in plain Python and NumPy for results that SQL cannot express."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

import numpy as np
import pandas as pd

from tests.comparing import get_latest_table_paths, run_sql
from versekin.plans.features_sql import HASHED_TFIDF


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(
        get_latest_table_paths(data_dir)[name], dtype_backend="numpy_nullable"
    )


def corpus(data_dir: str) -> pd.DataFrame:
    """Load songs with a non-null artist, title and text, cleaned and indexed by sorted song_id."""
    songs = read(data_dir, "songs").dropna(subset=["artist", "song", "text"])
    return (
        songs.assign(text=songs.text.str.strip().str[:2000])
        .set_index("song_id")
        .sort_index()
    )


def terms(data_dir: str, texts: pd.Series) -> list[Counter]:
    stop_words = set(read(data_dir, "stop_words").word)
    tokenized = (re.findall(r"\w\w+", text.lower()) for text in texts)
    return [
        Counter(word for word in tokens if word not in stop_words)
        for tokens in tokenized
    ]


def build_tfidf_matrix(
    data_dir: str, texts: pd.Series, train_texts: pd.Series | None = None
) -> pd.DataFrame:
    """Compute sublinear TF-IDF on the 5,000 most frequent terms, one L2-normalized row per text."""
    train_counts = terms(data_dir, texts if train_texts is None else train_texts)
    corpus_freq = Counter(term for counts in train_counts for term in counts.elements())
    doc_freq = Counter(term for counts in train_counts for term in counts)
    vocabulary = sorted(
        sorted(corpus_freq, key=lambda term: (-corpus_freq[term], term))[:5000]
    )
    term_index = {term: index for index, term in enumerate(vocabulary)}
    matrix = np.zeros((len(texts), len(term_index)))
    for row, counts in zip(matrix, terms(data_dir, texts)):
        for term in counts.keys() & term_index.keys():
            idf = 1 + np.log((len(train_counts) + 1) / (doc_freq[term] + 1))
            row[term_index[term]] = (1 + np.log(counts[term])) * idf
    return pd.DataFrame(l2_normalize(matrix), index=texts.index, columns=vocabulary)


def compute_hashed_cosines(data_dir: str) -> pd.DataFrame:
    """Compute pairwise cosine similarity for songs with non-zero hashed TF-IDF vectors."""
    entries = run_sql(HASHED_TFIDF, data_dir).to_pandas().query("weight > 0")
    matrix = entries.pivot(index="song_id", columns="slot", values="weight").fillna(0)
    return matrix @ matrix.T


def get_pairs_above_threshold(
    cosines: pd.DataFrame, threshold: float
) -> dict[tuple[int, int], float]:
    rows, columns = np.nonzero(cosines.to_numpy() > threshold)
    id_pairs = zip(cosines.index[rows], cosines.columns[columns])
    return dict(zip(id_pairs, cosines.to_numpy()[rows, columns]))


def load_dense_vectors(data_dir: str) -> pd.DataFrame:
    table = read(data_dir, "song_vectors").set_index("song_id").sort_index()
    return table.filter(regex=r"^f\d+$").astype(float)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def get_top_k_matches(
    cosines: np.ndarray, mask: np.ndarray, k: int, scale: float = 1e9
) -> list:
    """Return (row, column, rank) for each row's top ``k`` columns where ``mask`` is true.

    Ties are broken by the lower column index.
    """
    order = np.where(mask, -np.rint(cosines * scale), np.inf).argsort(kind="stable")[
        :, :k
    ]
    ranked = (
        (row, int(column), rank + 1) for (row, rank), column in np.ndenumerate(order)
    )
    return [entry for entry in ranked if mask[entry[:2]]]


def recall(actual: list, expected: list) -> float:
    """Return the fraction of expected matches that were retrieved, ignoring rank."""
    return len(
        {entry[:2] for entry in actual} & {entry[:2] for entry in expected}
    ) / len(expected)
