"""TF-IDF vectorisation using either feature hashing or a fitted vocabulary.

Both models replace a ``text`` column with the parallel arrays ``slots``, ``counts`` and
``weights``. A fitted model holds a few thousand values regardless of corpus size, and applying it
needs no shuffle. A model fitted with ``max_chars`` applies the same truncation to new documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    posexplode,
    unwrap_udt,
    zip_with,
)

from versekin.defaults import NUM_HASH_FEATURES, VOCABULARY_SIZE
from versekin.functions.text import (
    extract_words,
    truncate_text,
    split_at_whitespace,
    without_stop_words,
)
from versekin.functions.vectors import constant_array, unit
from versekin.operators.totals import aggregate_by_index
from versekin.sources.tables import read_table, write_table
from versekin.sources.workspace import materialise

# Sentinel term that cannot occur in real text. It is added once to every document, so its
# frequency equals the document count.
ALL_DOCUMENTS_TERM = ""


def inverse_document_frequency(doc_freq: Column, n_docs: Column | int) -> Column:
    """Return the smoothed inverse document frequency, which is 0 for a term in every document."""
    return log((n_docs + 1) / (doc_freq + 1))


def hashed_tokens(stop_words: Sequence[str], max_chars: int | None = None) -> Column:
    """Tokenise ``text`` for the hashed model, removing stop words."""
    return without_stop_words(
        split_at_whitespace(truncate_text(col("text"), max_chars)), stop_words
    )


def count_hashed(
    documents: DataFrame, tokens: Column, n_slots: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Count each row's tokens per MurmurHash3 slot. Counts of colliding tokens are summed."""
    return _count_slots(documents, tokens, HashingTF(numFeatures=n_slots))


@dataclass(frozen=True)
class HashedModel:
    """TF-IDF model that multiplies each hash slot's raw token count by the slot's IDF."""

    stop_words: Sequence[str]
    idf: np.ndarray
    max_chars: int | None = None

    TABLE = "hashed_model"

    @classmethod
    def fit_transform(
        cls,
        corpus: DataFrame,
        stop_words: Sequence[str],
        n_slots: int = NUM_HASH_FEATURES,
        max_chars: int | None = None,
    ) -> tuple[HashedModel, DataFrame]:
        """Fit the weights and vectorise the corpus, reading its text once."""
        counts = materialise(
            count_hashed(corpus, hashed_tokens(stop_words, max_chars), n_slots)
        )
        exploded_slots = counts.select(explode("slots").alias("slot"))
        n_docs = counts.count()
        (doc_freq,) = aggregate_by_index(exploded_slots, "slot", n_slots, count("*"))
        model = cls(stop_words, np.log((n_docs + 1) / (doc_freq + 1)), max_chars)
        return model, _apply_tfidf_weights(counts, model.idf)

    def transform(self, documents: DataFrame) -> DataFrame:
        """Vectorise new cleaned documents with the fitted weights."""
        tokens = hashed_tokens(self.stop_words, self.max_chars)
        return _apply_tfidf_weights(
            count_hashed(documents, tokens, len(self.idf)), self.idf
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a single-row table."""
        stop_words = pa.array([list(self.stop_words)], pa.list_(pa.string()))
        row = pa.table({"stop_words": stop_words, "idf": [self.idf]})
        write_table(
            _with_max_chars(spark.createDataFrame(row), self.max_chars),
            folder,
            self.TABLE,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> HashedModel:
        """Read a saved model."""
        row = read_table(spark, folder, cls.TABLE).first()
        return cls(row.stop_words, np.array(row.idf), row.max_chars)


def count_terms(
    documents: DataFrame, stop_words: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences (``total``) and document frequency (``df``) per term and group.

    The result includes ``ALL_DOCUMENTS_TERM``. Each row's distinct words are prepended to its full
    word list, so one aggregation yields both counts and only partial aggregates are shuffled.
    """
    words = documents.select(
        *by, array_append(extract_words("text"), ALL_DOCUMENTS_TERM).alias("words")
    )
    words = words.withColumn("distinct", array_distinct("words"))
    exploded_terms = words.withColumn("n_distinct", F.size("distinct")).select(
        *by,
        "n_distinct",
        posexplode(concat("distinct", "words")).alias("place", "term"),
    )
    is_distinct = col("place") < col("n_distinct")
    return (
        exploded_terms.filter(
            ~col("term").isin(
                [word for word in stop_words if word != ALL_DOCUMENTS_TERM]
            )
        )
        .groupBy(*by, "term")
        .agg(count_if(~is_distinct).alias("total"), count_if(is_distinct).alias("df"))
    )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms as (term, slot, total, df, idf), with slots in code-point order."""

    entries: pa.Table
    max_chars: int | None = None

    TABLE = "vocabulary"

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        stop_words: Sequence[str],
        size: int = VOCABULARY_SIZE,
        max_chars: int | None = None,
    ) -> Vocabulary:
        """Fit a vocabulary of the ``size`` most frequent terms, breaking ties by term order."""
        order = [col("term") != ALL_DOCUMENTS_TERM, desc("total"), "term"]
        documents = corpus.select(truncate_text(col("text"), max_chars).alias("text"))
        top_terms = (
            count_terms(documents, stop_words).orderBy(*order).limit(size + 1).toArrow()
        )
        top_terms = top_terms.sort_by("term")
        n_docs = sum(top_terms["df"][:1].to_pylist())
        entries = top_terms[1:]
        idf = 1 + np.log((n_docs + 1) / (entries["df"].to_numpy() + 1))
        return cls(_with_slots(entries.append_column("idf", [idf])), max_chars)

    def __len__(self) -> int:
        return len(self.entries)

    def by_frequency(self) -> pa.Table:
        """Return the entries in selection order: by descending frequency, then by term."""
        return self.entries.sort_by([("total", "descending"), ("term", "ascending")])

    def cut_to(self, size: int) -> Vocabulary:
        """Truncate the vocabulary, giving the same result as fitting with a smaller ``size``."""
        return replace(
            self, entries=_with_slots(self.by_frequency()[:size].drop_columns("slot"))
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Vectorise cleaned documents by (1 + ln count) * idf, ignoring out-of-vocabulary terms."""
        terms = self.entries["term"].to_pylist() or [ALL_DOCUMENTS_TERM]
        vectoriser = CountVectorizerModel.from_vocabulary(terms, inputCol="_tokens")
        words = extract_words(truncate_text(col("text"), self.max_chars))
        counts = _count_slots(documents, words, vectoriser)
        return _apply_tfidf_weights(
            counts, self.entries["idf"].to_numpy(), sublinear=True
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame."""
        return spark.createDataFrame(self.entries)

    def name_slots(self, rows: DataFrame) -> DataFrame:
        """Replace the ``slot`` column with the corresponding ``term``."""
        terms = self.to_frame(rows.sparkSession).select("slot", "term")
        return rows.join(broadcast(terms), "slot").drop("slot")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the entries as a table."""
        entries = _with_max_chars(self.to_frame(spark), self.max_chars)
        write_table(entries.coalesce(1), folder, self.TABLE)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vocabulary:
        """Read a saved vocabulary."""
        saved = read_table(spark, folder, cls.TABLE).toArrow().sort_by("slot")
        return cls(saved.drop_columns("max_chars"), *saved["max_chars"][:1].to_pylist())


def vector_entries(vectors: DataFrame, *keys: str) -> DataFrame:
    """Explode sparse vectors into long format: the key columns plus (slot, tf, weight)."""
    entries = vectors.select(*keys, inline(arrays_zip("slots", "counts", "weights")))
    return entries.toDF(*keys, "slot", "tf", "weight").withColumn(
        "tf", col("tf").cast("int")
    )


def _with_max_chars(model: DataFrame, max_chars: int | None) -> DataFrame:
    return model.withColumn("max_chars", lit(max_chars).cast("int"))


def _with_slots(entries: pa.Table) -> pa.Table:
    return entries.sort_by("term").add_column(
        1, "slot", [np.arange(len(entries), dtype=np.int32)]
    )


def _count_slots(
    documents: DataFrame, tokens: Column, vectoriser: Transformer
) -> DataFrame:
    passthrough_columns = [name for name in documents.columns if name != "text"]
    vectoriser.setInputCol("_tokens").setOutputCol("_counted")
    counts = vectoriser.transform(
        documents.select(*passthrough_columns, tokens.alias("_tokens"))
    )
    sparse = counts.select(
        *passthrough_columns, unwrap_udt("_counted").alias("_sparse")
    )
    return sparse.select(
        *passthrough_columns,
        col("_sparse.indices").alias("slots"),
        col("_sparse.values").alias("counts"),
    )


def _apply_tfidf_weights(
    counts: DataFrame, idf: np.ndarray, sublinear: bool = False
) -> DataFrame:
    idf_by_slot = constant_array(idf, "double")
    weights = zip_with(
        "slots",
        "counts",
        lambda slot, tf: (1 + log(tf) if sublinear else tf) * idf_by_slot[slot],
    )
    return counts.withColumn("weights", weights).withColumn("weights", unit("weights"))
