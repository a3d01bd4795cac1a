"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, and all but the last preserve the input
columns. See each stage's operator for how it handles null, empty and very long texts, duplicate
rows, extra columns and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from versekin.llm.batches import limit_arrow_batch_size
from versekin.llm.decontamination import drop_contaminated
from versekin.llm.exact_dedup import drop_exact_duplicates
from versekin.llm.language import LanguageProfiles
from versekin.llm.near_dedup import drop_near_duplicates
from versekin.llm.packing import pack_pieces
from versekin.llm.queries import BENCHMARK_TABLE, DOCUMENTS_TABLE, build_training_pieces
from versekin.operators.shuffles import spread
from versekin.sources.tables import read_table
from versekin.sources.workspace import stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop texts that match no profile.

    Texts with no letters are always dropped. If no document has a language label, all other
    texts are kept.
    """
    limit_arrow_batch_size(spark)
    docs = spread(docs, "doc_id")
    return docs.filter(LanguageProfiles.fit(docs).accepts("text"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and documents that differ only in whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK_TABLE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and its position in a packed sequence."""
    return pack_pieces(build_training_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to shared storage."""
    docs = read_table(spark, sf_dir, DOCUMENTS_TABLE)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
