"""Jobs that run each operator on its full input table in a data directory.

Jobs that train a model select a holdout set by the CRC-32 of the document id and flag those rows.
Held-out documents are scored like all others, so accuracy can be computed from the output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha1, sha2

from versekin.llm import quality, warc
from versekin.llm.batches import limit_arrow_batch_size
from versekin.llm.decontamination import find_benchmark_passages
from versekin.llm.exact_dedup import find_exact_duplicates, normalize_text
from versekin.llm.language import LanguageProfiles
from versekin.llm.main_text import extract_main_text
from versekin.llm.near_dedup import find_near_duplicates
from versekin.llm.packing import SEQUENCE_TOKENS, pack_pieces
from versekin.llm.rows import join_labels
from versekin.llm.sharding import assign_shards, make_shard_names
from versekin.llm.tokens import tokenize_documents
from versekin.llm.toxicity import ToxicityModel
from versekin.operators.shuffles import spread
from versekin.sources.tables import read_table
from versekin.sources.workspace import new_scratch_path, stage

DOCUMENTS_TABLE = "documents"
LABELS_TABLE = "labels"
BENCHMARK_TABLE = "benchmark"
PAGES_TABLE = "pages"

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 256
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_in_fold(1, of=3)
    )
    profiles = LanguageProfiles.fit(docs.filter("NOT held_out"))
    predictions = docs.withColumn("guess", profiles.identify("text"))
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on two thirds of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    train_labels = read_table(spark, data_dir, LABELS_TABLE).filter(~held_out)
    model = ToxicityModel.fit(join_labels(docs, train_labels, "toxic"))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and apply a quantile threshold tuned on the training labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    docs = stage(
        docs.select(
            "doc_id", quality.extract_quality_features("text").alias("features")
        )
    )
    labelled = join_labels(
        docs, read_table(spark, data_dir, LABELS_TABLE).filter(~held_out), "quality"
    )
    ranker = quality.QualityRanker.fit(quality.build_preference_pairs(labelled))
    strength = ranker.strength(col("features")).alias("strength")
    distribution = quality.StrengthDistribution.of(docs.select(strength))
    threshold = distribution.quantile(
        distribution.best_share(labelled.select(strength, "label"))
    )
    score = quality.quality_score(strength, threshold, QUALITY_THRESHOLD)
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a matching benchmark passage."""
    benchmark = read_table(spark, data_dir, BENCHMARK_TABLE)
    return find_benchmark_passages(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        "doc.doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = _read_pages(spark, data_dir).select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document and assign each piece a training sequence and offset."""
    return pack_pieces(
        build_training_pieces(_read_documents(spark, data_dir)).drop("ids")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have at least 80% Jaccard similarity."""
    return find_near_duplicates(_read_documents(spark, data_dir), width=4)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and include each normalized text's digest."""
    digest = sha2(normalize_text(col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(_read_documents(spark, data_dir), carried=[digest])


def sharded_documents(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign each document to a shard by its id."""
    return assign_shards(
        read_table(spark, data_dir, DOCUMENTS_TABLE), make_shard_names(shards)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    path = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(_read_pages(spark, data_dir), path)
    records = warc.read_archives(spark, path).select(
        "record_type",
        "record_id",
        "refers_to_id",
        col("headers")[warc.PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    resolved = warc.resolve_revisits(
        stage(records), "page_id", "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with the standard tokenizer and add a token id checksum."""
    limit_arrow_batch_size(docs.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_documents(docs, path, EOS_TOKEN_ID, SEQUENCE_TOKENS, by_word=True)
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spread(
        read_table(spark, data_dir, DOCUMENTS_TABLE).select(
            "doc_id", "text", *extra_cols
        ),
        "doc_id",
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spread(
        read_table(spark, data_dir, PAGES_TABLE).select("page_id", "url", "html"),
        "page_id",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
