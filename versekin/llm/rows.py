"""Helpers for filtering documents by id and converting tables to the operators' input schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from versekin.operators.shuffles import MAX_BROADCAST_ROWS, broadcast_if_small
from versekin.sources.workspace import stage

# The Bloom filter has at most MAX_BROADCAST_ROWS 64-bit words. With this many ids its false
# positive rate reaches about 50%, so it is no longer worth the cost.
_MAX_BLOOM_FILTER_IDS = 32 * MAX_BROADCAST_ROWS
_BITS_PER_ID = 3


def sanitize_text(text: Column | str) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select only (doc_id, text) to avoid name collisions with an operator's own columns."""
    return docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage the DataFrame in shared storage and count its rows for sizing the next step."""
    staged = stage(df)
    return staged, staged.count()


def filter_by_ids(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Return the documents whose doc_id is in ``ids``, which has ``n_ids`` rows."""
    return _join_on_ids(prefilter_by_ids(docs, ids, n_ids), ids, n_ids, "left_semi")


def without(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Return the documents whose doc_id is not in ``ids``, which has ``n_ids`` rows."""
    if not _should_use_bloom_filter(n_ids):
        return _join_on_ids(docs, ids, n_ids, "left_anti") if n_ids else docs
    unmatched, candidates = (
        _join_bloom_filter(docs, ids, how) for how in ("left_anti", "left_semi")
    )
    return unmatched.union(_join_on_ids(candidates, ids, n_ids, "left_anti"))


def prefilter_by_ids(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Return a superset of the documents whose doc_id is in ``ids``, without shuffling any text.

    Use this before a join when ``n_ids`` is too large to broadcast, so most texts skip the shuffle.
    """
    return (
        _join_bloom_filter(docs, ids, "left_semi")
        if _should_use_bloom_filter(n_ids)
        else docs
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each doc_id. Rows with a null id are all kept.

    Ties go to the row whose JSON representation sorts last. Only ids are scanned to find
    duplicates, and only the duplicate rows are aggregated.
    """
    id_counts = docs.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = id_counts.filter("count > 1")
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids, n_ids = stage_and_count(duplicate_ids)
    duplicate_rows = filter_by_ids(docs, duplicate_ids, n_ids).select(
        "doc_id", struct("*").alias("row")
    )
    sort_key = struct(length("row.text"), to_json("row"))
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        max_by("row", sort_key).alias("row")
    )
    return without(docs, duplicate_ids, n_ids).union(deduplicated.select("row.*"))


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Inner join documents with a ``label`` of 0 or 1, replacing any column of that name.

    Null labels are ignored, and a document with multiple labels gets the highest one.
    """
    doc_labels = labels.select(
        "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    doc_labels, n_labels = stage_and_count(doc_labels)
    docs = prefilter_by_ids(docs.drop("label"), doc_labels, n_labels)
    return docs.join(broadcast_if_small(doc_labels, n_labels), "doc_id")


def _join_on_ids(docs: DataFrame, ids: DataFrame, n_ids: int, how: str) -> DataFrame:
    lookup = broadcast_if_small(ids.select(col("doc_id").alias("listed")), n_ids)
    return docs.join(lookup, docs["doc_id"] == lookup["listed"], how)


def _should_use_bloom_filter(n_ids: int) -> bool:
    return MAX_BROADCAST_ROWS < n_ids <= _MAX_BLOOM_FILTER_IDS


def _join_bloom_filter(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join with a blocked Bloom filter of the ids, which stores each id's bits in a single word."""
    id_hash = xxhash64(col("doc_id").try_cast("bigint"))
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(id_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_ID)
    )
    bit_mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    word_index = pmod(id_hash, lit(MAX_BROADCAST_ROWS))
    bloom_filter = ids.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    might_contain = (col("sieve.word") == word_index) & (
        col("sieve.bits").bitwiseAND(bit_mask) == bit_mask
    )
    return docs.join(broadcast(bloom_filter.alias("sieve")), might_contain, how)
