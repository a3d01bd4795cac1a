"""Benchmark contamination detection using word-level Wu-Manber search.

A word is a sequence of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
Benchmark n-grams are broadcast so documents can be searched without a shuffle. A benchmark too
large for one set of lookup tables is searched in multiple passes, with the same result.
"""

from __future__ import annotations

import math
import string
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from versekin.kernels.arrays import group_indices_by_value, spans
from versekin.llm.batches import group_values_by_row, map_texts, share, to_utf8_bytes
from versekin.llm.rows import stage_and_count, sanitize_text
from versekin.llm.wu_manber import WuManber
from versekin.operators.shuffles import skew_join
from versekin.sources.workspace import stage

WINDOW_WORDS = 10
BYTES_PER_PASS = 2**25

_SLICE_BYTES = 2**21
_BYTES_PER_WINDOW = 32

# Equivalent tokenizers: a regex for Spark, and a table mapping non-word bytes to spaces for UDFs.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_MATCH_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Return each input row as the struct ``doc``, with (n_words, spans, n_hit, item_ids).

    ``benchmark`` has columns (item_id, text). Items are matched on n-grams of ``window`` words,
    and shorter items are matched whole. ``spans`` are the merged word ranges covered by matches,
    zero-based and end-exclusive, and ``n_hit`` is their total length. ``item_ids`` are the sorted
    ids, as strings, of the items with at least one matching n-gram.

    Null text has no words. Items without words never match, and items with a null id are matched
    but not listed. Duplicate items count once, duplicate documents are preserved, and an empty
    benchmark produces no matches.
    """
    ngrams, n_ngrams = stage_and_count(_build_benchmark_ngrams(benchmark, window))
    text_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "words")))
    total_bytes = (
        ngrams.agg(text_bytes).first()[0] or 0
    ) + n_ngrams * _BYTES_PER_WINDOW
    n_passes = max(1, math.ceil(total_bytes / bytes_per_pass))
    input_df = docs.select(
        struct("*").alias("doc"), sanitize_text(text_col).alias("text")
    )

    def search_shard(shard_id: int) -> DataFrame:
        shard = ngrams.filter(
            pmod(xxhash64("item_id", "words"), lit(n_passes)) == shard_id
        )
        get_matcher = share(docs.sparkSession, _BenchmarkMatcher(shard.toArrow()))
        match_col = map_texts(
            lambda texts: get_matcher().search(texts),
            _MATCH_TYPE,
            col("text"),
            _SLICE_BYTES,
        )
        return input_df.withColumn("found", match_col).select("doc", "text", "found.*")

    matches = search_shard(0)
    if n_passes > 1:
        matches = _merge_pass_matches(
            matches,
            [stage(_get_distinct_matches(search_shard(i))) for i in range(1, n_passes)],
        )
    n_hit = expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)")
    return matches.select("doc", "n_words", "spans", n_hit.alias("n_hit"), "item_ids")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows matched by ``find_benchmark_passages``, preserving all input columns."""
    return (
        find_benchmark_passages(docs, benchmark, **options)
        .filter("n_hit = 0")
        .select("doc.*")
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct (item_id, words) n-grams to search for."""
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    lowered = translate(
        sanitize_text("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        col("item_id").cast("string"),
        regexp_extract_all(lowered, lit(_WORD_PATTERN), 0).alias("all"),
    )
    starts = sequence(lit(1), greatest(size("all") - window + 1, lit(1)))
    ngrams = explode(transform(starts, lambda start: F.slice("all", start, window)))
    return (
        items.select("item_id", ngrams.alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )


def _get_distinct_matches(matches: DataFrame) -> DataFrame:
    """Return the non-empty matches from one pass, deduplicated by text hash."""
    non_empty = matches.filter("size(spans) > 0")
    return non_empty.select(
        sha2("text", 256).alias("digest"), "spans", "item_ids"
    ).distinct()


def _merge_pass_matches(matches: DataFrame, later_passes: list[DataFrame]) -> DataFrame:
    """Merge matches from later passes into those from the first pass."""
    later_matches = reduce(DataFrame.union, later_passes).groupBy("digest")
    later_matches = later_matches.agg(
        flatten(collect_list("spans")).alias("more_spans"),
        flatten(collect_list("item_ids")).alias("more_item_ids"),
    )
    matches = skew_join(
        matches.withColumn("digest", sha2("text", 256)),
        later_matches,
        ["digest"],
        "left",
    )

    def union_arrays(name: str) -> Column:
        return sort_array(coalesce(array_union(name, f"more_{name}"), name))

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(last["end"] >= span["start"], merged).otherwise(
            array_append(acc, span)
        )

    merged_spans = aggregate(union_arrays("spans"), F.slice("spans", 1, 0), merge_span)
    return matches.withColumns(
        {"spans": merged_spans, "item_ids": union_arrays("item_ids")}
    )


class _BenchmarkMatcher:
    """Lookup tables for one benchmark shard. Words are dictionary-encoded, so matching is exact.

    Each n-gram length has its own tables, since one short item would reduce every Wu-Manber shift.
    """

    def __init__(self, ngrams: pa.Table):
        words = pc.list_flatten(ngrams["words"]).combine_chunks().dictionary_encode()
        self.vocabulary = words.dictionary
        token_ids = words.indices.to_numpy()
        self.item_ids = pc.unique(ngrams["item_id"]).drop_null().sort()
        items = pc.index_in(ngrams["item_id"], self.item_ids).fill_null(-1).to_numpy()
        lengths = pc.list_value_length(ngrams["words"]).to_numpy()
        starts = lengths.cumsum() - lengths
        self.tables = []
        for length, rows in group_indices_by_value(lengths).items():
            patterns, inverse, counts = np.unique(
                token_ids[starts[rows, None] + np.arange(length)],
                axis=0,
                return_inverse=True,
                return_counts=True,
            )
            pattern_items = items[rows][inverse.ravel().argsort(kind="stable")]
            self.tables.append(
                (WuManber(patterns), counts.cumsum() - counts, counts, pattern_items)
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched spans and matched item ids for each text."""
        normalized = [
            data.translate(_NORMALIZATION_TABLE).strip() or None
            for data in to_utf8_bytes(texts)
        ]
        words = pc.ascii_split_whitespace(
            pa.array(normalized, pa.binary()).view(pa.string())
        )
        token_ids = (
            pc.index_in(words.flatten(), self.vocabulary).fill_null(-1).to_numpy()
        )
        doc_offsets = words.offsets.to_numpy().astype(np.int64)

        match_spans = [np.empty((3, 0), np.int64)]
        doc_item_keys = [np.empty(0, np.int64)]
        for table, item_offsets, item_counts, pattern_items in self.tables:
            starts, patterns = table.find(token_ids)
            docs = doc_offsets.searchsorted(starts, "right") - 1
            within_doc = starts + table.length <= doc_offsets[docs + 1]
            docs = docs[within_doc]
            starts = starts[within_doc]
            patterns = patterns[within_doc]
            match_spans.append(np.array([docs, starts, starts + table.length]))
            docs, patterns = np.divmod(np.unique(docs << 32 | patterns), 2**32)
            items = pattern_items[spans(item_offsets[patterns], item_counts[patterns])]
            doc_item_keys.append(
                (docs.repeat(item_counts[patterns]) << 32 | items)[items >= 0]
            )

        docs, starts, ends = _merge_spans(*np.hstack(match_spans))
        merged_spans = pa.StructArray.from_arrays(
            [starts - doc_offsets[docs], ends - doc_offsets[docs]], type=_SPAN_TYPE
        )
        item_docs, items = np.divmod(np.unique(np.concatenate(doc_item_keys)), 2**32)
        columns = [
            np.diff(doc_offsets),
            group_values_by_row(merged_spans, docs, len(texts)),
            group_values_by_row(self.item_ids.take(items), item_docs, len(texts)),
        ]
        return pa.StructArray.from_arrays(columns, _MATCH_TYPE.names)


def _merge_spans(
    docs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each document."""
    order = starts.argsort()
    docs = docs[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (docs[1:] != docs[:-1])
    return docs[is_new_span], starts[is_new_span], max_ends[np.roll(is_new_span, -1)]
