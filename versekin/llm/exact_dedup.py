"""Exact deduplication using composable polynomial fingerprints and chunk-level verification.

The fingerprint of the bytes s is the sum of s[i] * base^i modulo a prime, for two primes. Hence
hash(a + b) = hash(a) + base^len(a) * hash(b), so the chunks of a huge document can be hashed by
different tasks. Fingerprints only identify candidates: a collision costs another round of
comparison and never merges two different texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    greatest,
    lit,
    min_by,
    octet_length,
    posexplode,
    replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from versekin.llm.batches import map_texts
from versekin.llm.rows import (
    filter_by_ids,
    select_id_and_text,
    deduplicate_by_id,
    prefilter_by_ids,
    stage_and_count,
    without,
)
from versekin.operators.shuffles import broadcast_if_small, skew_join
from versekin.sources.workspace import stage

WHITE_SPACE = " \t\n\v\f\r"
CHUNK_BYTES = 2**16

# The two largest primes below 2^31, so that a product of two residues fits in a bigint.
PRIMES = (2_147_483_647, 2_147_483_629)
_HASH_BASE = 1_103_515_245
_MAX_CHUNK_BYTES = 2**23
_SLICE_BYTES = 2**22

_FINGERPRINT_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "hashes": pa.list_(pa.int64()),
        "shifts": pa.list_(pa.int64()),
    }
)


def normalize_text(text: Column, ignored: str = WHITE_SPACE) -> Column:
    """Remove the ``ignored`` characters from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), ignored, text)


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ignored: str = WHITE_SPACE,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept) and the ``carried`` columns for each document.

    Texts are duplicates if they match after removing the ``ignored`` ASCII characters. Each group
    keeps the text with the most code points, breaking ties by smallest id. Null texts count as
    empty, and empty texts match each other. Rows that share an id are reduced to the one with the
    longest text. Rows with a null id are never compared and always kept. Empty input returns an
    empty result.

    ``carried`` holds expressions over ``text``. They are evaluated before the final join, so only
    their results are shuffled.
    """
    docs = deduplicate_by_id(select_id_and_text(docs, id_col, text_col))
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    pending = stage(compute_fingerprints(docs_with_id, ignored, chunk_bytes, primes))
    confirmed_dfs = []
    while True:
        candidates, n_candidates = stage_and_count(_find_duplicate_candidates(pending))
        candidate_docs = prefilter_by_ids(docs_with_id, candidates, n_candidates).join(
            broadcast_if_small(candidates.select("doc_id", "keep_id"), n_candidates),
            "doc_id",
        )
        collisions, n_collisions = stage_and_count(
            _find_hash_collisions(candidate_docs, ignored, chunk_bytes)
        )
        if not n_collisions:
            confirmed_dfs.append(candidates.select("doc_id", "keep_id", "count"))
            break
        verified = without(candidates, collisions, n_collisions).select(
            "doc_id", "keep_id"
        )
        confirmed_dfs.append(
            skew_join(verified, verified.groupBy("keep_id").count(), ["keep_id"])
        )
        pending = filter_by_ids(candidates, collisions, n_collisions).drop(
            "keep_id", "count"
        )

    duplicates = reduce(DataFrame.unionByName, confirmed_dfs)
    docs = docs.select("doc_id", struct(*carried).alias("carried"))
    return docs.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(count, 1L) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "carried.*",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the (doc_id, text) rows kept by ``find_exact_duplicates``, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        find_exact_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    return without(docs, *stage_and_count(duplicate_ids))


def compute_fingerprints(
    docs: DataFrame,
    ignored: str = WHITE_SPACE,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
) -> DataFrame:
    """Return (doc_id, n_chars, length, hashes) for each (doc_id, text), independent of chunk size.

    Single-chunk documents are hashed without a shuffle. The chunks of longer documents are
    repartitioned across the cluster, and only their hashes are aggregated per document.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(
            f"A chunk has 1 to {_MAX_CHUNK_BYTES} bytes, not {chunk_bytes}"
        )
    if not ignored.isascii():
        raise ValueError(
            "Only ASCII characters can be ignored, as chunks may split the others"
        )
    is_single_chunk = col("whole")
    chunk = col("chunk")
    chunks = _split_into_chunks(
        docs.select(
            "doc_id",
            F.length("text").alias("n_chars"),
            (octet_length("text") <= chunk_bytes).alias("whole"),
            col("text").cast("binary").alias("data"),
        ),
        chunk_bytes,
    )
    local_fingerprint = _fingerprint_chunk(
        when(is_single_chunk, chunk), ignored, primes
    )
    chunks = stage(
        chunks.withColumns(
            {"print": local_fingerprint, "chunk": when(~is_single_chunk, chunk)}
        )
    )

    repartitioned = chunks.filter(~is_single_chunk).repartition("doc_id", "chunk_no")
    repartitioned = repartitioned.withColumn(
        "print", _fingerprint_chunk(chunk, ignored, primes)
    )
    ordered = sort_array(collect_list(struct("chunk_no", "print"))).getField("print")
    combined = repartitioned.groupBy("doc_id", "n_chars").agg(
        _combine_fingerprints(ordered, primes).alias("print")
    )
    fingerprints = (
        chunks.filter(is_single_chunk).select(combined.columns).union(combined)
    )
    return fingerprints.select("doc_id", "n_chars", "print.length", "print.hashes")


def _split_into_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``data`` into (chunk_no, chunk) rows. An empty value produces one empty chunk."""
    starts = sequence(lit(1), greatest(F.length("data"), lit(1)), lit(chunk_bytes))
    chunks = transform(starts, lambda start: substring("data", start, chunk_bytes))
    return df.select("*", posexplode(chunks).alias("chunk_no", "chunk")).drop("data")


def _fingerprint_chunk(chunk: Column, ignored: str, primes: Sequence[int]) -> Column:
    """Compute a chunk's normalized length, plus its hash and base^length modulo each prime."""
    moduli = np.array(primes, np.int64)
    ignored_bytes = ignored.encode()

    def hash_chunks(chunks: pa.Array) -> pa.Array:
        normalized = [
            (data or b"").translate(None, ignored_bytes) for data in chunks.to_pylist()
        ]
        powers = _compute_base_powers(moduli, max(map(len, normalized)) + 1)
        fingerprints = [
            (
                len(data),
                (
                    powers[:, : len(data)] @ np.frombuffer(data, np.uint8) % moduli
                ).tolist(),
                powers[:, len(data)].tolist(),
            )
            for data in normalized
        ]
        return pa.array(fingerprints, _FINGERPRINT_TYPE)

    return map_texts(hash_chunks, _FINGERPRINT_TYPE, chunk, _SLICE_BYTES)


def _compute_base_powers(moduli: np.ndarray, min_powers: int) -> np.ndarray:
    """Compute at least ``min_powers`` powers of the hash base, with one row per modulus."""
    moduli = moduli[:, None]
    powers = np.ones_like(moduli)
    while powers.shape[1] < min_powers:
        powers = np.hstack(
            [powers, powers * (powers[:, -1:] * _HASH_BASE % moduli) % moduli]
        )
    return powers


def _combine_fingerprints(fingerprints: Column, primes: Sequence[int]) -> Column:
    """Combine ordered chunk fingerprints into the fingerprint of the concatenated chunks."""

    def make_fingerprint(
        length: Column, hashes: list[Column], shifts: list[Column]
    ) -> Column:
        return struct(
            length.alias("length"),
            array(hashes).alias("hashes"),
            array(shifts).alias("shifts"),
        )

    def merge(left: Column, right: Column) -> Column:
        indexed_primes = list(enumerate(primes))
        return make_fingerprint(
            left["length"] + right["length"],
            [
                (left["hashes"][i] + left["shifts"][i] * right["hashes"][i]) % p
                for i, p in indexed_primes
            ],
            [left["shifts"][i] * right["shifts"][i] % p for i, p in indexed_primes],
        )

    zero = lit(0).cast("bigint")
    one = lit(1).cast("bigint")
    return aggregate(
        fingerprints,
        make_fingerprint(zero, [zero] * len(primes), [one] * len(primes)),
        merge,
    )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return documents that share a fingerprint, with their group's ``count`` and ``keep_id``."""
    keep_id = min_by("doc_id", struct(-col("n_chars"), "doc_id")).alias("keep_id")
    groups = fingerprints.groupBy("length", "hashes").agg(
        keep_id, count("*").alias("count")
    )
    return skew_join(fingerprints, groups.filter("count > 1"), ["length", "hashes"])


def _find_hash_collisions(
    candidate_docs: DataFrame, ignored: str, chunk_bytes: int
) -> DataFrame:
    """Return the ids of candidates whose text differs from that of their ``keep_id`` document.

    Both texts must have the same normalized length. Chunks are joined on (keep_id, chunk_no), so
    no task holds two whole texts, and a large group is split like any other skewed join key.
    """
    data = normalize_text(col("text"), ignored).cast("binary").alias("data")
    chunks = stage(
        _split_into_chunks(
            candidate_docs.select("doc_id", "keep_id", data), chunk_bytes
        )
    )
    expected = chunks.filter("doc_id = keep_id").selectExpr(
        "keep_id", "chunk_no", "chunk AS wanted"
    )
    chunk_pairs = skew_join(
        chunks.filter("doc_id != keep_id"), expected, ["keep_id", "chunk_no"]
    )
    return chunk_pairs.filter("chunk != wanted").select("doc_id").distinct()
