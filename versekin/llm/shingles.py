"""Word shingle sets and their 8-bit MinHash signatures (Li and König 2010).

Text is split on ASCII whitespace, and only ASCII letters are lowercased. Each shingle is stored as
a 64-bit hash, and each set as a sorted array of hashes.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from versekin.kernels.arrays import SparseRows
from versekin.kernels.postings import Postings
from versekin.llm.batches import map_texts, to_utf8_bytes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL_HASH_MULTIPLIER = np.uint32(0x85EBCA6B)
_SHINGLES_PER_BLOCK = 1024

# Match about 1 MiB of text, extended to the end of the current word.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)

_SHINGLE_SET_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "set_digest": pa.binary(), "signature": pa.binary()}
)


def hash_words(text: bytes) -> np.ndarray:
    """Return the hash of each word, in order."""
    words = chain.from_iterable(
        chunk[0].lower().split() for chunk in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def build_shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all shingles of ``width`` words.

    Input shorter than ``width`` produces one shingle, and empty input produces none.
    """
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
        hashes += word_hashes[offset : offset + n_shingles]
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def shingles(text: Column, width: int) -> Column:
    """Return an array column of each text's distinct shingle hashes."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            build_shingle_set(hash_words(data), width) for data in to_utf8_bytes(texts)
        )
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], _SHINGLE_SET_TYPE
        )

    return map_texts(shingle_batch, _SHINGLE_SET_TYPE, text)


def sketch(text: Column, width: int, n_hashes: int, seed: int) -> Column:
    """Return a struct column with the shingle set's size, 128-bit digest and MinHash signature.

    The signature stores one byte for each of the ``n_hashes`` MinHash values.
    """
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=n_hashes, dtype=np.uint32) | 1
    )

    def sketch_text(data: bytes) -> tuple:
        shingle_set = build_shingle_set(hash_words(data), width)
        hashes32 = (shingle_set >> 32).astype(np.uint32) | 1
        min_hashes = np.full(n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_BLOCK):
            block = hashes32[start : start + _SHINGLES_PER_BLOCK]
            np.minimum(
                min_hashes, (multipliers[:, None] * block).min(axis=1), out=min_hashes
            )
        signature = (
            (min_hashes * _SYMBOL_HASH_MULTIPLIER >> 24).astype(np.uint8).tobytes()
        )
        return (
            len(shingle_set),
            xxhash.xxh3_128_digest(shingle_set.tobytes()),
            signature,
        )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(sketch_text, to_utf8_bytes(texts))), _SKETCH_TYPE)

    return map_texts(sketch_batch, _SKETCH_TYPE, text)


def compute_intersection_sizes(shingle_sets: pa.ChunkedArray) -> np.ndarray:
    """Return pairwise intersection sizes for a block of sets. Only off-diagonal entries are valid.

    Frequent shingles are counted with a dense matrix product, and rare ones with an inverted index.
    """
    hashes = pc.list_flatten(shingle_sets).to_numpy()
    _, shingle_ids, doc_freqs = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    block = SparseRows(
        pc.list_value_length(shingle_sets).to_numpy(),
        shingle_ids,
        np.ones(len(shingle_ids)),
    )
    is_frequent = doc_freqs > max(1, len(block) // 8)
    matrix = block.narrowed(is_frequent).dense(is_frequent.sum())
    sizes = matrix @ matrix.T
    if (is_rare := (doc_freqs > 1) & ~is_frequent).any():
        rare_block = block.narrowed(is_rare)
        for rows, columns, counts in Postings(rare_block, is_rare.sum()).products(
            rare_block, np.zeros(len(rare_block))
        ):
            sizes[rows, columns] += counts
    return sizes
