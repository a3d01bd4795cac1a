"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import AddedToken, Tokenizer

from versekin.kernels.arrays import chunks
from versekin.llm.batches import (
    group_values_by_row,
    release_memory,
    share,
    slice_by_bytes,
)
from versekin.llm.rows import select_id_and_text

_SLICE_BYTES = 2**23
_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 256

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and return (doc_id, piece, start, length, ids).

    Only documents longer than ``max_tokens`` are split, into full-length pieces and a remainder.
    ``ids`` holds little-endian uint32 values. Special token strings are treated as ordinary text.
    Null or empty text produces only ``eos_id``. Each row is a separate document, even if its id is
    null or duplicated.

    ``by_word`` caches token ids per word on each worker, which is several times faster. It requires
    a tokenizer that ignores case, drops whitespace, and tokenizes independently after whitespace
    and after each run of letters.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _supports_word_encoding(definition):
        raise ValueError(
            f"{tokenizer_path} encodes white space or case, so not word by word"
        )
    get_encoder = share(
        docs.sparkSession, (_WordEncoder if by_word else _TextEncoder)(definition)
    )

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"])
        ):
            data = ids.astype("<u4", copy=False).tobytes() + eos_id.to_bytes(
                4, "little"
            )
            for piece_index, start in enumerate(range(0, len(ids) + 1, max_tokens)):
                piece = data[4 * start : 4 * (start + max_tokens)]
                yield doc_id, piece_index, start, len(piece) // 4, piece

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                yield pa.record_batch(
                    list(zip(*iter_pieces(batch[row_slice]))), schema=_PIECES_SCHEMA
                )
                release_memory()

    return select_id_and_text(docs, id_col, text_col).mapInArrow(
        tokenize_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


class _TextEncoder:
    """Encodes whole texts with a lazily initialized tokenizer."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids for each text."""
        return (self._ids(text.as_py()) for text in texts)

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


class _WordEncoder(_TextEncoder):
    """Encodes texts word by word using a bounded cache of token ids."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()

    @cached_property
    def separator(self) -> int:
        """The id of the newline token that delimits words within one tokenizer call."""
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return self.tokenizer.token_to_id("\n")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids for each text."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        offsets = words.offsets.to_pylist()
        words = words.flatten().dictionary_encode()
        ids = self._spell(words.dictionary)
        word_indices = words.indices
        for start, stop in pairwise(offsets):
            yield ids.take(word_indices[start:stop]).values.to_numpy()

    def _spell(self, words: pa.Array) -> pa.ListArray:
        """Encode words, looking up alphabetic stems and their trailing punctuation separately."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        is_alpha = pc.utf8_is_alpha(stems)
        words = pc.if_else(is_alpha, pc.ascii_lower(words), words)
        lengths = pc.binary_length(words).to_numpy()
        split_points = np.where(is_alpha, pc.binary_length(stems), lengths)
        offsets = np.append(
            0, np.column_stack([split_points, lengths - split_points])
        ).cumsum(dtype=np.int32)
        parts = pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
        )
        parts = parts.dictionary_encode()
        ids = self._recall(parts.dictionary).take(parts.indices)
        return pa.ListArray.from_arrays(ids.offsets[::2], ids.values)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct words, tokenizing only cache misses."""
        if self.words.nbytes + self.ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
        new_ids = [
            self._learn(misses[chunk]) for chunk in chunks(len(misses), _WORDS_PER_CALL)
        ]
        self.words, self.ids = map(
            pa.concat_arrays, ([self.words, misses], [self.ids, *new_ids])
        )
        return self.ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> pa.ListArray:
        separator = self.separator
        ids = self._ids("\n".join(words.to_pylist()))
        is_separator = ids == separator
        return group_values_by_row(
            ids[~is_separator], is_separator.cumsum()[~is_separator], len(words)
        )

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _supports_word_encoding(definition: str) -> bool:
    """Check whether both encoders agree on a sample with mixed whitespace, case and punctuation."""
    sample = pa.array([" It's One,  TWO?!\tand\r\n\n3 . "])
    by_text, by_word = (
        next(encoder_cls(definition).encode(sample))
        for encoder_cls in (_TextEncoder, _WordEncoder)
    )
    return np.array_equal(by_text, by_word)
