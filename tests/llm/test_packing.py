import math
import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests import brute_force
from tests.llm.made_up_documents import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from versekin.llm import queries
from versekin.llm.packing import (
    assemble_sequences,
    find_best_fit_combination,
    pack_pieces,
    plan_sequences,
)
from versekin.llm.tokens import tokenize_documents

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(tokenizer_file: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@hypothesis_settings
@given(st.lists(st.integers(1, 25), max_size=9), st.integers(0, 60))
def test_best_fit_combination_is_optimal(lengths, capacity):
    best_fit = find_best_fit_combination(
        sorted(set(lengths)), Counter(lengths), capacity
    )
    sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert best_fit <= Counter(lengths)
    assert sum(best_fit.elements()) == max(total for total in sums if total <= capacity)


@hypothesis_settings
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12), max_size=30))
def test_packing_plan_assigns_every_piece_and_has_bounded_size(counts):
    plan = list(plan_sequences(counts, 50))
    assigned_counts = Counter()
    for combination, repeats in plan:
        assert repeats > 0 and sum(combination.elements()) <= 50
        assigned_counts.update(
            {length: count * repeats for length, count in combination.items()}
        )
    assert assigned_counts == counts and len(plan) <= 4 * len(counts)


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_preserve_all_tokens(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "ΟΔΟΣ it's ́x\x1cy <|endoftext|> a b",
        generate_text(1, 400),
        "a " * 31,
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (21, "a " * 32),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    packed = pack_pieces(
        tokenize_documents(docs, get_tokenizer_path(name), 1, 32, by_word=by_word), 32
    )
    assembled = assemble_sequences(packed).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed.collect()
    )
    expected = list(zip(rows, encode_texts(name, [text for _, text in rows])))
    assert actual == Counter(
        (doc_id, start // 32, start, *token_ids[start : start + 32])
        for (doc_id, _), token_ids in expected
        for start in range(0, len(token_ids), 32)
    )
    assert max(map(len, sequences.values())) == 32


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).toPandas().sort_values("offset")
    docs = brute_force.read(sample_dir, "documents")
    token_ids = dict(
        zip(docs.doc_id, encode_texts(queries.TOKENIZER_FILE, docs.text.tolist()))
    )
    expected = (
        np.array(token_ids[p.doc_id][p.start :][:4096], "<u4")
        for p in pieces.itertuples()
    )
    assert pieces.ids_crc32.tolist() == list(map(zlib.crc32, expected))
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces.offset + pieces.length
    ).all() and end_offsets.max() == 4096
    assert pieces.sequence_id.nunique() == math.ceil(
        sum(map(len, token_ids.values())) / 4096
    )


def test_rejects_incompatible_tokenizer_and_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="encodes white space"):
        tokenize_documents(
            documents(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            8,
            by_word=True,
        )
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        pack_pieces(
            spark.range(10).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 8
        )


def test_null_and_blank_texts_encode_to_eos_token_only(spark):
    pieces = queries.build_training_pieces(documents(spark, [(1, None), (2, " ")]))
    assert [bytes(piece.ids) for piece in pieces.collect()] == [b"\1\0\0\0"] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(queries.build_training_pieces(documents(spark, []))).collect() == []
    )
