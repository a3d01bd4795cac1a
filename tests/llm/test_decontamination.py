import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_documents import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from versekin.llm.decontamination import drop_contaminated, find_benchmark_passages
from versekin.llm.wu_manber import WuManber

QUESTION = words(1, 14)
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[2:]).upper()),
    (10, " ".join(QUESTION[2:]).upper()),
    (3, "Été, 42"),
    (4, "a b a b a b a b a b a"),
    (None, "nameless"),
    (5, "?!"),
    (6, None),
]


def split(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def by_definition(text: str | None) -> tuple:
    tokens = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        size = min(10, len(item := split(item)))
        ngrams = [item[i : i + size] for i in range(len(item) - size + 1)]
        for start in range(len(tokens) if size else 0):
            if tokens[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(tokens),
        sorted(hit_positions),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return documents(spark, BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=80, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 2**32),
    st.integers(1, 10),
    st.sampled_from([2, 3, 50]),
    st.integers(0, 900),
)
def test_wu_manber_finds_all_occurrences(seed, length, alphabet_size, n_tokens):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(alphabet_size, size=1000)
    patterns = np.unique(
        [tokens[i : i + length] for i in rng.integers(990, size=40)], axis=0
    )
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = enumerate(
        tuple(tokens[i : i + length]) for i in range(n_tokens - length + 1)
    )
    expected = [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).find(tokens[:n_tokens]))) == expected


@pytest.mark.parametrize(
    "options", [{}, {"bytes_per_pass": 600}], ids=["one pass", "several"]
)
def test_spans_and_item_ids_match_brute_force(spark, benchmark, options):
    rng = random.Random(0)
    fragments = [
        "a b",
        "a b a b",
        "ÉTÉ 42",
        "Été_42",
        "x",
        "NAMELESS",
        "-".join(QUESTION[1:12]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(part)
            for part in (QUESTION[:5], QUESTION[5:], QUESTION[:9], QUESTION * 2)
        ),
        f"{generate_text(2, 20_000)} {' '.join(QUESTION[4:])}",
        *("\n".join(rng.choices(fragments, k=12)) for _ in range(60)),
    ]
    rows = find_benchmark_passages(
        documents(spark, list(enumerate(texts))), benchmark, **options
    )
    rows = sorted(rows.collect(), key=lambda row: row.doc.doc_id)
    positions = [[pos for span in row.spans for pos in range(*span)] for row in rows]
    actual = [
        (row.n_words, hits, row.n_hit, row.item_ids)
        for row, hits in zip(rows, positions)
    ]
    assert actual == list(map(by_definition, texts))
    assert all(
        a.end < b.start for row in rows for a, b in zip(row.spans, row.spans[1:])
    )


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, None)]
    docs = add_conflicting_columns(
        documents(spark, [*clean_rows, (2, "so: Été 42."), (None, "nameless")])
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sorted(clean_df.collect(), key=str) == [
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    ]


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert drop_contaminated(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark.limit(0)).count() == 1
    )
