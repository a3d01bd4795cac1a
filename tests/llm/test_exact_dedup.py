import re
from collections import defaultdict

import pytest

from tests.llm.made_up_documents import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from versekin.llm.exact_dedup import (
    PRIMES,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)

LONG_TEXT = generate_text(1, 300)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *["ab c", "a bc", "abc", "a\vb\fc", "Abc", "acb", "a\xa0bc", "éé", "é é", "ab\x00"],
    *[
        LONG_TEXT,
        LONG_TEXT.replace(" ", "\r\n"),
        LONG_TEXT[:-1] + "!",
        "!" + LONG_TEXT[1:],
    ],
    *["the same"] * 12,
]


def brute_force_exact_dedup(texts: list[str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"chunk_bytes": 7, "primes": [3]}],
    ids=["defaults", "colliding fingerprints"],
)
def test_duplicate_groups_and_canonical_ids_match_brute_force(spark, options):
    actual = find_exact_duplicates(documents(spark, list(enumerate(TEXTS))), **options)
    assert sorted(actual.collect()) == brute_force_exact_dedup(TEXTS)


def test_fingerprints_are_independent_of_chunk_size(spark):
    docs = documents(spark, list(enumerate(text or "" for text in TEXTS)))
    expected = sorted(compute_fingerprints(docs).collect())
    assert sorted(compute_fingerprints(docs, chunk_bytes=5).collect()) == expected
    assert len({(row.length, *row.hashes) for row in expected}) == sum(
        is_canonical for *_, is_canonical in brute_force_exact_dedup(TEXTS)
    )
    assert all(
        0 <= value < prime
        for row in expected
        for value, prime in zip(row.hashes, PRIMES)
    )


def test_dedup_preserves_columns_and_handles_duplicate_and_null_ids(spark):
    long_text = generate_text(2, 30_000)
    rows = [(1, "x"), (1, "x"), (2, "x"), (3, "y"), (3, "yz"), (None, "x")]
    rows += [(4, long_text), (5, long_text + " ")]
    docs = add_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(1, "x"), (3, "yz"), (5, long_text + " "), (None, "x")]
    assert sorted(deduped_df.collect(), key=str) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
