import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up_documents import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from versekin.llm import near_dedup
from versekin.llm.hamming_index import MultiIndex, group_by_hamming_distance
from versekin.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from versekin.llm.shingles import compute_intersection_sizes, sketch


def brute_force_near_dedup(texts: list[str | None], width: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    labels = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def corpus() -> list[str | None]:
    """Build a shuffled corpus of near-duplicate test cases.

    Includes a large cluster, texts with a shared prefix, a chain of overlapping texts and pairs
    at the similarity threshold.
    """
    rng = random.Random(0)
    base = words(1, 120)
    prefix = generate_text(2, 60)
    chain_words = words(3, 400)
    cluster = [
        " ".join(f"edit{variant}" if rng.random() < 0.017 else word for word in base)
        for variant in range(70)
    ]
    prefixed = [f"{prefix} {generate_text(100 + i, 4 + i)}" for i in range(40)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    borderline = [
        generate_text(4, 103),
        generate_text(4, 83),
        generate_text(5, 103),
        generate_text(5, 82),
    ]
    short = ["One two", "one\tTWO ", "two one", "É a", "é a", "la " * 50, "la " * 4]
    texts = [
        *EDGE_CASE_TEXTS,
        *cluster,
        *prefixed,
        *chain,
        *borderline,
        *short,
        *[" ".join(base)] * 9,
    ]
    return rng.sample(texts, len(texts))


def test_connected_components_match_brute_force(spark):
    texts = corpus()
    actual = find_near_duplicates(documents(spark, list(enumerate(texts))), width=4)
    assert sorted(actual.collect()) == brute_force_near_dedup(texts, 4)


def test_oversized_buckets_are_pruned_and_tiled_without_losing_matches(
    spark, monkeypatch
):
    original_prune = near_dedup._DuplicateLinker._thinned
    row_counts = []

    def prune_spy(linker, members, labels):
        labels, remaining = original_prune(linker, members, labels)
        row_counts.extend([members.count(), remaining.count()])
        return labels, remaining

    monkeypatch.setattr(near_dedup._DuplicateLinker, "_thinned", prune_spy)
    texts = corpus()
    actual = find_near_duplicates(
        documents(spark, list(enumerate(texts))), width=4, block_rows=4
    )
    assert sorted(actual.collect()) == brute_force_near_dedup(texts, 4)
    assert row_counts[1] < row_counts[0]


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(5, 0), MultiIndex(4, 2)], ids=str
)
def test_signatures_within_radius_share_a_key_regardless_of_error_positions(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(256, size=(300, index.chunks, 8), dtype=np.uint8)
    # Worst case: one chunk is exactly at the error limit and all others exceed it by one.
    near_mask = rng.random(signatures.shape).argsort().argsort() <= index.errors
    far_mask = near_mask.copy()
    chunk = rng.integers(index.chunks, size=300)
    near_mask[
        np.arange(300), chunk, near_mask[np.arange(300), chunk].argmax(axis=1)
    ] = False
    assert (near_mask.sum(axis=(1, 2)) == index.radius).all()
    keys, near, far = (
        index.keys((signatures ^ mask).reshape(300, -1))
        for mask in (0, near_mask, far_mask)
    )
    assert (keys == near).any(axis=1).all() and not (keys == far).any()


def test_groups_only_close_signatures_with_same_key_and_different_labels():
    rows = [
        (1, 10, 10, 0),
        (1, 11, 11, 3),
        (1, 12, 12, 8),
        (2, 13, 13, 0),
        (2, 14, 13, 0),
    ]
    rows += [(3, 15, 15, 3), (3, 11, 11, 3)]
    keys, ids, labels, errors = zip(*rows)
    signatures = [b"x" * n + b"-" * (8 - n) for n in errors]
    members = pa.table(
        {"key": keys, "doc_id": ids, "label": labels, "signature": signatures}
    )
    ids, root_indices = group_by_hamming_distance(members, max_distance=3)
    assert ids[root_indices].tolist() == [10, 10, 12, 13, 14, 10]


def test_minhash_distances_match_binomial_mean_and_std(spark):
    word_lists = [words(seed, 100) for seed in range(400)]
    texts = [
        " ".join(part) for tokens in word_lists for part in (tokens[:90], tokens[10:])
    ]
    docs = documents(spark, list(enumerate(texts)))
    rows = sorted(
        docs.select("doc_id", sketch(docs.text, 1, 128, 42)["signature"]).collect()
    )
    signatures = np.array([list(row[1]) for row in rows])
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.2, abs=0.8)
    assert distances.std() == pytest.approx((128 * 0.2 * 0.8) ** 0.5, abs=0.6)


def test_intersection_sizes_include_common_and_rare_shingles():
    rng = random.Random(1)
    shingles = [
        {*rng.sample(range(30), 20), *rng.sample(range(30, 900), 20)} for _ in range(60)
    ]
    sizes = compute_intersection_sizes(pa.chunked_array([list(map(sorted, shingles))]))
    assert all(
        sizes[i, j] == len(a & b)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
    )


def test_dedup_compares_full_texts_and_handles_duplicate_and_null_ids(spark):
    prefix = generate_text(6, 90_000)
    text = generate_text(7, 50)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (None, text),
        (6, None),
        (7, None),
    ]
    rows += [
        (3, f"{prefix} {generate_text(8, 30_000)}"),
        (4, f"{prefix} {generate_text(9, 30_000)}"),
    ]
    docs = add_conflicting_columns(documents(spark, [*rows, (5, rows[-1][1] + " end")]))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(doc_id, *CONFLICTING_COLUMNS) for doc_id in (1, 3, 4, 6, 7, None)]
    assert sorted(deduped_df.drop("text").collect(), key=str) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
