import random

import pytest

from versekin.operators.spelling import edit_distance_join


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("max_edits, group_rows", [(2, 1000), (2, 3), (1, 3)])
def test_splitting_skewed_groups_preserves_all_pairs(spark, max_edits, group_rows):
    rng = random.Random(max_edits)

    def generate_names() -> set[str]:
        prefixes = rng.choices(["", "band - ", "band - ", "bnd - "], k=120)
        titles = [
            "".join(rng.choices("abé\U0001f3b5", k=rng.randrange(7))) for _ in prefixes
        ]
        return {"", *map(str.__add__, prefixes, titles)}

    query_names = generate_names()
    known_names = generate_names()
    result = edit_distance_join(
        spark.createDataFrame(zip(query_names), "typed string"),
        spark.createDataFrame(zip(known_names), "known string"),
        max_edits,
        group_rows,
    )
    all_pairs = ((a, b, edit_distance(a, b)) for a in query_names for b in known_names)
    assert sorted(result.collect()) == sorted(
        pair for pair in all_pairs if pair[2] <= max_edits
    )
