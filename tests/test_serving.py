"""Test serving rules against hand-computed results, and serving from a changing model directory.

All names and lyrics are synthetic.
"""

import inspect

import pytest

from tests import made_up_tables
from tests.made_up_tables import make_timestamp
from versekin.plans import (
    evaluation,
    steps,
)
from versekin.sources.tables import read_table

# Songs 1 and 2 share an artist and title; only they have stored neighbours. Song 5 has a zero vector.
SONG_NAMES = dict(
    enumerate(
        [*[("Ann", "Rain")] * 2, ("Bob", "Sun"), ("Cy", "Fog"), ("Dee", "Hum")], 1
    )
)
SONG_VECTORS = {1: (1, 0), 2: (0.8, 0.6), 3: (0.6, 0.8), 4: (-1, 0), 5: (0, 0)}
NEIGHBOUR_ROWS = [(1, 2, 0.0, 1), (1, 3, 1.0, 2), (2, 3, 0.5, 1)]
SELECTED_SONGS = [
    (7, "Ann - Rain"),
    (7, "Bob - Sun"),
    (7, "Ann - Rain"),
    (7, "Cy - Fog"),
    (8, "ann - rain"),
]


@pytest.fixture
def folder(tmp_path) -> str:
    requests = [
        (i, *selection, make_timestamp(i), make_timestamp(i))
        for i, selection in enumerate(SELECTED_SONGS)
    ]
    songs = SONG_NAMES | {3: ("Bob", "Sunshine"), 4: ("Cy", None), 6: ("Eve", "New")}
    tables = {
        "songs": [(i, *names, None, "words") for i, names in songs.items()],
        "song_vectors": [
            (i, *SONG_NAMES[i], *SONG_VECTORS[i], *[0] * 98) for i in SONG_NAMES
        ],
        "song_neighbours": [
            (a, b, *SONG_NAMES[a][::-1], *SONG_NAMES[b][::-1], d, r)
            for a, b, d, r in NEIGHBOUR_ROWS
        ],
        "song_requests": [*requests, requests[0]],
    }
    return made_up_tables.write(tmp_path, tables)


def test_next_pick_hit_rate_at_k_per_serving_path(spark, folder):
    hit_rates = (
        evaluation.next_pick_hit_rate(spark, folder)
        .filter("k <= 3")
        .orderBy("served_by", "k")
    )
    assert [row.hit_rate for row in hit_rates.collect()] == [0.5, 0.5, 1, 0, 0.5, 0.5]
