"""Small test tables. All names, lyrics, visitors and malformed files are synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_SONG_FIELDS = dict.fromkeys(["artist", "song", "link", "text"], _TEXT)

SCHEMAS = {
    "songs": {"song_id": _ID, **_SONG_FIELDS},
    "documents": {"doc_id": _ID, "text": _TEXT},
    "embeddings": {"vec_id": _ID, "embedding": pa.list_(pa.float32())},
    "stop_words": {"word": _TEXT},
    "song_files": {
        "file_id": _ID,
        "file_name": _TEXT,
        "received_at": _TIME,
        "body": _TEXT,
    },
    "song_changes": {
        "change_id": _ID,
        "song_id": _ID,
        "change_type": _TEXT,
        **_SONG_FIELDS,
        "changed_at": _TIME,
        "received_at": _TIME,
    },
    "change_vectors": {"change_id": _ID, "vector": pa.list_(pa.float32())},
    "song_vectors": {
        "song_id": _ID,
        "artist": _TEXT,
        "song": _TEXT,
        **{f"f{i}": pa.float32() for i in range(100)},
    },
    "song_neighbours": {
        "song_id": _ID,
        "similar_id": _ID,
        **dict.fromkeys(["song", "artist", "similar_song", "similar_artist"], _TEXT),
        "distance": pa.float64(),
        "rank": pa.int32(),
    },
    "song_requests": {
        "request_id": _ID,
        "visitor_id": _ID,
        "display_name": _TEXT,
        "requested_at": _TIME,
        "received_at": _TIME,
    },
}

STOP_WORDS = ["the", "and", "of", "don't", "i"]

EDGE_CASE_TEXTS = [
    "",
    " \t\u3000\xa0",
    "the and of",
    "\x1c\u2003Don't STOP,  the\r\nrain\x0bof été_2 42 \x85",
    'e\u0301te\u0301 \U0001f3b5 𝒜𝒷 ½² дождь 雨の歌 a\xa0b \\ "quoted"',
    "x" * 1995 + " \n  \t tail words beyond the cut",
    "\U0001f3b5" * 1998 + "abcd",
    "NA",
    None,
]

EDGE_CASE_NAMES = [
    ("A - B", "C"),
    ("A", "B - C"),
    ("", ""),
    ("None", "NA"),
    ("the band", "Hit"),
    ("\uff5e", "wave"),
    ("\U0001f3b5", 'note, "quoted"'),
    (" Spaced ", "long " * 40),
]

CSV_BODIES = [
    'artist,song,link,text\nAnn,One,/1,"line one\r\nline ""two"", \\"\nBob,Two,/2,plain\n',
    '\ufefftext,extra,song,artist\r\n"a\nb",x,One,Ann\r\n\r\n  ,x,Three, Cy \r\n"last",,Four,Dee',
    '\n"artist","song","text"\n"NA",Five,words\nEve,None,words\nEve,Six,""\nEve,Seven\n \n',
    "artist,song,text\nFay,Eight,words,surplus\nFay,Nine,words,\n,,\nFay,na,NA \n",
    "artist,song\nGus,Ten\n",
    "Artist,song,text\nHal,Eleven,words\n",
    "artist,song,text",
    "",
    'artist,song,text\nAnn,One,older\nAnn,One,"\r"\nAnn,One,"\n\n""\U0001f3b5"""\n""\n',
    'artist,song,text\nIvy,Long,"' + 'la "" ,\n' * 20000 + '"\n',
]


def make_timestamp(minutes: float) -> datetime:
    """Return a timestamp offset by `minutes` from a fixed start shortly before midnight UTC."""
    return datetime(2025, 3, 8, 22, tzinfo=UTC) + timedelta(minutes=minutes)


def make_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the named table's schema."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as one Parquet file and return the output directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def awkward() -> dict[str, list[tuple]]:
    """Generate tables with edge cases and data skew.

    A single text, name, vector, visitor and edited song each account for about a third of the rows.
    """
    rng = random.Random(7)
    songs = _generate_songs(rng)
    vectors = _generate_vectors(rng, songs)
    tables = {
        "songs": songs,
        "documents": [(song_id, text) for song_id, *_, text in songs],
        "embeddings": [(1, [0.6, 0.8]), (2, None), (3, [1.0]), (4, [])],
        "stop_words": [(word,) for word in STOP_WORDS],
        "song_files": [
            (i * 10**12 - 1, "f.csv", make_timestamp(i % 3), b)
            for i, b in enumerate(CSV_BODIES)
        ],
        "song_changes": _generate_changes(rng, songs),
        "song_vectors": vectors,
        "song_neighbours": _generate_neighbours(rng, vectors),
        "song_requests": _generate_requests(rng, vectors),
        "change_vectors": _generate_change_vectors(vectors),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_lyrics(rng: random.Random) -> str:
    theme = rng.randrange(5)
    words = [f"theme{theme}word{i}" for i in range(8)] * 3 + [
        f"common{i}" for i in range(9)
    ]
    sampled_words = rng.choices(words + STOP_WORDS, k=rng.randrange(5, 40))
    return "".join(
        word + rng.choice([" ", " ", " ", ", ", "  \r\n"]) for word in sampled_words
    )


def _generate_songs(rng: random.Random) -> list[tuple]:
    duplicate_lyrics = _generate_lyrics(rng)
    names = (
        EDGE_CASE_NAMES
        + [(None, "No artist"), ("No title", None)]
        + [("The Band", "Hit")] * 50
    )
    names += [
        (f"Artist {rng.randrange(14)}", f"Song {rng.randrange(40)}") for _ in range(90)
    ]
    texts = [duplicate_lyrics] * 50 + [
        _generate_lyrics(rng) for _ in range(100 - len(EDGE_CASE_TEXTS))
    ]
    texts = rng.sample(texts, len(texts)) + EDGE_CASE_TEXTS
    ids = [-5, 0, 2**62, *rng.sample(range(1, 500), len(names) - 3)]
    return [
        (song_id, *name, None, text) for song_id, name, text in zip(ids, names, texts)
    ]


def _generate_vectors(rng: random.Random, songs: list[tuple]) -> list[tuple]:
    named_songs = [song[:3] for song in songs[:-6] if None not in song[:3]]
    named_songs += [(600, "Removed", "Since"), (songs[-2][0], "Earlier", "Name")]
    np_rng = np.random.default_rng(3)
    vectors = np_rng.normal(size=(6, 100))[np_rng.integers(6, size=len(named_songs))]
    vectors += np_rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[rng.sample(range(len(named_songs)), 48)] = vectors[0]
    vectors[[3, 70, 71]] = 0
    rows = [(*song, *vector) for song, vector in zip(named_songs, vectors)]
    return [
        *rows,
        (601, "Opposites", "Up", *vectors[1]),
        (602, "Opposites", "Down", *-vectors[1]),
    ]


def _generate_neighbours(rng: random.Random, vectors: list[tuple]) -> list[tuple]:
    names = {row[0]: (row[2], row[1]) for row in vectors}
    hub_id, *other_ids = names
    names |= {song_id: (f"Link {song_id}", "Chain") for song_id in range(700, 730)}
    adjacency = {song_id: [song_id + 1] for song_id in [*range(700, 724), 726, 728]} | {
        727: [726]
    }
    for source_id in rng.sample(other_ids, 60):
        neighbours = rng.sample(
            [other for other in other_ids if other != source_id], rng.randrange(1, 10)
        )
        adjacency[source_id] = neighbours + [hub_id] * (rng.random() < 0.7)
    rows = []
    for source_id, neighbours in adjacency.items():
        distances = sorted(
            rng.choice([0.0, 0.3, 1.0, rng.random()]) for _ in neighbours
        )
        for rank, (similar_id, distance) in enumerate(zip(neighbours, distances), 1):
            rows.append(
                (
                    source_id,
                    similar_id,
                    *names[source_id],
                    *names[similar_id],
                    distance,
                    rank,
                )
            )
    return rows


def _generate_requests(rng: random.Random, vectors: list[tuple]) -> list[tuple]:
    names = [f"{row[1]} - {row[2]}" for row in vectors]
    names += [
        None,
        "",
        "THE BAND - HIT",
        "Artst 3 - Song 1",
        "\U0001f3b6 - wave",
        "No - Body",
    ]
    requests = [
        (
            rng.choice([None, *[1] * 10, *range(2, 22)]),
            name,
            make_timestamp(rng.randrange(200) * 15) if rng.random() < 0.95 else None,
        )
        for name in names * 3
    ]
    requests += [
        (50, "Opposites - Up", make_timestamp(0)),
        (50, "Opposites - Down", make_timestamp(30)),
    ]
    requests += [
        (51, name, make_timestamp(-30_000_000))
        for name in sorted(set(names[: len(vectors)]))[:-3]
    ]
    requests += [
        (None, query, None)
        for query in ("Theme1word2, the COMMON3 common3", "beyond cut")
    ]
    rows = [(i, *request, make_timestamp(i)) for i, request in enumerate(requests)]
    return rows + rows[::9]


def _generate_changes(rng: random.Random, songs: list[tuple]) -> list[tuple]:
    ids = [song[0] for song in songs[::4]] + [800, 801, 802, None] + [songs[20][0]] * 20
    rows = [
        (
            change_id,
            rng.choice(ids),
            rng.choice([*["upsert"] * 6, *["delete"] * 3, "DELETE", None]),
            *rng.choice(songs)[1:4],
            rng.choice([rng.choice(songs)[4], _generate_lyrics(rng) + " brandnew"]),
            make_timestamp(rng.randrange(6)) if rng.random() < 0.95 else None,
            make_timestamp(change_id),
        )
        for change_id in range(90)
    ]
    return rows + rows[::7]


def _generate_change_vectors(vectors: list[tuple]) -> list[tuple]:
    new_vectors = np.random.default_rng(5).normal(scale=0.1, size=(85, 100)).tolist()
    valid = new_vectors[0]
    existing = list(vectors[0][3:])
    edge_cases = [None, [], valid[1:], valid * 2, [0.0] * 100, existing]
    edge_cases += [[value, *valid[1:]] for value in (None, float("nan"), float("inf"))]
    return [
        (i, edge_cases[i // 3 % len(edge_cases)] if i % 3 == 0 else v)
        for i, v in enumerate(new_vectors)
    ]
