"""Tests for reading and writing WARC archives. All pages, archives and corruption are synthetic."""

import io
import random
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.made_up_documents import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from versekin.llm import warc
from versekin.llm.warc_format import (
    DICTIONARY_MAGIC,
    FRAME_START,
    read_records,
    skippable_frame,
)


def record(block: bytes, more: bytes = b"") -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\n"
        b"WARC-Date:\r\n 2020-01-01T00:00:00Z\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n"
    ) % (more, len(block), block)


def pages(spark, rows):
    return documents(spark, rows, "url").toDF("page_id", "html", "url")


@pytest.mark.parametrize(
    "pack", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_dictionary_is_loaded_from_first_frame(pack):
    blocks = [generate_text(i % 9, 60).encode() for i in range(200)] + [
        b"",
        b"\r\n\r\n",
        b"z" * 500_000,
    ]
    dictionary = zstandard.train_dictionary(
        4096, list(map(record, blocks[:200])), k=64, d=8
    )
    frames = list(
        map(
            zstandard.ZstdCompressor(dict_data=dictionary).compress, map(record, blocks)
        )
    )
    archive = skippable_frame(pack(dictionary.as_bytes()), DICTIONARY_MAGIC) + b"".join(
        frames
    )
    records = list(read_records([archive]))
    assert [rec.payload for rec in records] == blocks
    assert [archive[rec.offset :][: rec.length] for rec in records] == frames
    assert records[0].headers["warc-date"] == "2020-01-01T00:00:00Z"
    assert all(rec.error for rec in read_records(frames))


@pytest.mark.parametrize(
    "frame, error",
    [
        (
            zstandard.compress(record(b"abc").replace(b"Length: 3", b"Length: 2")),
            "Content-Length",
        ),
        (
            zstandard.compress(record(b"abc").replace(b"Length: 3", b"Length: -3")),
            "Content-Length",
        ),
        (zstandard.compress(record(b"abc") * 2), "Content-Length"),
        (
            zstandard.compress(record(b"abc").replace(b"WARC/1.0", b"HTTP/1.0")),
            "version",
        ),
        (
            zstandard.compress(record(b"abc").replace(b"warc-type", b"other")),
            "warc-type",
        ),
        (zstandard.compress(record(b"abc", b"no colon\r\n")), "Not a field"),
        (
            zstandard.compress(record(b"abc", b"WARC-Block-Digest: sha1:AAAA\r\n")),
            "block-digest",
        ),
        (
            zstandard.compress(record(b"abc", b"WARC-Payload-Digest: md5:00\r\n")),
            "payload-digest",
        ),
        (
            zstandard.ZstdCompressor(write_checksum=True).compress(record(b""))[:-4]
            + b"oops",
            "sum",
        ),
        (b"rubbish", "Not a Zstandard frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_frame_is_reported_and_adjacent_frames_are_read(frame, error):
    valid_frame = zstandard.compress(record(b"good"))
    first, corrupt, last = read_records(
        [valid_frame + frame + skippable_frame(b"note") + valid_frame]
    )
    assert (first.payload, corrupt.offset, last.payload) == (
        b"good",
        len(valid_frame),
        b"good",
    )
    assert error in corrupt.error


def test_truncated_frame_is_detected_at_every_offset():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(
        record(generate_text(1, 20).encode())
    )
    for size in range(1, len(frame)):
        assert [bool(rec.error) for rec in read_records([frame + frame[:size]])] == [
            False,
            True,
        ]


@pytest.mark.parametrize("step", [1, 3, 1000])
def test_parsing_is_independent_of_chunk_boundaries(step):
    frame = zstandard.compress(record(b"good"))
    archive = (
        frame
        + b"?" * (2**16 - 1)
        + frame
        + skippable_frame(FRAME_START)
        + frame
        + frame[:-1]
    )
    records = list(
        read_records(
            archive[start : start + step] for start in range(0, len(archive), step)
        )
    )
    assert records == list(read_records([archive]))
    assert [rec.payload for rec in records] == [b"good", None, b"good", b"good", None]


def test_records_are_read_lazily():
    frames = iter([zstandard.compress(record(b"good"))] * 100)
    assert next(read_records(frames)).payload == b"good"
    assert len(list(frames)) == 99


def test_invalid_dictionary_marks_entire_archive_as_corrupt():
    chunks = [
        skippable_frame(FRAME_START + b"\xff" * 20, DICTIONARY_MAGIC),
        b"x" * 200_000,
    ]
    [result] = read_records(chunks)
    assert (
        result.length == sum(map(len, chunks)) and "Unusable dictionary" in result.error
    )


def test_magic_bytes_in_payloads_and_at_end_of_file_are_preserved(spark, tmp_path):
    random_bytes = random.Random(1).randbytes
    blocks = [
        random_bytes(40_000) + FRAME_START * n + random_bytes(40_000)
        for n in [1, 2] * 80
    ]
    frames = [zstandard.compress(record(block)) for block in blocks]
    archive = b"".join(frames)
    assert archive.count(FRAME_START) > len(frames)
    (tmp_path / "a.warc.zst").write_bytes(archive + FRAME_START)
    (tmp_path / "a.cdx").write_text("an index")
    *records, last = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.payload for row in records] == blocks
    assert [archive[row.offset : row.offset + row.length] for row in records] == frames
    assert (last.offset, last.length, bool(last.error)) == (len(archive), 4, True)


def test_strict_read_raises_and_lenient_read_reports_corrupt_records(spark, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(
        zstandard.compress(record(b"good")) + b"rubbish"
    )
    (tmp_path / "empty.warc.zst").touch()
    records_df = warc.read_archives(spark, str(tmp_path), strict=False).orderBy(
        "offset"
    )
    expected = [("resource", b"good", None), (None, None, "Not a Zstandard frame")]
    assert records_df.select("record_type", "payload", "error").collect() == expected
    with pytest.raises(
        PythonException, match=r"a\.warc\.zst, byte \d+: Not a Zstandard"
    ):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(spark, tmp_path):
    large, small = "é" * 500, "é" * 499 + "e"
    texts = [*EDGE_CASE_TEXTS, *[large, small] * 20, generate_text(1, 200_000)]
    texts += [generate_text(i, 70) for i in range(90)]
    rows = [(i, text, f"http://example.org/{i}") for i, text in enumerate(texts)]
    rows += [
        rows[44],
        (None, large, None),
        (500, "x", "http://example.org/ü\r\nWARC-Type: x"),
    ]
    archive_dir = f"{tmp_path}/archives"
    warc.write_archives(add_conflicting_columns(pages(spark, rows)), archive_dir)

    records_df = warc.read_archives(spark, archive_dir)
    records_df = records_df.selectExpr("*", "bigint(headers['page-id']) AS page_id")
    resolved = warc.resolve_revisits(records_df, "page_id", "payload").collect()
    assert Counter(
        (row.page_id, bytes(row.original.payload)) for row in resolved
    ) == Counter((page_id, (text or "").encode()) for page_id, text, _ in rows)
    revisits = {
        row.page_id: row.original.page_id
        for row in resolved
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys([*range(6, 44, 2), None], 44)
    urls = {row.page_id: row.url for row in resolved}
    assert urls[None] == "about:blank"
    assert urls[500] == "http://example.org/%C3%BC%0D%0AWARC-Type:%20x"

    archive = max(
        (path.read_bytes() for path in tmp_path.glob("archives/*.warc.zst")), key=len
    )
    dict_size = int.from_bytes(archive[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + dict_size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    reader = decompressor.stream_reader(io.BytesIO(archive), read_across_frames=True)
    assert reader.read().startswith(b"WARC/1.1\r\n")


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(pages(spark, []), f"{tmp_path}/archives")
    assert warc.read_archives(spark, f"{tmp_path}/archives").collect() == []
