"""Read and write web archives in the ``.warc.zst`` format.

I/O uses Spark's built-in readers and writers, so it works on any file system that Spark supports,
and task retries leave no partially written archives behind.
"""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from versekin.llm import warc_format
from versekin.llm.batches import slice_by_bytes
from versekin.llm.rows import sanitize_text
from versekin.llm.warc_format import ArchiveError
from versekin.operators.shuffles import skew_join
from versekin.sources import files
from versekin.sources.workspace import stage

MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 2**22
_TRAINING_BYTES = 2**21
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 32

# Hadoop options for reading files without decompression. The shaded client renames the second key.
_PASSTHROUGH_CODEC_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".zst",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
}

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the archives in a directory or matching a glob, returning one row per record.

    The columns are the frame's (archive, offset, length), all WARC ``headers`` keyed by lowercase
    name, (http_headers, payload, error) and (record_type, record_id, refers_to_id, url). The
    version, required fields, lengths, checksums and digests are validated. A corrupt record fails a
    ``strict`` read; otherwise it produces an error row and reading resumes at the next frame.
    Empty files and files without a ".zst" extension, such as indexes, are skipped.

    Each archive is streamed through one task in small batches, so archives can be of any size.
    """

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (archive, file_size), group in groupby(rows, itemgetter(0, 1)):
            for record in warc_format.read_records(
                _restore_delimiters(map(itemgetter(2), group), file_size)
            ):
                if record.error and strict:
                    raise ArchiveError(
                        f"{archive}, byte {record.offset}: {record.error}"
                    )
                yield {"archive": archive, **vars(record)}

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_records(batches)
        while row_batch := _take_batch(
            rows, _BATCH_BYTES, lambda r: r["length"] + len(r["payload"] or "")
        ):
            yield pa.RecordBatch.from_pylist(row_batch, _RECORD_SCHEMA)

    return (
        _scan(spark, path)
        .mapInArrow(decode_partition, from_arrow_schema(_RECORD_SCHEMA))
        .withColumns(
            {
                "record_type": col("headers")["warc-type"],
                "record_id": col("headers")["warc-record-id"],
                "refers_to_id": col("headers")["warc-refers-to"],
                "url": col("headers")["warc-target-uri"],
            }
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct containing the given columns.

    Revisits take the values from the referenced record; all other rows use their own. ``records``
    must have record_type, record_id and refers_to_id. If a revisit's referenced record is missing,
    its ``original`` is null.
    """
    values_struct = struct(*columns)
    is_revisit = col("record_type") == "revisit"
    originals = records.where(~is_revisit).groupBy(
        col("record_id").alias("refers_to_id")
    )
    originals = originals.agg(first(values_struct).alias("original"))
    revisits = records.where(is_revisit).drop("original")
    resolved = skew_join(revisits, originals, ["refers_to_id"], "left")
    non_revisits = records.where(~is_revisit | col("record_type").isNull())
    return non_revisits.withColumn("original", values_struct).unionByName(resolved)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each (page_id, url, html) row to a new directory, one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    page_id is stored as a response record, and the others become revisit records that reference it.
    Null html is treated as empty, and a null url as "about:blank". Duplicate rows produce duplicate
    records. A page with a null id has no Page-ID field, and is a response unless a duplicate of it
    has an id. Empty input produces no records.

    Each archive has a compression dictionary trained on its first records, if there are enough.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))
    digest_groups = pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    canonical_page = F.max(struct("page_id", "url")).alias("stored")
    digest_groups = digest_groups.agg(canonical_page, count("*").alias("size"))
    pages = skew_join(
        pages, stage(digest_groups.where("size > 1").drop("size")), ["digest"], "left"
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
        )
        frames = _compress_records(
            _format_page_record(page, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        while frame_batch := _take_batch(frames, _BATCH_BYTES):
            yield pa.record_batch({"frame": pa.array(frame_batch, pa.binary())})

    # The text writer preserves raw bytes. Use an empty skippable frame as the line separator.
    frames = pages.mapInArrow(encode_partition, "frame binary").select(
        col("frame").cast("string")
    )
    frames.write.option("maxRecordsPerFile", 0).text(
        path, compression="none", lineSep=warc_format.skippable_frame().decode()
    )
    files.change_suffix(pages.sparkSession, path, ".txt", ".warc.zst")


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Return (file path, file size, bytes) for each segment between frame markers, in file order.

    The text reader streams, whereas the binary reader loads whole files. The passthrough codec
    prevents decompression and file splitting, and Latin-1 encodes the marker byte for byte.
    """
    reader = spark.read.options(
        **_PASSTHROUGH_CODEC_OPTIONS, pathGlobFilter="*.zst", encoding="ISO-8859-1"
    )
    segments = reader.text(path, lineSep=warc_format.FRAME_START.decode("latin-1"))
    return segments.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value)"
    )


def _restore_delimiters(
    segments: Iterable[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    """Reinsert frame markers. A trailing marker can only be detected from the file size."""
    marker = b""
    for segment in segments:
        yield marker + segment
        remaining_bytes -= len(marker) + len(segment)
        marker = warc_format.FRAME_START
    if remaining_bytes:
        yield marker


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    canonical_page = page["stored"] or page
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page),
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if canonical_page["page_id"] == page["page_id"]:
        return warc_format.format_record(fields, http_head + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(canonical_page, page["digest"]),
        "WARC-Refers-To-Target-URI": _encode_uri(canonical_page),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record(fields, http_head)


def _record_id(page: dict, digest: bytes) -> str:
    """Return a deterministic record id that any task can derive from the page alone."""
    name = hashlib.sha256(
        f"{page['page_id']} {_encode_uri(page)} ".encode() + digest
    ).hexdigest()
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_uri(page: dict) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in the page URL."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """Yield an archive's frames: the dictionary, if training succeeds, then one per record."""
    sample = _take_batch(records, _TRAINING_BYTES)
    dict_size = (
        min(sum(map(len, sample)), _TRAINING_BYTES) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
    )
    try:
        dictionary = zstandard.train_dictionary(dict_size, sample, k=256, d=8, f=16)
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        yield warc_format.skippable_frame(compressed_dict, warc_format.DICTIONARY_MAGIC)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(sample, records))


def _take_batch(
    items: Iterator, max_bytes: int, size_fn: Callable[..., int] = len
) -> list:
    """Take items until their total size reaches ``max_bytes``. The last item may overshoot it."""
    batch = []
    for item in items:
        batch.append(item)
        max_bytes -= size_fn(item)
        if max_bytes <= 0:
            break
    return batch
