"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record has a ``head`` (its version line and header lines, verbatim) and a content ``block``.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.batches import BATCH_BYTES, map_partitions

RECORD_SCHEMA = "path string, offset long, head string, block binary, error string"
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "head": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)
_LINE_END = "\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r?$", re.I | re.M
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a directory of WARC files. Each task loads one raw file at a time."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(files: DataFrame) -> DataFrame:
    """Parse each file's plain or gzipped ``content`` into records, retaining its ``path``.

    ``offset`` is the record's byte offset in the uncompressed file. A missing length, a truncated
    record or corrupt gzip data produces a row with ``error`` set. Bytes between records are
    skipped. Null or empty files produce no records, and duplicate files are not deduplicated.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                for offset, head, block, error in _iter_records(content or b""):
                    rows.append(
                        (path, offset, head.decode(errors="replace"), block, error)
                    )
                    buffered_bytes += len(head) + len(block)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), _RECORD_ARROW_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), _RECORD_ARROW_SCHEMA)

    return map_partitions(files.select("path", "content"), parse, RECORD_SCHEMA)


def write_archives(
    records: DataFrame, path: str, *, records_per_file: int = 20_000
) -> None:
    """Write records to a new directory of gzipped WARC files. Each task writes its own files."""
    serialized = F.concat(
        F.concat("head", F.lit(_LINE_END)).cast("binary"), "block"
    ).cast("string")
    writer = (
        records.select(serialized)
        .dropna()
        .write.option("maxRecordsPerFile", records_per_file)
    )
    writer.text(path, compression="gzip", lineSep=2 * _LINE_END)


def header(name: str, head: Column | str = "head") -> Column:
    """Extract a header's first value by case-insensitive name; null if missing or empty."""
    value = F.regexp_extract(
        head, rf"(?i)\n\Q{name}\E:([^\r\n]*+(?:\r?\n[ \t][^\r\n]*+)*+)", 1
    )
    return F.nullif(F.btrim(F.translate(value, _LINE_END, ""), F.lit(" \t")), F.lit(""))


def build_record_head(headers: Mapping[str, Column], block: Column) -> Column:
    """Build a record's head from the non-null headers plus the block's digest and length."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in all_headers.items())
    return F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines, F.lit(""))


def record_id(name: Column) -> Column:
    """Return a deterministic record id: a version 8 UUID derived from the name's SHA-256."""
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _iter_records(content: bytes) -> Iterator[tuple[int, bytes, bytes, str | None]]:
    stream, offset = io.BytesIO(content), 0
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if _VERSION.fullmatch(line):
                yield offset, *_read_record(line, stream)
            offset = stream.tell()
    except (EOFError, OSError, zlib.error):
        yield offset, b"", b"", "damaged compression"


def _read_record(
    version_line: bytes, stream: BinaryIO
) -> tuple[bytes, bytes, str | None]:
    lines = [version_line]
    while (line := stream.readline()).strip(b"\r\n"):
        lines.append(line)
    head = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH.search(head)):
        return head, b"", "no length"
    # A corrupt Content-Length may be huge, so read the block in chunks.
    chunks, remaining = [], int(length_match[1])
    while remaining and (chunk := stream.read(min(remaining, BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return head, b"".join(chunks), "cut off" if remaining else None
