"""Derive metadata and plain-text records from WARC response records.

Each response is processed within its input partition, so there is no shuffle. Record ids are
derived deterministically from the source record, so a retried task writes the same ids.
"""

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.llm import web_content
from daybook.llm.batches import map_batches
from daybook.llm.warc import header, build_record_head, record_id

_HTML_MEDIA_TYPES = ("text/html", "application/xhtml+xml")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_PARSED_RESPONSE_SCHEMA = """
    head string, status int, http_headers array<struct<name: string, value: string>>,
    media_type string, payload_length long, payload_digest string,
    block_digest_ok boolean, payload_digest_ok boolean,
    title string, links array<struct<url: string, text: string>>, text string
"""


def derive_records(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` record for each response, plus a ``conversion`` record if it has text.

    Both reference the response by id, URI and date, and each other via ``WARC-Concurrent-To``. The
    metadata is JSON with the response's verbatim WARC head, HTTP headers, digest verification
    results, and page title and links. The conversion holds the UTF-8 plain text and records the
    digest of its source payload. Returns ``head`` and ``block``.

    Non-response records and records with an ``error`` or no head are skipped. A null block is
    treated as empty. A response without an id is referenced by one derived from its head and
    payload. Bodies that are not text or cannot be decompressed produce only metadata. Duplicate
    responses produce duplicate records.
    """
    responses = records.where(
        F.col("error").isNull() & (F.lower(header("WARC-Type")) == "response")
    )
    with_digests = responses.select(
        "head", "block", header("WARC-Block-Digest"), header("WARC-Payload-Digest")
    ).toDF("head", "block", "block_digest", "payload_digest")
    schema = to_arrow_schema(StructType.fromDDL(_PARSED_RESPONSE_SCHEMA))

    def parse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [_parse_response(**row) for row in batch.to_pylist()], schema
        )

    parsed = map_batches(
        with_digests, parse_batch, _PARSED_RESPONSE_SCHEMA
    ).withColumns(
        {
            "source": F.sha2(F.concat("head", "payload_digest"), 256),
            "uri": header("WARC-Target-URI"),
            "date": header("WARC-Date"),
            "source_id": header("WARC-Record-ID"),
        }
    )
    blocks_by_type = F.create_map(
        F.lit("metadata"), _metadata(), F.lit("conversion"), F.col("text")
    )
    derived = parsed.select(
        *("source", "source_id", "uri", "date", "payload_digest"),
        F.col("text").isNotNull().alias("paired"),
        F.explode(blocks_by_type).alias("type", "content"),
    ).where(F.col("content").isNotNull())
    block = F.col("content").cast("binary")
    return derived.select(
        build_record_head(_headers(), block).alias("head"), block.alias("block")
    )


def _metadata() -> Column:
    warc = F.struct("head", "block_digest_ok", "payload_digest_ok")
    http = F.struct("status", F.col("http_headers").alias("headers"))
    payload = F.struct(
        "media_type",
        F.col("payload_length").alias("length"),
        F.col("payload_digest").alias("digest"),
    )
    sections = {
        "warc": warc,
        "http": http,
        "payload": payload,
        "page": F.struct("title", "links"),
    }
    return F.to_json(
        F.struct(*(section.alias(name) for name, section in sections.items()))
    )


def _headers() -> dict[str, Column]:
    def choose_by_type(metadata_value: str, conversion_value: str) -> Column:
        return F.when(F.col("type") == "metadata", metadata_value).otherwise(
            conversion_value
        )

    concurrent_id = record_id(
        F.concat("source", choose_by_type("conversion", "metadata"))
    )
    return {
        "WARC-Type": F.col("type"),
        "WARC-Record-ID": record_id(F.concat("source", "type")),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Refers-To": F.coalesce("source_id", record_id(F.col("source"))),
        "WARC-Concurrent-To": F.when(F.col("paired"), concurrent_id),
        "Source-Payload-Digest": F.col("payload_digest"),
        "Content-Type": choose_by_type("application/json", "text/plain; charset=utf-8"),
    }


def _parse_response(
    head: str, block: bytes | None, block_digest: str | None, payload_digest: str | None
) -> dict:
    block = block or b""
    status, headers, raw_body = web_content.split_response(block)
    header_map = {name.lower(): value.lower() for name, value in headers}
    is_chunked = "chunked" in header_map.get("transfer-encoding", "")
    payload = web_content.decode_chunked(raw_body) if is_chunked else raw_body
    content_type = header_map.get("content-type", "")
    media_type = content_type.partition(";")[0].strip()

    title = links = text = None
    if media_type in (*_HTML_MEDIA_TYPES, "text/plain"):
        body = web_content.decompress_body(
            payload, header_map.get("content-encoding", "")
        )
        text = None if body is None else web_content.decode_body(body, content_type)
    if text is not None and media_type in _HTML_MEDIA_TYPES:
        title, links, text = web_content.extract_page_content(text)
    return {
        "head": head,
        "status": status,
        "http_headers": headers,
        "media_type": media_type or None,
        "payload_length": len(payload),
        "payload_digest": payload_digest
        or f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "block_digest_ok": _verify_digest(block_digest, block),
        # Crawlers differ on whether they hash the payload before or after chunked decoding.
        "payload_digest_ok": _verify_digest(payload_digest, payload)
        or _verify_digest(payload_digest, raw_body),
        "title": title,
        "links": links,
        "text": text,
    }


def _verify_digest(expected_digest: str | None, content: bytes) -> bool | None:
    """Verify a hex or base32 ``algorithm:value`` digest; return None if missing or unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, content).digest()
    value = value.rstrip("=")
    return value == digest.hex() or value == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
