"""Tests that WARC files round-trip and derived records reference their source response.

All captures are synthetic, and some are intentionally corrupted.
"""

import base64
import gzip
import hashlib
import json
import random
import uuid

import pytest

from daybook.llm.derivatives import derive_records
from daybook.llm.warc import header, parse_archives, read_archives, write_archives
from daybook.llm.web_content import decode_body, extract_page_content, decode_chunked
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows

SAMPLE_HTML = """<!DOCTYPE html><title>A &amp; B</title><script>x = "</p>";</script><!-- <p>no</p> -->
<p class="a>b">Caf&eacute; <b>op</b>en,
1 < 2<br><A rel=x HREF='/next?a=1&amp;b=2'>More</a>"""


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(body, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def record(block, *headers, kind="response"):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def parse_archive_contents(spark, *contents):
    files_df = create_dataframe(
        spark, zip(map(str, range(9)), contents), "path string, content binary"
    )
    return parse_archives(with_conflicting_columns(files_df))


def get_derived_records(spark, *records):
    """Return the derived metadata and conversion records as two lists of (headers, block) pairs."""
    by_type = {"metadata": [], "conversion": []}
    for head, block in derive_records(
        parse_archive_contents(spark, b"".join(records))
    ).collect():
        headers = dict(line.split(": ", 1) for line in head.splitlines()[1:])
        assert (
            headers["WARC-Block-Digest"]
            == "sha256:" + hashlib.sha256(block).hexdigest()
        )
        assert headers["Content-Length"] == str(len(block))
        by_type[headers["WARC-Type"]].append((headers, block))
    return by_type["metadata"], by_type["conversion"]


def test_write_read_round_trip_preserves_arbitrary_bytes(spark, output):
    blocks = [
        b"",
        b"",
        record(b"inner"),
        b"\r\n\r\n",
        random.Random(0).randbytes(6_000_000),
    ]
    gzip_members = [gzip.compress(record(block, "X-Note: é"), 1) for block in blocks]
    records_df = parse_archive_contents(spark, b"".join(gzip_members))
    assert collect_sorted_rows(records_df, "block") == sorted(
        (block,) for block in blocks
    )
    write_archives(records_df, output, records_per_file=2)
    columns = "head", "block", "error"
    assert collect_sorted_rows(
        read_archives(spark, output), *columns
    ) == collect_sorted_rows(records_df, *columns)


def test_reports_corrupt_records_and_parses_valid_ones(spark):
    valid_record = record(b"good")
    records_df = parse_archive_contents(
        spark,
        b"noise\n"
        + valid_record
        + b"WARC/1.0\r\nWARC-Type: response\r\n\r\nlost\r\n"
        + valid_record,
        valid_record + valid_record[:-6],
        gzip.compress(valid_record) + gzip.compress(valid_record)[:15],
        b"",
        None,
    )
    assert collect_sorted_rows(records_df.filter("error IS NULL"), "path") == [
        ("0",),
        ("0",),
        ("1",),
        ("2",),
    ]
    assert collect_sorted_rows(records_df.dropna(), "path", "error") == [
        ("0", "no length"),
        ("1", "cut off"),
        ("2", "damaged compression"),
    ]


def test_header_lookup_is_case_insensitive_and_handles_line_folding(spark):
    records_df = parse_archive_contents(
        spark, record(b"", "x-note:  one\r\n two ", "X-Note: later", "Empty:")
    )
    headers_df = records_df.select(*map(header, ["X-Note", "Note", "Empty"]))
    assert collect_sorted_rows(headers_df) == [("one two", None, None)]


def test_html_response_produces_linked_metadata_and_conversion_records(spark):
    block = http(SAMPLE_HTML.encode(), "Content-Type: text/html", "Via: a", "Via: b")
    source_headers = {
        "WARC-Record-ID": "<urn:uuid:1>",
        "WARC-Target-URI": "http://example.org/",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Block-Digest": sha1(b"something else"),
        "WARC-Payload-Digest": sha1(SAMPLE_HTML.encode()),
    }
    response = record(block, *map(": ".join, source_headers.items()))
    [(metadata_headers, metadata)], [(text_headers, text)] = get_derived_records(
        spark, response
    )
    for headers, sibling_headers in (
        (metadata_headers, text_headers),
        (text_headers, metadata_headers),
    ):
        assert headers["WARC-Refers-To"] == source_headers["WARC-Record-ID"]
        assert (
            headers["WARC-Concurrent-To"]
            == sibling_headers["WARC-Record-ID"]
            != headers["WARC-Record-ID"]
        )
        assert headers["Source-Payload-Digest"] == source_headers["WARC-Payload-Digest"]
        assert all(
            headers[name] == source_headers[name]
            for name in ("WARC-Target-URI", "WARC-Date")
        )
        assert uuid.UUID(headers["WARC-Record-ID"].strip("<>")).version == 8
    assert text.decode() == "A & B\nCafé open, 1 < 2\nMore"
    metadata = json.loads(metadata)
    assert response.startswith(metadata["warc"].pop("head").encode() + b"\r\nHTTP")
    assert metadata["warc"] == {"block_digest_ok": False, "payload_digest_ok": True}
    assert [field["value"] for field in metadata["http"]["headers"]] == [
        "text/html",
        "a",
        "b",
    ]
    assert metadata["page"] == {
        "title": "A & B",
        "links": [{"url": "/next?a=1&b=2", "text": "More"}],
    }


def test_decodes_transfer_encoding_content_encoding_and_charset(spark):
    compressed = gzip.compress("Grüße".encode("latin-1"))
    chunks = b"".join(
        b"%x\r\n%b\r\n" % (len(part), part)
        for part in (compressed[:9], compressed[9:], b"")
    )
    encoding_headers = "Transfer-Encoding: chunked", "Content-Encoding: gzip"
    block = http(
        chunks, "content-type: Text/Plain; charset=ISO-8859-1", *encoding_headers
    )
    assert get_derived_records(spark, record(block))[1][0][1].decode() == "Grüße"
    assert decode_chunked(b"already\njoined") == b"already\njoined"
    assert decode_body(b'<meta charset="latin-1">\xe9', "text/html").endswith("é")
    assert {
        decode_body("é".encode(), f"charset={name}") for name in ("unheard-of", "hex")
    } == {"é"}


def test_handles_invalid_character_references():
    assert (
        extract_page_content("&#x110000;<p>&#" + "9" * 5000)[2]
        == "\ufffd\n&#" + "9" * 5000
    )


def test_derive_records_handles_edge_cases_and_empty_input(spark):
    image_record = record(http(b"\x89PNG", "Content-Type: image/png"))
    corrupt_record = record(
        http(b"not gzip", "Content-Type: text/html", "Content-Encoding: gzip")
    )
    skipped_records = record(b"GET /", kind="request"), record(b"cut off")[:-6]
    metadata, conversions = get_derived_records(
        spark, image_record, image_record, corrupt_record, record(b""), *skipped_records
    )
    assert len(metadata) == 4 and metadata[0] == metadata[1] and not conversions
    assert len({headers["WARC-Refers-To"] for headers, _ in metadata}) == 3
    assert not any("WARC-Concurrent-To" in headers for headers, _ in metadata)
    empty_df = derive_records(parse_archive_contents(spark))
    assert empty_df.isEmpty() and "Exchange" not in get_physical_plan(empty_df)


@pytest.mark.parametrize("unclosed", ["<a ", "<script>", "<!--", "<p a='", "<"])
def test_long_malformed_html_is_parsed_in_one_pass(unclosed):
    assert extract_page_content("<p>start</p>" + unclosed * 200_000)[2].startswith(
        "start"
    )
