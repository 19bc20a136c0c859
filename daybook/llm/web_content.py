"""Parse a captured HTTP response into headers and body, and extract page text and links."""

import html
import re
import zlib
from contextlib import suppress

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.I)
# The HTML standard requires the charset declaration to appear within this many bytes.
_CHARSET_SNIFF_BYTES = 1024

_ATTRIBUTES = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+"""
_INVISIBLE_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))", re.I | re.S
)
_TITLE = re.compile(r"<title\b[^<>]*+>([^<]*)", re.I)
_ANCHOR = re.compile(rf"<a\s({_ATTRIBUTES})>([^<]*)", re.I)
_HREF = re.compile(r"""(?<![\w-])href\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.I)
_TAG = re.compile(rf"<[/!?]?([A-Za-z][A-Za-z0-9]*+){_ATTRIBUTES}>")
# Elements that begin a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol option p pre section table td th title tr ul".split()
)


def split_response(block: bytes) -> tuple[int | None, list[tuple[str, str]], bytes]:
    """Return the status, ordered headers and payload. Non-HTTP input is returned as the payload."""
    head, *payload = _HEAD_END.split(block, maxsplit=1)
    status_line, *lines = re.split(r"\r?\n(?![ \t])", head.decode("latin-1"))
    if not (status := _STATUS.match(status_line)):
        return None, [], block
    fields = (line.partition(":") for line in lines)
    headers = [(name, value.strip()) for name, colon, value in fields if colon]
    return int(status[1]), headers, b"".join(payload)


def decode_chunked(payload: bytes) -> bytes:
    """Reassemble a chunked payload, even if truncated. Return non-chunked payloads unchanged."""
    chunks, position = [], 0
    while (header := _CHUNK_HEADER.match(payload, position)) and (
        size := int(header[1], 16)
    ):
        position = min(header.end() + size, len(payload))
        chunks.append(payload[header.end() : position])
    return b"".join(chunks) if chunks or header else payload


def decompress_body(body: bytes, content_encoding: str) -> bytes | None:
    """Decompress a body, or return None if the encoding is unsupported or the data is corrupt."""
    if content_encoding in ("", "identity"):
        return body
    if content_encoding not in ("gzip", "x-gzip", "deflate"):
        return None
    try:
        return zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(body)
    except zlib.error:
        return None


def decode_body(body: bytes, content_type: str) -> str:
    """Decode a body using the header's charset, or else the page's, falling back to UTF-8."""
    charset = _CHARSET.search(
        f"{content_type} {body[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
    )
    try:
        text = body.decode(charset[1] if charset else "utf-8", errors="replace")
        text.encode()
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\ufeff")


def extract_page_content(markup: str) -> tuple[str | None, list[tuple[str, str]], str]:
    """Extract a page's title, (href, anchor text) links and visible text, one line per block."""
    markup = _INVISIBLE_MARKUP.sub("", markup)
    title = _TITLE.search(markup)
    anchors = (
        (_HREF.search(attributes), link_text)
        for attributes, link_text in _ANCHOR.findall(markup)
    )
    links = [
        (_normalize_whitespace(href[href.lastindex]), _normalize_whitespace(link_text))
        for href, link_text in anchors
        if href
    ]
    segments = _TAG.split(markup.replace("\n", " "))
    segments[1::2] = [
        "\n" if tag.lower() in _BLOCK_TAGS else "" for tag in segments[1::2]
    ]
    lines = map(_normalize_whitespace, filter(None, "".join(segments).split("\n")))
    return (
        title and _normalize_whitespace(title[1]),
        links,
        "\n".join(filter(None, lines)),
    )


def _normalize_whitespace(text: str) -> str:
    # A character reference with thousands of digits raises ValueError; leave such text escaped.
    with suppress(ValueError):
        text = html.unescape(text)
    return " ".join(text.split())
