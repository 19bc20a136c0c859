"""Column expressions for finding, formatting and redacting text spans.

A span is a struct with at least ``kind``, ``start`` and ``end``. Offsets are zero-based and
measured in code points, and ``end`` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 256
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def match_bounds(text: Column, pattern: str) -> Column:
    """Return the ``start`` and ``end`` offsets of the leftmost non-overlapping matches.

    ``pattern`` must not produce empty matches.
    """

    def compute_bounds(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        bounds = F.zip_with(
            _prefix_scan(deltas, lambda acc, delta: acc + delta),
            matches,
            lambda end, match: F.struct(
                (end - F.length(match)).alias("start"), end.alias("end")
            ),
        )
        return F.when(F.size(matches) > 0, bounds).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), compute_bounds)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def redact_spans(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each span in the text with ``marker``. Spans must be sorted by start offset.

    Overlapping spans share one marker. A text without spans, including null, is unchanged.
    """

    def redact(utf32: Column, max_ends: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing needs no scan to find the start offset.
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            start = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            segment = F.concat(slice_text(start, span["start"]), F.lit(marker))
            return F.when(span["start"] >= start, segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    result = evaluate_once(
        F.encode(text, "UTF-32"),
        lambda utf32: evaluate_once(running_max_ends, lambda ends: redact(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, result).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan over a non-empty array of counts, with initial value 0.

    Each append copies the array, so this scans within chunks and then across their last values.
    """

    def scan(numbers: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(F.lit(0)),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_chunks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: scan(F.slice(numbers, start, _CHUNK_SIZE))
        )

    def merge_chunks(chunks: Column) -> Column:
        prefixes = scan(F.transform(chunks, lambda chunk: F.element_at(chunk, -1)))
        adjusted_chunks = F.zip_with(
            chunks,
            F.slice(prefixes, 1, F.size(chunks)),
            lambda chunk, prefix: F.transform(
                F.slice(chunk, 2, _CHUNK_SIZE), lambda n: combine(prefix, n)
            ),
        )
        return F.flatten(adjusted_chunks)

    return evaluate_once(evaluate_once(values, scan_chunks), merge_chunks)
