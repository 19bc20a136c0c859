"""Trigram index for prefiltering the documents that a regular expression can match.

For most patterns, every match must contain certain three-character strings. ``trigram_query``
expresses these as a Boolean query, and ``candidates`` evaluates it against the posting lists. See
Cox, "Regular expression matching with a trigram index", 2012. The index is case-insensitive and
stores only ASCII trigrams; both can cause false positives but never false negatives.
"""

import operator
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import sanitize_text

# Maximum number of literal strings that a pattern's alternatives are expanded into.
MAX_EXPANSIONS = 12

# Java parses nested and intersected classes, \v, octal escapes and some flags differently.
_JAVA_ONLY = re.compile(r"\[(?:\\.|[^\\\]])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]")
_REPEATS = syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT
_ZERO_WIDTH = syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT


@dataclass(frozen=True)
class AllOf:
    """AND query: matches documents that satisfy every subquery."""

    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    """OR query: matches documents that satisfy at least one subquery."""

    parts: frozenset


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a query that every match of the Java regex satisfies, falling back to ``MATCH_ALL``."""
    if _JAVA_ONLY.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return the trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def doc_block_id(doc_id: Column) -> Column:
    """Return the block of 64 consecutive ids that contains a document. Null is treated as 0."""
    return F.shiftright(F.zeroifnull(doc_id.cast("long")), 6)


def doc_bitmask(doc_id: Column) -> Column:
    """Return the mask for a document's bit in its block's bitmap."""
    bit_position = F.zeroifnull(doc_id.cast("long")).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)


def trigram_index(documents: DataFrame, only: Iterable[str] | None = None) -> DataFrame:
    """Build posting lists as rows of ``trigram``, ``block`` and a document ``bitmap``.

    Lists are split by block so that very common trigrams do not cause skew. An index reused for
    later patterns needs all trigrams; for a single scan, pass the queries' trigrams as ``only``.
    Rows with the same id map to the same bit.
    """
    pattern = r"\p{ASCII}{3}" if only is None else _build_trigram_pattern(only)
    matches = F.regexp_extract_all(sanitize_text(), F.lit(f"(?i)(?=({pattern}))"), 1)
    occurrences = documents.select(
        "doc_id", F.explode(F.array_distinct(matches)).alias("found")
    )
    return occurrences.groupBy(
        F.lower("found").alias("trigram"), doc_block_id(F.col("doc_id")).alias("block")
    ).agg(F.bit_or(doc_bitmask(F.col("doc_id"))).alias("bitmap"))


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return a bitmap of matching documents per named query, for each ``block`` with a match."""
    trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    posting_cols = {trigram: f"posting_{i}" for i, trigram in enumerate(trigrams)}
    postings = [
        F.bit_or(
            F.when(F.col("trigram") == trigram, F.col("bitmap")).otherwise(0)
        ).alias(name)
        for trigram, name in posting_cols.items()
    ]

    def build_bitmap(query: Query) -> Column:
        if isinstance(query, str):
            return F.col(posting_cols[query])
        bitmaps = map(build_bitmap, query.parts)
        if isinstance(query, AllOf):
            return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)
        return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)

    blocks = (
        index.filter(F.col("trigram").isin(trigrams)).groupBy("block").agg(*postings)
    )
    results = blocks.select(
        "block", *(build_bitmap(query).alias(name) for name, query in queries.items())
    )
    return results.filter(reduce(operator.or_, (F.col(name) != 0 for name in queries)))


def _build_trigram_pattern(trigrams: Iterable[str]) -> str:
    """Build a regex for the trigrams, with a lookahead that rejects most positions early."""
    escaped = sorted(
        [f"\\x{ord(character):02x}" for character in trigram] for trigram in trigrams
    )
    if not escaped:
        return "(?!)"
    char_classes = "".join(
        f"[{''.join(sorted(set(chars)))}]" for chars in zip(*escaped)
    )
    branches = (
        f"{first}(?:{'|'.join(second + third for _, second, third in group)})"
        for first, group in groupby(escaped, key=operator.itemgetter(0))
    )
    return f"(?={char_classes})(?:{'|'.join(branches)})"


def _sequence_query(items: Iterable[tuple]) -> Query:
    """Build the AND of the queries for a sequence's literal runs and its remaining items."""
    subqueries, prefixes = [], {""}
    for item in _unroll_repeats(items):
        literals = _expand_literals([item])
        if literals and len(prefixes) * len(literals) <= MAX_EXPANSIONS:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
        else:
            subqueries += [_literals_query(prefixes), _item_query(item)]
            prefixes = literals or {""}
    return _all_of([*subqueries, _literals_query(prefixes)])


def _unroll_repeats(items: Iterable[tuple]) -> Iterator[tuple]:
    """Unroll up to three required repetitions of each item, e.g. ``x+`` becomes ``xx*``."""
    for opcode, value in items:
        if opcode in _REPEATS:
            min_count, max_count, body = value
            num_unrolled = min(min_count, 3)
            yield from _unroll_repeats(list(body) * num_unrolled)
            value = min_count - num_unrolled, max_count - num_unrolled, body
        yield opcode, value


def _item_query(item: tuple) -> Query:
    opcode, value = item
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, value[1]))
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    return MATCH_ALL


def _expand_literals(items: Iterable[tuple]) -> set[str] | None:
    """Return all strings a sequence can match, lowercased, or None if not a small ASCII set."""
    literals = {""}
    for opcode, value in items:
        if opcode in _ZERO_WIDTH:
            continue
        if opcode is syntax.LITERAL:
            options = [{chr(value).lower()} if value < 128 else None]
        elif opcode is syntax.IN:
            options = [_expand_literals([member]) for member in value]
        elif opcode is syntax.BRANCH:
            options = [_expand_literals(branch) for branch in value[1]]
        elif opcode is syntax.SUBPATTERN:
            options = [_expand_literals(value[-1])]
        elif opcode in _REPEATS and value[1] <= 3:
            options = [
                _expand_literals(list(value[2]) * n)
                for n in range(value[0], value[1] + 1)
            ]
        else:
            return None
        if None in options:
            return None
        literals = {
            head + tail for head in literals for option in options for tail in option
        }
        if len(literals) > MAX_EXPANSIONS:
            return None
    return literals


def _literals_query(literals: Iterable[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in literals
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset().union(
        *(q.parts if isinstance(q, AllOf) else {q} for q in queries)
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)
