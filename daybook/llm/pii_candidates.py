"""PII candidate extraction and the labeling functions that vote on each candidate."""

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.batches import map_column

CONTEXT_CHARACTERS = 32
STRICT_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_CAPITALISED = "[A-ZÀ-Þ][a-zß-ÿ]++"

# Maps each kind to a cheap prefilter that rules out most texts, and its full pattern. Patterns
# never restart inside a character run that already failed to match, which keeps the search linear.
_PATTERNS = {
    "email": ("@", re.compile(rf"(?<!{_LOCAL_PART_CHAR}){_EMAIL.pattern}")),
    "ip": (r"\d\.\d", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")),
    "card": (r"\d[ -]?\d", re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")),
    "phone": (r"\+\d", re.compile(r"\+[0-9][ ().0-9-]+[0-9]")),
    "national_id": (r"\d-\d", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")),
    "birth_date": (
        r"\d{4}",
        re.compile(r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b"),
    ),
    "local_phone": (
        r"\d{3}",
        re.compile(
            r"(?<![\w.-])(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])"
        ),
    ),
    "spelled_email": (
        r"[\[(]at[\])]",
        re.compile(
            r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)+"
        ),
    ),
    "address": (
        r"\d \pL",
        re.compile(rf"(?<![\w.-])\d{{1,5}}(?: {_CAPITALISED}){{2,4}}\b"),
    ),
    "name": (
        r"\p{Lu}\p{Ll}+ \p{Lu}",
        re.compile(
            r"(?=[A-ZÀ-Þ])\b(?!(?:Dear|Hello|Mrs?|Ms|Dr) )"
            rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}\b"
        ),
    ),
}
KINDS = tuple(_PATTERNS)

_TEXT_FIELDS = ("kind", "value", "before", "after")
_CANDIDATE_ARROW_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32())]
    + [(name, pa.string()) for name in _TEXT_FIELDS]
)
_CANDIDATES_SCHEMA = (
    "array<struct<start: int, end: int, "
    "kind: string, value: string, before: string, after: string>>"
)

# The standard format of each kind.
_OCTET = r"0*(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_VALID_FORMATS = {
    "email": r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
    "ip": rf"^{_OCTET}(?:\.{_OCTET}){{3}}$",
    "card": r"^(?:\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})$",
    "phone": r"^\+(?:\D{0,2}\d){8,15}$",
    "national_id": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
    "local_phone": r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
    "spelled_email": r"[A-Za-z]{2,}$",
}

# Gazetteers: common top-level domains, card issuer prefixes, country calling codes, given names and
# street types, followed by role mailboxes and private IP ranges, which do not identify a person.
_KNOWN_AFFIXES = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|io|de|fr|es|uk|in)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|62|65)",
    "phone": r"^\+(?:1|7|31|33|34|39|44|49|52|55|61|81|86|91)",
    "name": (
        r"\b(?:Ahmed|Ana|Anna|Carlos|Carmen|David|Elizabeth|Emma|Fatima|Hans|James|Jane|Jean|John"
        r"|José|Juan|Julia|Laura|Linda|Maria|Marie|Mary|Michael|Mohammed|Paul|Peter|Pierre|Priya"
        r"|Rahul|Robert|Sarah|Sophie|Thomas|Wei|William) "
    ),
    "address": r"\b(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Rue|Calle)\b",
}
_NON_PERSONAL_PATTERNS = {
    "email": r"(?i)^(?:admin|contact|help|info|no-?reply|sales|support|webmaster)@",
    "ip": r"^(?:0|10|127|169\.254|172\.(?:1[6-9]|2\d|3[01])|192\.168)\.",
}

# Context keywords: positive cues precede each PII kind, negative cues precede non-PII identifiers.
_MAIL_CUES = "e-?mail|mail|write|contact"
_PHONE_CUES = "phone|tel|mobile|call|fax"
_POSITIVE_CUES = {
    "email": _MAIL_CUES,
    "ip": "ip|client|from",
    "card": "card|visa|mastercard|amex|credit",
    "phone": _PHONE_CUES,
    "national_id": "ssn|social security|national id",
    "birth_date": "born|birth|birthday|dob",
    "local_phone": _PHONE_CUES,
    "spelled_email": _MAIL_CUES,
    "address": "address|lives|resides|ship",
    "name": "mrs?|ms|dr|dear|hello|name|signed|regards",
}
_NEGATIVE_CUES = (
    "version|release|build|order|invoice|isbn|serial|sku|section|chapter|tracking"
)


def candidate_spans(text: Column) -> Column:
    """Extract candidate PII spans with their offsets, ``kind``, ``value`` and context.

    Candidates of the strict kinds may overlap each other. Any other candidate is dropped if it
    overlaps one of an earlier kind.
    """
    return map_column(text, _candidate_lists, _CANDIDATES_SCHEMA)


def is_valid() -> Column:
    """Return whether a candidate is of a strict kind and passes that kind's validation."""
    kind = F.col("kind")
    num_digits = F.length(_extract_digits())
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", F.col("value").rlike(_VALID_FORMATS["ip"]))
        .when(kind == "card", _is_card_number())
        .when(kind == "phone", num_digits.between(10, 15))
        .otherwise(False)
    )


def labelers() -> dict[str, Column]:
    """Return each labeling function's vote on a candidate: 1 (PII), -1 (not PII) or 0 (abstain)."""
    kind, value = F.col("kind"), F.col("value")
    never = F.lit(False)
    well_formed = _matches_kind_pattern(value, _VALID_FORMATS)
    is_known = _matches_kind_pattern(value, _KNOWN_AFFIXES)
    has_cue = _matches_kind_pattern(
        F.col("before"),
        {name: _preceding_cue_pattern(cues) for name, cues in _POSITIVE_CUES.items()},
    )
    return {
        "regex_layout": _vote(
            well_formed, ~well_formed & kind.isin(*STRICT_KINDS, "national_id")
        ),
        "regex_checksum": _vote((kind == "card") & _is_card_number(), kind == "card"),
        "regex_monotony": _vote(
            never, value.rlike(r"^(\d)(?:\W?\1)++$|(?U)\b(\pL++) \2\b")
        ),
        "gazetteer_known": _vote(
            is_known, ~is_known & ~has_cue & kind.isin("name", "address")
        ),
        "gazetteer_impersonal": _vote(
            never, _matches_kind_pattern(value, _NON_PERSONAL_PATTERNS)
        ),
        "context_cue": _vote(has_cue, kind == "birth_date"),
        "context_counter_cue": _vote(
            never, F.col("before").rlike(_preceding_cue_pattern(_NEGATIVE_CUES))
        ),
    }


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_positive, 1).when(is_negative, -1).otherwise(0)


def _matches_kind_pattern(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return whether the text matches the pattern for the candidate's kind, or false if none."""
    checks = (
        F.when(F.col("kind") == kind, text.rlike(pattern))
        for kind, pattern in patterns.items()
    )
    return F.coalesce(*checks, F.lit(False))


def _preceding_cue_pattern(cues: str) -> str:
    return rf"(?iU)\b(?:{cues})\b(?:\W+\w+){{0,2}}\W*$"


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _is_card_number() -> Column:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = F.split(F.reverse(_extract_digits()), "").cast("array<int>")
    weighted = F.transform(digits, lambda digit, index: digit * (1 + index % 2))
    total = F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + F.when(n > 9, n - 9).otherwise(n)
    )
    return F.when(
        F.length(_extract_digits()).between(14, 19), total % 10 == 0
    ).otherwise(False)


def _candidate_lists(texts: pa.Array) -> pa.Array:
    masks = [
        pc.match_substring_regex(texts, prefilter).to_pylist()
        for prefilter, _ in _PATTERNS.values()
    ]
    candidates = []
    for text, prefilter_hits in zip(texts, zip(*masks)):
        kinds = [kind for kind, hit in zip(KINDS, prefilter_hits) if hit]
        candidates.append(list(_find_candidates(text.as_py(), kinds)) if kinds else [])
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _find_candidates(text: str, kinds: list[str]) -> Iterator[tuple]:
    covered = bytearray(len(text))
    for kind in kinds:
        for start, end in _iter_match_bounds(text, kind):
            if kind in STRICT_KINDS or covered.find(1, start, end) < 0:
                covered[start:end] = b"\x01" * (end - start)
                before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + CONTEXT_CHARACTERS]
                yield start, end, kind, text[start:end], before, after


def _iter_match_bounds(text: str, kind: str) -> Iterator[tuple[int, int]]:
    pattern, pos = _PATTERNS[kind][1], 0
    # An email may start exactly where the previous one ends, which the lookbehind would reject.
    while match := (kind == "email" and _EMAIL.match(text, pos)) or pattern.search(
        text, pos
    ):
        yield match.span()
        pos = match.end()
