"""Secret detection and redaction using only Spark built-in functions.

Each rule's regex runs only on the candidate documents returned by the trigram index. Rules with no
required trigrams, such as the one for long hexadecimal strings, fall back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm import trigrams
from daybook.llm.batches import sanitize_text
from daybook.llm.spans import match_bounds, redact_spans
from daybook.operators.joins import broadcast_if_small
from daybook.session import materialize


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    A match whose capture ``group`` is shorter than ``min_length`` is dropped, and the matched text
    is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Scan each row's full text and return its ``doc_id`` and the ``spans`` matching the rules.

    Each rule's matches are leftmost and non-overlapping, but matches of different rules may
    overlap. Spans are sorted by start offset, then by rule order. ``index`` is an optional
    precomputed ``trigram_index`` of the documents.

    A null or empty text has no spans. Duplicate rows and rows with a null id each get their own
    result. Empty input returns no rows.
    """
    return _scan_documents(documents.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace each secret with a redaction marker, preserving all other data, including nulls."""
    scanned_df = _scan_documents(documents, rules, index)
    has_secrets = F.size("spans") > 0
    text = F.when(has_secrets, redact_spans(F.col("text"), F.col("spans"))).otherwise(
        F.col("row.text")
    )
    return scanned_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _scan_documents(
    documents: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct with its sanitized ``text`` and secret ``spans``."""
    queries = {
        f"rule_{n}": trigrams.trigram_query(rule.pattern)
        for n, rule in enumerate(rules)
    }
    indexed_queries = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    df = documents.select(
        F.struct("*").alias("row"),
        trigrams.doc_block_id(F.col("doc_id")).alias("block"),
    )
    if indexed_queries:
        if index is None:
            query_trigrams = set().union(
                *map(trigrams.trigrams_of, indexed_queries.values())
            )
            index = trigrams.trigram_index(documents, only=query_trigrams)
        bitmaps = materialize(
            trigrams.candidates(index, indexed_queries), "secret-candidates"
        )
        df = df.join(broadcast_if_small(bitmaps), "block", "left")

    rule_spans = []
    mask = trigrams.doc_bitmask(F.col("row.doc_id"))
    for rule_idx, (name, rule) in enumerate(zip(queries, rules)):
        is_candidate = (
            F.col(name).bitwiseAND(mask) != 0
            if name in indexed_queries
            else F.lit(True)
        )
        rule_spans.append(
            F.when(
                is_candidate, _find_rule_spans(F.col("text"), rule, rule_idx)
            ).otherwise(F.array())
        )
    sanitized_df = df.withColumn("text", sanitize_text("row.text"))
    return sanitized_df.select(
        "row", "text", F.sort_array(F.concat(*rule_spans)).alias("spans")
    )


def _find_rule_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    bounds = match_bounds(text, rule.pattern)
    if rule.min_length:
        groups = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        valid = F.zip_with(
            bounds, groups, lambda b, g: F.when(F.length(g) >= rule.min_length, b)
        )
        bounds = F.array_compact(valid)
    return F.transform(
        bounds,
        lambda match: F.struct(
            match["start"].alias("start"),
            F.lit(rule_idx).alias("rule"),
            match["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )
