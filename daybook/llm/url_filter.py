"""Classify URLs using a curated list and association rules mined from labelled URLs.

Small sets of URL tokens that frequently co-occur with a verdict are mined with FP-growth, or
level-wise when URLs have too many tokens. Rules are pruned if their confidence is low or a shorter
rule performs as well. The matching rule with the highest confidence sets the verdict. See Liu, Hsu
and Ma, "Integrating classification and association rule mining", KDD 1998.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import sanitize_text
from daybook.operators.frames import union_by_name
from daybook.operators.joins import broadcast_if_small, lookup_join
from daybook.session import Materializer, materialize, scratch_tables

ALLOW, BLOCK = "allow", "block"
# FP-growth enumerates itemsets of every length: up to 2 ** n for a URL with n frequent tokens.
FP_GROWTH_TOKENS = 8

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class ListedRule:
    """Curated rule matching URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return each ``page_id`` and ``url`` with its ``host``, ``path``, ``rule`` and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. A URL that is null or has no
    ``://`` gets an empty host and path. The longest matching rule applies, with ties broken by
    list order. If no rule matches, rule and verdict are null.
    """
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    rule_matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    url_parts = {
        "host": F.translate(_extract_url_part(1), ascii_uppercase, ascii_lowercase),
        "path": _extract_url_part(2),
    }
    parsed = pages.select("page_id", "url").withColumns(url_parts)
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def url_tokens() -> Column:
    """Return the sorted distinct tokens of a ``url``'s host, path and query, e.g. ``host:shop``.

    Numbers are excluded because they identify individual pages rather than page types.
    """

    def tokenize(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(group)), F.lit(r"\pL[\pL\pN]*"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    tokens = F.concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    return F.sort_array(F.array_distinct(tokens))


def mine_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.01,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    max_length: int = 3,
) -> DataFrame:
    """Mine association rules from rows of ``url`` and ``verdict`` (``allow`` or ``block``).

    A rule has an ``antecedent`` of at most ``max_length`` tokens, its rarest token as ``anchor``,
    and a ``verdict``, ``support`` and ``confidence``. It must hold for at least a ``min_support``
    fraction of the labelled URLs, and for at least ``min_urls`` of them.

    Token lists are never truncated. Similar long URLs produce exponentially many frequent itemsets,
    so if any URL has more than ``FP_GROWTH_TOKENS`` frequent tokens, itemsets are mined level-wise
    up to ``max_length`` instead of with FP-growth. Both algorithms produce the same rules.

    Duplicate rows count once, rows with other verdicts are ignored, and empty input gives no rules.
    """
    urls = (
        labelled.select("url", "verdict")
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    with scratch_tables(labelled.sparkSession, "url-rules") as store:
        urls = store(urls.select(url_tokens().alias("tokens"), "verdict"))
        token_sets = store(urls.groupBy("tokens", "verdict").count())
        total_urls = token_sets.agg(F.sum("count")).first()[0] or 0
        min_count = max(min_support * total_urls, min_urls)
        frequent_tokens = store(
            _token_counts(token_sets).filter(F.col("urls") >= min_count)
        )
        baskets = store(_build_baskets(token_sets, frequent_tokens))
        if baskets.filter(F.size("basket") > FP_GROWTH_TOKENS).isEmpty():
            rule_counts = _mine_fp_growth(
                _join_on_tokens(urls, baskets, "inner"), min_count, max_length, store
            )
        else:
            rule_counts = _mine_levelwise(
                token_sets.join(baskets, "tokens"), min_count, max_length, store
            )
        rules = rule_counts.withColumn(
            "confidence", F.col("support") / F.col("matched")
        )
        strong_rules = rules.filter(F.col("confidence") >= min_confidence)
        return materialize(
            _prune_redundant_rules(
                store(_with_anchor_token(strong_rules, frequent_tokens))
            ),
            "url-rules",
        )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], learned_rules: DataFrame
) -> DataFrame:
    """Run ``apply_listed_rules``, falling back to the best learned rule for unmatched URLs.

    Adds that ``learned_rule`` and its ``confidence``. Ties are broken by higher support, then by
    shorter rule, then alphabetically. URLs that match no rule, including nulls, are allowed.
    Returns one row per input row, preserving duplicates.
    """
    urls = apply_listed_rules(pages, listed_rules).withColumn("tokens", url_tokens())
    matched = _with_matching_rules(urls.select("tokens").distinct(), learned_rules)
    sort_keys = F.transform(
        "satisfied",
        lambda rule: F.struct(
            (-rule["confidence"]).alias("doubt"),
            (-rule["support"]).alias("rarity"),
            F.size(rule["antecedent"]).alias("length"),
            F.array_join(rule["antecedent"], " & ").alias("name"),
            rule["verdict"].alias("verdict"),
        ),
    )
    best_rules = (
        matched.groupBy("tokens")
        .agg(F.min(F.array_min(sort_keys)).alias("best"))
        .dropna()
    )
    fallback_rule = F.when(F.col("rule").isNull(), F.col("best"))
    return _join_on_tokens(
        urls, materialize(best_rules, "url-verdicts"), "left"
    ).select(
        *("page_id", "url", "host", "path", "rule"),
        F.coalesce("verdict", fallback_rule["verdict"], F.lit(ALLOW)).alias("verdict"),
        fallback_rule["name"].alias("learned_rule"),
        (-fallback_rule["doubt"]).alias("confidence"),
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(sanitize_text("url"), _URL_PATTERN, group)


def _join_on_tokens(urls: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join URLs to a lookup table on ``tokens``, a join key that may be heavily skewed."""
    keyed_dfs = (
        df.withColumn("tokens", F.array_join("tokens", " ")) for df in (urls, lookup)
    )
    return lookup_join(*keyed_dfs, "tokens", how)


def _token_counts(token_sets: DataFrame) -> DataFrame:
    """Count the ``urls`` that contain each ``token``."""
    tokens = token_sets.select(F.explode("tokens").alias("token"), "count")
    return tokens.groupBy("token").agg(F.sum("count").alias("urls"))


def _build_baskets(token_sets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Map each set of ``tokens`` to a sorted ``basket`` of its frequent tokens."""
    tokens = (
        token_sets.select("tokens").distinct().withColumn("token", F.explode("tokens"))
    )
    grouped = tokens.join(broadcast_if_small(frequent_tokens), "token").groupBy(
        "tokens"
    )
    return grouped.agg(F.sort_array(F.collect_list("token")).alias("basket"))


def _mine_fp_growth(
    urls: DataFrame, min_count: float, max_length: int, store: Materializer
) -> DataFrame:
    """Mine frequent ``antecedent``/``verdict`` pairs with ``support`` and ``matched`` counts."""
    baskets = store(
        urls.select(F.array_append("basket", F.col("verdict")).alias("items"))
    )
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    )
    verdicts = F.lit([ALLOW, BLOCK])
    itemsets = fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array(F.array_except("items", verdicts)).alias("antecedent"),
        F.get(F.array_intersect("items", verdicts), 0).alias("verdict"),
        F.col("freq").alias("support"),
    )
    itemsets = store(itemsets.filter(F.size("antecedent").between(1, max_length)))
    antecedent_counts = itemsets.filter(F.isnull("verdict")).select(
        "antecedent", F.col("support").alias("matched")
    )
    return itemsets.dropna(subset="verdict").join(antecedent_counts, "antecedent")


def _mine_levelwise(
    token_sets: DataFrame, min_count: float, max_length: int, store: Materializer
) -> DataFrame:
    """Like ``_mine_fp_growth``, but extend each itemset with every later token in its baskets.

    An itemset is not extended if it is infrequent, if all its URLs have the same verdict, or if its
    last token excluded no URLs. Any longer rule would be infrequent or no better than a subset.
    """
    baskets = token_sets.groupBy("basket", "verdict").agg(F.sum("count").alias("count"))
    # Rows are small but expensive to process, so data size must not set the partition count.
    num_partitions = token_sets.sparkSession.sparkContext.defaultParallelism
    frontier = store(baskets.repartition(num_partitions, "basket")).withColumns(
        {
            "antecedent": F.array().cast("array<string>"),
            "before": F.lit(None).cast("long"),
        }
    )
    support_aggs = [
        F.sum(F.when(F.col("verdict") == verdict, F.col("count")).otherwise(0)).alias(
            verdict
        )
        for verdict in (ALLOW, BLOCK)
    ]
    can_extend = (F.least(ALLOW, BLOCK) > 0) & ~F.equal_null("matched", "before")
    levels = []
    for _ in range(max_length):
        extended = frontier.select(
            "*", F.posexplode("basket").alias("place", "token")
        ).select(
            F.array_append("antecedent", F.col("token")).alias("antecedent"),
            F.slice("basket", F.col("place") + 2, F.size("basket")).alias("basket"),
            *("verdict", "count", "before"),
        )
        itemsets = extended.groupBy("antecedent", "before").agg(
            F.sum("count").alias("matched"), *support_aggs
        )
        levels.append(store(itemsets.filter(F.greatest(ALLOW, BLOCK) >= min_count)))
        prefixes = (
            levels[-1]
            .filter(can_extend)
            .select("antecedent", F.col("matched").alias("before"))
        )
        frontier = extended.drop("before").join(
            broadcast_if_small(prefixes), "antecedent"
        )
    rule_counts = union_by_name(levels).unpivot(
        ["antecedent", "matched"], [ALLOW, BLOCK], "verdict", "support"
    )
    return rule_counts.filter(F.col("support") >= min_count)


def _with_anchor_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add each rule's rarest token as ``anchor``."""
    tokens = rules.withColumn("token", F.explode("antecedent"))
    rarest_token = F.min(F.struct("urls", "token"))["token"].alias("anchor")
    anchored = (
        tokens.join(broadcast_if_small(frequent_tokens), "token")
        .groupBy(*rules.columns)
        .agg(rarest_token)
    )
    return anchored.select("antecedent", "verdict", "anchor", "support", "confidence")


def _with_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode ``tokens`` and add the matching rules anchored at each token as ``satisfied``.

    Anchors form an inverted index, so a URL is only tested against rules whose rarest token it has.
    """
    index = rules.groupBy(F.col("anchor").alias("token")).agg(
        F.collect_list(F.struct(*rules.columns)).alias("posted")
    )
    tokens = df.withColumn("token", F.explode_outer("tokens"))
    matching_rules = F.filter(
        "posted",
        lambda rule: F.forall(
            rule["antecedent"], lambda token: F.array_contains("tokens", token)
        ),
    )
    joined = tokens.join(F.broadcast(index), "token", "left")
    return joined.select(*df.columns, matching_rules.alias("satisfied"))


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules for which a more general rule has the same verdict and no lower confidence."""
    compared = _with_matching_rules(
        rules.withColumn("tokens", F.col("antecedent")), rules
    )
    is_redundant = F.exists(
        "satisfied",
        lambda other: (F.size(other["antecedent"]) < F.size("antecedent"))
        & (other["verdict"] == F.col("verdict"))
        & (other["confidence"] >= F.col("confidence")),
    )
    flagged = compared.groupBy(*rules.columns).agg(
        F.bool_or(is_redundant).alias("outdone")
    )
    return flagged.filter(~F.col("outdone")).drop("outdone")
