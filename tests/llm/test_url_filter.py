"""Tests for URL allowlist/blocklist rules, and for rule mining against a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from daybook.llm.queries import URL_LIST, url_verdicts
from daybook.llm.url_filter import (
    ListedRule,
    apply_listed_rules,
    classify_urls,
    mine_rules,
    url_tokens,
)
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import create_dataframe, sort_rows, collect_sorted_rows

LABELLED_URL_SCHEMA = "url string, verdict string"
RULE_COLUMNS = "antecedent", "verdict", "support", "confidence"


def pages(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "page_id long, url string")
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic URLs, labelled `block` if the host has `free` and the path has `pills`."""
    rng, rows = random.Random(0), []
    for i in range(400):
        host = rng.choice(["free", "news", "shop"])
        path = rng.choice(["pills", "books"])
        url = f"http://{rng.choice(['www', 'm'])}.{host}.example/{path}/{i}"
        rows.append((url, "block" if (host, path) == ("free", "pills") else "allow"))
    return create_dataframe(
        spark,
        [*rows, *[rows[0]] * 300, (None, "allow"), ("http://x/", None)],
        LABELLED_URL_SCHEMA,
    )


@pytest.fixture(scope="module")
def learned(labelled):
    return mine_rules(labelled, min_support=0.05)


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, None),
        "http://example.com/de": ("example.com", "/de", None, None),
        "http://planet/": ("planet", "/", None, None),
        "a://ÄB.org/fr/b://c.net/": ("Äb.org", "/fr/b://c.net/", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    classified_df = apply_listed_rules(pages(spark, enumerate(cases)), URL_LIST)
    assert {row.url: row[2:] for row in classified_df.collect()} == cases


def brute_force_rules(labelled_df):
    urls = (
        labelled_df.dropna(subset="verdict")
        .distinct()
        .select(url_tokens(), "verdict")
        .collect()
    )
    counts = Counter(
        (itemset, verdict)
        for tokens, verdict in urls
        for length in (1, 2, 3)
        for itemset in combinations(tokens, length)
    )
    confidence = {
        (tokens, verdict): n / (counts[tokens, "allow"] + counts[tokens, "block"])
        for (tokens, verdict), n in counts.items()
    }
    strong_rules = [
        r for r in counts if counts[r] >= 0.05 * len(urls) and confidence[r] >= 0.95
    ]
    expected = [
        (list(rule[0]), rule[1], counts[rule], confidence[rule])
        for rule in strong_rules
        if not any(
            set(other[0]) < set(rule[0]) and other[1] == rule[1]
            for other in strong_rules
            if confidence[other] >= confidence[rule]
        )
    ]
    return sort_rows(expected)


def test_mined_rules_match_brute_force(labelled, learned):
    assert collect_sorted_rows(learned, *RULE_COLUMNS) == brute_force_rules(labelled)
    block_antecedents = collect_sorted_rows(
        learned.filter("verdict = 'block'"), "antecedent"
    )
    assert block_antecedents == [(["host:free", "path:pills"],)]


def test_uninformative_tokens_do_not_displace_predictive_pair(spark, labelled):
    tracking_params = "?utm_source=feed&utm_medium=email&campaign=spring&lang=en"
    rows = [
        (url and url + tracking_params, verdict) for url, verdict in labelled.collect()
    ]
    tracking_urls_df = create_dataframe(spark, rows, LABELLED_URL_SCHEMA)
    rules_df = mine_rules(tracking_urls_df, min_support=0.05)
    assert collect_sorted_rows(rules_df, *RULE_COLUMNS) == brute_force_rules(
        tracking_urls_df
    )
    classified_df = classify_urls(
        pages(spark, [(1, f"http://free.test/pills{tracking_params}")]), [], rules_df
    )
    assert collect_sorted_rows(classified_df, "verdict", "learned_rule") == [
        ("block", "host:free & path:pills")
    ]


def test_mines_three_token_rules_from_long_urls(spark):
    # Synthetic URLs with 14 frequent tokens each.
    rng, rows = random.Random(0), []
    for i in range(400):
        segments = rng.sample("abcdefghijklmnopqrst", 12)
        verdict = "block" if {"b", "k", "t"} <= set(segments) else "allow"
        rows.append((f"http://shop.example/{'/'.join(segments)}/{i}", verdict))
    labelled_df = create_dataframe(spark, rows, LABELLED_URL_SCHEMA)
    mined_rules = collect_sorted_rows(
        mine_rules(labelled_df, min_support=0.05), *RULE_COLUMNS
    )
    assert mined_rules == brute_force_rules(labelled_df)
    assert (["path:b", "path:k", "path:t"], "block") in [
        rule[:2] for rule in mined_rules
    ]


def test_listed_rules_take_precedence_and_unmatched_urls_are_allowed(spark, learned):
    rows = [
        (1, "http://free.test/" + "long/" * 50_000 + "pills"),
        (2, "http://free.test/books"),
        (3, "http://free.trusted/pills"),
        (4, "http://unknown.test/"),
        (5, None),
        *[(None, "http://free.test/pills")] * 5000,
    ]
    classified_df = classify_urls(
        pages(spark, rows), [ListedRule("allow", "trusted")], learned
    )
    assert Counter(
        collect_sorted_rows(classified_df, "page_id", "verdict", "learned_rule")
    ) == {
        (1, "block", "host:free & path:pills"): 1,
        (2, "allow", "path:books"): 1,
        (3, "allow", None): 1,
        (4, "allow", None): 1,
        (5, "allow", None): 1,
        (None, "block", "host:free & path:pills"): 5000,
    }


def test_similar_long_urls_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"w{i}" for i in range(60))
    rows = [(f"http://spam.test/{path}/{i}", "block") for i in range(20)]
    antecedent_sizes = {
        len(rule.antecedent)
        for rule in mine_rules(
            create_dataframe(spark, rows, LABELLED_URL_SCHEMA)
        ).collect()
    }
    assert antecedent_sizes == {1}


def test_handles_empty_labels_and_empty_pages(spark, learned):
    empty_rules_df = mine_rules(create_dataframe(spark, [], LABELLED_URL_SCHEMA))
    verdicts = collect_sorted_rows(
        classify_urls(pages(spark, [(1, "a://b")]), [], empty_rules_df), "verdict"
    )
    assert verdicts == [("allow",)]
    assert classify_urls(pages(spark, []), URL_LIST, learned).isEmpty()


def test_sample_verdicts_match_listed_rules(spark, sample_data):
    results_by_id = {
        row.page_id: row
        for row in url_verdicts(spark, str(sample_data / "sf0.01")).collect()
    }
    for page_id, url in read_sample_rows(
        sample_data / "sf0.01", "pages", "page_id", "url"
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            r
            for r in URL_LIST
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule, row = max(
            matching_rules, key=lambda r: len(r.name), default=None
        ), results_by_id.pop(page_id)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.name)
        assert row.verdict in ([rule.verdict] if rule else ["allow", "block"])
    assert not results_by_id
