"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, product

import duckdb
import pytest

from daybook.jobs import equivalent_sql
from daybook.llm import near_duplicates as module
from daybook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from daybook.llm.queries import near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_rows, planned_for_large_tables, collect_sorted_rows


def expected_groups(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = set(
            zip(*(words[offset:] for offset in range(min(width, len(words)))))
        )
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if shingles_a and 5 * len(shingles_a & shingles_b) >= 4 * len(
            shingles_a | shingles_b
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sort_rows(
        (n, len(shingles[n]), min(group), n == min(group))
        for n, group in groups.items()
    )


@pytest.fixture(scope="module")
def corpus():
    """Build near-threshold clusters, a transitive chain, and texts that share a long passage."""
    rng = random.Random(0)

    def perturb(text, edit_rate):
        return " ".join(
            f"x{rng.random()}" if rng.random() < edit_rate else w for w in text.split()
        )

    texts = [perturb(generate_text(0, 200), rng.uniform(0, 0.07)) for _ in range(150)]
    for seed, num_words in enumerate([1, 3, 8, 20, 90, 130, 600] * 3, 1):
        texts += [
            perturb(generate_text(seed, num_words), rng.uniform(0, 0.05))
            for _ in range(5)
        ]
    chain_words = generate_text(50, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(60, 80)} {generate_text(100 + n, rng.randint(5, 40))}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, corpus, width):
    groups_df = near_duplicates(
        documents(spark, corpus), SimilarityConfig(shingle_words=width)
    )
    assert collect_sorted_rows(groups_df) == expected_groups(corpus, width)


def test_groups_spanning_multiple_tiles_match_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(module, "SHORT_LIST", 3)
    monkeypatch.setattr(module, "TILE_DOCUMENTS", 12)
    with planned_for_large_tables(spark):
        groups_df = near_duplicates(
            documents(spark, corpus), SimilarityConfig(shingle_words=2)
        )
    assert collect_sorted_rows(groups_df) == expected_groups(corpus, 2)


def test_texts_sharing_only_common_shingles_are_not_compared(spark, monkeypatch):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(150)}" for _ in range(300)) for _ in range(4000)
    ]
    rows = [*enumerate(texts), (-1, texts[7] + " more")]
    compared_ids = []
    original_verified = module._verified

    def spy_verified(members_df, *args):
        compared_ids.extend(collect_sorted_rows(members_df, "doc_id"))
        return original_verified(members_df, *args)

    monkeypatch.setattr(module, "_verified", spy_verified)
    groups_df = near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert collect_sorted_rows(
        groups_df.filter("NOT kept"), "doc_id", "component_id"
    ) == [(7, -1)]
    assert compared_ids == [(-1,), (7,)]


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10"])
def test_groups_pairs_at_exact_threshold_across_document_lengths(spark, threshold):
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    rows = []
    for pair_id, scale in enumerate([*range(1, 70), 300] * 6):
        words = [f"{pair_id}-{n}" for n in range(denominator * scale)]
        overlap_start = random.Random(pair_id).randint(
            0, (denominator - numerator) * scale
        )
        rows += [
            (2 * pair_id, " ".join(words[: overlap_start + numerator * scale])),
            (2 * pair_id + 1, " ".join(words[overlap_start:])),
        ]
    groups_df = near_duplicates(
        documents(spark, rows), SimilarityConfig(1, numerator / denominator)
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == sort_rows(
        (n, n - n % 2) for n, _ in rows
    )


@pytest.mark.parametrize("length", [1, 2, 4])
def test_shared_run_probabilities_match_enumeration(length):
    expected = [0.0] * 11
    for shared_mask in product([False, True], repeat=10):
        num_runs = sum(all(shared_mask[i : i + length]) for i in range(11 - length))
        expected[num_runs] += 0.8 ** sum(shared_mask) * 0.2 ** (10 - sum(shared_mask))
    assert module._shared_run_probabilities(10, length, 0.8) == pytest.approx(expected)


def test_handles_threshold_boundary_letter_case_and_edge_case_rows(spark):
    texts = [
        "a b c d e f",
        "A\tB\nc  d\x0be",
        "a b c d",
        "É x",
        "é x",
        "é\u00a0x",
        "WORD",
    ]
    groups_df = near_duplicates(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), SimilarityConfig(2)
    )
    assert collect_sorted_rows(groups_df) == sort_rows(
        [
            *[(0, 5, 0, True), (1, 4, 0, False), (2, 3, 2, True)],
            *[(3, 1, 3, True), (4, 1, 4, True), (5, 1, 5, True)],
            *[(6, 1, 6, True), (904, 1, 6, False), (904, 1, 6, False)],
            *[(901, 0, 901, True), (902, 0, 902, True), (903, 0, 903, True)],
            *[(None, 4, None, True), (-905, 5, -905, True)],
        ]
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 150_000)
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, text), (2, text + " more"), (3, text)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    expected_df = documents(spark, [*set(EDGE_CASE_ROWS), (1, text)])
    assert (deduped_df.columns, collect_sorted_rows(deduped_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_deduplication_handles_empty_input(spark):
    docs_df = documents(spark, []).select("text", "doc_id", "`a.b`")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.isEmpty() and deduped_df.columns == docs_df.columns


def test_sample_groups_match_equivalent_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.execute(equivalent_sql(near_duplicate_groups)).fetchall()
    assert collect_sorted_rows(
        near_duplicate_groups(spark, str(data_dir))
    ) == sort_rows(expected)
