"""Test retrieval against brute-force BM25, and detection of leaks injected into synthetic text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import bm25, decontamination, word_runs
from daybook.llm.bm25 import Bm25Index
from daybook.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from daybook.llm.queries import benchmark_contamination
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, question string, answer string"
BENCHMARK_ITEMS = [
    (n, generate_text(1000 + n, 30), generate_text(2000 + n, 8)) for n in range(40)
]


def entries(texts):
    return np.array(
        [(text_id, term) for text_id, text in enumerate(texts) for term in text]
    ).T


def brute_force_bm25_shares(texts, queries):
    doc_freqs = Counter(term for text in texts for term in set(text))
    avg_length = np.mean([len(text) for text in texts])
    for text_id, text in enumerate(texts):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(text) / avg_length)
        scores = {
            term: math.log((len(texts) + 1) / (doc_freqs[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(text).items()
        }
        for query_id, query in enumerate(queries):
            yield (query_id, text_id), sum(scores.get(t, 0) for t in set(query)) / sum(
                scores.values()
            )


@pytest.mark.parametrize("threshold", [0.1, 0.35, 0.7])
def test_wand_search_matches_brute_force_bm25(threshold, monkeypatch):
    monkeypatch.setattr(bm25, "_PIECES_AT_ONCE", 500)
    rng = random.Random(0)

    def generate_terms(max_length):
        return [int(200 * rng.random() ** 3) for _ in range(rng.randint(1, max_length))]

    texts = [generate_terms(15) for _ in range(101)]
    queries = [generate_terms(60) for _ in range(150)]
    expected = {
        pair: score
        for pair, score in brute_force_bm25_shares(texts, queries)
        if score >= threshold
    }
    actual = list(Bm25Index(*entries(texts), threshold).search(*entries(queries)))
    assert len(actual) == len(expected) > 20
    assert {
        (query_id, text_id): score for query_id, text_id, score in actual
    } == pytest.approx(expected)


def test_detects_benchmark_item_at_every_position(spark):
    _, question, answer = BENCHMARK_ITEMS[3]
    rows = [
        (
            n,
            f"{generate_text(n, n)} {question} {answer} {generate_text(-n, n % 3 * 50)}",
        )
        for n in range(140)
    ]
    rows.append((140, f"{generate_text(140, 200_000)} {question} {answer}"))
    leaks_df = find_leaks(
        documents(spark, rows),
        create_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    actual = collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    )
    assert actual == [(n, 3, 1.0, 1.0) for n in range(141)]


def test_detects_partial_quote_at_every_offset(spark):
    words = generate_text(60, 96).split()
    items = [*BENCHMARK_ITEMS, (60, " ".join(words[:72]), " ".join(words[72:]))]
    quotes = [
        words[offset : offset + size]
        for size in (12, 13, 44)
        for offset in range(97 - size)
    ]
    rows = [
        (
            n,
            f"{generate_text(n + 100, n)} quote {' '.join(quote)} unquote {generate_text(n + 500, 70)}",
        )
        for n, quote in enumerate(quotes)
    ]
    leaks_df = find_leaks(
        documents(spark, rows), create_dataframe(spark, items, BENCHMARK_SCHEMA)
    )
    actual = collect_sorted_rows(leaks_df.filter("bm25 > 0"), "doc_id", "item_id")
    assert set(actual) >= {
        (n, 60) for n, quote in enumerate(quotes) if len(quote) >= 13
    }
    item_fields = words[:72], words[72:]
    expected = [
        (n, 60) for n, text in rows if brute_force_has_leak(text.split(), *item_fields)
    ]
    assert actual == expected and len(actual) < len(rows)


def brute_force_has_leak(doc_words, question, answer):
    """Apply the leak rule to the context window of every passage, bypassing retrieval."""

    def get_ngrams(words, length):
        return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]

    item_words = question + answer
    for start in range(0, max(len(doc_words) - 32, 1), 32):
        window = doc_words[
            max(start - len(item_words), 0) : start + 64 + len(item_words)
        ]
        window_trigrams = set(get_ngrams(window, 3))
        matched_positions = {
            i + n
            for i, trigram in enumerate(get_ngrams(item_words, 3))
            if trigram in window_trigrams
            for n in range(3)
        }
        question_matches = sum(i < len(question) for i in matched_positions)
        field_matches = (question_matches, question), (
            len(matched_positions) - question_matches,
            answer,
        )
        qualifying_counts = [n for n, field in field_matches if n >= 0.6 * len(field)]
        shared_ngrams = set(get_ngrams(window, 13)) & set(get_ngrams(item_words, 13))
        if (
            len(qualifying_counts) == 2
            or max(qualifying_counts, default=0) >= 13
            or shared_ngrams
        ):
            return True
    return False


@pytest.mark.parametrize("matches_at_once", [7, 100_000])
def test_retrieval_finds_all_fragmented_leaks(matches_at_once, monkeypatch):
    monkeypatch.setattr(word_runs, "_MATCHES_AT_ONCE", matches_at_once)
    sizes = [(4, 1), (9, 3), (20, 0), (27, 8), (45, 15), (90, 30)]
    items = [
        (generate_text(n, q).split(), generate_text(n + 50, a).split())
        for n, (q, a) in enumerate(sizes)
    ]
    # Generate synthetic texts containing scattered fragments of a benchmark item.
    rng, texts = random.Random(0), [[]]
    for n in range(400):
        item_words = sum(rng.choice(items), [])
        text = generate_text(n + 100, rng.randrange(150)).split()
        for _ in range(rng.randint(1, 6)):
            offset = rng.randrange(len(item_words))
            text += item_words[offset : offset + rng.randint(3, 14)] + [
                "gap"
            ] * rng.randrange(40)
        texts.append(text)
    questions, answers = ([" ".join(item[field]) for item in items] for field in (0, 1))
    benchmark_table = pa.table(
        {"item_id": range(len(items)), "question": questions, "answer": answers}
    )
    doc_ids = list(range(len(texts)))
    batch = pa.record_batch(
        {"doc_id": doc_ids, "text_hash": doc_ids, "text": list(map(" ".join, texts))}
    )

    def find_leak_pairs(**rules):
        leaks = decontamination._BenchmarkShard(
            benchmark_table, decontamination.LeakRules(**rules)
        ).leaks(batch)
        return {(leak["doc_id"], leak["item_id"]) for leak in leaks.to_pylist()}

    pairs = ((n, item_id) for n in doc_ids for item_id in range(len(items)))
    expected = {
        (n, item_id)
        for n, item_id in pairs
        if brute_force_has_leak(texts[n], *items[item_id])
    }
    assert 100 < len(expected) < 300
    assert find_leak_pairs() >= expected
    assert find_leak_pairs(min_bm25=2.0) == expected


def test_best_score_returns_scores_below_threshold():
    rng = random.Random(0)
    texts = [rng.choices(range(40), k=9) for _ in range(11)]
    query = [-1, *range(10), 99]
    expected_scores = [score for _, score in brute_force_bm25_shares(texts, [query])]
    index = Bm25Index(*entries(texts), 0.9)
    for start in range(9):
        best_score = index.best_score(range(start, start + 3), np.array(query))
        assert best_score == pytest.approx(max(expected_scores[start : start + 3]))


@pytest.mark.parametrize("shard_characters", [4_000, 1_000_000])
def test_distinguishes_leaks_from_incidental_overlap(spark, shard_characters):
    _, question, answer = BENCHMARK_ITEMS[0]
    words = f"{question} {answer}".split()
    short_item = (50, "which river runs through the old town", "the silver one")
    long_item = (51, generate_text(51, 500), None)
    texts = {
        "reformatted": "!! ".join(words).upper(),
        "edited": " ".join(
            "changed" if n % 12 == 5 else word for n, word in enumerate(words)
        ),
        "long question alone": question,
        "short item": " ".join(short_item[1:]),
        "long item": long_item[1],
        "short question alone": short_item[1],
        "answer alone": answer,
        "same words": " ".join(sorted(words)),
        "trivial item": "yes it is",
        "unrelated": "",
    }
    rows = [
        (n, f"{generate_text(n, 90)} {text} {generate_text(-n, 90)}")
        for n, text in enumerate(texts.values())
    ]
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        short_item,
        long_item,
        (52, "yes", "it is"),
        (None, None, None),
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        create_dataframe(spark, items, BENCHMARK_SCHEMA),
        shard_characters=shard_characters,
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 50),
        (4, 51),
    ]


def test_flags_and_drops_per_row_with_null_or_duplicate_ids(spark):
    first_item, second_item = (" ".join(item[1:]) for item in BENCHMARK_ITEMS[1:3])
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (904, first_item),
            (None, first_item),
            *[(5, f"{second_item} {first_item}")] * 2,
        ],
    )
    leaks_df = find_leaks(
        docs_df, create_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    flags_df = flag_contaminated(docs_df, leaks_df)
    assert flags_df.count() == docs_df.count()
    flagged_rows = collect_sorted_rows(
        flags_df.filter("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert flagged_rows == [(5, 2, 1), (5, 2, 1), (904, 1, 1), (None, 1, 1)]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, leaks_df)
    ) == collect_sorted_rows(documents(spark, EDGE_CASE_ROWS))


def test_find_leaks_handles_empty_inputs_and_avoids_shuffle(spark):
    assert find_leaks(
        documents(spark, []), create_dataframe(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
    leaks_df = find_leaks(
        create_dataframe(spark, EDGE_CASE_ROWS, "doc_id long, text string"),
        create_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert leaks_df.isEmpty() and "Exchange" not in get_physical_plan(leaks_df)


def test_flags_sample_documents_containing_benchmark_items(spark, sample_data):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    data_dir = sample_data / "sf0.01"
    items = [
        normalize(text) for (text,) in read_sample_rows(data_dir, "benchmark", "text")
    ]
    texts = {
        n: normalize(text)
        for n, text in read_sample_rows(data_dir, "documents", "doc_id", "text")
    }
    expected = [
        (n, any(item in text for item in items)) for n, text in sorted(texts.items())
    ]
    actual = collect_sorted_rows(
        benchmark_contamination(spark, str(data_dir)), "doc_id", "contaminated"
    )
    assert actual == expected
