"""Tests for document tokenization and sequence packing: validity, efficiency and lower bounds."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.packing import best_fit_decreasing, lower_bound, pack, build_sequences
from daybook.llm.queries import TOKENIZER_FILE, packed_sequences
from daybook.llm.tokens import TOKEN_DTYPE, Tokenizer, token_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import create_dataframe, sort_rows, collect_sorted_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_PATH = str(TOKENIZER_DIR / TOKENIZER_FILE)


def expected_pieces(rows, capacity):
    tokenizer = tokenizers.Tokenizer.from_file(TOKENIZER_PATH)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], TOKEN_DTYPE
            ).tobytes()


def count_valid_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    return len(sequence_lengths)


def optimal_bin_count(lengths, capacity, bins=()):
    if not lengths:
        return len(bins)
    first, *rest = lengths
    choices = {
        tuple(sorted([*bins[:i], used + first, *bins[i + 1 :]]))
        for i, used in enumerate([*bins, 0])
        if used + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, choice) for choice in choices)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(file):
    tokenizer = Tokenizer((TOKENIZER_DIR / file).read_text())
    reference = tokenizers.Tokenizer.from_file(str(TOKENIZER_DIR / file))
    rng = random.Random(0)
    parts = [
        "a",
        "The",
        " ",
        "  ",
        "\n",
        "\u00a0",
        "'s",
        "12",
        "é",
        "🙂",
        "<|endoftext|>",
        "!",
        "\x1f",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
    for text in [*texts, "\n" * 1_100_000 + "x"]:
        assert (
            tokenizer.encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_token_pieces_handles_edge_cases_and_capacity_boundaries(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 30_000)),
        *((n, " a" * n) for n in (14, 15, 16, 31, 32)),
    ]
    pieces_df = token_pieces(documents(spark, rows), TOKENIZER_PATH, capacity=16)
    assert collect_sorted_rows(pieces_df) == sort_rows(expected_pieces(rows, 16))


@settings(deadline=None, database=None)
@given(st.integers(1, 30), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=7))
    length_array = np.array(lengths, np.int64)
    bin_count = len(set(best_fit_decreasing(length_array, capacity)[0]))
    assert (
        lower_bound(length_array, capacity)
        <= optimal_bin_count(lengths, capacity)
        <= bin_count
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.full(9, 51), 100) == 9
    assert lower_bound(np.full(30, 34), 100) == 15


def test_best_fit_selects_bin_with_least_remaining_capacity():
    bins, offsets = best_fit_decreasing(np.array([70, 60, 35, 5]), 100)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 60, 95])


def test_exchanges_reduce_sequence_count_and_report_correct_bounds(spark):
    rng = random.Random(0)
    pieces_df = create_dataframe(
        spark, [(n, rng.randint(15, 60)) for n in range(1200)], "n int, length int"
    )
    baseline_df, exchanged_df = (
        pack(pieces_df, capacity=100, partition_size=40, exchanges=n) for n in (0, 2)
    )
    assert count_valid_sequences(exchanged_df, 100) < count_valid_sequences(
        baseline_df, 100
    )
    assert collect_sorted_rows(exchanged_df, "n", "length") == collect_sorted_rows(
        pieces_df
    )

    partitions = defaultdict(list)
    for row in exchanged_df.collect():
        partitions[row.partition, row.partition_sequences, row.partition_bound].append(
            row
        )
    for (_, sequence_count, bound), rows in partitions.items():
        assert sequence_count == len({row.sequence_id for row in rows}) >= bound
        assert bound == lower_bound(np.array([row.length for row in rows]), 100)
    optimal_df = baseline_df.filter("partition_sequences = partition_bound")
    assert set(collect_sorted_rows(optimal_df)) <= set(
        collect_sorted_rows(exchanged_df)
    )


def test_pack_handles_invalid_lengths_duplicates_and_conflicting_columns(spark):
    rows = [(length, "kept", "replaced") for length in (None, 0, 11, 5, 5)]
    packed_df = pack(
        create_dataframe(spark, rows, "length int, number string, offset string"),
        capacity=10,
    )
    expected = [(0, None), (5, 0), (5, 5), (11, None), (None, None)]
    assert collect_sorted_rows(packed_df, "length", "offset", "number") == [
        (*row, "kept") for row in expected
    ]


def test_empty_input_produces_no_sequences(spark):
    assert pack(token_pieces(documents(spark, []), TOKENIZER_PATH)).isEmpty()


def test_pieces_round_trip_through_packed_sequences(spark):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n, 3 * n)) for n in range(30))]
    pieces_df = token_pieces(documents(spark, rows), TOKENIZER_PATH, capacity=64)
    packed_df = pack(pieces_df.drop("ids"), capacity=64)
    sequence_bytes = dict(
        build_sequences(pieces_df, packed_df).select("sequence_id", "ids").collect()
    )
    extracted_pieces = [
        (
            *row[:4],
            sequence_bytes[row.sequence_id][
                4 * row.offset : 4 * (row.offset + row.length)
            ],
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(extracted_pieces) == sort_rows(expected_pieces(rows, 64))


def test_sample_data_is_packed_losslessly_with_low_overhead(spark, sample_data):
    packed_df = packed_sequences(spark, str(sample_data / "sf0.01"))
    rows = read_sample_rows(sample_data / "sf0.01", "documents", "doc_id", "text")
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert (
        count_valid_sequences(packed_df, 2048)
        <= 1.01 * sum(piece[3] for piece in expected) / 2048
    )
