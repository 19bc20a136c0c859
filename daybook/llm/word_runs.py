"""Inverted index of word trigrams for finding every window that may quote part of a text.

Unlike a bag-of-words score, matching does not depend on how rare the quoted words are or on where
the quote starts. N-grams are hashed, and collisions can only cause false positives.
"""

from collections.abc import Iterator

import numpy as np

from daybook.llm.batches import run_start_mask, sorted_unique, expand_ranges

NGRAM_SIZE = 3

_MATCHES_AT_ONCE = 2**19
_FILTER_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramIndex:
    """Indexes each text ``terms[starts[i]:ends[i]]``; a match must cover ``min_words[i]`` words."""

    def __init__(
        self,
        terms: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_words: np.ndarray,
    ):
        self._sizes = ends - starts
        self._least = min_words
        self._text, self._place = expand_ranges(
            starts, np.maximum(ends - NGRAM_SIZE + 1, starts)
        )
        hashes = _ngram_hashes(terms)[self._place]
        self._runs = np.argsort(hashes)
        self._hashes = hashes[self._runs]
        self._filter = np.zeros(2**_FILTER_BITS, bool)
        self._filter[_filter_slots(hashes)] = True

    def search(
        self, terms: np.ndarray, rows: np.ndarray, starts: np.ndarray, width: int
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate (window, text) pairs, including all with enough of the text nearby.

        Windows span ``width`` terms, begin at ascending ``starts`` and belong to ``rows``. Nearby
        means inside the window, or within the text's length on either side of it.
        """
        hashes = _ngram_hashes(terms)
        positions = np.flatnonzero(self._filter[_filter_slots(hashes)])
        lower, upper = (
            self._hashes.searchsorted(hashes[positions], s) for s in ("left", "right")
        )
        row_ids = rows[np.searchsorted(starts, positions, "right") - 1]
        match_offsets = np.append(0, np.cumsum(upper - lower))[
            np.searchsorted(positions, starts)
        ]
        batch_starts = np.flatnonzero(run_start_mask(match_offsets // _MATCHES_AT_ONCE))
        max_text_length = self._sizes.max(initial=0)
        for start, end in zip(batch_starts, [*batch_starts[1:], len(starts)]):
            span = (
                starts[start] - max_text_length,
                starts[end - 1] + width + max_text_length,
            )
            batch = slice(*np.searchsorted(positions, span))
            match, posting = expand_ranges(lower[batch], upper[batch])
            hits = self._quoted(
                row_ids[batch][match], positions[batch][match], self._runs[posting]
            )
            for row, text_id, match_positions in hits:
                windows = start + np.arange(
                    *np.searchsorted(rows[start:end], [row, row + 1])
                )
                bounds = (
                    starts[windows] - self._sizes[text_id],
                    starts[windows] + width + self._sizes[text_id],
                )
                low, high = np.searchsorted(match_positions, bounds)
                for window in windows[
                    NGRAM_SIZE * (high - low) >= self._least[text_id]
                ].tolist():
                    yield window, text_id

    def _quoted(
        self, rows: np.ndarray, positions: np.ndarray, ngram_ids: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (row, text, match positions) where the matched n-grams cover enough words."""
        num_texts = len(self._sizes)
        num_ngrams = len(self._runs)
        row, ngram = np.divmod(
            sorted_unique(rows * num_ngrams + ngram_ids), max(num_ngrams, 1)
        )
        pair_keys = row * num_texts + self._text[ngram]
        is_first = run_start_mask(pair_keys)
        added_words = np.where(
            is_first,
            NGRAM_SIZE,
            np.diff(self._place[ngram], prepend=0).clip(max=NGRAM_SIZE),
        )
        coverage = np.bincount(np.cumsum(is_first) - 1, added_words)
        candidate_keys = pair_keys[is_first][
            coverage >= self._least[self._text[ngram[is_first]]]
        ]

        match_keys = rows * num_texts + self._text[ngram_ids]
        order = np.argsort(match_keys, kind="stable")
        for key, start, end in zip(
            candidate_keys,
            *match_keys[order].searchsorted([candidate_keys, candidate_keys + 1]),
        ):
            yield *divmod(int(key), num_texts), positions[order[start:end]]


def _ngram_hashes(terms: np.ndarray) -> np.ndarray:
    """Hash the n-gram starting at each position."""
    hashes = np.zeros(max(len(terms) - NGRAM_SIZE + 1, 0), np.uint64)
    for i in range(NGRAM_SIZE):
        hashes = (
            hashes + terms[i : i + len(hashes)].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    return hashes


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - _FILTER_BITS)
