"""BM25 index for threshold search over short documents, using block-max WAND.

Each document's BM25 score is normalized by its self-score, so one threshold works for all document
lengths. Posting lists are split into blocks by document id, and each resulting segment stores its
maximum weight. Summing these upper bounds prunes most blocks for a whole batch of queries at once,
and WAND cursors traverse only the remaining blocks. Pruning causes no false negatives. See
Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011, and
Dimopoulos, Nepomnyachiy and Suel, "A candidate filtering mechanism for fast top-k query processing
on modern CPUs", SIGIR 2013.
"""

from collections.abc import Iterator

import numpy as np

from daybook.llm.batches import (
    lengths_to_offsets,
    run_start_mask,
    sorted_unique,
    expand_ranges,
)

K1, B = 1.2, 0.75
TEXTS_PER_BLOCK = 4
# A block's most common terms are passive (non-essential) while their maximum weights sum to less
# than this fraction of the threshold. They generate no candidates and are only looked up for
# candidate blocks found through rarer (active) terms.
PASSIVE_SHARE = 0.6
_PIECES_AT_ONCE = 2**20
_SCORE_TOLERANCE = 1e-9


class Bm25Index:
    """Inverted index built from parallel arrays of zero-based document and term ids per token."""

    def __init__(self, doc_ids: np.ndarray, term_ids: np.ndarray, threshold: float):
        self.threshold = threshold
        self._term_count = int(term_ids.max(initial=0)) + 1
        doc_lengths = np.bincount(doc_ids, minlength=1)
        self._block_count = -(-len(doc_lengths) // TEXTS_PER_BLOCK)

        # Sort postings by block, term and document. Each (block, term) group is one segment.
        block_ids, doc_offsets = np.divmod(doc_ids, TEXTS_PER_BLOCK)
        posting_keys, term_freqs = np.unique(
            (block_ids * self._term_count + term_ids) * TEXTS_PER_BLOCK + doc_offsets,
            return_counts=True,
        )
        segment_keys, doc_offsets = np.divmod(posting_keys, TEXTS_PER_BLOCK)
        block_ids, posting_terms = np.divmod(segment_keys, self._term_count)
        self._texts = block_ids * TEXTS_PER_BLOCK + doc_offsets
        self._weights = _weights(self._texts, posting_terms, term_freqs, doc_lengths)

        starts = np.flatnonzero(run_start_mask(segment_keys))
        self._postings_of = np.append(starts, len(posting_keys))
        self._block = block_ids[starts]
        self._term = posting_terms[starts]
        self._maximum = np.maximum.reduceat(self._weights, starts)

        is_passive = self._passive_pieces()
        self._passive = np.flatnonzero(is_passive)
        self._passive_of = lengths_to_offsets(
            np.bincount(self._block[is_passive], None, self._block_count)
        )
        self._passive_bound = np.bincount(
            self._block, self._maximum * is_passive, self._block_count
        )
        self._active = np.flatnonzero(~is_passive)[
            np.argsort(self._term[~is_passive], kind="stable")
        ]
        self._active_of = lengths_to_offsets(
            np.bincount(self._term[~is_passive], None, self._term_count)
        )

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, doc_id, score)`` for every match at or above the threshold.

        The inputs are parallel arrays with one entry per query token.
        """
        query_term_keys = sorted_unique(query_ids * self._term_count + term_ids)
        query_ids, term_ids = np.divmod(query_term_keys, self._term_count)
        batch_ids = (
            np.cumsum(np.bincount(query_ids, np.diff(self._active_of)[term_ids]))
            // _PIECES_AT_ONCE
        )
        for batch in np.split(
            query_term_keys, np.flatnonzero(run_start_mask(batch_ids[query_ids]))[1:]
        ):
            for query_id, segments in self._live_blocks(batch):
                for doc_id, score in self._wand(segments):
                    yield query_id, doc_id, score

    def best_score(self, doc_ids: range, term_ids: np.ndarray) -> float:
        """Return one query's highest score over a range of documents, ignoring the threshold."""
        block_range = doc_ids[0] // TEXTS_PER_BLOCK, doc_ids[-1] // TEXTS_PER_BLOCK + 1
        segments = np.arange(*np.searchsorted(self._block, block_range))
        segments = segments[np.isin(self._term[segments], term_ids)]
        postings = expand_ranges(
            self._postings_of[segments], self._postings_of[segments + 1]
        )[1]
        doc_offsets = self._texts[postings] - doc_ids.start
        in_range = (doc_offsets >= 0) & (doc_offsets < len(doc_ids))
        return min(
            float(
                np.bincount(
                    doc_offsets[in_range], self._weights[postings[in_range]], 1
                ).max()
            ),
            1.0,
        )

    def _passive_pieces(self) -> np.ndarray:
        order = np.lexsort((-np.bincount(self._term)[self._term], self._block))
        prefix_sums = np.concatenate([[0], np.cumsum(self._maximum[order])])
        block_starts = lengths_to_offsets(np.bincount(self._block))[self._block]
        is_passive = np.zeros(len(order), bool)
        is_passive[order] = (
            prefix_sums[1:] - prefix_sums[block_starts] < PASSIVE_SHARE * self.threshold
        )
        return is_passive

    def _live_blocks(
        self, query_term_keys: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return ``(query_id, segments)`` per query and block whose bound meets the threshold."""
        min_score = self.threshold - _SCORE_TOLERANCE
        query_ids, term_ids = np.divmod(query_term_keys, self._term_count)
        term_idx, positions = expand_ranges(
            self._active_of[term_ids], self._active_of[term_ids + 1]
        )
        active = self._active[positions]
        pair_keys, pair_idx = np.unique(
            query_ids[term_idx] * self._block_count + self._block[active],
            return_inverse=True,
        )
        pair_queries, pair_blocks = np.divmod(pair_keys, self._block_count)
        active_bounds = np.bincount(pair_idx, self._maximum[active])

        candidates = np.flatnonzero(
            active_bounds + self._passive_bound[pair_blocks] >= min_score
        )
        block_ids = pair_blocks[candidates]
        candidate_idx, positions = expand_ranges(
            self._passive_of[block_ids], self._passive_of[block_ids + 1]
        )
        candidate_idx = candidates[candidate_idx]
        passive = self._passive[positions]
        lookup_keys = (
            pair_queries[candidate_idx] * self._term_count + self._term[passive]
        )
        in_query = (
            query_term_keys.take(
                np.searchsorted(query_term_keys, lookup_keys), mode="clip"
            )
            == lookup_keys
        )

        pair_idx = np.append(pair_idx, candidate_idx[in_query])
        segments = np.append(active, passive[in_query])
        live_idx = np.flatnonzero(
            (np.bincount(pair_idx, self._maximum[segments]) >= min_score)[pair_idx]
        )
        live_idx = live_idx[np.argsort(pair_idx[live_idx], kind="stable")]
        starts = np.flatnonzero(run_start_mask(pair_idx[live_idx]))
        return zip(
            pair_queries[pair_idx[live_idx[starts]]].tolist(),
            np.split(segments[live_idx], starts[1:]),
        )

    def _wand(self, segments: np.ndarray) -> Iterator[tuple[int, float]]:
        """Run WAND on one block, scoring only documents whose upper bound meets the threshold."""
        starts = self._postings_of[segments]
        ends = self._postings_of[segments + 1]
        cursor_fields = self._texts[starts], starts, ends, self._maximum[segments]
        cursors = sorted(zip(*(field.tolist() for field in cursor_fields)))
        while (
            pivot := _find_pivot(cursors, self.threshold - _SCORE_TOLERANCE)
        ) is not None:
            score, next_cursors = 0.0, []
            for doc_id, position, end, max_weight in cursors:
                while (
                    position < end and (doc_id := int(self._texts[position])) <= pivot
                ):
                    if doc_id == pivot:
                        score += self._weights[position]
                    position += 1
                if position < end:
                    next_cursors.append((doc_id, position, end, max_weight))
            if score >= self.threshold - _SCORE_TOLERANCE:
                yield pivot, min(float(score), 1.0)
            cursors = sorted(next_cursors)


def _find_pivot(cursors: list[tuple], min_score: float) -> int | None:
    """Return the first document id at which the cumulative upper bound reaches ``min_score``."""
    upper_bound = 0.0
    for doc_id, _, _, max_weight in cursors:
        upper_bound += max_weight
        if upper_bound >= min_score:
            return doc_id
    return None


def _weights(
    doc_ids: np.ndarray,
    term_ids: np.ndarray,
    term_freqs: np.ndarray,
    doc_lengths: np.ndarray,
) -> np.ndarray:
    """Compute each posting's BM25 weight, normalized by its document's self-score."""
    doc_freqs = np.bincount(term_ids)[term_ids]
    idf = np.log1p((len(doc_lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = K1 * (1 - B + B * doc_lengths[doc_ids] / max(doc_lengths.mean(), 1))
    scores = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
    return scores / np.bincount(doc_ids, scores)[doc_ids]
