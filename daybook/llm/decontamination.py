"""Detect benchmark contamination in training documents.

Benchmark items are split into segments and indexed with BM25. Each document is split into
overlapping passages of twice the segment length, so a copied segment is fully contained in one
passage, and each passage is used as a query. A partial quote can score low against every segment,
so passages also query a word trigram index of the items, which has no false negatives. Candidates
are verified by comparing the words around the matching passages with the item's question and
answer. The corpus is only scanned, never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    broadcast,
    select_id_and_text,
    map_batches,
    expand_ranges,
    sanitize_text,
)
from daybook.llm.bm25 import Bm25Index
from daybook.llm.word_runs import NGRAM_SIZE, NgramIndex
from daybook.llm.words import split_normalized_words
from daybook.operators.frames import union_by_name
from daybook.operators.joins import broadcast_if_small
from daybook.session import materialize

_LEAK_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "text_hash", "item_id")]
    + [(name, pa.float64()) for name in ("bm25", "question_overlap", "answer_overlap")]
)
_LEAK_SCHEMA = (
    "doc_id long, text_hash long, item_id long, "
    "bm25 double, question_overlap double, answer_overlap double"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    An item's word is matched if it is part of a trigram that occurs in the document near a passage.
    The item has leaked if both its question and its answer reach ``min_overlap``, if one of them
    does with at least ``telling_words`` matched words, or if ``telling_words`` consecutive words
    are quoted. Items shorter than ``min_item_words`` are too short to indicate copying.

    A passage that qualifies as a leak on its own is always detected, regardless of score. Passages
    that reach ``min_bm25`` of a segment's self-score are also evaluated together, at any distance.
    """

    segment_words: int = 32
    min_bm25: float = 0.55
    min_overlap: float = 0.6
    telling_words: int = 13
    min_item_words: int = 5


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    shard_characters: int = 16_000_000,
) -> DataFrame:
    """Return one row per document and leaked item (``item_id``, ``question``, ``answer``).

    The output has ``doc_id``, ``text_hash``, ``item_id``, the best normalized ``bm25`` score,
    ``question_overlap`` and ``answer_overlap``. Matching ignores case and punctuation. Items are
    hash-partitioned into shards of about ``shard_characters`` to bound the size of each broadcast
    index; the corpus is scanned once per shard.

    Null or empty texts have no leaks. A null question or answer is treated as empty: its overlap is
    null and only the other part is evaluated. Duplicate items count once, while duplicate documents
    each produce their own rows. Null ids are preserved, and either input may be empty.
    """
    items = items.select(
        F.col("item_id").cast("long"),
        sanitize_text("question").alias("question"),
        sanitize_text("answer").alias("answer"),
    ).distinct()
    total_chars = (
        items.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 1
    )
    num_shards = math.ceil(total_chars / shard_characters)
    texts = select_id_and_text(documents).withColumn("text_hash", F.xxhash64("text"))

    def find_shard_leaks(shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_shards)) == shard
        ).toArrow()
        benchmark = broadcast(_BenchmarkShard(shard_items.sort_by("question"), rules))
        return map_batches(
            texts, lambda batch: benchmark.value.leaks(batch), _LEAK_SCHEMA
        )

    return union_by_name(map(find_shard_leaks, range(num_shards)))


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-overlap leak for each row.

    Ties are broken by the smallest ``item_id``.
    """
    total_overlap = F.zeroifnull("question_overlap") + F.zeroifnull("answer_overlap")
    leak = F.struct("item_id", "bm25", "question_overlap", "answer_overlap")
    summary = leaks.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct((-total_overlap).alias("order"), leak.alias("leak")))[
            "leak"
        ].alias("leak"),
    )
    doc_keys = documents.select(_key().alias("key"))
    flagged = doc_keys.join(
        broadcast_if_small(materialize(summary, "leaks")), "key", "left"
    )
    return flagged.select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "leak.*",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents that do not appear in ``leaks``, preserving all columns."""
    contaminated_keys = materialize(
        leaks.select(F.struct("doc_id", "text_hash").alias("key")).distinct(), "leaks"
    )
    keyed_docs = documents.select(_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def _key() -> Column:
    """Build a join key that distinguishes documents even when ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(sanitize_text()).alias("text_hash"))


class _BenchmarkShard:
    """A shard of tokenized benchmark items with its BM25 segment index and n-gram index."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        self._words = split_normalized_words(
            pa.array([text for pair in qa_pairs for text in pair], pa.string())
        )

        starts = self._words.offsets[:-1:2]
        ends = self._words.offsets[2::2]
        sizes = np.where(ends - starts >= rules.min_item_words, ends - starts, 0)
        segment_counts = -(-sizes // rules.segment_words)
        self._item_of, segment_num = expand_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        start, size, count = (
            values[self._item_of] for values in (starts, sizes, segment_counts)
        )
        segment_ids, positions = expand_ranges(
            start + segment_num * size // count,
            start + (segment_num + 1) * size // count,
        )
        self._index = Bm25Index(
            segment_ids, self._words.codes[positions], rules.min_bm25
        )
        min_matches = np.minimum(
            np.floor(rules.min_overlap * sizes), rules.telling_words
        )
        self._run_index = NgramIndex(
            self._words.codes, starts, starts + sizes, min_matches
        )

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Find leaks of this shard's items in a batch of documents."""
        words = split_normalized_words(batch["text"])
        stride = self._rules.segment_words
        vocab_mapping = pc.index_in(words.vocabulary, self._words.vocabulary)
        terms = vocab_mapping.fill_null(-1).to_numpy()[words.codes]

        passage_counts = np.maximum(-(-words.counts() // stride) - 1, 1)
        passage_rows, passage_num = expand_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        starts = words.offsets[passage_rows] + passage_num * stride
        in_vocab = np.flatnonzero(terms >= 0)
        ends = np.minimum(starts + 2 * stride, words.offsets[passage_rows + 1])
        passage_ids, positions = expand_ranges(
            np.searchsorted(in_vocab, starts), np.searchsorted(in_vocab, ends)
        )

        hits = defaultdict(list)
        for query, segment, score in self._index.search(
            passage_ids, terms[in_vocab[positions]]
        ):
            hits[passage_rows[query], self._item_of[segment]].append(
                (score, starts[query])
            )
        for query, item in self._run_index.search(
            terms, passage_rows, starts, 2 * stride
        ):
            row, start = passage_rows[query], starts[query]
            doc_start, doc_end = words.offsets[row : row + 2]
            if self._overlaps(item, terms[doc_start:doc_end], [start - doc_start]):
                segments = range(*np.searchsorted(self._item_of, [item, item + 1]))
                score = self._index.best_score(segments, terms[start : ends[query]])
                hits[row, item].append((score, start))

        leak_records = []
        for (row, item), item_hits in hits.items():
            doc_start, doc_end = words.offsets[row : row + 2]
            overlaps = self._overlaps(
                item,
                terms[doc_start:doc_end],
                [pos - doc_start for _, pos in item_hits],
            )
            if overlaps:
                key = batch["doc_id"][row].as_py(), batch["text_hash"][row].as_py()
                values = *key, self._item_ids[item], max(item_hits)[0], *overlaps
                leak_records.append(dict(zip(_LEAK_ARROW_SCHEMA.names, values)))
        return pa.RecordBatch.from_pylist(leak_records, _LEAK_ARROW_SCHEMA)

    def _overlaps(
        self, item: int, doc_terms: np.ndarray, passage_starts: Sequence[int]
    ) -> list | None:
        """Return the question and answer overlap around the passages, or None if not a leak."""
        rules = self._rules
        start, answer_start, end = self._words.offsets[2 * item : 2 * item + 3]
        item_terms = self._words.codes[start:end]
        spans = []
        for passage_start in sorted(set(passage_starts)):
            span_start = max(passage_start - len(item_terms), 0)
            if spans and span_start <= spans[-1].stop:
                span_start = spans.pop().start
            spans.append(
                slice(
                    span_start,
                    passage_start + 2 * rules.segment_words + len(item_terms),
                )
            )

        def get_span_ngrams(length: int) -> set[tuple]:
            return set().union(*(_runs(doc_terms[span], length) for span in spans))

        matched = np.zeros(len(item_terms), bool)
        doc_ngrams = get_span_ngrams(NGRAM_SIZE)
        for pos, ngram in enumerate(_runs(item_terms, NGRAM_SIZE)):
            if ngram in doc_ngrams:
                matched[pos : pos + NGRAM_SIZE] = True
        qa_masks = matched[: answer_start - start], matched[answer_start - start :]
        passing_counts = [
            mask.sum()
            for mask in qa_masks
            if mask.sum() >= rules.min_overlap * len(mask)
        ]
        min_words = rules.telling_words
        if (
            len(passing_counts) < len(qa_masks)
            and max(passing_counts, default=0) < min_words
        ):
            if matched.sum() < min_words or get_span_ngrams(min_words).isdisjoint(
                _runs(item_terms, min_words)
            ):
                return None
        return [mask.mean() if len(mask) else None for mask in qa_masks]


def _runs(terms: np.ndarray, length: int) -> zip:
    term_list = terms.tolist()
    return zip(*(term_list[offset:] for offset in range(length)))
