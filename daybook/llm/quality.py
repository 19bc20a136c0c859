"""A k-nearest-neighbours classifier for document quality.

Each text is represented as a bag of hashed terms: its words, plus each word's shape, length and
distance from its previous occurrence. Terms are weighted by corpus-wide inverse document frequency
(IDF) and projected onto the labelled examples' top singular vectors (latent semantic analysis). The
example vectors are broadcast and compared with every document in blocks, so scoring needs no
shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    to_list_array,
    broadcast,
    flatten_list_array,
    map_column,
    map_partitions,
    sanitize_text,
)
from daybook.llm.examples import labelled_sample
from daybook.llm.words import TokenizedTexts, hash_strings, split_words

WORD_TERMS = 736
SHAPE_TERMS = 256
LENGTH_TERMS = 24
REPEAT_TERMS = 8
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS + REPEAT_TERMS
TEXTS_PER_BLOCK = 256
# Votes are weighted by cosine similarity raised to this power, so a few close examples outweigh
# many distant ones.
SHARPNESS = 32


@dataclass(frozen=True)
class QualityModel:
    """Labelled unit vectors and the projection from term counts into their latent space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 to 1 as the weighted fraction of neighbours with label 1.

        Examples tied with the k-th neighbour also vote. A null text or one without words scores 0.
        A text with no similar examples scores 1, including when the model has no examples.
        """
        model_bc = broadcast(self)
        return map_column(
            sanitize_text(text), lambda texts: model_bc.value.scores(texts), "double"
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for one batch of texts."""
        block_scores = [self._vote(counts) for counts in _term_counts(texts)]
        return pa.array(np.concatenate([np.empty(0), *block_scores]))

    def _vote(self, counts: np.ndarray) -> np.ndarray:
        has_words = counts.any(axis=1)
        if not len(self.labels):
            return has_words.astype(float)
        cosines = _l2_normalize(np.sqrt(counts) @ self.projection) @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.partition(cosines, kth, axis=1)[:, [kth]].clip(
            min=np.finfo(np.float32).eps
        )
        text_idx, example_idx = np.divmod(
            np.flatnonzero(cosines >= cutoff), len(self.labels)
        )
        weights = cosines[text_idx, example_idx].astype(float) ** SHARPNESS
        total = np.bincount(text_idx, weights, len(counts))
        positive = np.bincount(
            text_idx, weights * self.labels[example_idx], len(counts)
        )
        return np.divide(positive, total, out=has_words.astype(float), where=total > 0)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    examples_per_label: int = 4096,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a quality model on ``labels`` (``doc_id``, ``label``), where 1 means high quality.

    IDF is computed over all documents. The model keeps at most ``examples_per_label`` documents per
    label, which bounds the data collected and broadcast. See ``labelled_sample`` for which labels
    are used. Examples are deduplicated by id, and those without words are dropped.
    """
    idf = _inverse_document_frequency(documents)
    counts_df = labelled_sample(documents, labels, examples_per_label).select(
        "doc_id",
        "label",
        map_column(F.col("text"), _count_lists, "array<float>").alias("counts"),
    )
    examples = counts_df.groupBy("doc_id", "label").agg(F.max("counts").alias("counts"))
    table = examples.filter(F.array_max("counts") > 0).toArrow().sort_by("doc_id")
    tfidf = _l2_normalize(
        np.sqrt(flatten_list_array(table["counts"])[1].reshape(-1, NUM_TERMS)) * idf
    )
    components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, ::-1]
    basis = components[:, : min(dimensions, len(tfidf))]
    return QualityModel(
        idf[:, None] * basis,
        _l2_normalize(tfidf @ basis),
        table["label"].to_numpy(),
        neighbours,
    )


def _inverse_document_frequency(documents: DataFrame) -> np.ndarray:
    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freq = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            for counts in _term_counts(batch["text"]):
                doc_freq += np.append(np.count_nonzero(counts, axis=0), len(counts))
        seen_terms = np.flatnonzero(doc_freq)
        yield pa.record_batch({"term": seen_terms, "holders": doc_freq[seen_terms]})

    texts = documents.select(sanitize_text().alias("text"))
    totals = (
        map_partitions(texts, count_doc_freq, "term long, holders long")
        .groupBy("term")
        .sum("holders")
    )
    doc_freq = np.zeros(NUM_TERMS + 1)
    for term, total in totals.collect():
        doc_freq[term] = total
    return (1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))).astype(np.float32)


def _count_lists(texts: pa.Array) -> pa.Array:
    counts = np.concatenate(
        [np.empty((0, NUM_TERMS), np.float32), *_term_counts(texts)]
    )
    return to_list_array(np.full(len(texts), NUM_TERMS), counts.ravel())


def _term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a document-term count matrix for each block of texts."""
    for offset in range(0, len(texts), TEXTS_PER_BLOCK):
        block = texts.slice(offset, TEXTS_PER_BLOCK)
        words = split_words(block)
        text_idx, vocabulary = words.owners(), words.vocabulary
        word_terms = (hash_strings(pc.utf8_lower(vocabulary)) % WORD_TERMS).astype(
            np.int64
        )
        length_terms = pc.utf8_length(vocabulary).to_numpy().clip(max=LENGTH_TERMS - 1)
        term_groups = (
            (word_terms[words.codes], WORD_TERMS),
            (_word_shapes(vocabulary)[words.codes], SHAPE_TERMS),
            (length_terms[words.codes], LENGTH_TERMS),
            (_repeat_distance_buckets(words, text_idx), REPEAT_TERMS),
        )
        word_counts, *other_counts = (
            np.bincount(text_idx * width + terms, minlength=len(block) * width).reshape(
                -1, width
            )
            for terms, width in term_groups
        )
        # Binarize word counts; otherwise texts that repeat different words would look dissimilar.
        yield np.hstack([word_counts > 0, *other_counts], dtype=np.float32)


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's casing and any leading or trailing digit or symbol into a shape term."""
    shape = np.zeros(len(vocabulary), np.uint64)
    for has_case in (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title):
        shape = 2 * shape + has_case(vocabulary).to_numpy(zero_copy_only=False)
    for side, (start, stop) in enumerate([(0, 1), (-1, None)]):
        edge_chars = pc.utf8_slice_codeunits(
            vocabulary, start, stop
        ).dictionary_encode()
        char_classes = pc.replace_substring_regex(edge_chars.dictionary, r"\pL", "a")
        char_classes = pc.replace_substring_regex(char_classes, r"\pN", "0")
        shape += hash_strings(char_classes, seed=side)[edge_chars.indices.to_numpy()]
    return (shape % SHAPE_TERMS).astype(np.int64)


def _repeat_distance_buckets(words: TokenizedTexts, text_idx: np.ndarray) -> np.ndarray:
    """Bucket each word by the bit length of the distance to its previous occurrence.

    A word's first occurrence in a text gets bucket 0.
    """
    total = len(words.codes)
    codes, pos = np.divmod(
        np.sort(words.codes * np.int64(total) + np.arange(total)), total or 1
    )
    is_repeat = (codes[1:] == codes[:-1]) & (text_idx[pos[1:]] == text_idx[pos[:-1]])
    buckets = np.zeros(total, np.int64)
    buckets[pos[1:][is_repeat]] = np.frexp(np.diff(pos)[is_repeat])[1].clip(
        max=REPEAT_TERMS - 1
    )
    return buckets


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
