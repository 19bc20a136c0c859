"""A toxicity classifier: a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot
product of their vectors to its score. This captures interactions that a linear model cannot, such
as an insult and a group name that are toxic together but not individually. See Rendle,
"Factorization machines", ICDM 2010.

Spark hashes the examples' words and prefixes and counts them by label. Feature selection keeps the
terms most associated with the label, plus the most frequent ones to capture pairs that are only
predictive together. The model is fitted on that bounded matrix and broadcast, so scoring needs no
shuffle.
"""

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
    lengths_to_offsets,
    expand_ranges,
    sanitize_text,
)
from daybook.llm.examples import labelled_sample
from daybook.llm.words import hash_strings, split_normalized_words
from daybook.session import scratch_tables

PREFIX_LENGTHS = (3, 5, 7)
# A term is recurring if it appears at least twice and in at least this fraction of a text's words.
RECURRING_SHARE = 0.02
HASH_BITS = 31
# Critical value of the G-test at p = 0.001.
MIN_EVIDENCE = 10.83

_STEPS = 1200
_ROWS_PER_LABEL = 64
_LEARNING_RATE = 0.15
# L2 penalties are divided by the (capped) example count, so small training sets do not overfit.
_WEIGHT_PENALTY = 0.5
_FACTOR_PENALTY = 30
_MOST_SHARERS = 15_000
_MIN_FEATURE_VALUE = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A bias, plus a weight and a latent factor vector for each of the sorted hashed ``terms``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic, or 0 if null or without words."""
        model_bc = broadcast(self)
        return map_column(
            sanitize_text(text), lambda texts: model_bc.value.scores(texts), "double"
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Compute ``score`` for one batch of texts."""
        terms = _hash_terms(texts)
        text_idx, feature_idx = _features(terms, self.terms)

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_idx, values[feature_idx], len(texts))

        logit = self.bias + sum_by_text(
            self.weights - (self.factors**2).sum(axis=1) / 2
        )
        for factor in self.factors.T:
            logit += sum_by_text(factor) ** 2 / 2
        return pa.array(
            np.where(flatten_list_array(terms)[0] > 0, _sigmoid(logit), 0.0)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    examples_per_label: int = 16_384,
    telling_terms: int = 3072,
    frequent_terms: int = 512,
    factors: int = 8,
) -> ToxicityModel:
    """Fit a toxicity model on ``labels`` (``doc_id``, ``label``), where 1 means toxic.

    Uses at most ``examples_per_label`` documents per label, and collects only the ``telling_terms``
    most discriminative and ``frequent_terms`` most frequent terms, breaking ties by hash. See
    ``labelled_sample`` for which labels are used. Examples are deduplicated by id, then by label
    and terms. Classes are weighted equally, so scores are comparable whether or not the sample
    limit was reached.

    With no examples, every text with words scores 0.5. With ``factors=0`` the model is linear.
    """
    hashed_df = labelled_sample(documents, labels, examples_per_label).select(
        "doc_id",
        "label",
        map_column(F.col("text"), _hash_terms, "array<int>").alias("terms"),
    )
    deduped_df = hashed_df.groupBy("doc_id", "label").agg(F.max("terms").alias("terms"))
    with scratch_tables(documents.sparkSession, "toxicity") as store:
        examples = store(
            deduped_df.groupBy("label", "terms").agg(F.min("doc_id").alias("doc_id"))
        )
        terms, feature_values = _select_terms(examples, telling_terms, frequent_terms)

        def encode_features(term_lists: pa.Array) -> pa.Array:
            text_idx, feature_idx = _features(term_lists, terms)
            return to_list_array(
                np.bincount(text_idx, minlength=len(term_lists)), feature_idx
            )

        features = map_column(F.col("terms"), encode_features, "array<int>").alias(
            "features"
        )
        table = examples.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    return ToxicityModel(terms, *_fit_adagrad(table, feature_values, factors))


def _hash_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct hashes of each text's words and word prefixes.

    Hashes are even, and a recurring term also emits ``hash + 1`` as a separate term. This
    distinguishes a text that uses a prefix heavily from a long one that contains it by chance.
    """
    words = split_normalized_words(texts)
    text_idx = words.owners()
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    word_keys, counts = np.unique(
        text_idx << HASH_BITS | words.codes, return_counts=True
    )
    text_idx, codes = np.divmod(word_keys, 2**HASH_BITS)
    term_groups = [(text_idx, hash_strings(words.vocabulary)[codes], counts)]
    for length in PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(
            words.vocabulary, 0, length
        ).dictionary_encode()
        hashes = hash_strings(prefixes.dictionary)[prefixes.indices.to_numpy()]
        is_longer = word_lengths[codes] > length
        term_groups.append(
            (text_idx[is_longer], hashes[codes[is_longer]], counts[is_longer])
        )
    text_idx, hashes, counts = map(np.concatenate, zip(*term_groups))
    terms = 2 * (hashes >> (65 - HASH_BITS)).astype(np.int64)
    term_keys, inverse = np.unique(text_idx << HASH_BITS | terms, return_inverse=True)
    min_counts = (RECURRING_SHARE * words.counts()).clip(min=2)
    recurring = term_keys[
        np.bincount(inverse, counts) >= min_counts[term_keys >> HASH_BITS]
    ]
    text_idx, terms = np.divmod(
        np.sort(np.append(term_keys, recurring + 1)), 2**HASH_BITS
    )
    return to_list_array(
        np.bincount(text_idx, minlength=len(texts)), terms.astype(np.int32)
    )


def _features(term_lists: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of each hash in ``term_lists`` found in ``terms``."""
    feature_idx = pc.index_in(term_lists.flatten(), pa.array(terms))
    text_idx = pc.list_parent_indices(term_lists).filter(feature_idx.is_valid())
    return text_idx.to_numpy(), feature_idx.drop_null().to_numpy()


def _select_terms(
    examples: DataFrame, max_significant: int, max_frequent: int
) -> tuple[np.ndarray, ...]:
    """Select the model's terms and compute the feature value each takes when present.

    For statistically significant terms, the value grows with the absolute log odds ratio, so
    regularisation penalises class-specific terms less. See Wang and Manning, "Baselines and
    bigrams", ACL 2012.
    """
    label_counts = dict(examples.groupBy("label").count().collect())
    n_clean = label_counts.get(0, 0) + 1
    n_toxic = label_counts.get(1, 0) + 1
    prior = n_toxic / (n_clean + n_toxic)
    counts_df = (
        examples.select(F.explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(F.count("*").alias("holders"), F.sum("label").alias("toxic"))
    )
    doc_freq = F.col("holders")
    toxic_freq = F.col("toxic")
    cells = [
        (toxic_freq, doc_freq * prior),
        (doc_freq - toxic_freq, doc_freq * (1 - prior)),
    ]
    g_stat = 2 * sum(
        obs * F.log(F.greatest(obs, F.lit(1)) / expected) for obs, expected in cells
    )
    log_ratio = F.log((toxic_freq + prior) / n_toxic) - F.log(
        (doc_freq - toxic_freq + 1 - prior) / n_clean
    )
    log_ratio = F.when(g_stat >= MIN_EVIDENCE, log_ratio).otherwise(0.0)
    stats_df = counts_df.select(
        "term", "holders", g_stat.alias("evidence"), log_ratio.alias("ratio")
    )
    significant_df = stats_df.filter(F.col("evidence") >= MIN_EVIDENCE)
    top_df = significant_df.orderBy(F.desc("evidence"), "term").limit(max_significant)
    top_df = top_df.unionByName(
        stats_df.orderBy(F.desc("holders"), "term").limit(max_frequent)
    )
    log_ratios = dict(sorted(top_df.select("term", "ratio").collect()))
    feature_values = np.abs(np.array(list(log_ratios.values()))).clip(
        min=_MIN_FEATURE_VALUE
    )
    return np.array(list(log_ratios), np.int32), feature_values


def _fit_adagrad(examples: pa.Table, values: np.ndarray, rank: int) -> tuple:
    """Minimise log loss with AdaGrad and return the bias, weights and factors."""
    rng = np.random.default_rng(0)
    labels = examples["label"].to_numpy()
    lengths, features = flatten_list_array(examples["features"])
    offsets = lengths_to_offsets(lengths)
    rows_by_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    penalty_divisor = min(len(labels), _MOST_SHARERS)
    bias = np.zeros(1)
    weights = np.zeros(len(values))
    factors = rng.normal(0, 0.01, (len(values), rank))
    parameters = bias, weights, factors
    grad_sq_sums = [np.full_like(parameter, 1e-4) for parameter in parameters]
    for _ in range(_STEPS if len(labels) else 0):
        batch_rows = np.concatenate(
            [rng.choice(rows, _ROWS_PER_LABEL) for rows in rows_by_label]
        )
        row_idx, flat_idx = expand_ranges(offsets[batch_rows], offsets[batch_rows + 1])
        x_batch = np.zeros((len(batch_rows), len(values)))
        x_batch[row_idx, features[flat_idx]] = 1
        factor_sums = x_batch @ factors
        linear_coefs = values * weights - (factors**2).sum(axis=1) / 2
        logits = bias + x_batch @ linear_coefs + (factor_sums**2).sum(axis=1) / 2
        errors = (_sigmoid(logits) - labels[batch_rows]) / len(batch_rows)
        linear_grad = errors @ x_batch
        shrinkage = (_FACTOR_PENALTY / penalty_divisor - linear_grad)[:, None] * factors
        gradients = (
            errors.sum(),
            values * linear_grad + _WEIGHT_PENALTY / penalty_divisor * weights,
            x_batch.T @ (errors[:, None] * factor_sums) + shrinkage,
        )
        for parameter, grad_sq_sum, gradient in zip(
            parameters, grad_sq_sums, gradients
        ):
            grad_sq_sum += gradient**2
            parameter -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return float(bias[0]), values * weights, factors


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
