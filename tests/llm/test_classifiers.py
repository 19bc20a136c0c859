"""Test the quality and toxicity classifiers on held-out documents and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import quality
from daybook.llm.examples import labelled_sample
from daybook.llm.quality import fit_quality
from daybook.llm.queries import quality_scores, toxicity_scores
from daybook.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_text,
    read_sample_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows


def generate_corrupted_text(seed):
    """Generate text corrupted in one of three ways, selected by the seed."""
    words = generate_text(seed, 80).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:4] * 20)][
        seed % 3
    ]


def fit_model(spark, fit, examples, **hyperparams):
    texts, targets = zip(*examples)
    return fit(
        documents(spark, enumerate(texts)),
        labels(spark, enumerate(targets)),
        **hyperparams,
    )


def accuracy(model, examples):
    texts, targets = zip(*examples)
    return np.mean((model.scores(pa.array(texts)).to_numpy() >= 0.5) == targets)


@pytest.fixture(scope="module")
def graded():
    return [
        (generate_corrupted_text(n), 0) if n % 4 == 0 else (generate_text(n, 20 + n), 1)
        for n in range(300)
    ]


def test_quality_model_separates_corrupted_from_clean_text(spark, graded):
    assert accuracy(fit_model(spark, fit_quality, graded[:200]), graded[200:]) == 1


def test_quality_scores_match_brute_force_weighted_knn(spark, graded):
    noisy_examples = [
        (text, target if n % 5 else 1 - target)
        for n, (text, target) in enumerate(graded[:100])
    ]
    model = fit_model(spark, fit_quality, noisy_examples, neighbours=7)
    texts = pa.array([text for text, _ in graded[100:]])
    [term_counts] = quality._term_counts(texts)
    expected = []
    for vector in np.sqrt(term_counts) @ model.projection:
        neighbours = sorted(
            zip(model.vectors @ vector / np.linalg.norm(vector), model.labels)
        )[-7:]
        similarities, targets = np.array(neighbours).T
        expected.append(np.average(targets, weights=similarities**quality.SHARPNESS))
    assert model.scores(texts).to_pylist() == pytest.approx(expected, abs=1e-4)


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    # Fictional slurs and groups: each slur is toxic only when it co-occurs with its target group.
    rng, examples = random.Random(0), []
    for seed in range(1200):
        slur, group = rng.randrange(2), rng.randrange(2)
        text = f"{['blarg', 'snorf'][slur]} {generate_text(seed, 12)} {['elves', 'gnomes'][group]}"
        examples.append((text, int(slur == group)))
    interaction_model, linear_model = (
        fit_model(spark, fit_toxicity, examples[:900], factors=n) for n in (8, 0)
    )
    assert accuracy(interaction_model, examples[900:]) > 0.97
    assert accuracy(linear_model, examples[900:]) < 0.7


def test_detects_toxic_word_at_end_of_long_text(spark):
    examples = [(generate_text(n, 40) + " Snorf!" * (n % 2), n % 2) for n in range(200)]
    long_text = "calm " * 300_000
    model = fit_model(spark, fit_toxicity, examples)
    assert accuracy(model, [(long_text, 0), (long_text + "SNORF", 1)]) == 1


def test_toxicity_model_learns_stem_frequency_with_imbalanced_classes(spark):
    # Every text has a unique variant of the fictional stem. Only one in ten repeats the stem.
    def make_example(seed):
        is_toxic = seed % 10 == 0
        variants = [f"snorf{seed}x{i}" for i in range(5 if is_toxic else 1)]
        return " ".join([generate_text(seed, 60), *variants]), int(is_toxic)

    examples = [make_example(seed) for seed in range(400)]
    assert accuracy(fit_model(spark, fit_toxicity, examples[:100]), examples[100:]) == 1


@pytest.mark.parametrize("fit, unlearned", [(fit_quality, 1.0), (fit_toxicity, 0.5)])
def test_handles_edge_case_rows_and_empty_tables(spark, fit, unlearned):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, generate_text(1, 200_000)),
            (2, generate_corrupted_text(2)),
        ],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (901, 1),
        (904, 0),
        (None, 1),
        (902, None),
        (77, 0),
    ]
    scores = collect_sorted_rows(
        docs_df.select("doc_id", fit(docs_df, labels(spark, label_rows)).score())
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (901, 902, 903)] == [0, 0, 0]
    untrained_model = fit(documents(spark, []), labels(spark, []))
    assert untrained_model.scores(pa.array(["", "some words"])).to_pylist() == [
        0,
        unlearned,
    ]


def test_sample_size_is_capped_per_label(spark):
    docs_df = documents(spark, [(n, "text") for n in range(50)])
    label_rows = [(n, int(n < 4)) for n in range(500)] + [(0, 0), (1, 1), (2, 7)]
    sampled_rows = collect_sorted_rows(
        labelled_sample(docs_df, labels(spark, label_rows), 10), "label", "doc_id"
    )
    assert len(sampled_rows) == 13 and sampled_rows[10:] == [(1, 1), (1, 2), (1, 3)]


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [(quality_scores, "quality", 2, 4), (toxicity_scores, "toxic", 1, 3)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_data, tmp_path, query, label, fold, folds
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    data_dir = sample_data / "sf0.1"
    labels_by_id = dict(read_sample_rows(data_dir, "labels", "doc_id", label))
    scored_df = query(spark, str(data_dir))
    assert "Exchange" not in get_physical_plan(scored_df)
    rows = collect_sorted_rows(scored_df)
    assert all(
        (held_out, predicted) == (is_held_out(n), score >= 0.7)
        for n, held_out, score, predicted in rows
    )
    for target in (0, 1):
        predictions = [
            predicted
            for n, held_out, _, predicted in rows
            if held_out and labels_by_id.get(n) == target
        ]
        assert predictions.count(target) / len(predictions) > 0.85

    flipped_labels = [
        (n, 1 - target if is_held_out(n) else target)
        for n, target in labels_by_id.items()
    ]
    labels(spark, flipped_labels).toDF("doc_id", label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == rows
