"""Test graph-based approximate nearest neighbour search against brute-force search."""

import logging
import math
from dataclasses import replace

import numpy as np
import pytest

from daybook.llm import neighbour_graph
from daybook.llm.neighbour_graph import build_graph
from daybook.llm.neighbour_search import nearest_neighbours
from daybook.llm.queries import similar_embeddings
from daybook.session import settings_of
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_rows


def vectors(spark, rows, id_column="vec_id"):
    return with_conflicting_columns(
        create_dataframe(spark, rows, f"{id_column} long, embedding array<float>")
    )


def recall(results, rows, query_ids, k):
    """Return recall@k, asserting that the results have exact scores and consistent ranks."""
    ids = [vec_id for vec_id, _ in rows]
    matrix = np.array([vector for _, vector in rows], np.float32).astype(float)
    norms, hits = np.linalg.norm(matrix, axis=1), 0
    for query_id in query_ids:
        query_index = ids.index(query_id)
        similarities = dict(
            zip(ids, matrix @ matrix[query_index] / (norms * norms[query_index]))
        )
        del similarities[query_id]
        neighbours = [row[1:] for row in results if row[0] == query_id]
        ranks, vec_ids, scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, k + 1)) and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [similarities[vec_id] for vec_id in vec_ids], abs=1e-14
        )
        hits += len(set(vec_ids) & set(sorted(similarities, key=similarities.get)[-k:]))
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_recall_on_sample_data(spark, sample_data):
    rows = read_sample_rows(sample_data / "sf0.1", "embeddings", "vec_id", "embedding")
    results = collect_sorted_rows(similar_embeddings(spark, str(sample_data / "sf0.1")))
    assert (
        recall(results, rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0], 5)
        >= 0.95
    )


def test_nn_descent_converges_from_random_graph(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "STARTING_GROUP", 12)
    matrix = np.random.default_rng(0).normal(size=(1500, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest_ids = np.argsort(matrix @ matrix.T, axis=1)[:, -2]

    def measure_graph_recall(**options):
        graph = build_graph(
            vectors(spark, enumerate(matrix.tolist())), degree=10, **options
        )
        node_by_id = dict(collect_sorted_rows(graph.members, "vec_id", "node"))
        adjacency = dict(graph.links.collect())
        return np.mean(
            [
                node_by_id[nearest_id] in adjacency[node_by_id[vec_id]]
                for vec_id, nearest_id in enumerate(nearest_ids)
            ]
        )

    assert measure_graph_recall(max_passes=0) < 0.1
    assert measure_graph_recall() > 0.97


def test_recall_for_unindexed_queries_when_blocks_span_arrow_batches(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 16))
    matrix = np.repeat(centroids, 100, axis=0) + rng.normal(scale=0.05, size=(2000, 16))
    rows = list(enumerate(matrix.tolist()))
    graph = build_graph(
        vectors(spark, [row for row in rows if row[0] % 100]), degree=10
    )
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        results = collect_sorted_rows(
            nearest_neighbours(graph, vectors(spark, rows[::100], "query_id"), 5)
        )
    assert recall(results, rows, range(0, 2000, 100), 5) >= 0.95


def test_beam_widens_until_recall_meets_target_or_plateaus(spark, caplog):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(1500, 16)).tolist()))
    graph = build_graph(vectors(spark, rows), degree=5, max_passes=0)
    queries_df = vectors(spark, rows[::30], "query_id")

    def search(graph):
        options = {"beam": 6, "patience": 6, "target_recall": 0.9, "exclude_self": True}
        with caplog.at_level(logging.INFO, "daybook"):
            results = collect_sorted_rows(
                nearest_neighbours(graph, queries_df, 5, **options)
            )
        log_record = [record for record in caplog.records if record.name == "daybook"][
            -1
        ]
        return (
            log_record.levelname,
            *log_record.args,
            recall(results, rows, range(0, 1500, 30), 5),
        )

    log_level, logged_recall, beam_width, actual_recall = search(graph)
    assert log_level == "INFO" and logged_recall >= 0.9 and beam_width > 6
    assert actual_recall == pytest.approx(logged_recall)
    log_level, logged_recall, beam_width, actual_recall = search(
        replace(graph, links=graph.links.limit(0))
    )
    assert log_level == "WARNING" and logged_recall < 0.5 and beam_width == 12
    assert actual_recall == 1.0


def test_graph_without_edges_returns_exact_results_with_duplicate_vectors_and_ids(
    spark,
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 8)).astype(np.float32).astype(float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    id_index_pairs = [(n % 300, int(rng.integers(200))) for n in range(450)]
    graph = build_graph(
        vectors(spark, [(n, matrix[i].tolist()) for n, i in id_index_pairs]),
        max_passes=0,
    )
    expected = []
    for query_id in range(40):
        similarities = unit_vectors @ unit_vectors[query_id]
        ranked_ids = dict.fromkeys(
            n for _, n in sorted((-similarities[i], n) for n, i in id_index_pairs)
        )
        del ranked_ids[query_id]
        expected += [(query_id, rank, n) for rank, n in zip(range(1, 6), ranked_ids)]
    queries_df = vectors(spark, enumerate(matrix[:40].tolist()), "query_id")
    options = {"entry_choices": 10, "recall_queries": 8, "exclude_self": True}
    results_df = nearest_neighbours(
        replace(graph, links=graph.links.limit(0)), queries_df, 5, **options
    )
    assert collect_sorted_rows(results_df, "query_id", "rank", "vec_id") == expected


def test_identical_queries_each_exclude_self_match(spark):
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(4)]
    graph = build_graph(vectors(spark, rows))
    queries_df = vectors(spark, rows, "query_id")
    results = collect_sorted_rows(
        nearest_neighbours(graph, queries_df, 2, exclude_self=True),
        "query_id",
        "vec_id",
    )
    assert results == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1), (3, 0), (3, 1)]


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *((vec_id, [1.0, 0.0]) for vec_id in range(100, 3000)),
        (50, [2.0, 0.0]),
        *[(60, [0.0, 1.0])] * 2,
    ]
    query_rows = [
        *enumerate(invalid_vectors),
        (100, [1.0, 0.0]),
        *[(70, [0.0, 3.0])] * 2,
    ]
    graph = build_graph(vectors(spark, rows))
    results_df = nearest_neighbours(
        graph, vectors(spark, query_rows, "query_id"), 3, exclude_self=True
    )
    assert collect_sorted_rows(results_df) == [
        *[(70, 1, 60, 1.0), (70, 2, 50, 0.0), (70, 3, 100, 0.0)],
        *[(100, 1, 50, 1.0), (100, 2, 101, 1.0), (100, 3, 102, 1.0)],
    ]


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, [-2.0])], [(9, 1, 1, -1.0)])]
)
def test_handles_fewer_than_k_vectors(spark, rows, expected):
    queries_df = vectors(spark, [(9, [1.0])], "query_id")
    assert (
        collect_sorted_rows(
            nearest_neighbours(build_graph(vectors(spark, rows)), queries_df, 5)
        )
        == expected
    )
