"""Batched greedy beam search over a neighbour graph.

Each query keeps a beam of its top-scoring nodes. A hop joins the beam's unvisited nodes to their
neighbours, scores those in the blocks that hold their vectors, and prunes the beam. Both the graph
and the queries stay distributed: identical queries are deduplicated, distinct queries start from
different entry points, and each task holds one block in memory while streaming its requests.

Recall at a fixed beam width drops as the graph grows, so it is measured against a brute-force scan
for a sample of queries, and all beams are widened until it reaches the target. If recall plateaus
first, the search falls back to an exact comparison of every query with every block.
"""

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.batches import (
    broadcast,
    flatten_list_array,
    map_partitions,
    run_start_mask,
)
from daybook.llm.neighbour_graph import (
    NeighbourGraph,
    node_block_id,
    is_valid_embedding,
    embedding_node_id,
    unit_vectors,
)
from daybook.operators.joins import lookup_join
from daybook.session import Materializer, materialize, scratch_tables

ENTRY_NODES = 8
_COMPONENTS_PER_BATCH = 2**20
_SCORE_TOLERANCE = 1e-12

log = logging.getLogger("daybook")


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 160,
    patience: int = 40,
    entry_choices: int = 128,
    exclude_self: bool = False,
    target_recall: float = 0.95,
    recall_queries: int = 256,
) -> DataFrame:
    """Find approximate ``k`` nearest neighbours for each row of ``query_id`` and ``embedding``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the double-precision cosine similarity
    of the original vectors. Ties are broken by ascending ``vec_id``, and ``exclude_self`` skips the
    row with the query's id. A query starts from the nearest few of about ``entry_choices`` random
    nodes, which include its own vector if it is indexed. For unindexed vectors, ``entry_choices``
    should be several times the number of separate clusters in the graph. A query terminates once
    the top ``patience`` nodes of its ``beam`` have all been visited.

    Recall is measured against a brute-force search on a sample of ``recall_queries`` queries, and
    is logged. While it is below ``target_recall``, all queries continue with twice the beam and
    patience. If recall stops improving, as in a disconnected graph, a warning is logged and all
    queries fall back to an exact scan, which costs O(queries * vectors).

    A query that is invalid for this graph returns no rows, and others may return fewer than ``k``.
    Duplicate query ids keep their lexicographically smallest vector, and duplicate ``vec_id``
    values keep their highest score.
    """
    patience = max(patience, k + 1)
    beam = max(beam, patience)
    is_valid = is_valid_embedding() & (F.size("embedding") == graph.dimensions)
    valid_queries = (
        queries.select(F.col("query_id").cast("long"), "embedding")
        .filter(is_valid)
        .dropna()
    )
    valid_queries = valid_queries.groupBy("query_id").agg(
        F.min("embedding").alias("embedding")
    )
    with scratch_tables(queries.sparkSession, "search") as store:
        valid_queries = store(valid_queries.withColumn("query", embedding_node_id()))
        unique_queries = store(
            valid_queries.select("query", "embedding").dropDuplicates(["query"])
        )
        entry_points = _select_entry_points(unique_queries, graph, entry_choices)
        scored = _score_candidates(
            entry_points, unique_queries.withColumn("floor", F.lit(-math.inf)), graph
        )
        beams = store(_prune_to_beam(scored, ENTRY_NODES))
        ground_truth, prev_recall = (
            store(_compute_ground_truth(unique_queries, graph, k, recall_queries)),
            -1.0,
        )
        while True:
            beams = _beam_search(beams, unique_queries, graph, beam, patience, store)
            recall = _recall(beams, ground_truth)
            if not prev_recall < recall < target_recall:
                break
            beams = beams.withColumn("visited", F.lit(False))
            prev_recall, beam, patience = recall, 2 * beam, 2 * patience
        # Fetch one extra row in case the self-match is excluded.
        limit = k + 1
        # A node's members tie on score, so only the lowest vec_ids can make the top k.
        members = _first(graph.members, limit, "node", "vec_id").drop("rank")
        if recall >= target_recall:
            log.info("Neighbour recall is %.3f with a beam of %d.", recall, beam)
            matches = beams.select("query", "node", "score").join(members, "node")
        else:
            log.warning(
                "Recall stalls at %.3f with a beam of %d; scanning instead.",
                recall,
                beam,
            )
            matches = _brute_force_search(unique_queries, graph, members, limit)
        top_matches = store(_nearest_rows(matches, limit))
        results = lookup_join(
            valid_queries.select("query_id", "query"), top_matches, "query"
        )
        return materialize(_format_results(results, k, exclude_self), "neighbours")


def _select_entry_points(
    queries: DataFrame, graph: NeighbourGraph, bucket_size: int
) -> DataFrame:
    """Pair each ``query`` with the roughly ``bucket_size`` nodes in its hash bucket."""
    num_buckets = max(graph.nodes.count() // bucket_size, 1)
    # Round down to a multiple of the block count so one request scores all of a query's nodes.
    num_buckets = num_buckets - num_buckets % graph.blocks or num_buckets
    nodes = graph.nodes.select("node", F.pmod("node", F.lit(num_buckets)).alias("door"))
    return queries.select(
        "query", F.pmod("query", F.lit(num_buckets)).alias("door")
    ).join(nodes, "door")


def _beam_search(
    beams: DataFrame,
    queries: DataFrame,
    graph: NeighbourGraph,
    beam: int,
    patience: int,
    store: Materializer,
) -> DataFrame:
    """Expand and prune ``beams`` one hop at a time until every query has terminated."""
    while not (active := store(_get_active_queries(beams, beam, patience))).isEmpty():
        frontier = active.select("query", F.explode("frontier").alias("node"))
        links = frontier.join(graph.links, "node").repartition("query")
        candidates = links.select("query", F.explode("neighbours").alias("node"))
        scored = _score_candidates(
            candidates, queries.join(active.drop("frontier"), "query"), graph
        )
        visited = beams.select("query", "node", "score", F.lit(True).alias("visited"))
        beams = store(_prune_to_beam(visited.unionByName(scored), beam))
    return beams


def _compute_ground_truth(
    queries: DataFrame, graph: NeighbourGraph, k: int, sample_size: int
) -> DataFrame:
    """Return the exact top-k count (``due``) and minimum score (``least``) per sampled query.

    A query's own node is excluded. Query keys are hashes, so the first ``sample_size`` in key order
    are a random sample.
    """
    sample = broadcast(queries.orderBy("query").limit(sample_size).toArrow())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not len(sample.value):
            return
        query_keys = sample.value["query"].to_numpy()
        query_vectors = unit_vectors(sample.value["embedding"])
        top_scores = np.full((len(query_keys), k), -np.inf)
        for batch in batches:
            cosines = query_vectors @ unit_vectors(batch["embedding"]).T
            cosines[query_keys[:, None] == batch["node"].to_numpy()] = -np.inf
            top_scores = np.partition(np.hstack([top_scores, cosines]), -k, axis=1)[
                :, -k:
            ]
        valid = np.isfinite(top_scores)
        yield pa.record_batch(
            {"query": query_keys[valid.nonzero()[0]], "score": top_scores[valid]}
        )

    scores = map_partitions(graph.nodes, scan_partition, "query long, score double")
    by_query = _first(scores, k, "query", F.desc("score")).groupBy("query")
    return by_query.agg(F.count("*").alias("due"), F.min("score").alias("least"))


def _recall(beams: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall, counting score ties as hits. Return 1 if the ground truth is empty."""
    is_hit = (F.col("node") != F.col("query")) & (
        F.col("score") >= F.col("least") - _SCORE_TOLERANCE
    )
    by_query = beams.join(F.broadcast(ground_truth), "query").groupBy("query", "due")
    hits = by_query.agg(F.count_if(is_hit).alias("hits"))
    num_hits, num_expected = hits.agg(
        F.sum(F.least("hits", "due")), F.sum("due")
    ).first()
    return num_hits / num_expected if num_expected else 1.0


def _get_active_queries(beams: DataFrame, beam: int, patience: int) -> DataFrame:
    """Return active queries with their unvisited ``frontier`` and score threshold (``floor``)."""
    unvisited, rank = ~F.col("visited"), F.col("rank")
    state = beams.groupBy("query").agg(
        F.collect_list(F.when(unvisited, F.col("node"))).alias("frontier"),
        F.max(F.when(rank == beam, F.col("score")).otherwise(-math.inf)).alias("floor"),
        F.bool_or(unvisited & (rank <= patience)).alias("improving"),
    )
    return state.filter("improving").drop("improving")


def _score_candidates(
    candidates: DataFrame, queries: DataFrame, graph: NeighbourGraph
) -> DataFrame:
    """Score candidate nodes within their blocks, using one request per query and block."""
    requests = (
        candidates.groupBy("query", node_block_id("node", graph.blocks))
        .agg(F.collect_set("node").alias("nodes"))
        .join(queries, "query")
    )
    points = graph.nodes.select(
        node_block_id("node", graph.blocks), "node", "embedding"
    )
    return _score_by_block(points, requests, _score_requests).withColumn(
        "visited", F.lit(False)
    )


def _brute_force_search(
    queries: DataFrame, graph: NeighbourGraph, members: DataFrame, limit: int
) -> DataFrame:
    """Return the ``vec_id`` and ``score`` of the nearest members per ``query`` and block."""
    points = members.join(graph.nodes, "node").select(
        node_block_id("vec_id", graph.blocks),
        F.col("vec_id").alias("node"),
        "embedding",
    )
    requests = queries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(graph.blocks - 1)))
    )
    scored = _score_by_block(points, requests, partial(_scan_top_k, limit=limit))
    return scored.withColumnRenamed("node", "vec_id")


def _score_by_block(
    points: DataFrame, requests: DataFrame, answer: Callable
) -> DataFrame:
    """Co-partition points and requests by ``block`` and score them with the ``answer`` callback."""
    combined = points.unionByName(requests, allowMissingColumns=True).repartition(
        "block"
    )
    sort_key = 2 * F.col("block") + F.col("query").isNotNull().cast("long")
    sorted_rows = combined.withColumn("turn", sort_key).sortWithinPartitions("turn")
    score_partition = partial(_score_blocks, answer=answer)
    return map_partitions(
        sorted_rows, score_partition, "query long, node long, score double"
    )


def _score_blocks(
    batches: Iterator[pa.RecordBatch], answer: Callable
) -> Iterator[pa.RecordBatch]:
    """Load each block's nodes (even ``turn``), then stream and score its requests (odd)."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch["turn"].to_numpy())), None]
        )
    )
    loaded_key = None
    for sort_key, group in groupby(chunks, lambda chunk: chunk["turn"][0].as_py()):
        if sort_key % 2 == 0:
            points = pa.Table.from_batches(group).sort_by("node")
            loaded_key = sort_key
            nodes = points["node"].to_numpy()
            vectors = unit_vectors(points["embedding"])
        elif sort_key - 1 == loaded_key:
            for requests in group:
                yield from answer(requests, nodes, vectors)


def _score_requests(
    requests: pa.RecordBatch, nodes: np.ndarray, vectors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    lengths, candidates = flatten_list_array(requests["nodes"])
    query_idx = np.repeat(np.arange(len(requests)), lengths)
    query_vectors = unit_vectors(requests["embedding"])
    scores = _cosine_similarities(
        query_vectors, query_idx, vectors, np.searchsorted(nodes, candidates)
    )
    above_floor = scores > requests["floor"].to_numpy()[query_idx]
    query_keys = requests["query"].to_numpy()[query_idx[above_floor]]
    yield pa.record_batch(
        {
            "query": query_keys,
            "node": candidates[above_floor],
            "score": scores[above_floor],
        }
    )


def _scan_top_k(
    requests: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``limit`` nearest ids per request, including ties. ``ids`` must be sorted."""
    id_starts = np.flatnonzero(run_start_mask(ids))
    batch_size = math.ceil(_COMPONENTS_PER_BATCH / len(ids))
    kth = max(len(id_starts) - limit, 0)
    for start in range(0, len(requests), batch_size):
        batch = requests[start : start + batch_size]
        query_vectors = unit_vectors(batch["embedding"])
        cosines = query_vectors @ vectors.T
        cutoff = np.partition(
            np.maximum.reduceat(cosines, id_starts, axis=1), kth, axis=1
        )[:, [kth]]
        query_idx, vector_idx = np.nonzero(cosines >= cutoff - _SCORE_TOLERANCE)
        # Rescore pairwise: matmul rounding depends on position, so identical vectors might not tie.
        scores = _cosine_similarities(query_vectors, query_idx, vectors, vector_idx)
        query_keys = batch["query"].to_numpy()[query_idx]
        yield pa.record_batch(
            {"query": query_keys, "node": ids[vector_idx], "score": scores}
        )


def _cosine_similarities(
    query_vectors: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(vector_idx))
    batch_size = math.ceil(_COMPONENTS_PER_BATCH / vectors.shape[1])
    for start in range(0, len(vector_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", query_vectors[query_idx[batch]], vectors[vector_idx[batch]]
        )
    return scores


def _prune_to_beam(candidates: DataFrame, beam: int) -> DataFrame:
    deduplicated = (
        candidates.repartition("query")
        .groupBy("query", "node")
        .agg(F.max("score").alias("score"), F.bool_or("visited").alias("visited"))
    )
    return _first(deduplicated, beam, "query", F.desc("score"), "node")


def _nearest_rows(matches: DataFrame, limit: int) -> DataFrame:
    """Collect each query's top ``limit`` matches into a ``nearest`` array sorted by rank."""
    deduplicated = matches.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    ranked = _first(deduplicated, limit, "query", F.desc("score"), "vec_id")
    nearest = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score")))
    return ranked.groupBy("query").agg(nearest.alias("nearest"))


def _format_results(results: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    nearest = F.col("nearest")
    if exclude_self:
        nearest = F.filter(nearest, lambda row: row["vec_id"] != F.col("query_id"))
    exploded = results.select(
        "query_id", F.posexplode(F.slice(nearest, 1, k)).alias("place", "row")
    )
    return exploded.select(
        "query_id", (F.col("place") + 1).alias("rank"), "row.vec_id", "row.score"
    )


def _first(
    df: DataFrame, limit: int, partition_key: str, *order_by: Column | str
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(partition_key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)
