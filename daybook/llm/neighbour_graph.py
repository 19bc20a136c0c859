"""Approximate k-nearest-neighbour graph over cosine similarity, built with NN-descent.

NN-descent relies on a neighbour's neighbours being good candidates. The graph is initialized from
random groups. Each pass combines forward and reverse edges, compares nodes that share a neighbour,
and keeps the top-scoring neighbours of each node. See Dong, Charikar and Li, "Efficient k-nearest
neighbor graph construction for generic similarity measures", WWW 2011.

Identical vectors are deduplicated into one node, and nodes are hash-partitioned into blocks of
bounded size. A pass shuffles one half-precision vector per edge in each direction, so the cost per
node is independent of graph size. Each block emits its candidates as one row per destination block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.batches import (
    to_list_array,
    flatten_list_array,
    map_column,
    run_start_mask,
    expand_ranges,
)
from daybook.operators.frames import empty_frame
from daybook.session import materialize, scratch_tables

NODES_PER_BLOCK = 4096
COMPONENTS_PER_BLOCK = 2**19
STARTING_GROUP = 512
_COMPARISONS_PER_BATCH = 2**20
_ADJACENCY_SCHEMA = (
    "node long, neighbours array<long>, scores array<float>, fresh array<boolean>"
)
_CANDIDATE_SCHEMA = (
    "block long, nodes array<long>, neighbours array<long>, scores array<float>"
)


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialized tables mapping each ``node`` to ``embedding``, ``neighbours`` and ``vec_id``."""

    nodes: DataFrame
    links: DataFrame
    members: DataFrame
    dimensions: int
    blocks: int


def build_graph(
    vectors: DataFrame,
    *,
    degree: int = 40,
    max_passes: int = 16,
    min_update_rate: float = 0.2
) -> NeighbourGraph:
    """Build a neighbour graph from the valid rows of ``vec_id`` and ``embedding``.

    Iteration stops when the fraction of updated edges drops below ``min_update_rate``, or after
    ``max_passes``. Each node is then linked to its ``degree`` neighbours and to at most ``degree``
    reverse neighbours.

    Rows with a null id are dropped, as are vectors that are null, zero, contain a null or
    non-finite component, or differ from the most common length. The graph is empty if no valid rows
    remain.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    rows = rows.filter(F.col("vec_id").isNotNull() & is_valid_embedding())
    length_counts = rows.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    dimensions = most_common["length"] if most_common else 1
    rows = rows.filter(F.size("embedding") == dimensions).withColumn(
        "node", embedding_node_id()
    )
    members = materialize(rows.select("node", "vec_id").distinct(), "graph-members")
    nodes = materialize(rows.drop("vec_id").dropDuplicates(["node"]), "graph-nodes")

    num_nodes = nodes.count()
    block_size = min(NODES_PER_BLOCK, math.ceil(COMPONENTS_PER_BLOCK / dimensions))
    num_blocks = max(
        math.ceil(num_nodes / block_size), spark.sparkContext.defaultParallelism
    )
    with scratch_tables(spark, "descent") as store:
        quantized = map_column(F.col("embedding"), _to_half_precision, "binary").alias(
            "coarse"
        )
        points = store(nodes.select("node", quantized))
        initial_points = points.withColumn("floor", F.lit(-math.inf))
        groups = _random_groups(initial_points, num_nodes)
        graph = store(
            _refine_graph(
                empty_frame(spark, _ADJACENCY_SCHEMA), groups, num_blocks, degree
            )
        )
        for _ in range(max_passes):
            min_score = F.coalesce(F.get("scores", degree - 1), F.lit(-math.inf))
            # Materialize so that Spark can split the skewed join on nodes with a high in-degree.
            points_with_floor = store(
                points.join(graph.select("node", min_score.alias("floor")), "node")
            )
            groups = _build_neighbourhoods(graph, degree).join(
                points_with_floor, "node"
            )
            graph = store(_refine_graph(graph, groups, num_blocks, degree))
            if _update_rate(graph) < min_update_rate:
                break
        links = materialize(_add_reverse_edges(graph, degree), "graph-links")
    return NeighbourGraph(nodes, links, members, dimensions, num_blocks)


def is_valid_embedding() -> Column:
    """Check that ``embedding`` is a non-zero vector with only finite components."""
    all_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return all_finite & F.exists("embedding", lambda x: x != 0)


def embedding_node_id() -> Column:
    """Hash ``embedding`` to its node id, whether or not it is indexed."""
    return F.xxhash64(F.col("embedding").cast("array<double>"))


def node_block_id(node: str, num_blocks: int) -> Column:
    """Return the ``block`` that a node belongs to."""
    return F.pmod(node, F.lit(num_blocks)).alias("block")


def unit_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with L2-normalized rows."""
    matrix = (
        flatten_list_array(embeddings)[1]
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_half_precision(embeddings: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in unit_vectors(embeddings).astype(np.float16)]
    )


def _random_groups(points: DataFrame, num_nodes: int) -> DataFrame:
    """Assign every node to two random groups, each identified by a synthetic ``hub``."""
    num_groups = max(math.ceil(num_nodes / STARTING_GROUP), 1)
    hubs = [
        F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(num_groups)) + salt * num_groups
        for salt in (0, 1)
    ]
    return points.select(
        F.explode(F.array(*hubs)).alias("hub"), "*", F.lit(True).alias("fresh")
    )


def _explode_edges(graph: DataFrame) -> DataFrame:
    edges = F.inline(F.arrays_zip("neighbours", "scores", "fresh"))
    return graph.select("node", edges).toDF("node", "neighbour", "score", "fresh")


def _top_incoming_edges(graph: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    """Return each node's top incoming edges. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(*order_by, "node")
    )
    return _explode_edges(graph).withColumn("rank", rank).filter(F.col("rank") <= limit)


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return each hub's neighbours and up to ``degree`` reverse neighbours, favouring new edges."""
    outgoing = _explode_edges(graph).select("node", "neighbour", "fresh")
    incoming = _top_incoming_edges(graph, degree, F.desc("fresh"), F.desc("score"))
    edges = outgoing.union(incoming.select("neighbour", "node", "fresh"))
    return edges.toDF("hub", "node", "fresh")


def _refine_graph(
    graph: DataFrame, groups: DataFrame, num_blocks: int, degree: int
) -> DataFrame:
    """Update the graph with closer neighbours found among nodes that share a hub."""
    by_hub = groups.select(node_block_id("hub", num_blocks), "*").groupBy("block")
    candidates = by_hub.applyInArrow(
        lambda members: _local_joins(members, num_blocks, degree), _CANDIDATE_SCHEMA
    )
    by_node = (
        graph.select(node_block_id("node", num_blocks), "*")
        .drop("fresh")
        .groupBy("block")
    )
    cogrouped = by_node.cogroup(candidates.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda existing, updates: _merge_neighbours(existing, updates, degree),
        _ADJACENCY_SCHEMA,
    )


def _update_rate(graph: DataFrame) -> float:
    fresh_fraction = F.sum(F.size(F.array_remove("fresh", False))) / F.sum(
        F.size("fresh")
    )
    return graph.agg(fresh_fraction).first()[0] or 0.0


def _add_reverse_edges(graph: DataFrame, degree: int) -> DataFrame:
    incoming = _top_incoming_edges(graph, degree, F.desc("score")).groupBy("neighbour")
    reverse_neighbours = incoming.agg(F.collect_list("node")).toDF("node", "choosers")
    neighbours = F.array_union("neighbours", F.coalesce("choosers", F.array()))
    return graph.join(reverse_neighbours, "node", "left").select(
        "node", neighbours.alias("neighbours")
    )


def _local_joins(groups: pa.Table, num_blocks: int, degree: int) -> pa.Table:
    """Compare node pairs that share a hub in this block, skipping pairs where neither is fresh."""
    nodes, first_idx, node_idx = np.unique(
        groups["node"], return_index=True, return_inverse=True
    )
    min_scores = groups["floor"].to_numpy()[first_idx].astype(np.float32)
    quantized = np.frombuffer(
        b"".join(groups["coarse"].take(first_idx).to_pylist()), np.float16
    )
    vectors = quantized.reshape(len(nodes), -1).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    hub_members, valid, fresh = _group_by_hub(groups, node_idx)
    width = hub_members.shape[1]
    batch_size = max(_COMPARISONS_PER_BATCH // width**2, 1)
    kth = max(width - (degree + 1) // 2, 0)
    candidates = []
    for start in range(0, len(hub_members), batch_size):
        members, is_valid, is_fresh = (
            arr[start : start + batch_size] for arr in (hub_members, valid, fresh)
        )
        member_vectors = vectors[members]
        pair_mask = (
            is_valid[:, :, None]
            & is_valid[:, None, :]
            & (is_fresh[:, :, None] | is_fresh[:, None, :])
        )
        pair_mask &= ~np.eye(width, dtype=bool)
        cosines = np.where(
            pair_mask,
            member_vectors @ member_vectors.transpose(0, 2, 1).copy(),
            -np.inf,
        )
        cutoff = np.partition(cosines, kth, axis=2)[:, :, [kth]]
        selected = np.flatnonzero(
            (cosines >= cutoff) & (cosines > min_scores[members][:, :, None])
        )
        hub, src, dst = np.unravel_index(selected, cosines.shape)
        candidates.append(
            (members[hub, src], members[hub, dst], cosines.ravel()[selected])
        )
    sources, targets, scores = map(np.concatenate, zip(*candidates))
    top_idx = _top_edge_indices(
        sources, targets, scores, np.ones(len(scores), bool), degree
    )
    top_idx = top_idx[np.argsort(nodes[sources[top_idx]] % num_blocks, kind="stable")]
    block_ids, lengths = np.unique(
        nodes[sources[top_idx]] % num_blocks, return_counts=True
    )
    return pa.table(
        {
            "block": block_ids,
            "nodes": to_list_array(lengths, nodes[sources[top_idx]]),
            "neighbours": to_list_array(lengths, nodes[targets[top_idx]]),
            "scores": to_list_array(lengths, scores[top_idx]),
        }
    )


def _group_by_hub(
    groups: pa.Table, node_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one padded row of distinct node indices per hub, with validity and fresh masks."""
    hub_idx = np.unique(groups["hub"], return_inverse=True)[1]
    pair_keys, pair_idx = np.unique(
        hub_idx * len(groups) + node_idx, return_inverse=True
    )
    sizes = np.bincount(pair_keys // len(groups))
    valid = np.arange(sizes.max()) < sizes[:, None]
    hub_members = np.zeros(valid.shape, np.int32)
    fresh = np.zeros(valid.shape, bool)
    hub_members[valid] = pair_keys % len(groups)
    fresh[valid] = np.bincount(pair_idx, groups["fresh"].to_numpy()) > 0
    return hub_members, valid, fresh


def _merge_neighbours(
    existing: pa.Table, candidates: pa.Table, degree: int
) -> pa.Table:
    """Merge candidates into a block's adjacency lists, marking newly added edges as fresh."""
    lengths = flatten_list_array(existing["neighbours"])[0]
    sources = np.append(
        np.repeat(existing["node"].to_numpy(), lengths),
        flatten_list_array(candidates["nodes"])[1],
    )
    targets, scores = (
        np.append(
            flatten_list_array(existing[name])[1],
            flatten_list_array(candidates[name])[1],
        )
        for name in ("neighbours", "scores")
    )
    fresh = np.arange(len(sources)) >= lengths.sum()
    endpoint_idx = (
        np.unique(node_ids, return_inverse=True)[1] for node_ids in (sources, targets)
    )
    top_idx = _top_edge_indices(*endpoint_idx, scores, fresh, degree)
    nodes, lengths = np.unique(sources[top_idx], return_counts=True)
    list_columns = (
        to_list_array(lengths, values[top_idx]) for values in (targets, scores, fresh)
    )
    return pa.table([nodes, *list_columns], ["node", "neighbours", "scores", "fresh"])


def _top_edge_indices(
    sources: np.ndarray,
    targets: np.ndarray,
    scores: np.ndarray,
    fresh: np.ndarray,
    degree: int,
) -> np.ndarray:
    """Return the indices of each source's top distinct edges. Endpoints must be small integers."""
    edge_keys = sources.astype(np.int64) << 31 | targets
    order = np.argsort(2 * edge_keys + fresh)
    order = order[run_start_mask(edge_keys[order])]
    # Cosines span less than 4, so a single key sorts by source and then by descending score.
    order = order[np.argsort(4.0 * sources[order] - scores[order], kind="stable")]
    starts = np.flatnonzero(run_start_mask(sources[order]))
    lengths = np.diff(starts, append=len(order)).clip(max=degree)
    return order[expand_ranges(starts, starts + lengths)[1]]
