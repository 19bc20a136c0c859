"""Best-fit bin packing of pieces into sequences, with lower bounds to certify optimality.

Pieces are hash-partitioned into partitions of bounded size and packed with best-fit decreasing.
Dual feasible functions give each partition a lower bound: a partition that meets it is provably
optimal and is left unchanged. Partitions with an optimality gap are merged, and the pieces in their
underfilled sequences are repacked. See Fekete and Schepers, "New classes of fast lower bounds for
bin packing problems", Mathematical Programming 2001.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import materialize, scratch_tables

PLACEMENT = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
PARTITIONS_PER_EXCHANGE = 4
_NUM_STAIRCASE_FUNCTIONS = 20
_SEQUENCE_BITS = 32


def pack(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    partition_size: int = 16_384,
    exchanges: int = 2,
) -> DataFrame:
    """Assign each row of ``length`` tokens to a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id``, ``offset`` (contiguous from 0) and an optimality certificate: the row's
    ``partition``, its sequence count ``partition_sequences``, and ``partition_bound``, a lower
    bound on that count. Existing columns with these names are replaced. All other columns are
    shuffled with the row, so drop large ones and join them back later, as ``build_sequences`` does.
    A task holds about ``partition_size`` rows, growing fourfold with each of the ``exchanges``
    merge-and-repack rounds.

    Duplicate rows are placed separately, rows of equal length are placed in input order, and empty
    input produces no sequences. A row whose length is null, below 1 or above ``capacity`` gets a
    null placement.
    """
    payload = pieces.drop(*PLACEMENT)
    indexed = payload.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        F.monotonically_increasing_id().alias("number"),
        *(F.lit(None).cast("long").alias(name) for name in PLACEMENT),
    )
    with scratch_tables(pieces.sparkSession, "packing") as store:
        indexed = store(indexed)
        has_valid_length = F.coalesce(
            F.col("length").between(1, capacity), F.lit(False)
        )
        num_partitions = max(1, math.ceil(indexed.count() / partition_size))
        partitioned = indexed.filter(has_valid_length).withColumn(
            "partition", F.pmod(F.xxhash64("number"), F.lit(num_partitions))
        )
        packed = store(
            partitioned.groupBy("partition").applyInArrow(
                lambda table: _pack_partition(table, capacity), indexed.schema
            )
        )
        finalized = indexed.filter(~has_valid_length)
        has_gap = F.col("partition_sequences") > F.col("partition_bound")
        for exchange in range(1, exchanges + 1):
            to_repack = packed.filter(has_gap)
            if to_repack.select("partition").distinct().count() < 2:
                break
            finalized = finalized.unionByName(packed.filter(~has_gap))
            merge_group = F.floor(
                F.col("partition") / PARTITIONS_PER_EXCHANGE**exchange
            )
            packed = store(
                to_repack.groupBy(merge_group.alias("meeting")).applyInArrow(
                    lambda table: _merge_and_repack(table, capacity), indexed.schema
                )
            )
        return materialize(
            finalized.unionByName(packed).select("row.*", *PLACEMENT), "placement"
        )


def build_sequences(pieces: DataFrame, placement: DataFrame) -> DataFrame:
    """Assemble packed pieces into training sequences.

    Returns ``sequence_id``, ``length``, the concatenated ``ids`` and the piece ``offsets``.
    ``pieces`` come from ``token_pieces``; ``doc_id`` and ``piece`` must identify each distinct one.
    """
    join_key = F.struct("doc_id", "piece").alias("key")
    token_ids = pieces.select(join_key, "ids").dropDuplicates(["key"])
    joined = placement.select(join_key, "sequence_id", "offset", "length").join(
        token_ids, "key"
    )
    sequences = joined.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, packing longest first into the fullest bin with room."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    bins_by_residual = defaultdict(list)
    residuals = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            residual = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        bins[item], offsets[item] = bin_id, capacity - residual
        if new_residual := residual - length:
            if not bins_by_residual[new_residual]:
                insort(residuals, new_residual)
            bins_by_residual[new_residual].append(bin_id)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function transforms sizes so that any set that fits in a bin still fits, making
    the total transformed size a bound. This takes the maximum over the identity and the staircase
    functions that round down to multiples of 1/k. Each is evaluated at every threshold, dropping
    items below the threshold and counting as a full bin any item that leaves less than it free.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    num_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(transformed_sizes: np.ndarray, scaled_capacity: int) -> int:
        totals = np.cumsum(transformed_sizes * counts)
        medium_totals = totals[capacity - thresholds] - totals[thresholds - 1]
        return int(
            (
                num_large_items
                + (medium_totals + scaled_capacity - 1) // scaled_capacity
            ).max()
        )

    best = compute_bound(sizes, capacity)
    for k in range(1, _NUM_STAIRCASE_FUNCTIONS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        best = max(
            best,
            compute_bound(
                np.where(remainder == 0, sizes * k, steps * capacity), k * capacity
            ),
        )
    return best


def _pack_partition(table: pa.Table, capacity: int) -> pa.Table:
    table = table.sort_by("number")
    return _with_placement(
        table, *best_fit_decreasing(table["length"].to_numpy(), capacity), capacity
    )


def _merge_and_repack(table: pa.Table, capacity: int) -> pa.Table:
    """Merge partitions, repacking underfilled sequences if that reduces the sequence count."""
    table = table.sort_by("number")
    lengths = table["length"].to_numpy()
    offsets = table["offset"].to_numpy().copy()
    bins = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)[1]
    underfilled = np.bincount(bins, lengths) < capacity
    repack_mask = underfilled[bins]
    new_bins, new_offsets = best_fit_decreasing(lengths[repack_mask], capacity)
    if new_bins.max(initial=-1) + 1 < underfilled.sum():
        bins[repack_mask], offsets[repack_mask] = (
            len(underfilled) + new_bins,
            new_offsets,
        )
    return _with_placement(
        table, np.unique(bins, return_inverse=True)[1], offsets, capacity
    )


def _with_placement(
    table: pa.Table, bins: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.Table:
    """Assign all rows to one partition and set their placement and certificate columns."""
    partition = table["partition"].to_numpy().min()
    placement = (
        (partition << _SEQUENCE_BITS) + bins,
        offsets,
        partition,
        bins.max() + 1,
        lower_bound(table["length"].to_numpy(), capacity),
    )
    table = table.drop_columns(list(PLACEMENT))
    for name, values in zip(PLACEMENT, placement):
        table = table.append_column(
            name, pa.array(np.full(len(bins), values, np.int64))
        )
    return table
