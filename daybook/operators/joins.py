"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. Here the other side is almost always aggregated by the join key, which rules that out, so
hot keys are salted explicitly. If Spark's size estimate allows it to broadcast the other side,
there is no shuffle to balance and the join is not salted.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Salting replicates a key's lookup rows to every salt bucket, so it only pays off for large keys.
MIN_HOT_ROWS = 2_000
MIN_ROWS_PER_LANE = 10
PAIRS_PER_CELL = 100_000
CELLS_PER_PARTITION = 4
PROBE_FRACTION = 0.01
MAX_BROADCAST_ROWS = 500_000


class KeyFrequencies:
    """Estimated row counts for a DataFrame's most frequent keys.

    Each column is sampled once, on first use. The sample only affects partitioning: a key that it
    misses is still joined in full.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._probed: dict[str, tuple[float, dict]] = {}

    def frequent(self, key: str) -> dict[object, float]:
        """Return estimated row counts for a column's most frequent values, including null."""
        return self._probe(key)[1]

    def hot(self, key: str, *, with_null: bool) -> list:
        """Return the keys that would each fill at least half of an average shuffle partition.

        Null is considered only if ``with_null`` is set, for joins that preserve null-key rows.
        """
        (total, key_counts), num_partitions = self._probe(key), _get_shuffle_partitions(
            self._rows
        )
        min_rows = max(
            total / num_partitions / 2, MIN_HOT_ROWS, MIN_ROWS_PER_LANE * num_partitions
        )
        hot_keys = [value for value, count in key_counts.items() if count >= min_rows]
        return [value for value in hot_keys if with_null or value is not None]

    def _probe(self, key: str) -> tuple[float, dict]:
        if key not in self._probed:
            counts = (
                self._rows.select(key)
                .sample(PROBE_FRACTION, seed=0)
                .rollup(key)
                .agg(
                    (F.count("*") / PROBE_FRACTION).alias("rows"),
                    F.grouping(key).alias("total"),
                )
                .orderBy(F.desc("total"), F.desc("rows"))
                .take(1 + MAX_HOT_KEYS)
            )
            total = counts[0]["rows"] if counts else 0
            self._probed[key] = total, {row[key]: row["rows"] for row in counts[1:]}
        return self._probed[key]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    sizes: KeyFrequencies | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to
    compute, pass the key frequencies of its source table as ``sizes``.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, key, how)
    hot_keys = (sizes or KeyFrequencies(rows)).hot(
        key, with_null=how in ("left", "left_anti")
    )
    if not hot_keys:
        return rows.join(lookup, key, how)
    num_salts = _salt_count_for_key(
        key, dict.fromkeys(hot_keys, _get_shuffle_partitions(rows))
    )
    salted = _add_salt(rows, num_salts, "_lane")
    replicated = _replicate_for_salts(lookup.dropna(subset=key), num_salts, "_lane")
    return salted.join(replicated, [key, "_lane"], how).drop("_lane")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    left_sizes: KeyFrequencies | None = None,
    right_sizes: KeyFrequencies | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join whose first join key may be skewed on either side.

    Keys with a large join output are salted in two dimensions, forming a grid of evenly sized
    cells: the left salt selects the grid row and the right salt selects the column. Frequencies
    may come from cheaper DataFrames, but every key in ``right_sizes`` must exist in ``right``.
    """
    if how != "inner" and (how != "left" or len(on) > 1):
        raise ValueError(
            "Only inner joins, and left joins on one column, are supported."
        )
    key = on[0]
    right = right.dropna(subset=key)
    right_counts = (right_sizes or KeyFrequencies(right)).frequent(key)
    if (
        fits_broadcast(right)
        and max(right_counts.values(), default=0) ** 2 <= PAIRS_PER_CELL
    ):
        return left.join(right, list(on), how)
    left_counts = (left_sizes or KeyFrequencies(left)).frequent(key)
    heights, widths = _plan_salt_grids(
        left_counts, right_counts, CELLS_PER_PARTITION * _get_shuffle_partitions(left)
    )
    if not heights:
        return left.join(right, list(on), how)

    height = _salt_count_for_key(key, heights)
    width = _salt_count_for_key(key, widths)
    salted_keys = [*on, "_row", "_column"]
    # Use a fixed partition count, since AQE would coalesce cells with small inputs.
    left = _replicate_for_salts(
        _add_salt(left, height, "_row"), width, "_column"
    ).repartition(_get_shuffle_partitions(left), *salted_keys)
    right = _replicate_for_salts(_add_salt(right, width, "_column"), height, "_row")
    joined = left.join(right.withColumn("_matched", F.lit(True)), salted_keys, how)
    if how == "left":
        # A key with width > 1 is known to have matches, so its unmatched replicas can be dropped.
        joined = joined.filter(F.col("_matched").isNotNull() | (width == 1))
    return joined.drop("_row", "_column", "_matched")


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``MAX_BROADCAST_ROWS`` rows.

    Triggers a count and expects materialized, narrow, fixed-width rows. A larger DataFrame is
    returned unchanged and falls back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _plan_salt_grids(
    left_counts: Mapping, right_counts: Mapping, max_cells: int
) -> tuple[dict, dict]:
    """Return grid heights and widths for multi-cell keys, proportional to each side's row count."""
    heights, widths = {}, {}
    for value in {**left_counts, **right_counts}:
        left_count = left_counts.get(value, 1)
        right_count = 1 if value is None else right_counts.get(value, 1)
        num_cells = min(math.ceil(left_count * right_count / PAIRS_PER_CELL), max_cells)
        if num_cells > 1:
            heights[value] = min(
                math.ceil(math.sqrt(num_cells * left_count / right_count)), num_cells
            )
            widths[value] = math.ceil(num_cells / heights[value])
    return heights, widths


def _salt_count_for_key(key: str, numbers: Mapping[object, int]) -> Column:
    """Look up the salt bucket count for each row's key in ``numbers``, defaulting to 1."""
    salt_counts = {
        value: count for value, count in numbers.items() if value is not None
    }
    expr = F.when(F.col(key).isNull(), numbers.get(None, 1))
    if salt_counts:
        count_map = F.create_map(
            *(F.lit(item) for entry in salt_counts.items() for item in entry)
        )
        expr = expr.when(
            F.col(key).isin(list(salt_counts)), F.element_at(count_map, F.col(key))
        )
    return expr.otherwise(1)


def _add_salt(rows: DataFrame, num_salts: Column, salt_column: str) -> DataFrame:
    # Hashing the row content spreads rows within a partition; the partition ID spreads duplicates.
    # Both are deterministic across task retries.
    salt = F.pmod(F.hash(F.struct("*"), F.spark_partition_id()), num_salts)
    return rows.withColumn(salt_column, F.when(num_salts > 1, salt).otherwise(0))


def _replicate_for_salts(
    rows: DataFrame, num_salts: Column, salt_column: str
) -> DataFrame:
    return rows.withColumn(salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1)))
