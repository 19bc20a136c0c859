"""Upserts that rewrite only the table partitions affected by a batch.

``partition_expr`` derives a row's partition value, such as its id range or date. It must never be
null, and all writes to a table must use the same expression.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame

from daybook.operators.frames import null_safe_anti_join
from daybook.session import cached
from daybook.sinks.tables import Table


def count_rows_by_partition(df: DataFrame, partition_expr: Column) -> dict[object, int]:
    """Return the row count for each partition value in ``df``."""
    return dict(df.groupBy(partition_expr).count().collect())


def read_partitions(table: Table, partitions: Collection) -> DataFrame:
    """Read the given partitions without listing or opening any other data files."""
    existing_partitions = table.loads()
    return table.read(
        name for name in map(str, partitions) if name in existing_partitions
    )


def replace_partitions(
    table: Table, df: DataFrame, partition_expr: Column, partitions: Collection = ()
) -> None:
    """Atomically overwrite the partitions in ``df`` and clear any others in ``partitions``."""
    rebalanced_df = df.withColumn("part", partition_expr).hint("rebalance", "part")
    table.put_partitions(rebalanced_df, "part", partitions)


def upsert(
    table: Table,
    batch_df: DataFrame,
    key_columns: Sequence[str],
    partition_expr: Column,
) -> int:
    """Upsert a batch and return its row count. The batch must have one row per key."""
    with cached(batch_df):
        partition_counts = count_rows_by_partition(batch_df, partition_expr)
        if partition_counts:
            unchanged_df = null_safe_anti_join(
                read_partitions(table, partition_counts), batch_df, key_columns
            )
            replace_partitions(
                table, unchanged_df.unionByName(batch_df), partition_expr
            )
        return sum(partition_counts.values())
