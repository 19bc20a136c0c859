"""Test that salted joins return the same rows when lost shuffle output is recomputed."""

import pytest
from pyspark.sql import functions as F

from daybook.operators.joins import lookup_join, many_to_many_join
from daybook.session import settings_of
from tests.support import planned_for_large_tables, collect_sorted_rows


def drop_one_map_output_per_shuffle(spark):
    """Unregister one map output per shuffle and return the number dropped.

    Only that task is retried, so its new output must be consistent with the remaining outputs.
    """
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = tracker.shuffleStatuses().values().iterator()
    dropped_count = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        if len(shuffle.mapStatuses()) > 1 and (status := shuffle.mapStatuses()[1]):
            shuffle.removeMapOutput(1, status.location())
            dropped_count += 1
    return dropped_count


@pytest.mark.parametrize(
    "join",
    [
        lambda left, right: lookup_join(left, right, "key", "left"),
        lambda left, right: many_to_many_join(left, right, ["key"], "left"),
    ],
    ids=["lookup", "many_to_many"],
)
def test_recomputed_task_assigns_rows_to_same_partitions(spark, join):
    def make_skewed_df(num_rows, value_col):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
        return spark.range(0, num_rows, numPartitions=4).select(
            key, F.col("id").alias(value_col)
        )

    no_aqe_conf = {"spark.sql.adaptive.enabled": "false"}
    with planned_for_large_tables(spark), settings_of(spark, no_aqe_conf):
        joined_df = join(make_skewed_df(300, "a"), make_skewed_df(30, "b")).withColumn(
            "task", F.spark_partition_id()
        )
        first_attempt = collect_sorted_rows(joined_df)
        assert drop_one_map_output_per_shuffle(spark) >= 2
        assert collect_sorted_rows(joined_df) == first_attempt
    assert (
        len({partition_id for key, *_, partition_id in first_attempt if key == 0}) > 1
    )
